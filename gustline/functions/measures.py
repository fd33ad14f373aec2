"""Validation and binning expressions for wind speed, wind direction and power."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.functions.columns import sql_double
from gustline.settings import PLAUSIBLE_RANGES, Ranges

SPEED_BIN_WIDTH = 0.5


def sql_between(measure: str, low: float, high: float) -> str:
    """Return a SQL predicate for ``low <= measure <= high`` that is false for null and NaN."""
    predicate = f"{measure} >= {sql_double(low)} and {measure} <= {sql_double(high)}"
    return f"({measure} is not null and {predicate})"


def is_number(*measures: str) -> Column:
    """Check that no measure is null or NaN. Infinite values are allowed."""
    return F.expr(" and ".join(f"{m} is not null and not isnan({m})" for m in measures))


def is_finite(*measures: str) -> Column:
    """Check that no measure is null, NaN or infinite."""
    return F.expr(
        " and ".join(f"{m} is not null and abs({m}) < double('inf')" for m in measures)
    )


def in_range(*measures: str, ranges: Ranges = PLAUSIBLE_RANGES) -> Column:
    """Check that every measure is within its plausible range. False for null and NaN."""
    return F.expr(" and ".join(sql_between(m, *ranges[m]) for m in measures))


def null_if_out_of_range(measure: str, ranges: Ranges = PLAUSIBLE_RANGES) -> Column:
    """Replace values outside the measure's plausible range with null."""
    return F.expr(f"if({sql_between(measure, *ranges[measure])}, {measure}, null)")


def speed_bin(width: float = SPEED_BIN_WIDTH, speed_col: str = "wind_speed") -> Column:
    """Bin wind speed by rounding down to a multiple of ``width``."""
    width_sql = sql_double(width)
    # floor() returns a 64-bit integer; doubles too large for that have no fractional part anyway.
    in_safe_range = f"abs({speed_col}) < {sql_double(width * 2**53)}"
    return F.expr(
        f"if({in_safe_range}, floor({speed_col} / {width_sql}) * {width_sql}, {speed_col})"
    )


def compass_sector(n_sectors: int, direction_col: str = "wind_direction") -> Column:
    """Bin a direction into one of ``n_sectors`` equal sectors, with sector 0 centred on north."""
    half_sector = f"floor(pmod({direction_col}, 360) / {sql_double(180 / n_sectors)})"
    return F.expr(f"int((({half_sector} + 1) div 2) % {n_sectors})")


def mean_direction(direction_col: str = "wind_direction") -> Column:
    """Aggregate directions to their circular mean, or null if they cancel out."""
    mean_vector = (
        f"avg(sin(radians({direction_col}))), avg(cos(radians({direction_col})))"
    )
    return F.expr(
        f"if(hypot({mean_vector}) >= 1e-9, (degrees(atan2({mean_vector})) + 360) % 360, null)"
    )
