"""Maintenance metrics: energy lost to downtime and wind vane misalignment."""

from pyspark.sql import DataFrame

from gustline.functions.columns import alias_columns, all_not_null, sql_double
from gustline.functions.measures import speed_bin
from gustline.operators.register import turbine_types, with_turbine_attribute
from gustline.operators.timeseries import with_hours_held
from gustline.schema import TURBINE, TURBINE_DAY, UNKNOWN
from gustline.settings import DEFAULTS
from gustline.toolkit.joins import attach
from gustline.toolkit.scratch import materialize


def _operating_power_curves(
    binned: DataFrame, register: DataFrame, min_rows: int
) -> DataFrame:
    """Compute the expected ``running_power`` for each turbine and observed wind speed bin."""
    turbine_totals = binned.groupBy("turbine_id", "speed_bin").agg(
        *alias_columns(
            own_rows="count_if(power_output > 0)",
            own_sum="sum(greatest(power_output, 0))",
        )
    )
    curves = turbine_totals = materialize(
        attach(turbine_totals, turbine_types(register), TURBINE)
    )
    for level, keys in {"type": ["manufacturer", "rated_kw"], "fleet": []}.items():
        aggregates = alias_columns(
            **{f"{level}_rows": "sum(own_rows)", f"{level}_sum": "sum(own_sum)"}
        )
        group_keys = [*keys, "speed_bin"]
        curves = attach(
            curves,
            turbine_totals.filter(all_not_null(*group_keys))
            .groupBy(*group_keys)
            .agg(*aggregates),
            group_keys,
        )
    expected_power = f"""case when own_rows >= {max(min_rows, 1)} then own_sum / own_rows
        when type_rows >= {max(min_rows, 1)} then type_sum / type_rows
        else try_divide(fleet_sum, fleet_rows) end"""
    return curves.selectExpr(
        "turbine_id", "speed_bin", f"{expected_power} as running_power"
    )


def downtime_losses(
    facts: DataFrame,
    register: DataFrame,
    low_power_kw: float = DEFAULTS.low_power_kw,
    min_rows: int = 3,
) -> DataFrame:
    """Compute downtime in usable wind and the resulting energy loss, per turbine and day.

    A turbine is operating when its power is above zero. Losses are estimated from its mean
    operating power in the same speed bin. With fewer than ``min_rows`` operating readings in that
    bin, the estimate falls back to the mean for its manufacturer and rating, then to the fleet
    mean, so turbines that never operated are covered too. Wind is usable if the expected power is
    at least ``low_power_kw``. ``availability`` is the fraction of usable-wind time spent operating.
    """
    turbine_bin_keys = ["turbine_id", "speed_bin"]
    binned = facts.select(
        "turbine_id",
        "timestamp",
        "record_sid",
        "power_output",
        speed_bin().alias("speed_bin"),
    )
    curves = _operating_power_curves(binned, register, min_rows)
    usable_bins = materialize(
        curves.filter(f"running_power >= {sql_double(low_power_kw)}")
    )
    has_usable_wind = "running_power is not null"
    aggregates = alias_columns(
        windy_hours=f"sum(if({has_usable_wind}, hours_held, 0))",
        down_hours=f"sum(if({has_usable_wind} and power_output <= 0, hours_held, 0))",
        lost_kwh=f"sum(if({has_usable_wind} and power_output <= 0, hours_held * running_power, 0))",
    )
    return (
        attach(with_hours_held(binned), usable_bins, turbine_bin_keys)
        .groupBy("turbine_id", "date")
        .agg(*aggregates)
        .selectExpr("*", "1 - try_divide(down_hours, windy_hours) as availability")
    )


def vane_offsets(
    facts: DataFrame, register: DataFrame, min_peers: int = 2
) -> DataFrame:
    """Estimate each turbine's wind direction offset relative to the other turbines in its farm.

    The turbine's daily mean unit vector is compared with the mean of its peers' vectors, so days
    with steady wind have more weight than days with variable wind. ``offset_degrees`` is the mean
    clockwise angle between the two, from -180 to 180. ``steadiness`` approaches 1 when that angle
    is the same every day, as it is for a misaligned vane.
    """
    farm_day_keys = ["location", "date_key"]
    angle = "radians(wind_direction)"
    mean_vector = alias_columns(east=f"avg(sin({angle}))", north=f"avg(cos({angle}))")
    daily_vectors = (
        facts.filter(all_not_null(*TURBINE_DAY)).groupBy(*TURBINE_DAY).agg(*mean_vector)
    )
    turbine_days = materialize(
        with_turbine_attribute(daily_vectors, register, "location").filter(
            f"location != '{UNKNOWN}'"
        )
    )
    farm_totals = turbine_days.groupBy(*farm_day_keys).agg(
        *alias_columns(
            peers="count(*) - 1", farm_east="sum(east)", farm_north="sum(north)"
        )
    )
    offset_aggregates = alias_columns(
        days="count(*)",
        sideways="sum(east * peer_north - north * peer_east)",
        along="sum(east * peer_east + north * peer_north)",
        weight="sum(hypot(east, north) * hypot(peer_east, peer_north))",
    )
    return (
        attach(turbine_days, farm_totals, farm_day_keys)
        .filter(f"peers >= {max(min_peers, 1)}")
        .selectExpr(
            "*",
            "(farm_east - east) / peers as peer_east",
            "(farm_north - north) / peers as peer_north",
        )
        .groupBy("turbine_id", "location")
        .agg(*offset_aggregates)
        .selectExpr(
            "turbine_id",
            "location",
            "days",
            "degrees(atan2(sideways, along)) as offset_degrees",
            "try_divide(hypot(sideways, along), weight) as steadiness",
        )
    )
