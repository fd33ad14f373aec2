"""Hourly power ramps: lagged power per turbine and the steepest changes per wind farm."""

from pyspark.sql import DataFrame

from gustline.functions.clock import period_start
from gustline.functions.columns import alias_columns
from gustline.operators.dating import with_valid_time
from gustline.operators.register import with_turbine_attribute
from gustline.schema import UNKNOWN


def hourly_means(facts: DataFrame) -> DataFrame:
    """Compute mean ``power_output`` per turbine for each ``hour_start`` that has facts.

    The result has at most one row per turbine and hour, so windows partitioned by turbine are safe.
    """
    hour_start = period_start("time", "1 hour").alias("hour_start")
    grouped = with_valid_time(facts).groupBy("turbine_id", hour_start)
    return grouped.agg(*alias_columns(power_output="avg(power_output)"))


def lagged_power_sql(lag_hours: int, and_before: bool = False) -> str:
    """Build SQL over ``hourly_means`` for a turbine's power ``lag_hours`` earlier.

    Args:
        and_before: Average all hours up to and including the lagged hour instead.
    """
    frame_end = f"interval {lag_hours} hours preceding"
    frame_bounds = (
        f"{'unbounded preceding' if and_before else frame_end} and {frame_end}"
    )
    window_spec = "partition by turbine_id order by hour_start"
    return f"avg(power_output) over ({window_spec} range between {frame_bounds})"


def steepest_ramps(facts: DataFrame, register: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each wind farm's largest hour-over-hour rises and falls in total power.

    Only turbines with facts in both hours are included, so missing data is not reported as a ramp.
    """
    lagged = hourly_means(facts).selectExpr("*", f"{lagged_power_sql(1)} as earlier")
    agg_exprs = alias_columns(
        turbines="count(*)",
        power_before="sum(earlier)",
        power_after="sum(power_output)",
    )
    rank_window = (
        "partition by location, direction order by abs(ramp_kw) desc, hour_start"
    )
    output_cols = ("hour_start", "turbines", "power_before", "power_after", "ramp_kw")
    return (
        with_turbine_attribute(
            lagged.filter("earlier is not null"), register, "location"
        )
        .filter(f"location != '{UNKNOWN}'")
        .groupBy("location", "hour_start")
        .agg(*agg_exprs)
        .selectExpr("*", "round(power_after - power_before, 6) as ramp_kw")
        .filter("ramp_kw != 0")
        .selectExpr("*", "if(ramp_kw > 0, 'rise', 'fall') as direction")
        .selectExpr("*", f"row_number() over ({rank_window}) as place")
        .filter(f"place <= {top_n}")
        .select("location", "direction", "place", *output_cols)
    )
