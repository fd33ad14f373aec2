"""Power aggregations by day, calendar period and wind direction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import day_from_key
from gustline.functions.columns import (
    prevent_filter_pushdown,
    alias_columns,
    all_not_null,
)
from gustline.functions.measures import compass_sector, in_range
from gustline.functions.statistics import mean, stddev
from gustline.operators.imputation import deduplicate_readings
from gustline.operators.register import with_turbine_attribute
from gustline.schema import MEASURES, TURBINE_DAY
from gustline.settings import PLAUSIBLE_RANGES, Ranges


def power_summary(
    rows: DataFrame, keys: Sequence[str] = TURBINE_DAY, **extra_aggs: Column | str
) -> DataFrame:
    """Compute the count, min, max, mean and sample stddev of power per group.

    Groups by turbine and day by default. Rows with null keys are grouped, not dropped.

    Args:
        extra_aggs: Additional aggregates to compute in the same pass.
    """
    agg_exprs = alias_columns(
        readings="count(*)",
        min_power_output="min(power_output)",
        max_power_output="max(power_output)",
        avg_power_output=mean("power_output"),
        stddev_power_output=stddev("power_output"),
        **extra_aggs,
    )
    return rows.groupBy(*keys).agg(*agg_exprs)


def pooled_means(*columns: str) -> list[Column]:
    """Build aggregates that combine the means of summary rows, weighted by ``readings``."""
    weighted_mean_sql = (
        "if(min({0}) = max({0}), min({0}), sum({0} * readings) / sum(readings))"
    )
    return alias_columns(
        **{column: weighted_mean_sql.format(column) for column in columns}
    )


def pooled_stddev() -> Column:
    """Build an aggregate for the combined sample stddev of one or two ``power_summary`` rows."""
    ss_within = "sum((readings - 1) * pow(ifnull(stddev_power_output, 0), 2))"
    mean_diff = "(max(avg_power_output) - min(avg_power_output))"
    ss_between = f"pow({mean_diff}, 2) * min(readings) * max(readings) / sum(readings)"
    combined_stddev = f"sqrt(({ss_within} + {ss_between}) / (sum(readings) - 1))"
    return F.expr(
        f"if(count(*) = 1, max(stddev_power_output), {combined_stddev}) as stddev_power_output"
    )


def pooled_power_stats() -> list[Column]:
    """Build aggregates that combine summary rows into an overall count, min, max and mean power."""
    exact_aggs = alias_columns(
        readings="sum(readings)",
        min_power_output="min(min_power_output)",
        max_power_output="max(max_power_output)",
    )
    return exact_aggs + pooled_means("avg_power_output")


def calendar_rollup(
    facts: DataFrame, register: DataFrame, attribute: str = "manufacturer"
) -> DataFrame:
    """Roll up power by a turbine attribute at month, quarter, year and all-time grain."""
    periods = ["year", "quarter", "month"]
    monthly_stats = (
        power_summary(facts)
        .withColumn("date", prevent_filter_pushdown(day_from_key()))
        .filter(all_not_null("date"))
        .groupBy(
            "turbine_id",
            *alias_columns(**{period: f"{period}(date)" for period in periods}),
        )
        .agg(*pooled_power_stats())
    )
    count_agg, *power_aggs = pooled_power_stats()
    grouping_sets = [[attribute, *periods[:depth]] for depth in range(len(periods) + 1)]
    rollup = (
        with_turbine_attribute(monthly_stats, register, attribute)
        .groupingSets(grouping_sets, attribute, *periods)
        .agg(
            count_agg,
            *alias_columns(turbines="count(distinct turbine_id)"),
            *power_aggs,
        )
    )
    grain_cases = " ".join(
        f"when {period} is not null then '{period}'" for period in reversed(periods)
    )
    return rollup.selectExpr(
        attribute, f"case {grain_cases} else 'all' end as grain", *rollup.columns[1:]
    )


def wind_rose(
    readings: DataFrame,
    register: DataFrame,
    num_sectors: int = 12,
    ranges: Ranges = PLAUSIBLE_RANGES,
) -> DataFrame:
    """Compute wind frequency, mean wind speed and mean power per wind farm and compass sector."""
    valid_readings = readings.filter(all_not_null("turbine_id")).filter(
        in_range(*MEASURES, ranges=ranges)
    )
    mean_aggs = {
        "avg_wind_speed": "avg(wind_speed)",
        "avg_power_output": "avg(power_output)",
    }
    per_turbine = (
        deduplicate_readings(valid_readings)
        .groupBy("turbine_id", compass_sector(num_sectors).alias("sector"))
        .agg(*alias_columns(readings="count(*)", **mean_aggs))
    )
    per_farm = (
        with_turbine_attribute(per_turbine, register, "location")
        .groupBy("location", "sector")
        .agg(*alias_columns(readings="sum(readings)"), *pooled_means(*mean_aggs))
    )
    # Window partitions are small: each farm has one row per sector at this point.
    share_sql = "readings / sum(readings) over (partition by location) as share"
    return per_farm.selectExpr("location", "sector", "readings", share_sql, *mean_aggs)
