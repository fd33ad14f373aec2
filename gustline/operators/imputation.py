"""Deduplicate readings and impute missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import any_null, alias_columns, null_count, all_not_null
from gustline.functions.measures import null_if_out_of_range, in_range, mean_direction
from gustline.functions.statistics import mean
from gustline.schema import MEASURES, READING, TURBINE
from gustline.settings import PLAUSIBLE_RANGES, Ranges
from gustline.toolkit.joins import attach
from gustline.toolkit.skew import deduplicate_rows


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate on all five reading columns, dropping any other columns."""
    return deduplicate_rows(readings.select(*READING))


def group_means(
    readings: DataFrame,
    keys: Sequence[str] = TURBINE,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Compute the arithmetic ``mean_<measure>`` per group. A single NaN makes that mean NaN."""
    return readings.groupBy(*keys).agg(*(mean(m).alias(f"mean_{m}") for m in measures))


def impute_nulls(
    readings: DataFrame,
    means: DataFrame,
    keys: Sequence[str] = TURBINE,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Replace null measures with ``group_means``, which may come from other readings."""
    return attach(readings, means, keys).selectExpr(
        *(
            f"ifnull({c}, mean_{c}) as {c}" if c in measures else f"`{c}`"
            for c in readings.columns
        )
    )


def impute_turbine_means(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, impute nulls with turbine means and count the imputed values per row.

    Complete readings are shuffled once, for both the means and the result, and are never joined.
    """
    has_nulls = any_null(*MEASURES)
    num_nulls = null_count(*MEASURES)
    complete, incomplete = (
        deduplicate_readings(readings.filter(condition))
        for condition in (~has_nulls, has_nulls)
    )
    means = group_means(complete.union(incomplete))
    return (
        impute_nulls(incomplete.withColumn("gaps_before", num_nulls), means)
        .select(*READING, (F.col("gaps_before") - num_nulls).alias("filled_measures"))
        .union(complete.selectExpr("*", "0 as filled_measures"))
    )


def impute_invalid_values(
    readings: DataFrame, ranges: Ranges = PLAUSIBLE_RANGES
) -> DataFrame:
    """Impute like ``impute_turbine_means``, but also handle invalid sensor values.

    NaN and out-of-range values are imputed too and are excluded from the means. Wind direction
    uses the circular mean, so 350 and 20 degrees average to 5 rather than 185.
    """
    with_turbine_id = readings.filter(all_not_null("turbine_id"))
    all_valid = in_range(*MEASURES, ranges=ranges)
    valid_readings = deduplicate_readings(with_turbine_id.filter(all_valid))
    masked_readings = deduplicate_readings(
        with_turbine_id.filter(~all_valid)
    ).withColumns(
        {measure: null_if_out_of_range(measure, ranges) for measure in MEASURES}
    )
    mean_exprs = alias_columns(
        mean_wind_speed=mean("wind_speed"),
        mean_wind_direction=mean_direction(),
        mean_power_output=mean("power_output"),
    )
    means = valid_readings.union(masked_readings).groupBy(*TURBINE).agg(*mean_exprs)
    return impute_nulls(
        masked_readings.withColumn("invalid_measures", null_count(*MEASURES)), means
    ).union(valid_readings.selectExpr("*", "0 as invalid_measures"))
