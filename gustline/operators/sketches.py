"""Approximate statistics from fixed-size sketches, computed in one pass without a large shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import alias_columns, all_not_null
from gustline.functions.measures import in_range, is_finite
from gustline.operators.outliers import with_iqr_bounds
from gustline.operators.register import with_turbine_attribute
from gustline.schema import MEASURES, READING
from gustline.settings import DEFAULTS, PLAUSIBLE_RANGES, Ranges
from gustline.toolkit.quantiles import QUARTILES

# Maximum rank error is about 0.04%; each sketch takes about 200 kB.
FLEET_KLL_SIZE = 8192
# Maximum rank error is about 0.35%; each sketch takes about 20 kB.
FARM_KLL_SIZE = 800
# Distinct counts have a standard error of about 0.2%; each sketch takes up to 256 kB.
HLL_BITS = 18
MERGE_BUCKETS = 512

POWER_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def approximate_fences(
    readings: DataFrame, fence_width: float = DEFAULTS.fence_width
) -> DataFrame:
    """Estimate the quartiles and IQR fences of each measure from its finite values."""
    finite_cols = [F.when(is_finite(m), F.col(m)).alias(m) for m in MEASURES]
    sketch_aggs = {
        m: f"struct(count({m}) as n, kll_sketch_agg_double({m}, {FLEET_KLL_SIZE}) as sketch)"
        for m in MEASURES
    }
    merge_sql = ", ".join(
        f"struct('{measure}' as measure, zeroifnull(sum({measure}.n)) as value_count, "
        f"kll_merge_agg_double({measure}.sketch, {FLEET_KLL_SIZE}) as sketch)"
        for measure in MEASURES
    )
    quartiles = [
        f"if(value_count > 0, kll_sketch_get_quantile_double(sketch, {fraction}D), null) as {name}"
        for name, fraction in QUARTILES.items()
    ]
    # Pre-aggregate in buckets: merging the sketches of a million splits in one task would be slow.
    estimates = (
        readings.select(
            *finite_cols, *alias_columns(lane=f"spark_partition_id() % {MERGE_BUCKETS}")
        )
        .groupBy("lane")
        .agg(*alias_columns(**sketch_aggs))
        .selectExpr(f"array({merge_sql}) as measures")
        .selectExpr("inline(measures)")
        .selectExpr("measure", "value_count", *quartiles)
    )
    return with_iqr_bounds(estimates, fence_width)


def power_sketches(
    readings: DataFrame, register: DataFrame, ranges: Ranges = PLAUSIBLE_RANGES
) -> DataFrame:
    """Build a mergeable KLL sketch of in-range power values per wind farm and load date."""
    valid_readings = readings.filter(all_not_null("turbine_id")).filter(
        in_range("power_output", ranges=ranges)
    )
    sketch = F.kll_sketch_agg_double("power_output", FARM_KLL_SIZE)
    return (
        with_turbine_attribute(valid_readings, register, "location")
        .groupBy("location", "load_date")
        .agg(*alias_columns(readings="count(*)", sketch=sketch))
    )


def power_percentiles(sketches: DataFrame) -> DataFrame:
    """Merge the given ``power_sketches`` rows and estimate power percentiles per wind farm."""
    merged = sketches.groupBy("location").agg(
        *alias_columns(
            readings="sum(readings)",
            sketch=F.kll_merge_agg_double("sketch", FARM_KLL_SIZE),
        )
    )
    percentiles = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(fraction)).alias(name)
        for name, fraction in POWER_PERCENTILES.items()
    ]
    return merged.select("location", "readings", *percentiles)


def approximate_distinct_readings(readings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct readings, both per load date and cumulatively."""
    # xxhash64 skips nulls, so include a null indicator for each field.
    hash_args = ", ".join(f"{field}, {field} is null" for field in READING)
    per_load = readings.groupBy("load_date").agg(
        *alias_columns(
            row_count="count(*)",
            sketch=f"hll_sketch_agg(xxhash64({hash_args}), {HLL_BITS})",
        )
    )
    # An unpartitioned window is safe here: there is one row per day regardless of load size.
    cumulative_window = "(order by load_date rows unbounded preceding)"
    return per_load.selectExpr(
        "load_date",
        "row_count",
        f"sum(row_count) over {cumulative_window} as rows_so_far",
        "hll_sketch_estimate(sketch) as distinct_readings",
        f"hll_sketch_estimate(hll_union_agg(sketch) over {cumulative_window}) as distinct_so_far",
    )
