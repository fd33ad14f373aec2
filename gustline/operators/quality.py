"""The five data-quality checks on raw readings. They count failing rows without removing them.

Only a null in a critical field is fatal. Duplicates, timestamps without a valid date, out-of-range
measures and NaN values are warnings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import parse_date
from gustline.functions.columns import any_null, alias_columns, all_not_null
from gustline.functions.measures import is_finite, sql_between
from gustline.schema import CRITICAL_FIELDS, MEASURES, READING, WIND
from gustline.settings import PLAUSIBLE_RANGES, Ranges
from gustline.toolkit.skew import aggregate_high_cardinality

FATAL_CHECK = "critical_nulls"

# Maps each check to the aggregate_check_counts() column that holds its failing row count.
CHECK_COUNTS = {
    "duplicates": "duplicate_rows",
    "critical_nulls": "critical_null_rows",
    "bad_dates": "bad_date_rows",
    "out_of_range": "out_of_range_rows",
    "nan_values": "nan_rows",
}


def has_critical_null(fields: Sequence[str] = CRITICAL_FIELDS) -> Column:
    """True if any required field is null."""
    return any_null(*fields)


def has_bad_date(timestamp_col: str = "timestamp") -> Column:
    """True if the timestamp is null or cannot be parsed as a date."""
    return F.isnull(parse_date(timestamp_col))


def is_out_of_range(ranges: Ranges = PLAUSIBLE_RANGES) -> Column:
    """True if any non-null measure is outside its plausible range, NaN or infinite."""
    return F.expr(
        " or ".join(
            f"({m} is not null and not {sql_between(m, *ranges[m])})" for m in ranges
        )
    )


def has_nan(measures: Sequence[str] = MEASURES) -> Column:
    """True if any measure is NaN."""
    return F.expr(" or ".join(f"isnan({measure})" for measure in measures))


def with_flags(readings: DataFrame, ranges: Ranges = PLAUSIBLE_RANGES) -> DataFrame:
    """Add a non-null boolean flag for each of the four row-level checks."""
    return readings.withColumns(
        {
            "critical_null": has_critical_null(),
            "bad_date": has_bad_date(),
            "out_of_range": is_out_of_range(ranges),
            "has_nan": has_nan(),
        }
    )


def flag_failures(readings: DataFrame, ranges: Ranges = PLAUSIBLE_RANGES) -> DataFrame:
    """Return the rows that fail a row-level check, with one flag per check."""
    return with_flags(readings, ranges).filter(
        "critical_null or out_of_range or bad_date"
    )


def count_copies(
    readings: DataFrame, group_cols: Sequence[str] = (), from_text: bool = False
) -> DataFrame:
    """Return one row per distinct reading in each group, with its occurrence count in ``copies``.

    Args:
        from_text: Whether the readings are parsed from text files. These are scanned only once,
            and their size per row already limits the number of rows per task.
    """
    keys = [*group_cols, *READING]

    def count_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*alias_columns(copies="count(*)"))

    return (
        count_by_key(readings)
        if from_text
        else aggregate_high_cardinality(readings, keys, count_by_key)
    )


def _count_rows_sql(condition: str) -> str:
    return f"zeroifnull(sum(if({condition}, copies, 0)))"


def expand_copies(counts: DataFrame, per_task: int = 1_000_000) -> DataFrame:
    """Explode persisted ``count_copies`` output into rows, splitting large counts across tasks."""
    chunks = (
        counts.filter(f"copies > {per_task}")
        .selectExpr("*", f"explode(sequence(copies, 1, -{per_task})) as remaining")
        .repartition("remaining", *READING)
        .selectExpr(
            "* except (copies, remaining)", f"least(remaining, {per_task}) as copies"
        )
    )
    bounded = counts.filter(f"copies <= {per_task}").unionByName(chunks)
    return bounded.withColumn("copies", F.expr("explode(sequence(1, copies))")).drop(
        "copies"
    )


def aggregate_check_counts(
    counts: DataFrame,
    group_cols: Sequence[str] = (),
    ranges: Ranges = PLAUSIBLE_RANGES,
    **extra_aggs: str,
) -> DataFrame:
    """Count total rows and failures per check from ``count_copies`` output, per group or overall.

    Args:
        extra_aggs: Additional SQL aggregates, which may reference the ``with_flags`` columns.
    """
    agg_exprs = alias_columns(
        row_count="zeroifnull(sum(copies))",
        duplicate_rows="zeroifnull(sum(copies)) - count(*)",
        critical_null_rows=_count_rows_sql("critical_null"),
        bad_date_rows=_count_rows_sql("bad_date"),
        out_of_range_rows=_count_rows_sql("out_of_range"),
        nan_rows=_count_rows_sql("has_nan"),
        **extra_aggs,
    )
    return with_flags(counts, ranges).groupBy(*group_cols).agg(*agg_exprs)


def build_quality_report(
    readings: DataFrame, ranges: Ranges = PLAUSIBLE_RANGES
) -> DataFrame:
    """Return one row per check with its severity and failing row count."""
    stack_args = ", ".join(
        f"'{check}', '{'fatal' if check == FATAL_CHECK else 'warning'}', {count_col}"
        for check, count_col in CHECK_COUNTS.items()
    )
    return aggregate_check_counts(count_copies(readings), ranges=ranges).selectExpr(
        f"stack({len(CHECK_COUNTS)}, {stack_args}) as (check_name, severity, failing_rows)",
        "row_count as total_rows",
    )


def build_turbine_scorecard(
    readings: DataFrame, ranges: Ranges = PLAUSIBLE_RANGES
) -> DataFrame:
    """Return check counts per turbine, with the share of rows that are distinct and fully valid."""
    is_invalid = "critical_null or missing_wind or out_of_range or bad_date"
    totals = aggregate_check_counts(
        count_copies(readings).withColumn("missing_wind", any_null(*WIND)),
        ["turbine_id"],
        ranges,
        missing_wind_rows=_count_rows_sql("missing_wind"),
        sound_share=f"count_if(not ({is_invalid})) / sum(copies)",
    )
    return totals.select(
        "turbine_id",
        "row_count",
        "duplicate_rows",
        "critical_null_rows",
        "missing_wind_rows",
        "bad_date_rows",
        "out_of_range_rows",
        "nan_rows",
        "sound_share",
    )


def find_duplicate_keys(readings: DataFrame) -> DataFrame:
    """Return the (turbine, timestamp) keys that occur more than once.

    A ``versions`` count of 1 means harmless exact duplicates. A higher count means conflicting
    measures, all of which survive full-row deduplication.
    """
    version_aggs = alias_columns(
        copies="count(*)", first_load="min(load_date)", last_load="max(load_date)"
    )
    versions = aggregate_high_cardinality(
        readings.filter(all_not_null("turbine_id", "timestamp")),
        READING,
        lambda df: df.groupBy(*READING).agg(*version_aggs),
    ).withColumn(
        "finite_power", F.when(is_finite("power_output"), F.col("power_output"))
    )
    key_aggs = alias_columns(
        row_count="sum(copies)",
        versions="count(*)",
        first_load="min(first_load)",
        last_load="max(last_load)",
        min_power_output="min(finite_power)",
        max_power_output="max(finite_power)",
    )
    return (
        versions.groupBy("turbine_id", "timestamp")
        .agg(*key_aggs)
        .filter("row_count > 1")
    )
