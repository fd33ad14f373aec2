"""Data skew handling: detect hot keys too large for one task and process them separately."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.toolkit.joins import attach
from gustline.toolkit.scratch import materialize
from gustline.toolkit.session import run_concurrently

MAX_KEY_ROWS_SETTING = "spark.gustline.maxKeyRows"
DEFAULT_MAX_KEY_ROWS = 100_000
TASK_ROWS_SETTING = "spark.gustline.taskRows"
DEFAULT_TASK_ROWS = 500_000
MAX_LISTED_KEYS = 1_000

_SAMPLES_PER_TASK = 100

# Splits a DataFrame into (rows with regular keys, rows with hot keys).
Router = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def get_max_key_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task may sort."""
    return int(spark.conf.get(MAX_KEY_ROWS_SETTING, str(DEFAULT_MAX_KEY_ROWS)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target row count for a sort or aggregation task, across all of its keys."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def estimate_num_partitions(spark: SparkSession, row_count: float) -> int | None:
    """Return a partition count rounded up to a multiple of the cores, or ``None`` if one suffices.

    By default Spark sizes tasks by compressed bytes, which can put millions of readings in one.
    """
    min_tasks = row_count / get_rows_per_task(spark)
    num_cores = spark.sparkContext.defaultParallelism
    return math.ceil(min_tasks / num_cores) * num_cores if min_tasks > 1 else None


def build_hot_key_router(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> Router | None:
    """Build a router for keys with more than ``max_rows`` rows; return ``None`` if there are none.

    A small set of hot keys is routed with a filter on the key hash, which avoids joins. A larger
    set is materialized as a table and routed with anti and semi joins.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_keys_df = (
        rows.groupBy(*keys).count().filter(f"count > {max_rows}").select(*keys)
    )
    hot_hashes = [
        row[0] for row in hot_keys_df.selectExpr(key_hash).take(MAX_LISTED_KEYS + 1)
    ]
    if not hot_hashes:
        return None
    if len(hot_hashes) <= MAX_LISTED_KEYS:
        is_hot = F.expr(f"{key_hash} in ({', '.join(map(str, hot_hashes))})")
        return lambda df: (df.filter(~is_hot), df.filter(is_hot))
    hot_keys_df = materialize(hot_keys_df)
    return lambda df: (
        attach(df, hot_keys_df, keys, "left_anti"),
        attach(df, hot_keys_df, keys, "left_semi"),
    )


def apply_with_skew_handling(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
    key_row_limit: int | None = None,
    fan_out: int = 1,
) -> DataFrame:
    """Apply ``transform(df, is_hot)``, which must process each key independently, to all keys.

    Rows are first counted per key. Keys with at most ``spark.gustline.maxKeyRows`` rows are
    shuffled once into partitions of about ``spark.gustline.taskRows`` rows, so windows and
    aggregations on those keys need no further shuffle. The remaining keys are passed with
    ``is_hot=True``, in which case the transform must not send all rows of a key to one task.

    Args:
        key_row_limit: A stricter per-key limit, for transforms that handle fewer rows than a sort.
        fan_out: Number of rows the transform produces per input row before sorting.
    """
    spark = rows.sparkSession
    max_rows = min(get_max_key_rows(spark), key_row_limit or math.inf)
    router, row_count = run_concurrently(
        spark, lambda: build_hot_key_router(rows, keys, max_rows), rows.count
    )
    regular_df, hot_df = router(rows) if router else (rows, None)
    num_partitions = estimate_num_partitions(spark, row_count * fan_out)
    partitioned_df = (
        regular_df.repartition(num_partitions, *keys)
        if num_partitions
        else regular_df.repartition(*keys)
    )
    result_df = transform(partitioned_df, False)
    return (
        result_df if hot_df is None else result_df.unionByName(transform(hot_df, True))
    )


def apply_partitioned_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Apply ``transform(df, is_partitioned)``, which must process each key independently.

    Intended for high-cardinality keys. Large inputs are shuffled by key into partitions of about
    ``spark.gustline.taskRows`` rows and passed with ``is_partitioned=True``. Small inputs, and hot
    keys that would fill a partition on their own, are not shuffled.

    Unlike ``apply_with_skew_handling``, this does not count every key. An extra scan samples the
    rows to size partitions and detect hot keys. Every row is processed regardless of the sample.
    """
    if rows.isStreaming:
        return transform(rows, False)
    max_rows = get_rows_per_task(rows.sparkSession)
    key_hash = F.xxhash64(*keys)
    fraction = min(_SAMPLES_PER_TASK / max_rows, 1.0)
    key_counts_df = (
        rows.sample(fraction, seed=0).groupBy(key_hash.alias("hash")).count()
    )
    # Safe to collect: there are fewer hot keys than tasks.
    sample_count, hot_hashes = key_counts_df.selectExpr(
        "zeroifnull(sum(count))",
        f"collect_list(if(count > {max_rows * fraction}, hash, null))",
    ).first()
    num_partitions = estimate_num_partitions(rows.sparkSession, sample_count / fraction)
    if num_partitions is None:
        return transform(rows, False)
    if not hot_hashes:
        return transform(rows.repartition(num_partitions, *keys), True)
    is_hot = key_hash.isin(hot_hashes)
    regular_df = transform(
        rows.filter(~is_hot).repartition(num_partitions, *keys), True
    )
    return regular_df.unionByName(transform(rows.filter(is_hot), False))


def aggregate_high_cardinality(
    rows: DataFrame, keys: Sequence[str], fold: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``fold``, an aggregation by ``keys``, to rows whose keys are mostly distinct.

    Spark runs a partial aggregation before the shuffle, so each task would hold its entire input
    partition. Aggregating through ``apply_partitioned_by_key`` keeps the tasks small.
    """
    return apply_partitioned_by_key(rows, keys, lambda df, _: fold(df))


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate mostly unique rows using ``aggregate_high_cardinality``."""
    return aggregate_high_cardinality(rows, rows.columns, lambda df: df.distinct())
