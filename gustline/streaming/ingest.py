"""Streaming jobs that incrementally update the bronze, data quality and silver tables.

Duplicates can arrive arbitrarily late, so no watermark could safely evict deduplication state.
Rather than keep every reading in a state store, these jobs deduplicate against their own tables,
reading only the turbine-days, or turbines within a load, that appear in the batch.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.functions.columns import any_null, alias_columns
from gustline.operators.cleaning import CleaningRules
from gustline.operators.dating import with_date_key
from gustline.operators.imputation import deduplicate_readings, group_means
from gustline.operators.outliers import fleet_fence
from gustline.operators.quality import aggregate_check_counts, has_critical_null
from gustline.schema import (
    LOADED_READING_COLUMNS,
    READING,
    READING_COLUMNS,
    TURBINE,
    WIND,
)
from gustline.settings import DEFAULTS, Settings
from gustline.sources.landing import DELIVERY_KEY, delivery_columns
from gustline.sources.warehouse import KEY_DAY, Table, Warehouse
from gustline.streaming.runner import (
    BATCH_COLUMN,
    is_batch_applied,
    start,
    read_csv_stream,
)
from gustline.tables import QUALITY_COLUMNS
from gustline.toolkit.joins import attach
from gustline.toolkit.scratch import materialize
from gustline.toolkit.session import run_concurrently
from gustline.toolkit.skew import aggregate_high_cardinality

_UNFILLED_WIND = {f"unfilled_{measure}": measure for measure in WIND}

LIVE_BRONZE = Table(
    "live_bronze",
    DELIVERY_KEY | READING_COLUMNS | BATCH_COLUMN,
    ("load_date", "batch_id"),
)
REJECTED_FILES = Table(
    "live_refused_files",
    {"file_path": "string"}
    | DELIVERY_KEY
    | {"critical_null_rows": "bigint"}
    | BATCH_COLUMN,
    ("batch_id",),
)
LOAD_DEDUP_STATE = Table(
    "live_seen_in_load",
    LOADED_READING_COLUMNS | BATCH_COLUMN,
    ("load_date", "batch_id"),
    TURBINE,
)
LIVE_QUALITY = Table(
    "live_quality",
    {"load_date": "date"} | QUALITY_COLUMNS | {"fatal": "boolean"} | BATCH_COLUMN,
)
QUARANTINED_READINGS = Table(
    "live_set_aside", LOADED_READING_COLUMNS | BATCH_COLUMN, ("batch_id",)
)
LIVE_SILVER = Table(
    "live_silver",
    READING_COLUMNS | dict.fromkeys(_UNFILLED_WIND, "double") | {"date_key": "string"},
    (KEY_DAY,),
    TURBINE,
)


def ingest_files(
    warehouse: Warehouse,
    landing_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest new files from the landing directory into bronze, rejecting any with a critical null.

    Files whose path has no file ID or no load date are also rejected. Each rejected file is
    recorded with its path and critical null row count, and the stream continues.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_df = batch_df.withColumn("batch_id", F.lit(batch_id))
        rejected_files_df = (
            records_df.filter(has_critical_null() | any_null("file_id", "load_date"))
            .groupBy("file_path", *DELIVERY_KEY, "batch_id")
            .agg(*alias_columns(critical_null_rows=F.count_if(has_critical_null())))
        )
        warehouse.replace_partitions(REJECTED_FILES, rejected_files_df)
        rejected_paths_df = (
            warehouse.read(REJECTED_FILES)
            .filter(f"batch_id = {batch_id}")
            .select("file_path")
        )
        accepted_df = attach(records_df, rejected_paths_df, ["file_path"], "left_anti")
        warehouse.replace_partitions(LIVE_BRONZE, accepted_df)

    records_df = read_csv_stream(warehouse.spark, landing_dir, files_per_batch)
    stream_df = records_df.select("_metadata.file_path", *delivery_columns(), *READING)
    return start(warehouse, LIVE_BRONZE.name, stream_df, process_batch, every)


def monitor_quality(
    warehouse: Warehouse,
    readings: DataFrame,
    every: str | None = None,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Maintain per-load counts for the five quality checks. A fatal result does not stop the stream."""
    dedup_keys = list(LOADED_READING_COLUMNS)
    sum_exprs = {column: f"sum({column})" for column in QUALITY_COLUMNS}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = warehouse.read_for_update(LIVE_QUALITY)
        if is_batch_applied(existing_df, batch_id):
            return
        counts_df = aggregate_check_counts(
            batch_df.selectExpr("*", "1 as copies"), ["load_date"], settings.ranges
        )
        deduped_df = aggregate_high_cardinality(
            batch_df, dedup_keys, lambda df: df.dropDuplicates(dedup_keys)
        )
        deduped_df = deduped_df.withColumn("batch_id", F.lit(batch_id))
        batch_counts_df, _ = run_concurrently(
            warehouse.spark,
            lambda: materialize(counts_df, warehouse.spark),
            lambda: warehouse.insert_new(LOAD_DEDUP_STATE, deduped_df, dedup_keys),
        )
        first_seen_df = warehouse.read(LOAD_DEDUP_STATE).filter(
            f"batch_id = {batch_id}"
        )
        totals_df = (
            attach(
                batch_counts_df,
                first_seen_df.groupBy("load_date").count(),
                ["load_date"],
            )
            .withColumn("duplicate_rows", F.expr("row_count - zeroifnull(count)"))
            .unionByName(existing_df, allowMissingColumns=True)
            .groupBy("load_date")
            .agg(*alias_columns(**sum_exprs))
            .selectExpr(
                "*", "critical_null_rows > 0 as fatal", f"{batch_id} as batch_id"
            )
        )
        warehouse.replace(LIVE_QUALITY, totals_df)

    return start(warehouse, LIVE_QUALITY.name, readings, process_batch, every)


def derive_cleaning_rules(
    facts_df: DataFrame, settings: Settings = DEFAULTS
) -> CleaningRules:
    """Compute per-turbine means and outlier fences. The facts are already clean, so each fence uses all rows."""
    means_df, *fences = run_concurrently(
        facts_df.sparkSession,
        lambda: materialize(group_means(facts_df)),
        *(
            partial(fleet_fence, facts_df, m, settings.fence_width)
            for m in settings.outlier_measures
        ),
    )
    return CleaningRules(means_df, fences)


def clean_readings(
    warehouse: Warehouse,
    readings: DataFrame,
    rules: CleaningRules,
    every: str | None = None,
) -> StreamingQuery:
    """Quarantine rows with critical nulls, deduplicate the rest, and add those that pass the rules to silver."""
    dedup_keys = ["timestamp", "turbine_id", *_UNFILLED_WIND, "power_output"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantined_df = batch_df.filter(has_critical_null()).withColumn(
            "batch_id", F.lit(batch_id)
        )
        deduped_df = deduplicate_readings(batch_df.filter(~has_critical_null()))
        cleaned_df = rules.judge(
            deduped_df.select("*", *alias_columns(**_UNFILLED_WIND))
        ).filter("passes")
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace_partitions(QUARANTINED_READINGS, quarantined_df),
            lambda: warehouse.insert_new(
                LIVE_SILVER, with_date_key(cleaned_df), dedup_keys
            ),
        )

    return start(warehouse, LIVE_SILVER.name, readings, process_batch, every)
