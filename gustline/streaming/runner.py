"""Helpers for reading file streams and writing micro-batches to a warehouse."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from gustline.functions.clock import day_from_key
from gustline.sources.csv_files import LINE_COLUMNS, LINE_OPTIONS, as_records
from gustline.sources.warehouse import Table, Warehouse
from gustline.toolkit import files
from gustline.toolkit.frames import to_ddl, collect_distinct_dates
from gustline.toolkit.scratch import materialize, scratch_scope

BATCH_COLUMN = {"batch_id": "bigint"}

# The file source tracks files up to this age, relative to the newest file, and ignores older ones.
# Spark's one-week default would skip files copied from a logger with their original modification time.
MAX_FILE_AGE_SETTING = "spark.gustline.maxFileAge"
DEFAULT_MAX_FILE_AGE = "36500d"


def _build_stream_reader(
    spark: SparkSession, columns: Mapping[str, str], files_per_batch: int | None
) -> DataStreamReader:
    max_age = spark.conf.get(MAX_FILE_AGE_SETTING, DEFAULT_MAX_FILE_AGE)
    reader = spark.readStream.schema(to_ddl(columns)).option("maxFileAge", max_age)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the Parquet files arriving in a directory, oldest first."""
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so match the file with a glob.
        parent_dir, _, file_name = files.qualify_path(spark, path).rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return _build_stream_reader(spark, columns, files_per_batch).parquet(path)


def read_csv_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream records from the CSV files arriving in a directory or its subdirectories."""
    reader = _build_stream_reader(spark, LINE_COLUMNS, files_per_batch).options(
        **LINE_OPTIONS
    )
    return as_records(reader.csv(source_dir))


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the named streaming query, or resume it from its checkpoint.

    On restart, Spark replays the unfinished batch with the same rows and ID, so ``process_batch``
    must be idempotent.

    Args:
        every: Processing-time trigger interval, such as ``"5 minutes"``. If omitted, the query
            processes the available data and then stops.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch_with_cleanup)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.path("_streams", name))
        .trigger(**trigger)
        .start()
    )


def upsert_streaming_aggregate(
    warehouse: Warehouse,
    table: Table,
    aggregated_df: DataFrame,
    keys: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Write a streaming aggregate to a table by upserting the groups updated in each batch.

    Spark keeps every group in the state store, so only use this when the number of groups is bounded.
    """

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        warehouse.merge(table, materialize(updates_df, warehouse.spark), keys)

    return start(warehouse, table.name, aggregated_df, upsert_batch, every, "update")


def aggregate_incrementally(
    warehouse: Warehouse,
    table: Table,
    stream_df: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge_aggregates: Callable[[DataFrame], DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Merge each batch into a table of daily aggregates, using the table as the only state.

    Late data is never dropped, and a batch only reads and rewrites its own date partitions. Those
    partitions record its ``batch_id``, so a batch replayed after a restart is not double-counted.

    Args:
        aggregate_batch: Aggregates a batch into rows like the table's, including ``date_key``.
        merge_aggregates: Combines those rows with the existing rows of the same groups.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregated_df = aggregate_batch(batch_df)
        if warehouse.recover(table):
            updates_df = materialize(aggregated_df, warehouse.spark)
            existing_df = warehouse.read(
                table, collect_distinct_dates(updates_df, day_from_key())
            )
            if is_batch_applied(existing_df, batch_id):
                return
            aggregated_df = merge_aggregates(
                existing_df.drop("batch_id").unionByName(updates_df)
            )
        warehouse.replace_partitions(
            table, aggregated_df.withColumn("batch_id", F.lit(batch_id))
        )

    return start(warehouse, table.name, stream_df, process_batch, every)


def is_batch_applied(existing_df: DataFrame, batch_id: int) -> bool:
    """Return whether the batch was already applied to a table that records each row's last ``batch_id``."""
    return not existing_df.filter(f"batch_id = {batch_id}").isEmpty()
