"""Readers for a fleet's dataset: a directory with one Parquet table per input type."""

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline import schema
from gustline.toolkit.frames import to_ddl

DATASET_TABLES = {
    "turbine_readings": schema.LOADED_READING_COLUMNS,
    "turbine_facts": schema.FACT_COLUMNS,
    "reading_files": schema.DELIVERY_COLUMNS,
    "logger_dumps": schema.DELIVERY_COLUMNS,
    "reading_corrections": schema.CORRECTION_COLUMNS,
    "turbine_register": schema.REGISTER_COLUMNS,
    "register_changes": schema.REGISTER_CHANGE_COLUMNS,
    "status_events": schema.STATUS_EVENT_COLUMNS,
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.load(
        table_path(data_dir, table), "parquet", to_ddl(DATASET_TABLES[table])
    )


def register_view(spark: SparkSession, data_dir: str, table: str) -> str:
    """Register a dataset table as a temporary view and return the view name."""
    view_name = f"gustline_{table}_{zlib.crc32(str(data_dir).encode()):08x}"
    load(spark, data_dir, table).createOrReplaceTempView(view_name)
    return view_name


def load_deliveries(
    spark: SparkSession, data_dir: str, first_table: str, *other_tables: str
) -> DataFrame:
    """Union the given tables of archived CSV files, adding each table's name as ``source``."""
    deliveries = load(spark, data_dir, first_table).withColumn(
        "source", F.lit(first_table)
    )
    for table in other_tables:
        deliveries = deliveries.unionByName(load_deliveries(spark, data_dir, table))
    return deliveries


def repartition_small_input(df: DataFrame, *unique_columns: str) -> DataFrame:
    """Repartition an input with few files across all cores before expensive per-row work.

    Inputs with at least one file per core are returned unchanged to avoid shuffling large tables.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= parallelism:
        return df
    return df.repartition(parallelism, *unique_columns)
