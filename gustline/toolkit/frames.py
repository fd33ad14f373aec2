"""Helpers for creating small DataFrames and collecting small results to the driver."""

from collections.abc import Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the given columns that Spark knows is empty without running a job."""
    null_exprs = (
        f"cast(null as {data_type}) as `{name}`" for name, data_type in columns.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def create_small_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    if not rows:
        return create_empty_df(spark, columns)
    arrow_table = pa.table([list(values) for values in zip(*rows)], names=list(columns))
    return spark.createDataFrame(arrow_table, to_ddl(columns)).coalesce(1)


def collect_distinct_dates(df: DataFrame, date_col: Column | str) -> set[date | None]:
    """Collect the distinct values of a date column. Dates have low cardinality, so the result is small."""
    return {row[0] for row in df.select(date_col).distinct().collect()}
