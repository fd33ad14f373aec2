"""Derive date and time columns from timestamp strings, parsing each string only once."""

from pyspark.sql import DataFrame

from gustline.functions.clock import date_key, parse_date, parse_timestamp
from gustline.functions.columns import prevent_filter_pushdown, all_not_null


def with_date(readings: DataFrame) -> DataFrame:
    """Add ``date`` from the timestamp (null if unparseable), unless the column already exists."""
    if "date" in readings.columns:
        return readings
    return readings.withColumn("date", prevent_filter_pushdown(parse_date()))


def replace_date_with_key(df: DataFrame) -> DataFrame:
    """Replace the ``date`` column with ``date_key``, a ``yyyyMMdd`` string."""
    return df.withColumn("date", date_key()).withColumnRenamed("date", "date_key")


def with_date_key(readings: DataFrame) -> DataFrame:
    """Add ``date_key`` from the timestamp (null if unparseable)."""
    return replace_date_with_key(with_date(readings))


def with_valid_time(df: DataFrame) -> DataFrame:
    """Parse the timestamp into ``time`` and drop rows with a null turbine ID or time."""
    return df.withColumn("time", prevent_filter_pushdown(parse_timestamp())).filter(
        all_not_null("turbine_id", "time")
    )
