"""The seven tables written by a full refresh. Job-specific tables are defined alongside their jobs."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.functions.clock import day_from_key, matches_date_key
from gustline.schema import FACT_COLUMNS, READING_COLUMNS, REGISTER_COLUMNS
from gustline.settings import Settings
from gustline.sources.warehouse import KEY_DAY, Table

TURBINE_DAY_COLUMNS = {"turbine_id": "bigint", "date_key": "string"}
POWER_RANGE_COLUMNS = {
    "min_power_output": "double",
    "max_power_output": "double",
    "avg_power_output": "double",
}
BASELINE_COLUMNS = {"mean_power_output": "double", "stddev_power_output": "double"}
QUALITY_COLUMNS = {
    "row_count": "bigint",
    "duplicate_rows": "bigint",
    "critical_null_rows": "bigint",
    "bad_date_rows": "bigint",
    "out_of_range_rows": "bigint",
    "nan_rows": "bigint",
}

# Partition value for facts whose date key and timestamp fall on different days. This lets a lookup
# by either column find all of a day's facts by reading only a few partitions.
MISMATCHED_DATE_SENTINEL = date.max


def _fact_partition_date() -> Column:
    return F.when(matches_date_key(), day_from_key()).otherwise(
        F.lit(MISMATCHED_DATE_SENTINEL)
    )


BRONZE = Table("bronze_turbine_data", READING_COLUMNS, ("turbine_id",))
SILVER = Table("silver_turbine_data", READING_COLUMNS, ("turbine_id",))
FACT = Table(
    "gold_fact_turbine_metrics", FACT_COLUMNS, (KEY_DAY,), key_day=_fact_partition_date
)
DIM_TIME = Table(
    "gold_dim_time",
    {
        "date_key": "string",
        "date": "date",
        "year": "int",
        "month": "int",
        "day": "int",
        "day_of_week": "int",
        "quarter": "int",
    },
)
DIM_TURBINE = Table("gold_dim_turbine", REGISTER_COLUMNS)
DAILY_SUMMARY = Table(
    "gold_daily_summary", TURBINE_DAY_COLUMNS | POWER_RANGE_COLUMNS, (KEY_DAY,)
)
ANOMALIES = Table(
    "gold_anomalies",
    TURBINE_DAY_COLUMNS | {"power_output": "double"} | BASELINE_COLUMNS,
    (KEY_DAY,),
)

CORE_TABLES = {
    "bronze": BRONZE,
    "silver": SILVER,
    "fact": FACT,
    "dim_time": DIM_TIME,
    "dim_turbine": DIM_TURBINE,
    "daily_summary": DAILY_SUMMARY,
    "anomalies": ANOMALIES,
}


def with_partition_layout(table: Table, settings: Settings) -> Table:
    """Return the bronze or silver table with the layout to use on overwrite. Readers support both layouts.

    Partitioning by turbine means writing, listing and opening a file per turbine, however small.
    The unpartitioned layout sorts by turbine instead, so the file count scales with the row count.
    """
    if settings.turbine_folders:
        return table
    return replace(table, partition_by=(), sort_by=table.partition_by)
