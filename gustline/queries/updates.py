"""Jobs that merge new loads and corrections into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.anomalies import daily_anomalies
from gustline.operators.loads import split_off_latest_load
from gustline.operators.quality import has_critical_null
from gustline.plans import corrections, gold, incremental, running_summary, silver
from gustline.schema import MEASURES, TURBINE_DAY
from gustline.settings import SHARED_FILES
from gustline.sources.datasets import load
from gustline.sources.warehouse import Warehouse
from gustline.tables import ANOMALIES, DAILY_SUMMARY, FACT, POWER_RANGE_COLUMNS
from gustline.toolkit.joins import attach
from gustline.toolkit.scratch import materialize


def warehouse_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after two incremental runs: earlier loads, then the latest load."""
    readings = load(spark, data_dir, "turbine_readings")
    history, _ = split_off_latest_load(readings)
    warehouse = Warehouse.temporary(spark)
    incremental.process_new_loads(warehouse, history)
    incremental.process_new_loads(warehouse, readings)
    loads = warehouse.read_for_update(incremental.SILVER_BY_LOAD).select(
        "record_sid", "load_date"
    )
    return warehouse.read_for_update(FACT).join(loads, "record_sid")


def warehouse_daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary after applying all loads, then corrections, to the fact table."""
    readings = load(spark, data_dir, "turbine_readings")
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(FACT, load(spark, data_dir, "turbine_facts"))
    gold.build_dimensions(warehouse, warehouse.read(FACT))
    gold.refresh_stats(warehouse)
    incremental.process_new_loads(warehouse, split_off_latest_load(readings)[0])
    incremental.process_new_loads(warehouse, readings)
    corrections.merge_corrections(
        warehouse, load(spark, data_dir, "reading_corrections")
    )

    summary = warehouse.read(DAILY_SUMMARY)
    for name, table in {"readings": FACT, "anomalies": ANOMALIES}.items():
        counts = (
            warehouse.read(table).groupBy(*TURBINE_DAY).agg(F.count("*").alias(name))
        )
        summary = attach(summary, counts, TURBINE_DAY).fillna({name: 0})
    return summary.select(*TURBINE_DAY, "readings", *POWER_RANGE_COLUMNS, "anomalies")


def silver_merge_frozen_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each latest-load reading's merge outcome, using frozen historical statistics."""
    history, latest_load = split_off_latest_load(
        load(spark, data_dir, "turbine_readings")
    )
    warehouse = Warehouse.temporary(spark)
    silver.freeze_history(warehouse, history)
    silver.merge_with_frozen_rules(warehouse, latest_load)
    return warehouse.read(silver.MERGE_OUTCOMES).drop("load_date")


def silver_rebuild_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings added or removed when silver is rebuilt with the latest load."""
    readings = load(spark, data_dir, "turbine_readings")
    history, _ = split_off_latest_load(readings)
    warehouse = Warehouse.temporary(spark)
    silver.rebuild_silver(warehouse, history, SHARED_FILES, record_changes=False)
    silver.rebuild_silver(warehouse, readings, SHARED_FILES)
    return warehouse.read_for_update(silver.SILVER_CHANGES).drop("load_date")


def daily_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running daily summary after the latest load, with each row's merge status."""
    readings = load(spark, data_dir, "turbine_readings")
    history, _ = split_off_latest_load(readings)
    warehouse = Warehouse.temporary(spark)
    running_summary.update_daily_summary(warehouse, history)
    running_summary.update_daily_summary(warehouse, readings)

    latest_load_date = readings.select(F.max("load_date")).scalar()
    status = (
        F.when(F.col("first_load") == latest_load_date, "inserted")
        .when(F.col("last_load") == latest_load_date, "updated")
        .otherwise("unchanged")
    )
    summary = warehouse.read_for_update(running_summary.RUNNING_SUMMARY)
    return summary.withColumn("status", status).drop("first_load", "last_load")


def load_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary changes from rolling back the load with the most critical nulls."""
    readings = load(spark, data_dir, "turbine_readings")
    warehouse = Warehouse.temporary(spark)
    running_summary.update_daily_summary(warehouse, readings)
    before = warehouse.read_for_update(running_summary.RUNNING_SUMMARY)
    before = materialize(before.selectExpr(*TURBINE_DAY, "readings as readings_before"))

    null_counts = readings.groupBy("load_date").agg(
        F.count_if(has_critical_null()).alias("faults")
    )
    if worst_load := null_counts.orderBy(F.desc("faults"), "load_date").first():
        running_summary.roll_back_load(warehouse, worst_load.load_date)
    after = warehouse.read_for_update(running_summary.RUNNING_SUMMARY)
    status = "if(readings = 0, 'deleted', if(readings = readings_before, 'unchanged', 'updated'))"
    return (
        attach(before, after, TURBINE_DAY)
        .fillna({"readings": 0})
        .selectExpr(
            *TURBINE_DAY,
            "readings_before - readings as removed_readings",
            "readings",
            *POWER_RANGE_COLUMNS,
            f"{status} as status",
        )
    )


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the corrections and return the facts, each marked as kept, updated or inserted."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(FACT, load(spark, data_dir, "turbine_facts"))
    corrections.merge_corrections(
        warehouse, load(spark, data_dir, "reading_corrections")
    )
    return (
        warehouse.read(FACT)
        .join(warehouse.read(corrections.FACT_ACTIONS), "record_sid", "left")
        .fillna({"action": "kept"})
        .withColumn(
            "old_sid", F.when(F.col("action") != "inserted", F.col("record_sid"))
        )
        .select(
            "record_sid",
            "old_sid",
            "turbine_id",
            *MEASURES,
            "timestamp",
            "date_key",
            "action",
        )
    )


def anomaly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alarms raised or withdrawn by the corrections, including on uncorrected facts."""
    facts = load(spark, data_dir, "turbine_facts")
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(FACT, facts)
    warehouse.replace(ANOMALIES, daily_anomalies(facts))
    corrections.merge_corrections(
        warehouse, load(spark, data_dir, "reading_corrections")
    )
    return warehouse.read(corrections.ALARM_CHANGES).drop("load_date")
