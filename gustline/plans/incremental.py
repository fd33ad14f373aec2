"""Incremental jobs that process only new loads instead of rebuilding from the full history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import is_in_dates
from gustline.operators.cleaning import clean_deduplicated, clean_per_load
from gustline.operators.dating import replace_date_with_key, with_date
from gustline.operators.imputation import deduplicate_readings
from gustline.operators.loads import TURBINE_DATE, first_arrivals, flag_known_readings
from gustline.operators.quality import has_critical_null
from gustline.operators.sketches import power_sketches
from gustline.plans import gold
from gustline.plans.corrections import apply_logged_corrections
from gustline.schema import DATED_READING_COLUMNS, LOADED_READING_COLUMNS
from gustline.settings import DEFAULTS, Settings
from gustline.sources.warehouse import Table, Warehouse
from gustline.tables import (
    ANOMALIES,
    BRONZE,
    DAILY_SUMMARY,
    DIM_TIME,
    DIM_TURBINE,
    FACT,
)
from gustline.toolkit.frames import collect_distinct_dates, create_empty_df
from gustline.toolkit.scratch import materialize, scratch_scope
from gustline.toolkit.session import run_concurrently

_LOAD_PARTITION_COLUMNS = ("load_date",)
_BACKFILL_MARKER = "REMEMBERED"

CLEANED_LOADS = Table("cleaned_loads", {"load_date": "date"})
PROCESSED_LOADS = Table("processed_loads", {"load_date": "date"})
QUARANTINE_BY_LOAD = Table(
    "bronze_set_aside_by_load", LOADED_READING_COLUMNS, _LOAD_PARTITION_COLUMNS
)
BRONZE_BY_LOAD = Table(
    "bronze_by_load",
    DATED_READING_COLUMNS,
    _LOAD_PARTITION_COLUMNS,
    ("date", "turbine_id"),
)
SILVER_BY_LOAD = Table(
    "silver_by_load",
    DATED_READING_COLUMNS | {"record_sid": "bigint"},
    _LOAD_PARTITION_COLUMNS,
)
POWER_SKETCHES = Table(
    "gold_power_sketches",
    {
        "location": "string",
        "load_date": "date",
        "readings": "bigint",
        "sketch": "binary",
    },
    _LOAD_PARTITION_COLUMNS,
)


def process_new_loads(
    warehouse: Warehouse, readings: DataFrame, settings: Settings = DEFAULTS
) -> list[date]:
    """Process pending loads through bronze, silver and gold, and return their load dates.

    Updates the same fact, dimension, daily summary and anomaly tables as the full refresh and
    corrections jobs, building any that are missing. A reading belongs to the first load that
    contains it. Each load is cleaned with its own means and outlier bounds, so the result does not
    depend on how loads are batched, and all loads in a run can be processed together.

    Loads are checkpointed once their rows and keys are in silver, and again once they are in gold.
    Both stages are idempotent, so an interrupted run neither loses nor duplicates data.
    """
    cleaned_loads, processed_loads = (
        {row.load_date for row in warehouse.read_for_update(checkpoint_table).collect()}
        for checkpoint_table in (CLEANED_LOADS, PROCESSED_LOADS)
    )
    if new_loads := sorted(
        collect_distinct_dates(readings, "load_date") - cleaned_loads
    ):
        with scratch_scope(warehouse.spark):
            _add_to_bronze(warehouse, readings, new_loads)
            _add_to_silver(warehouse, new_loads, settings)
        warehouse.record(CLEANED_LOADS, [(load_date,) for load_date in new_loads])
    if pending_loads := sorted(cleaned_loads.union(new_loads) - processed_loads):
        with scratch_scope(warehouse.spark):
            _add_to_gold(warehouse, pending_loads, settings)
        warehouse.record(PROCESSED_LOADS, [(load_date,) for load_date in pending_loads])
    return pending_loads


def _backfill_from_full_refresh(warehouse: Warehouse) -> None:
    """Backfill full-refresh readings once, with a null load date, to detect later duplicates."""
    if warehouse.exists(BRONZE) and warehouse.noted(BRONZE, _BACKFILL_MARKER) is None:
        dated_readings = with_date(deduplicate_readings(warehouse.read(BRONZE)))
        backfill = dated_readings.withColumn("load_date", F.lit(None))
        warehouse.replace_partitions(BRONZE_BY_LOAD, backfill, regroup=False)
        warehouse.note(BRONZE, _BACKFILL_MARKER, 1)


def _add_to_bronze(
    warehouse: Warehouse, readings: DataFrame, load_dates: list[date]
) -> None:
    in_loads = is_in_dates("load_date", load_dates)
    incoming = readings.filter(in_loads)
    quarantined = incoming.filter(has_critical_null())

    def add_new_readings() -> None:
        _backfill_from_full_refresh(warehouse)
        new_readings = with_date(first_arrivals(incoming.filter(~has_critical_null())))
        if warehouse.recover(BRONZE_BY_LOAD):
            history = warehouse.read(BRONZE_BY_LOAD).filter(
                F.isnull("load_date") | ~in_loads
            )
            new_readings = flag_known_readings(
                materialize(new_readings), history
            ).filter("not known")
        warehouse.replace_partitions(
            BRONZE_BY_LOAD, new_readings, regroup=len(load_dates) > 1
        )

    run_concurrently(
        warehouse.spark,
        add_new_readings,
        lambda: warehouse.replace_partitions(QUARANTINE_BY_LOAD, quarantined),
    )


def _add_to_silver(
    warehouse: Warehouse, load_dates: list[date], settings: Settings
) -> None:
    bronze = warehouse.read(BRONZE_BY_LOAD, load_dates)
    if len(load_dates) > 1:
        cleaned_readings = clean_per_load(bronze, settings)
    else:
        cleaned_readings = clean_deduplicated(bronze, settings).survivors
    if not warehouse.recover(FACT):
        warehouse.replace(FACT, create_empty_df(warehouse.spark, FACT.columns))
    keyed_readings = gold.assign_surrogate_keys(warehouse, cleaned_readings)
    warehouse.replace_partitions(SILVER_BY_LOAD, keyed_readings, regroup=False)


def _add_to_gold(
    warehouse: Warehouse, load_dates: list[date], settings: Settings
) -> None:
    silver = warehouse.read(SILVER_BY_LOAD, load_dates)
    gold.insert_new_facts(
        warehouse, replace_date_with_key(apply_logged_corrections(warehouse, silver))
    )
    turbine_days = materialize(
        replace_date_with_key(silver.select(*TURBINE_DATE).distinct())
    )

    def update_dimensions() -> None:
        if warehouse.exists(DIM_TIME) and warehouse.exists(DIM_TURBINE):
            gold.insert_dimension_members(warehouse, turbine_days)
        else:
            gold.build_dimensions(warehouse, warehouse.read(FACT))

    def update_statistics() -> None:
        if warehouse.exists(DAILY_SUMMARY) and warehouse.exists(ANOMALIES):
            gold.refresh_stats_for_turbine_days(warehouse, turbine_days, settings)
        else:
            gold.refresh_stats(warehouse, settings)

    run_concurrently(warehouse.spark, update_dimensions, update_statistics)


def store_power_sketches(
    warehouse: Warehouse,
    loads: DataFrame,
    register: DataFrame,
    settings: Settings = DEFAULTS,
) -> None:
    """Write or overwrite one power sketch per wind farm and load. Each load must be complete."""
    warehouse.replace_partitions(
        POWER_SKETCHES, power_sketches(loads, register, settings.ranges)
    )
