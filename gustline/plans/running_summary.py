"""Incremental daily summary of raw readings that supports out-of-order loads and rollback.

Complete loads are stored in bronze, sorted by day and turbine. When a load is added or rolled back,
only the affected turbine-days are recomputed from their distinct readings. This is idempotent and
needs no separate deduplication pass for redelivered readings.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import is_in_dates
from gustline.functions.columns import all_not_null
from gustline.functions.measures import in_range
from gustline.operators.dating import replace_date_with_key, with_date
from gustline.operators.loads import (
    TURBINE_DATE,
    filter_to_turbine_days,
    affected_turbine_days,
)
from gustline.operators.summaries import power_summary
from gustline.schema import DATED_READING_COLUMNS, READING, TURBINE_DAY
from gustline.settings import DEFAULTS, Settings
from gustline.sources.warehouse import KEY_DAY, Table, Warehouse
from gustline.tables import POWER_RANGE_COLUMNS, TURBINE_DAY_COLUMNS
from gustline.toolkit.frames import collect_distinct_dates
from gustline.toolkit.scratch import materialize, scratch_scope

RAW_LOADS = Table(
    "bronze_raw_loads", DATED_READING_COLUMNS, ("load_date",), ("date", "turbine_id")
)
SUMMARISED_LOADS = Table("summarised_loads", {"load_date": "date"})
RUNNING_SUMMARY = Table(
    "gold_running_daily_summary",
    TURBINE_DAY_COLUMNS
    | {"readings": "bigint"}
    | POWER_RANGE_COLUMNS
    | {"first_load": "date", "last_load": "date"},
    (KEY_DAY,),
)


def _filter_valid_readings(readings: DataFrame, settings: Settings) -> DataFrame:
    return readings.filter(
        all_not_null("turbine_id") & in_range("power_output", ranges=settings.ranges)
    )


def _summarise(readings: DataFrame) -> DataFrame:
    deduplicated = readings.groupBy(*READING, "date").agg(
        F.min("load_date").alias("load_date")
    )
    load_aggregates = {"first_load": "min(load_date)", "last_load": "max(load_date)"}
    return replace_date_with_key(
        power_summary(deduplicated, TURBINE_DATE, **load_aggregates)
    )


def _recompute_summary(
    warehouse: Warehouse, changed_readings: DataFrame, source_readings: DataFrame
) -> None:
    """Recompute the summary from ``source_readings`` for turbine-days in ``changed_readings``."""
    with scratch_scope(warehouse.spark):
        turbine_days = affected_turbine_days(changed_readings)
        summary = materialize(
            _summarise(filter_to_turbine_days(source_readings, turbine_days))
        )
        warehouse.merge(
            RUNNING_SUMMARY,
            summary,
            TURBINE_DAY,
            scope=replace_date_with_key(turbine_days),
        )


def update_daily_summary(
    warehouse: Warehouse, readings: DataFrame, settings: Settings = DEFAULTS
) -> list[date]:
    """Add unprocessed loads to the summary, regardless of age, and return their load dates.

    Args:
        readings: Complete loads. Previously summarised loads may be omitted.
    """
    summarised_loads = collect_distinct_dates(
        warehouse.read_for_update(SUMMARISED_LOADS), "load_date"
    )
    new_loads = sorted(collect_distinct_dates(readings, "load_date") - summarised_loads)
    if not new_loads:
        return []
    is_new = is_in_dates("load_date", new_loads)
    warehouse.replace_partitions(RAW_LOADS, with_date(readings.filter(is_new)))
    valid_readings = _filter_valid_readings(warehouse.read(RAW_LOADS), settings)
    if summarised_loads:
        _recompute_summary(warehouse, valid_readings.filter(is_new), valid_readings)
    else:
        warehouse.replace(RUNNING_SUMMARY, _summarise(valid_readings))
    warehouse.record(SUMMARISED_LOADS, [(load_date,) for load_date in new_loads])
    return new_loads


def roll_back_load(
    warehouse: Warehouse, load_date: date, settings: Settings = DEFAULTS
) -> None:
    """Remove a load from bronze and the summary so that it can be reingested.

    Readings that also appear in another load are retained. The load's rows are deleted only after
    the summary is updated, so an interrupted rollback can be retried. An unknown load is ignored.
    """
    if not warehouse.recover(RAW_LOADS):
        return
    is_target_load = is_in_dates("load_date", [load_date])
    valid_readings = _filter_valid_readings(warehouse.read(RAW_LOADS), settings)
    _recompute_summary(
        warehouse,
        valid_readings.filter(is_target_load),
        valid_readings.filter(~is_target_load),
    )
    warehouse.clear_days(RAW_LOADS, [load_date])
    remaining_loads = warehouse.read_for_update(SUMMARISED_LOADS).filter(
        ~is_target_load
    )
    warehouse.replace(SUMMARISED_LOADS, remaining_loads)
