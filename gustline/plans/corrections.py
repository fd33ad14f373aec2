"""Merge corrections into the fact table and its downstream tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import parse_date
from gustline.functions.columns import all_not_null
from gustline.operators.anomalies import compare_anomaly_flags
from gustline.operators.corrections import (
    changed_facts,
    is_valid_correction,
    find_matching_corrections,
    latest_corrections,
    apply_fact_changes,
    with_corrected_measures,
)
from gustline.operators.dating import with_date
from gustline.operators.loads import (
    latest_load_date,
    filter_to_turbine_days,
    affected_turbine_days,
)
from gustline.plans import gold
from gustline.schema import CORRECTION_COLUMNS, TURBINE_DAY
from gustline.settings import DEFAULTS, Settings
from gustline.sources.warehouse import Table, TableUnavailable, Warehouse
from gustline.tables import ANOMALIES, DAILY_SUMMARY, FACT
from gustline.toolkit.frames import collect_distinct_dates
from gustline.toolkit.scratch import materialize, scratch_scope
from gustline.toolkit.session import run_concurrently

INVALID_CORRECTIONS = Table("bronze_invalid_corrections", CORRECTION_COLUMNS)
CORRECTION_LOG = Table(
    "silver_corrections",
    CORRECTION_COLUMNS | {"date": "date"},
    ("date",),
    ("turbine_id",),
)
FACT_ACTIONS = Table("gold_fact_actions", {"record_sid": "bigint", "action": "string"})
ALARM_CHANGES = Table(
    "gold_alarm_changes",
    {
        "load_date": "date",
        "old_sid": "bigint",
        "turbine_id": "bigint",
        "timestamp": "string",
        "date_key": "string",
        "power_output": "double",
        "change": "string",
    },
)


def merge_corrections(
    warehouse: Warehouse, corrections: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Upsert corrected facts and update any existing dimension, summary and anomaly tables.

    Valid corrections are logged, and each fact takes its latest correction from the full log, so
    loads can arrive out of order or be replayed. Existing facts keep their surrogate keys, no
    outlier filter is applied, and only the affected days are read and rewritten. ``FACT_ACTIONS``
    records the first action applied to each fact. If the job is interrupted, rerun it.
    """
    if not warehouse.recover(FACT):
        raise TableUnavailable(f"There are no facts to correct in {warehouse.root}")
    is_valid = is_valid_correction(settings.ranges)
    valid = with_date(corrections.filter(is_valid))
    invalid = corrections.filter(~is_valid).distinct()

    with scratch_scope(warehouse.spark):
        candidates = valid
        if warehouse.exists(CORRECTION_LOG):
            candidates = valid.unionByName(
                find_matching_corrections(
                    valid, _read_related_corrections(warehouse, valid)
                )
            )
        fact_changes, *_ = run_concurrently(
            warehouse.spark,
            lambda: _compute_fact_changes(warehouse, latest_corrections(candidates)),
            lambda: warehouse.insert_new(
                CORRECTION_LOG, valid.distinct(), ["correction_id"]
            ),
            lambda: warehouse.insert_new(
                INVALID_CORRECTIONS, invalid, ["correction_id"]
            ),
        )
        # Refresh anomalies first, while the fact table still has the pre-correction values.
        if warehouse.recover(ANOMALIES):
            _refresh_affected_anomalies(warehouse, fact_changes, corrections, settings)
        gold.insert_dimension_members(warehouse, fact_changes)
        _upsert_fact_changes(warehouse, fact_changes)
        if warehouse.exists(DAILY_SUMMARY):
            gold.refresh_summary_for_turbine_days(
                warehouse, materialize(fact_changes.select(*TURBINE_DAY).distinct())
            )


def apply_logged_corrections(warehouse: Warehouse, readings: DataFrame) -> DataFrame:
    """Apply previously logged corrections to late-arriving readings."""
    if not warehouse.exists(CORRECTION_LOG):
        return readings
    return with_corrected_measures(
        readings, latest_corrections(_read_related_corrections(warehouse, readings))
    )


def _read_related_corrections(warehouse: Warehouse, readings: DataFrame) -> DataFrame:
    return filter_to_turbine_days(
        warehouse.read(CORRECTION_LOG), affected_turbine_days(readings)
    )


def _compute_fact_changes(warehouse: Warehouse, corrections: DataFrame) -> DataFrame:
    corrections = materialize(corrections)
    return changed_facts(
        gold.read_facts_for_days(
            warehouse, collect_distinct_dates(corrections, parse_date())
        ),
        corrections,
    )


def _upsert_fact_changes(warehouse: Warehouse, fact_changes: DataFrame) -> None:
    updates = fact_changes.filter(all_not_null("old_sid")).selectExpr(
        "old_sid as record_sid", "*"
    )
    upserts = updates.unionByName(
        gold.assign_surrogate_keys(warehouse, fact_changes.filter("old_sid is null"))
    )
    actions = upserts.selectExpr(
        "*", "if(old_sid is null, 'inserted', 'updated') as action"
    )
    warehouse.insert_new(FACT_ACTIONS, actions, ["record_sid"])
    warehouse.merge(FACT, upserts, ["record_sid"])


def _refresh_affected_anomalies(
    warehouse: Warehouse,
    fact_changes: DataFrame,
    corrections: DataFrame,
    settings: Settings,
) -> None:
    """Recompute anomalies for the affected turbine-days and log each alarm raised or withdrawn."""
    dated_changes = fact_changes.filter(all_not_null(*TURBINE_DAY))
    turbine_days = materialize(dated_changes.select(*TURBINE_DAY).distinct())
    corrected_facts = apply_fact_changes(
        gold.read_facts_for_turbine_days(warehouse, turbine_days), dated_changes
    )
    anomaly_flags = materialize(compare_anomaly_flags(corrected_facts, settings.sigmas))

    def log_alarm_changes() -> None:
        alarm_changes = anomaly_flags.filter("was_anomaly != is_anomaly").withColumns(
            {
                "load_date": F.lit(latest_load_date(corrections)),
                "change": F.expr("if(is_anomaly, 'raised', 'withdrawn')"),
            }
        )
        warehouse.insert_new(ALARM_CHANGES, alarm_changes, list(ALARM_CHANGES.columns))

    run_concurrently(
        warehouse.spark,
        log_alarm_changes,
        lambda: warehouse.merge(
            ANOMALIES, anomaly_flags.filter("is_anomaly"), TURBINE_DAY, turbine_days
        ),
    )
