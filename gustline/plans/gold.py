"""Gold layer: the star schema and the daily statistics derived from its fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import day_from_key
from gustline.operators.anomalies import daily_anomalies
from gustline.operators.star import (
    fact_table,
    next_available_sid,
    time_dimension,
    turbine_dimension,
)
from gustline.operators.summaries import power_summary
from gustline.schema import TURBINE, TURBINE_DAY
from gustline.settings import DEFAULTS, Settings
from gustline.sources.warehouse import Days, Table, Warehouse
from gustline.tables import (
    ANOMALIES,
    DAILY_SUMMARY,
    DIM_TIME,
    DIM_TURBINE,
    MISMATCHED_DATE_SENTINEL,
    FACT,
    SILVER,
)
from gustline.toolkit.frames import collect_distinct_dates
from gustline.toolkit.joins import attach
from gustline.toolkit.ordering import with_row_number
from gustline.toolkit.scratch import materialize, scratch_scope
from gustline.toolkit.session import run_concurrently

_NEXT_SID = "NEXT_SID"


def build_star(
    warehouse: Warehouse,
    members_from: DataFrame | None = None,
    register: DataFrame | None = None,
    silver: DataFrame | None = None,
) -> None:
    """Rebuild the fact table and both dimensions from the silver table.

    Args:
        members_from: Readings that supply the dimensions' days and turbines. Defaults to the facts.
        register: Asset register with turbine attributes, which otherwise default to ``unknown``.
        silver: The materialized rows that silver was just written from, if still available. Passing
            them avoids listing and opening a file for every turbine.
    """
    warehouse.replace(
        FACT, fact_table(warehouse.read(SILVER) if silver is None else silver)
    )
    members = warehouse.read(FACT) if members_from is None else members_from
    build_dimensions(warehouse, members, register)


def build_dimensions(
    warehouse: Warehouse, members: DataFrame, register: DataFrame | None = None
) -> None:
    """Rebuild the time and turbine dimensions from the given facts or readings."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(DIM_TIME, time_dimension(members)),
        lambda: warehouse.replace(DIM_TURBINE, turbine_dimension(members, register)),
    )


def read_star(warehouse: Warehouse) -> DataFrame:
    """Read the fact table joined to the time and turbine dimensions."""
    facts_with_time = attach(
        warehouse.read(FACT), warehouse.read(DIM_TIME), ["date_key"]
    )
    return attach(facts_with_time, warehouse.read(DIM_TURBINE), TURBINE)


def read_facts(warehouse: Warehouse, fact_table_name: str | None = None) -> DataFrame:
    """Read the named Spark catalog table or view, defaulting to the warehouse's fact table."""
    return (
        warehouse.spark.table(fact_table_name)
        if fact_table_name
        else warehouse.read(FACT)
    )


def refresh_stats(
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    fact_table_name: str | None = None,
) -> None:
    """Rebuild the daily summary and anomaly tables in two scans of the facts."""
    facts = read_facts(warehouse, fact_table_name)
    with scratch_scope(warehouse.spark):
        summary = materialize(power_summary(facts))
        anomalies = daily_anomalies(facts, settings.sigmas, summary=summary)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(DAILY_SUMMARY, summary),
            lambda: warehouse.replace(ANOMALIES, anomalies),
        )


def read_facts_for_days(warehouse: Warehouse, days: Days) -> DataFrame:
    """Read the partitions covering all facts whose timestamp or date key falls in ``days``."""
    return warehouse.read(FACT, {*days, MISMATCHED_DATE_SENTINEL})


def read_facts_for_turbine_days(
    warehouse: Warehouse, turbine_days: DataFrame
) -> DataFrame:
    """Read all facts for ``turbine_days``, which must be distinct and materialized."""
    facts = read_facts_for_days(
        warehouse, collect_distinct_dates(turbine_days, day_from_key())
    )
    return attach(facts, turbine_days, TURBINE_DAY, "left_semi")


def assign_surrogate_keys(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Assign previously unused surrogate keys, reserving the range before it is used.

    The next available key is stored as fact table metadata, so existing keys are scanned only once
    after each rebuild.
    """

    def get_next_sid() -> int:
        stored_sid = warehouse.noted(FACT, _NEXT_SID)
        return (
            next_available_sid(warehouse.read(FACT))
            if stored_sid is None
            else stored_sid
        )

    numbered, first_sid = run_concurrently(
        warehouse.spark, lambda: with_row_number(df, [], "record_sid"), get_next_sid
    )
    warehouse.note(FACT, _NEXT_SID, first_sid + numbered.count())
    return numbered.withColumn("record_sid", F.col("record_sid") + (first_sid - 1))


def insert_new_facts(warehouse: Warehouse, facts: DataFrame) -> None:
    """Insert the facts that are not already in the fact table.

    ``facts`` must be materialized and have surrogate keys. Keys are reserved in ranges, so existing
    facts normally overlap the new range only after an interrupted attempt. Individual keys are
    compared only when there is an overlap.
    """
    min_sid, max_sid = facts.selectExpr("min(record_sid)", "max(record_sid)").first()
    if (
        warehouse.read_for_update(FACT)
        .filter(F.col("record_sid").between(min_sid, max_sid))
        .count()
    ):
        warehouse.insert_new(FACT, facts, ["record_sid"])
    else:
        warehouse.append(FACT, facts)


def insert_dimension_members(warehouse: Warehouse, facts: DataFrame) -> None:
    """Insert new days and turbines from ``facts`` into whichever dimension tables exist."""

    def insert_members(table: Table, members: DataFrame, key: str) -> None:
        if warehouse.exists(table):
            warehouse.insert_new(table, members, [key])

    run_concurrently(
        warehouse.spark,
        lambda: insert_members(DIM_TIME, time_dimension(facts), "date_key"),
        lambda: insert_members(DIM_TURBINE, turbine_dimension(facts), "turbine_id"),
    )


def _summarise_turbine_days(facts: DataFrame, turbine_days: DataFrame) -> DataFrame:
    """Summarise power for the given turbine-days.

    Aggregating before the join avoids shuffling the facts when many turbine-days are affected.
    """
    return materialize(
        attach(power_summary(facts), turbine_days, TURBINE_DAY, "left_semi")
    )


def refresh_summary_for_turbine_days(
    warehouse: Warehouse, turbine_days: DataFrame
) -> None:
    """Recompute the daily summary for the given turbine-days from the fact table."""
    facts = read_facts_for_days(
        warehouse, collect_distinct_dates(turbine_days, day_from_key())
    )
    warehouse.merge(
        DAILY_SUMMARY, _summarise_turbine_days(facts, turbine_days), TURBINE_DAY
    )


def refresh_stats_for_turbine_days(
    warehouse: Warehouse, turbine_days: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Recompute the summary and anomalies for ``turbine_days`` in two scans of their partitions."""
    facts = read_facts_for_days(
        warehouse, collect_distinct_dates(turbine_days, day_from_key())
    )
    summary = _summarise_turbine_days(facts, turbine_days)
    anomalies = daily_anomalies(facts, settings.sigmas, summary=summary)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.merge(DAILY_SUMMARY, summary, TURBINE_DAY),
        lambda: warehouse.merge(
            ANOMALIES, materialize(anomalies), TURBINE_DAY, turbine_days
        ),
    )
