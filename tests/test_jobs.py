"""Tests for batch jobs: rejected input, idempotent reruns, and recovery after each write."""

from datetime import date
from pathlib import Path

import pytest
from gustline.operators.anomalies import daily_anomalies
from gustline.operators.loads import split_off_latest_load
from gustline.operators.register import build_scd2_versions, with_attributes_as_of
from gustline.operators.star import time_dimension, turbine_dimension
from gustline.operators.summaries import power_summary
from gustline.plans import corrections, incremental, register, running_summary, silver
from gustline.plans.gold import build_dimensions, build_star, read_star, refresh_stats
from gustline.plans.training import load_models
from gustline.queries import dimensions_sql, rebuilds_sql, updates_sql
from gustline.schema import CORRECTION_COLUMNS, MEASURES
from gustline.sources.datasets import load
from gustline.sources.warehouse import Warehouse
from gustline.streaming.ingest import LIVE_BRONZE
from gustline.tables import (
    ANOMALIES,
    DAILY_SUMMARY,
    DIM_TIME,
    DIM_TURBINE,
    FACT,
    SILVER,
)
from gustline.toolkit.frames import create_small_df
from gustline.toolkit.scratch import materialize
from gustline.toolkit.skew import MAX_KEY_ROWS_SETTING
from tests.compare import assert_same_rows, run_sql
from tests.stops import run_with_injected_failures


@pytest.fixture
def readings(spark, awkward):
    return load(spark, awkward, "turbine_readings")


def list_table_files(warehouse, *tables):
    return {path for table in tables for path in warehouse.read(table).inputFiles()}


def assert_gold_matches_facts(warehouse):
    facts = warehouse.read(FACT)
    assert facts.select("record_sid").distinct().count() == facts.count()
    assert_same_rows(warehouse.read(DIM_TIME), time_dimension(facts))
    assert_same_rows(warehouse.read(DIM_TURBINE), turbine_dimension(facts))
    assert_same_rows(warehouse.read(ANOMALIES), daily_anomalies(facts))
    summary = power_summary(facts).select(*DAILY_SUMMARY.columns)
    assert_same_rows(warehouse.read(DAILY_SUMMARY), summary)


def test_star_schema_enriches_turbines_from_register(
    spark, warehouse, awkward, readings
):
    warehouse.replace(SILVER, readings)
    build_star(warehouse, register=load(spark, awkward, "turbine_register"))
    star = read_star(warehouse)
    locations = dict(star.select("turbine_id", "location").distinct().collect())
    assert (locations[1], locations[-3], locations[None]) == (
        "north moor",
        "unknown",
        "unknown",
    )
    assert star.count() == readings.count()


def test_incremental_runs_preserve_keys_and_recover_from_failures(
    warehouse, awkward, readings
):
    incremental.process_new_loads(
        warehouse, readings.filter("load_date < '2024-03-11'")
    )
    earlier_facts = materialize(warehouse.read(FACT))
    assert (
        run_with_injected_failures(
            lambda: incremental.process_new_loads(warehouse, readings)
        )
        >= 6
    )

    facts = warehouse.read(FACT)
    expected = run_sql(updates_sql.WAREHOUSE_INCREMENTAL_RUN_WITHOUT_KEYS, awkward)
    assert_same_rows(facts.drop("record_sid"), expected.drop_columns("load_date"))
    assert earlier_facts.exceptAll(facts).isEmpty()
    assert_gold_matches_facts(warehouse)
    assert incremental.process_new_loads(warehouse, readings) == []


def test_cleaning_matches_sql_when_loads_span_multiple_tasks(
    slicing_spark, tmp_path, awkward
):
    warehouse = Warehouse(slicing_spark, str(tmp_path))
    incremental.process_new_loads(
        warehouse, load(slicing_spark, awkward, "turbine_readings")
    )
    expected = run_sql(updates_sql.WAREHOUSE_INCREMENTAL_RUN_WITHOUT_KEYS, awkward)
    assert_same_rows(
        warehouse.read(FACT).drop("record_sid"), expected.drop_columns("load_date")
    )


def test_frozen_rules_merge_is_idempotent_and_preserves_history(warehouse, readings):
    history, latest = split_off_latest_load(readings)
    silver.freeze_history(warehouse, history)
    files_before = list_table_files(warehouse, silver.FROZEN_SILVER)
    run_with_injected_failures(
        lambda: silver.merge_with_frozen_rules(warehouse, latest)
    )
    assert list_table_files(warehouse, silver.FROZEN_SILVER) > files_before
    assert_same_rows(
        warehouse.read(silver.FROZEN_SILVER, [date(2024, 3, 12)]),
        warehouse.read(silver.MERGE_OUTCOMES)
        .filter("outcome = 'merged'")
        .drop("outcome"),
    )


def test_interrupted_rebuild_still_records_changes(warehouse, awkward, readings):
    silver.rebuild_silver(warehouse, split_off_latest_load(readings)[0])
    assert (
        warehouse.read(silver.SILVER_CHANGES).count() == warehouse.read(SILVER).count()
    )
    run_with_injected_failures(lambda: silver.rebuild_silver(warehouse, readings))
    assert_same_rows(
        warehouse.read(SILVER), run_sql(rebuilds_sql.SILVER_BUILD, awkward)
    )
    assert_same_rows(
        warehouse.read(silver.SILVER_CHANGES, [date(2024, 3, 12)]).drop("load_date"),
        run_sql(updates_sql.SILVER_REBUILD_CHANGES, awkward),
    )


def test_silver_is_rebuilt_for_a_backfilled_load(warehouse, awkward, readings):
    incomplete_readings = readings.filter("load_date != '2024-03-10'")
    silver.rebuild_silver(warehouse, incomplete_readings, record_changes=False)
    count_before = warehouse.read(SILVER).count()
    silver.rebuild_silver(warehouse, readings)
    assert_same_rows(
        warehouse.read(SILVER), run_sql(rebuilds_sql.SILVER_BUILD, awkward)
    )
    row_delta = warehouse.read(silver.SILVER_CHANGES).selectExpr(
        "sum(if(change = 'added', 1, -1))"
    )
    assert count_before + row_delta.first()[0] == warehouse.read(SILVER).count()


def test_running_summary_handles_backfills_rollbacks_and_failures(
    warehouse, awkward, readings
):
    def read_summary():
        return warehouse.read(running_summary.RUNNING_SUMMARY).drop(
            "first_load", "last_load"
        )

    late_date = date(2024, 3, 10)
    full_summary = run_sql(updates_sql.DAILY_SUMMARY_MERGE, awkward).drop_columns(
        "status"
    )
    running_summary.update_daily_summary(
        warehouse, readings.filter(readings.load_date != late_date)
    )
    summary_before_backfill = read_summary().toArrow()
    run_with_injected_failures(
        lambda: running_summary.update_daily_summary(warehouse, readings)
    )
    assert_same_rows(read_summary(), full_summary)

    assert (
        run_with_injected_failures(
            lambda: running_summary.roll_back_load(warehouse, late_date)
        )
        == 2
    )
    assert_same_rows(read_summary(), summary_before_backfill)
    bronze_df = warehouse.read(running_summary.RAW_LOADS).drop("date")
    assert_same_rows(bronze_df, readings.filter(readings.load_date != late_date))
    assert running_summary.update_daily_summary(warehouse, readings) == [late_date]
    assert_same_rows(read_summary(), full_summary)


def test_out_of_order_corrections_keep_star_schema_consistent(
    spark, warehouse, awkward
):
    facts, changes = (
        load(spark, awkward, t) for t in ("turbine_facts", "reading_corrections")
    )
    warehouse.replace(FACT, facts)
    build_dimensions(warehouse, facts)
    refresh_stats(warehouse)
    for days in ("1", "3", "1, 2"):
        corrections.merge_corrections(
            warehouse, changes.filter(f"day(load_date) in ({days})")
        )
    expected = run_sql(updates_sql.FACT_UPSERT_WITHOUT_KEYS, awkward)
    assert_same_rows(
        warehouse.read(FACT).drop("record_sid"),
        expected.drop_columns(["old_sid", "action"]),
    )
    assert_gold_matches_facts(warehouse)


def test_existing_correction_applies_to_late_arriving_reading(spark, warehouse):
    correction = (1, "2024-01-01", 1, 5.0, 5.0, 200.0, date(2024, 1, 2))
    corrections_df = create_small_df(spark, CORRECTION_COLUMNS, [correction])
    warehouse.replace(FACT, create_small_df(spark, FACT.columns, []))
    corrections.merge_corrections(warehouse, corrections_df)
    late_reading = corrections_df.drop("correction_id").replace(200.0, 100.0)
    incremental.process_new_loads(warehouse, late_reading)
    assert {fact.power_output for fact in warehouse.read(FACT).collect()} == {200}


def test_correction_reads_only_its_date_partition(spark, warehouse):
    facts = spark.range(1, 4).selectExpr(
        "id as record_sid",
        "1L as turbine_id",
        *(f"1D as {measure}" for measure in MEASURES),
        "concat('2024-01-0', id) as timestamp",
        "concat('2024010', id) as date_key",
    )
    changes = facts.selectExpr(
        "*", "record_sid as correction_id", "current_date() as load_date"
    )
    changes = changes.withColumn("power_output", changes.power_output + 1).select(
        *CORRECTION_COLUMNS
    )
    warehouse.replace(FACT, facts)
    refresh_stats(warehouse)
    corrections.merge_corrections(warehouse, changes.filter("correction_id = 1"))
    for path in warehouse.read(FACT).inputFiles():
        if "2024-01-02" not in path:
            Path(path.removeprefix("file:")).write_bytes(b"unreadable")
    corrections.merge_corrections(warehouse, changes.filter("correction_id = 2"))
    assert warehouse.read(FACT, [date(2024, 1, 2)]).first().power_output == 2


def test_corrections_update_facts_and_anomalies_once_despite_failures(
    spark, warehouse, awkward
):
    facts, changes = (
        load(spark, awkward, t) for t in ("turbine_facts", "reading_corrections")
    )
    warehouse.replace(FACT, facts)
    warehouse.replace(ANOMALIES, daily_anomalies(facts))
    assert (
        run_with_injected_failures(
            lambda: corrections.merge_corrections(warehouse, changes)
        )
        >= 5
    )

    merged = warehouse.read(FACT).toArrow()
    expected = run_sql(updates_sql.FACT_UPSERT_WITHOUT_KEYS, awkward)
    without_keys = merged.drop_columns("record_sid")
    assert_same_rows(without_keys, expected.drop_columns(["old_sid", "action"]))
    assert_same_rows(warehouse.read(ANOMALIES), daily_anomalies(warehouse.read(FACT)))

    corrections.merge_corrections(warehouse, changes)
    assert_same_rows(warehouse.read(FACT), merged)
    assert_same_rows(
        warehouse.read(corrections.ALARM_CHANGES).drop("load_date"),
        run_sql(updates_sql.ANOMALY_REFRESH, awkward),
    )
    invalid_df = warehouse.read(corrections.INVALID_CORRECTIONS)
    assert (
        0 < invalid_df.count() == invalid_df.select("correction_id").distinct().count()
    )


def test_register_upsert_handles_late_and_duplicate_changes(spark, warehouse, awkward):
    changes = load(spark, awkward, "register_changes")
    register.seed_turbines(warehouse, load(spark, awkward, "turbine_register"))
    register.apply_register_changes(
        warehouse, changes.filter("changed_at >= '2024-01-01'")
    )
    run_with_injected_failures(
        lambda: register.apply_register_changes(warehouse, changes)
    )
    expected = run_sql(dimensions_sql.TURBINE_DIMENSION_UPSERT, awkward)
    assert_same_rows(warehouse.read(register.CURRENT_TURBINES), expected)


@pytest.mark.parametrize("limit", [0, 1000])
def test_scd2_and_as_of_join_are_independent_of_skew_threshold(
    slicing_spark, awkward, limit
):
    session = slicing_spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(MAX_KEY_ROWS_SETTING, str(limit))
    tables = ("turbine_facts", "turbine_register", "register_changes")
    facts, *register_dfs = (load(session, awkward, table) for table in tables)
    assert_same_rows(
        build_scd2_versions(*register_dfs),
        run_sql(dimensions_sql.TURBINE_DIMENSION_HISTORY, awkward),
    )
    assert_same_rows(
        with_attributes_as_of(facts, *register_dfs, max_joined_edits=limit),
        run_sql(dimensions_sql.FACTS_WITH_REGISTER_AS_OF, awkward),
    )
