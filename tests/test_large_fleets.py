"""Scalability tests for large fleets: bounds on rows per task, files per table, and scans."""

from pathlib import Path

import pytest

from gustline import Warehouse
from gustline.operators.anomalies import daily_anomalies
from gustline.operators.summaries import power_summary
from gustline.plans import gold
from gustline.queries import (
    anomalies,
    anomalies_sql,
    cleaning,
    cleaning_sql,
    learning,
    quality,
    quality_sql,
    rebuilds,
    rebuilds_sql,
    streams,
    streams_sql,
    updates,
    updates_sql,
)
from gustline.schema import READING, TURBINE_DAY
from gustline.settings import DEFAULTS, SHARED_FILES
from gustline.sources.datasets import load
from gustline.tables import (
    ANOMALIES,
    BRONZE,
    DAILY_SUMMARY,
    FACT,
    SILVER,
    with_partition_layout,
)
from gustline.toolkit.ordering import with_window_scans, sum_before
from gustline.toolkit.scratch import materialize
from gustline.toolkit.skew import (
    MAX_KEY_ROWS_SETTING,
    TASK_ROWS_SETTING,
    deduplicate_rows,
    aggregate_high_cardinality,
)
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def inspected(monkeypatch, warehouse):
    """Patch ``Warehouse.temporary`` so tests can inspect the warehouse a query builds."""
    monkeypatch.setattr(Warehouse, "temporary", lambda _: warehouse)
    return warehouse


def is_partitioned_by_turbine(warehouse, table):
    return "turbine_id=" in "".join(warehouse.read(table).inputFiles())


def make_fleet_readings(spark, n_turbines):
    return spark.range(0, 2 * n_turbines, numPartitions=2).selectExpr(
        "'2024-03-04 10:00:00' as timestamp",
        f"nullif(id % {n_turbines}, 0) as turbine_id",
        *(
            f"double(id) as {name}"
            for name in ("wind_speed", "wind_direction", "power_output")
        ),
    )


def test_shared_layout_stores_same_rows_in_fewer_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), database="layouts")
    df = make_fleet_readings(spark, 30)
    for settings, n_files in [
        (DEFAULTS, 30),
        (SHARED_FILES, 2),
        (SHARED_FILES, 2),
        (DEFAULTS, 30),
    ]:
        warehouse.replace(with_partition_layout(SILVER, settings), df)
        assert len(warehouse.read(SILVER).inputFiles()) == n_files
        assert_same_rows(warehouse.read(SILVER), df)
        assert_same_rows(spark.table(f"layouts.{SILVER.name}"), df)


def test_failed_rebuild_recovers_without_partitioning_by_turbine(
    spark, inspected, awkward
):
    runs = rebuilds.failed_rebuild_recovery(spark, awkward)
    assert_same_rows(runs, run_sql(rebuilds_sql.FAILED_REBUILD_RECOVERY, awkward))
    assert not is_partitioned_by_turbine(
        inspected, BRONZE
    ) and not is_partitioned_by_turbine(inspected, SILVER)


def test_silver_is_fully_rebuilt_without_partitioning_by_turbine(
    spark, inspected, awkward
):
    updates.silver_rebuild_changes(spark, awkward)
    assert_same_rows(
        inspected.read(SILVER), run_sql(rebuilds_sql.SILVER_BUILD, awkward)
    )
    assert not is_partitioned_by_turbine(inspected, SILVER)


@pytest.fixture(scope="module")
def small_tasks(spark):
    """Return a session with the task size and hot-key threshold lowered to 200 rows."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "200")
    session.conf.set(MAX_KEY_ROWS_SETTING, "200")
    return session


@pytest.fixture
def dealt(monkeypatch, spark):
    """Record the keys of each repartition with an explicit count, which AQE cannot coalesce."""
    df_class, shuffle_keys = type(spark.range(0)), []
    repartition = df_class.repartition

    def spy_repartition(df, first_arg, *cols):
        if isinstance(first_arg, int):
            shuffle_keys.append(set(cols))
        return repartition(df, first_arg, *cols)

    monkeypatch.setattr(df_class, "repartition", spy_repartition)
    return shuffle_keys


def test_trailing_day_anomalies_sizes_partitions_by_row_count(
    small_tasks, dealt, awkward
):
    df = anomalies.trailing_day_anomalies(small_tasks, awkward)
    assert_same_rows(df, run_sql(anomalies_sql.TRAILING_DAY_ANOMALIES, awkward))
    assert {"turbine_id"} in dealt


def test_hot_key_slice_count_scales_with_row_count(small_tasks):
    counts_df = with_window_scans(
        small_tasks.range(4_000), [], ["id"], {"earlier": sum_before("1")}
    )
    assert len(counts_df.inputFiles()) >= 20
    assert counts_df.filter("earlier = id").count() == 4_000


def test_stuck_sensor_runs_sizes_partitions_by_row_count(small_tasks, dealt, awkward):
    df = quality.stuck_sensor_runs(small_tasks, awkward)
    assert_same_rows(df, run_sql(quality_sql.STUCK_SENSOR_RUNS, awkward))
    assert {"turbine_id"} in dealt and {"turbine_id", "time", "wind_speed"} in dealt


def test_partition_size_is_bounded_for_high_cardinality_and_hot_keys(small_tasks):
    df = small_tasks.range(0, 3_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, null, id) as id"
    )
    tasks = aggregate_high_cardinality(
        df, ["id"], lambda part: part.selectExpr("spark_partition_id() as task")
    )
    sizes = [size for _, size in materialize(tasks).groupBy("task").count().collect()]
    assert sum(sizes) == 3_000 and max(sizes) < 600
    assert_same_rows(deduplicate_rows(df), df.distinct())


def test_signed_zeros_and_nans_are_deduplicated_after_shuffle(small_tasks):
    edge_case_expr = "array(0d, double('-0.0'), double('NaN'), -double('NaN'), null)[int(id % 5)] as value"
    assert (
        deduplicate_rows(
            small_tasks.range(1_000).selectExpr("id div 5", edge_case_expr)
        ).count()
        == 600
    )


def test_partition_corruption_is_detected_without_checksum_files(spark, warehouse):
    warehouse.replace(SILVER, make_fleet_readings(spark, 3))
    (file,) = Path(
        warehouse.folder(SILVER).removeprefix("file:"), "turbine_id=1"
    ).iterdir()
    # Simulate file corruption.
    file.write_bytes(file.read_bytes().replace(b"2024-03-04", b"2024-03-05", 1))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warehouse.read(SILVER).collect()


def test_affected_days_are_aggregated_once_for_both_tables(
    monkeypatch, spark, warehouse, awkward
):
    facts = load(spark, awkward, "turbine_facts")
    is_new = "turbine_id % 2 = 1 and hash(record_sid) < 0"
    warehouse.replace(FACT, facts.filter(f"not ({is_new})"))
    gold.refresh_stats(warehouse)
    warehouse.replace(FACT, facts)
    affected_days = materialize(facts.filter(is_new).select(*TURBINE_DAY).distinct())
    with monkeypatch.context() as patch:
        patch.delattr("gustline.operators.anomalies.power_summary")
        gold.refresh_stats_for_turbine_days(warehouse, affected_days)
    assert_same_rows(warehouse.read(ANOMALIES), daily_anomalies(facts))
    summary = power_summary(facts).select(*DAILY_SUMMARY.columns)
    assert_same_rows(warehouse.read(DAILY_SUMMARY), summary)


def test_reporting_gaps_sizes_partitions_by_row_count(small_tasks, dealt, awkward):
    df = quality.reporting_gaps(small_tasks, awkward)
    assert_same_rows(df, run_sql(quality_sql.REPORTING_GAPS, awkward))
    assert {"turbine_id"} in dealt and {"turbine_id", "gap_start"} in dealt


def test_star_build_does_not_partition_silver_by_turbine(spark, inspected, awkward):
    star = rebuilds.gold_star_build(spark, awkward)
    assert_same_rows(star.select(*READING), run_sql(rebuilds_sql.SILVER_BUILD, awkward))
    assert not is_partitioned_by_turbine(inspected, SILVER)


@pytest.fixture
def tables_read(monkeypatch):
    """Record the tables passed to ``Warehouse.read`` to track full file listings."""
    tables, read = [], Warehouse.read

    def spy_read(warehouse, table, *days):
        tables.append(table)
        return read(warehouse, table, *days)

    monkeypatch.setattr(Warehouse, "read", spy_read)
    return tables


def assert_readings_repartitioned(shuffle_keys):
    assert any(keys.issuperset(READING) for keys in shuffle_keys)


def test_cleaning_funnel_sizes_partitions_by_row_count(small_tasks, dealt, awkward):
    df = cleaning.cleaning_funnel(small_tasks, awkward)
    assert_same_rows(df, run_sql(cleaning_sql.CLEANING_FUNNEL, awkward))
    assert_readings_repartitioned(dealt)


def test_quality_report_sizes_partitions_by_row_count(small_tasks, dealt, awkward):
    df = quality.quality_report(small_tasks, awkward)
    assert_same_rows(df, run_sql(quality_sql.QUALITY_REPORT, awkward))
    assert_readings_repartitioned(dealt)


def test_stream_daily_anomalies_sizes_partitions_by_row_count(
    small_tasks, dealt, awkward
):
    df = streams.stream_daily_anomalies(small_tasks, awkward)
    assert_same_rows(df, run_sql(streams_sql.STREAM_DAILY_ANOMALIES, awkward))
    assert_readings_repartitioned(dealt)


def test_stream_quality_monitor_sizes_partitions_by_row_count(
    small_tasks, dealt, awkward
):
    df = streams.stream_quality_monitor(small_tasks, awkward)
    assert_same_rows(df, run_sql(streams_sql.STREAM_QUALITY_MONITOR, awkward))
    assert_readings_repartitioned(dealt)


def test_fact_insert_deduplicates_only_if_keys_may_overlap(
    monkeypatch, spark, warehouse, awkward
):
    facts = load(spark, awkward, "turbine_facts")
    median = facts.selectExpr("percentile_approx(record_sid, 0.5)").first()[0]
    earlier = facts.filter(f"record_sid < {median}")
    later = facts.filter(f"record_sid >= {median}")
    warehouse.replace(FACT, earlier)
    with monkeypatch.context() as patch:
        patch.delattr(Warehouse, "insert_new")
        gold.insert_new_facts(warehouse, later.limit(0))
        gold.insert_new_facts(warehouse, later.filter("hash(record_sid) < 0"))
    gold.insert_new_facts(warehouse, later)
    assert_same_rows(warehouse.read(FACT), facts)


def test_dedupe_rows_sizes_partitions_by_row_count(small_tasks, awkward):
    df = cleaning.dedupe_rows(small_tasks, awkward)
    assert_same_rows(df, run_sql(cleaning_sql.DEDUPE_ROWS, awkward))
    sizes = df.selectExpr("spark_partition_id() as task").groupBy("task").count()
    assert max(size for _, size in sizes.collect()) < 300


def test_silver_rebuild_sizes_partitions_by_row_count(small_tasks, dealt, awkward):
    df = updates.silver_rebuild_changes(small_tasks, awkward)
    assert_same_rows(df, run_sql(updates_sql.SILVER_REBUILD_CHANGES, awkward))
    assert_readings_repartitioned(dealt)


def test_repeated_readings_sizes_partitions_by_row_count(small_tasks, dealt, awkward):
    df = quality.repeated_readings(small_tasks, awkward)
    assert_same_rows(df, run_sql(quality_sql.REPEATED_READINGS, awkward))
    assert_readings_repartitioned(dealt)


def test_iqr_fences_sizes_partitions_by_row_count(small_tasks, dealt, awkward):
    df = cleaning.iqr_fences(small_tasks, awkward)
    assert_same_rows(df, run_sql(cleaning_sql.IQR_FENCES, awkward))
    assert_readings_repartitioned(dealt)


def test_iqr_power_filter_sizes_partitions_by_row_count(small_tasks, dealt, awkward):
    df = cleaning.iqr_filter_power_only(small_tasks, awkward)
    assert_same_rows(df, run_sql(cleaning_sql.IQR_FILTER_POWER_ONLY, awkward))
    assert_readings_repartitioned(dealt)


def test_raw_to_anomalies_sizes_partitions_by_row_count(small_tasks, dealt, awkward):
    df = anomalies.raw_to_anomalies(small_tasks, awkward)
    assert_same_rows(df, run_sql(anomalies_sql.RAW_TO_ANOMALIES, awkward))
    assert_readings_repartitioned(dealt)


def test_saved_model_scoring_sizes_partitions_by_row_count(small_tasks, dealt, awkward):
    df = learning.saved_model_scoring(small_tasks, awkward)
    assert_same_rows(df.select(*READING), run_sql(cleaning_sql.DEDUPE_ROWS, awkward))
    assert_readings_repartitioned(dealt)


def test_turbine_day_aggregation_and_join_size_partitions_by_row_count(
    spark, dealt, awkward
):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "200")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = anomalies.raw_to_anomalies(session, awkward)
    actual = df.selectExpr("*", "spark_partition_id() as task").toArrow()
    assert_same_rows(
        actual.drop_columns("task"), run_sql(anomalies_sql.RAW_TO_ANOMALIES, awkward)
    )
    assert {"turbine_id", "date"} in dealt
    # With partitions sized by bytes, a join this small would run in a single task.
    assert len(actual["task"].unique()) > 4
