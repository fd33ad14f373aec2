"""Test that streaming output is unaffected by micro-batch boundaries and restarts after failure."""

import os
import random
import time
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gustline import Warehouse
from gustline.operators.anomalies import wind_baselines
from gustline.queries import streams_sql
from gustline.queries.common_sql import (
    CRITICAL_NULL,
    DAY,
    FIRST_ARRIVALS,
    POWER_IN_RANGE,
)
from gustline.schema import READING
from gustline.sources.datasets import DATASET_TABLES, load, table_path
from gustline.streaming import aggregates, alerts, ingest, presence
from gustline.streaming.runner import MAX_FILE_AGE_SETTING, start, read_parquet_stream
from tests.compare import assert_same_rows, run_sql
from tests.fleets import HEADER
from tests.stops import run_with_injected_failures

NUM_BATCHES = 3


@pytest.fixture
def feed(spark, warehouse, awkward, tmp_path):
    """Run a streaming job with injected failures on a table randomly split into micro-batches."""

    def run_job(job, table="turbine_readings", in_load_order=False):
        rows = pq.read_table(table_path(awkward, table))
        rows = rows.take(random.Random(3).sample(range(rows.num_rows), rows.num_rows))
        if in_load_order:
            rows = rows.sort_by("load_date")
        input_dir = tmp_path / "inbox"
        batch_size = rows.num_rows // NUM_BATCHES + 1
        input_dir.mkdir()
        for batch_id in range(NUM_BATCHES):
            pq.write_table(
                rows.slice(batch_id * batch_size, batch_size),
                input_dir / f"{batch_id}.parquet",
            )
            os.utime(input_dir / f"{batch_id}.parquet", (batch_id + 1, batch_id + 1))
        stream_df = read_parquet_stream(
            spark, str(input_dir), DATASET_TABLES[table], files_per_batch=1
        )
        assert (
            run_with_injected_failures(
                lambda: job(warehouse, stream_df).awaitTermination()
            )
            >= 2
        )

    return run_job


def test_quality_monitor_counts_duplicates_across_batches(feed, warehouse, awkward):
    feed(ingest.monitor_quality)
    counts_df = warehouse.read(ingest.LIVE_QUALITY).drop("batch_id")
    assert_same_rows(counts_df, run_sql(streams_sql.STREAM_QUALITY_MONITOR, awkward))


def test_cleaning_deduplicates_and_quarantines_critical_nulls(
    spark, feed, warehouse, awkward
):
    rules = ingest.derive_cleaning_rules(load(spark, awkward, "turbine_facts"))
    feed(partial(ingest.clean_readings, rules=rules))
    silver_df = warehouse.read(ingest.LIVE_SILVER).select(*READING)
    assert_same_rows(silver_df, run_sql(streams_sql.STREAM_SILVER_CLEAN, awkward))
    quarantined_df = warehouse.read(ingest.QUARANTINED_READINGS).drop("batch_id")
    assert_same_rows(
        quarantined_df, run_sql(f"FROM turbine_readings WHERE {CRITICAL_NULL}", awkward)
    )


def test_duplicate_reading_does_not_raise_second_alert(spark, feed, warehouse, awkward):
    baselines = wind_baselines(load(spark, awkward, "turbine_facts"))
    feed(partial(alerts.raise_alerts, baselines=baselines))
    alerts_df = warehouse.read(alerts.ALERTS).drop("date_key")
    assert_same_rows(alerts_df, run_sql(streams_sql.STREAM_ANOMALY_ALERTS, awkward))


def test_daily_anomalies_are_finalized_after_allowed_lateness(feed, warehouse, awkward):
    feed(alerts.judge_days, in_load_order=True)
    all_days_sql = f"FROM ({streams_sql.STREAM_DAILY_ANOMALIES})"
    closed_days_df = warehouse.read(alerts.DAILY_ANOMALIES)
    assert_same_rows(
        closed_days_df, run_sql(f"{all_days_sql} WHERE date_key <= '20240309'", awkward)
    )

    alerts.finalize_open_days(warehouse)
    all_days_df = warehouse.read(alerts.DAILY_ANOMALIES)
    assert_same_rows(all_days_df, run_sql(all_days_sql, awkward))
    assert set(closed_days_df.inputFiles()) < set(all_days_df.inputFiles())
    late_readings_sql = f"""SELECT *, {DAY} AS date FROM {FIRST_ARRIVALS}
        WHERE turbine_id IS NOT NULL AND {POWER_IN_RANGE} AND load_date - date > 2"""
    assert_same_rows(
        warehouse.read(alerts.LATE_READINGS), run_sql(late_readings_sql, awkward)
    )


def test_daily_summary_includes_late_facts(feed, warehouse, awkward):
    feed(aggregates.summarise_days, "turbine_facts")
    summary_df = warehouse.read(aggregates.LIVE_DAILY_SUMMARY).drop("batch_id")
    assert_same_rows(summary_df, run_sql(streams_sql.STREAM_DAILY_SUMMARY, awkward))


def test_farm_windows_include_late_readings(spark, feed, warehouse, awkward):
    feed(
        partial(
            aggregates.track_farm_power,
            register=load(spark, awkward, "turbine_register"),
        )
    )
    windows_df = warehouse.read(aggregates.FARM_POWER).drop("date_key", "batch_id")
    assert_same_rows(
        windows_df, run_sql(streams_sql.STREAM_SLIDING_LOCATION_POWER, awkward)
    )


def test_late_data_does_not_overwrite_the_latest_reading(feed, warehouse, awkward):
    feed(presence.track_latest_readings)
    status_df = presence.get_turbine_status(warehouse)
    assert_same_rows(status_df, run_sql(streams_sql.STREAM_TURBINE_STATUS, awkward))


def test_late_rows_are_merged_into_reporting_sessions(feed, warehouse, awkward):
    feed(presence.track_sessions)
    sessions_df = presence.get_reporting_sessions(warehouse)
    assert_same_rows(
        sessions_df, run_sql(streams_sql.STREAM_REPORTING_SESSIONS, awkward)
    )


def test_bad_files_do_not_stop_ingestion(warehouse, tmp_path):
    record = "2024-03-01 00:00:00,1,2,3,4"
    file_contents = {
        "2024-03-02/feed/1.csv": record + ",x" * 21_000,
        "2024-03-02/feed/farm_a.csv": record,
        "7.csv": record,
    }
    for name, line in file_contents.items():
        (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox" / name).write_text(f"{HEADER}\n{line}\n")
    ingest.ingest_files(warehouse, str(tmp_path / "inbox")).awaitTermination()
    bronze_df = warehouse.read(ingest.LIVE_BRONZE).select("file_id", *READING)
    assert bronze_df.collect() == [(1, "2024-03-01 00:00:00", 1, 2, 3, 4)]
    rejected_files = warehouse.read(ingest.REJECTED_FILES).collect()
    assert {row.file_path.rsplit("/", 1)[1] for row in rejected_files} == {
        "farm_a.csv",
        "7.csv",
    }


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (aggregates.summarise_days, aggregates.LIVE_DAILY_SUMMARY),
        (presence.track_sessions, presence.DAILY_SESSIONS),
    ],
)
def test_single_row_batch_is_stateless_and_rewrites_one_partition(
    spark, warehouse, awkward, tmp_path, job, table
):
    facts_df = load(spark, awkward, "turbine_facts")
    input_dir = str(tmp_path / "inbox")
    single_row_df = facts_df.filter(
        "date_key = '20240101' and timestamp like '2024-01-01 %'"
    ).limit(1)
    file_snapshots = []
    for batch_df in (facts_df, single_row_df):
        batch_df.write.parquet(input_dir, mode="append")
        query = job(
            warehouse,
            read_parquet_stream(spark, input_dir, DATASET_TABLES["turbine_facts"]),
        )
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
        file_snapshots.append(set(warehouse.read(table).inputFiles()))
    assert {path.split("/")[-2] for path in file_snapshots[0] ^ file_snapshots[1]} == {
        "key_day=2024-01-01"
    }


@pytest.mark.parametrize(
    ("max_age", "expected"), [(None, [0, 20, 400]), ("30d", [0, 20])]
)
def test_old_files_are_ingested_unless_they_exceed_max_file_age(
    spark, tmp_path, max_age, expected
):
    session = spark.newSession()
    if max_age:
        session.conf.set(MAX_FILE_AGE_SETTING, max_age)
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    input_dir, ingested_rows = tmp_path / "inbox", []
    input_dir.mkdir()
    for file_ages in ([0], [20, 400]):
        for days_old in file_ages:
            path = input_dir / f"{days_old}.parquet"
            mtime = time.time() - days_old * 86_400
            pq.write_table(pa.table({"days_old": [days_old]}), path)
            os.utime(path, (mtime, mtime))
        stream_df = read_parquet_stream(session, str(input_dir), {"days_old": "bigint"})
        query = start(
            warehouse,
            "ages",
            stream_df,
            lambda batch_df, _: ingested_rows.extend(batch_df.collect()),
        )
        query.awaitTermination()
    assert sorted(row.days_old for row in ingested_rows) == expected
