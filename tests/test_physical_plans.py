"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pyarrow.parquet as pq
import pytest

from gustline.operators.anomalies import with_daily_baseline
from gustline.operators.dating import with_date
from gustline.operators.imputation import impute_nulls, group_means
from gustline.operators.loads import (
    flag_known_readings,
    filter_to_turbine_days,
    split_off_latest_load,
    affected_turbine_days,
)
from gustline.plans.incremental import BRONZE_BY_LOAD
from gustline.queries import anomalies, cleaning, dimensions, production, quality
from gustline.sources.datasets import load
from gustline.toolkit.scratch import materialize


def get_physical_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [
        (quality.quality_report, 1, 2),
        (quality.flagged_readings, 1, 0),
        (quality.reporting_gaps, 1, 1),
        (quality.stuck_sensor_runs, 1, 1),
        (cleaning.dedupe_rows, 1, 1),
        (dimensions.fact_preview, 1, 0),
        (dimensions.facts_with_register_as_of, 2, 0),
        (production.daily_summary, 1, 1),
        (production.power_curve_until_stable, 1, 1),
        (anomalies.sigma_clipping, 1, 1),
        (anomalies.trailing_day_anomalies, 1, 1),
    ],
)
def test_plan_has_expected_scans_and_shuffles_and_no_udfs(
    spark, sample, query, scans, shuffles
):
    plan = get_physical_plan(query(spark, sample))
    assert plan.count("FileScan") == scans
    assert len(re.findall(r"\bExchange", plan)) == shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample):
    plan = get_physical_plan(anomalies.sigma_anomalies(spark, sample))
    assert "PushedFilters: [IsNotNull(turbine_id), IsNotNull(date_key)" in plan
    assert "wind_speed" not in plan and "timestamp" not in plan


@pytest.mark.parametrize(
    "join_back",
    [with_daily_baseline, lambda df: impute_nulls(df, group_means(df))],
    ids=["daily baseline", "turbine means"],
)
def test_skew_join_is_used_when_lookup_is_too_large_to_broadcast(spark, join_back):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = session.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) as turbine_id",
        "'20240101' as date_key",
        *(
            f"rand() as {measure}"
            for measure in ("wind_speed", "wind_direction", "power_output")
        ),
    )
    joined_df = join_back(materialize(skewed_df))
    assert joined_df.toArrow().num_rows == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_duplicate_lookup_pushes_date_filter_down_to_sorted_files(
    spark, warehouse, awkward
):
    history, latest = split_off_latest_load(load(spark, awkward, "turbine_readings"))
    warehouse.replace(BRONZE_BY_LOAD, with_date(history))
    bronze_df = warehouse.read(BRONZE_BY_LOAD)
    for path in bronze_df.inputFiles():
        days = pq.read_table(path, columns=["date"])["date"].drop_null().to_pylist()
        assert days == sorted(days)
    day_df = latest.filter("timestamp like '2024-03-11 %'")
    assert "EqualTo(date,2024-03-11)" in get_physical_plan(
        flag_known_readings(day_df, bronze_df)
    )


def test_duplicate_lookup_is_limited_to_affected_turbine_days(
    spark, warehouse, awkward
):
    history, latest = split_off_latest_load(load(spark, awkward, "turbine_readings"))
    warehouse.replace(BRONZE_BY_LOAD, with_date(history))
    bronze_df = warehouse.read(BRONZE_BY_LOAD)
    filtered_df = filter_to_turbine_days(
        bronze_df, affected_turbine_days(latest.filter("turbine_id = 1"))
    )
    assert {row.turbine_id for row in filtered_df.collect()} == {1}
    assert "BroadcastHashJoin" in get_physical_plan(
        filtered_df
    ) and "Exchange hash" not in get_physical_plan(filtered_df)
    semi_join_pattern = (
        r"Join \[coalesce\(turbine_id\S+ 0\), isnull\S+ coalesce\(date.*LeftSemi"
    )
    assert re.search(
        semi_join_pattern, get_physical_plan(flag_known_readings(latest, bronze_df))
    )
