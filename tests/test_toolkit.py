"""Test ordering, quantiles, skew handling and scratch storage against pure Python references."""

import math
import random
import statistics
from itertools import groupby
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from gustline.toolkit import files, ordering, skew
from gustline.toolkit.frames import create_small_df
from gustline.toolkit.quantiles import exact_quantiles, group_quantiles
from gustline.toolkit.scratch import (
    CHECKPOINT_DIR,
    materialize,
    require_shared_storage,
    scratch_scope,
    get_scratch_root,
)
from gustline.toolkit.session import run_concurrently

COLUMNS = {"key": "bigint", "place": "bigint", "value": "double"}


@pytest.fixture(scope="module")
def series():
    """Return values by key, including a hot key with long runs of nulls and of a constant."""
    rng = random.Random(5)

    def generate_values(size):
        return [
            rng.choice((None, 1.0, 1.0, 2.0, 1e6 + rng.random())) for _ in range(size)
        ]

    hot_key_values = (
        generate_values(150) + [None] * 200 + [7.0] * 200 + generate_values(50)
    )
    return {
        None: generate_values(20),
        1: generate_values(1),
        2: hot_key_values,
        3: generate_values(90),
    }


@pytest.fixture
def rows(slicing_spark, series):
    records = [
        (key, *entry) for key, values in series.items() for entry in enumerate(values)
    ]
    return create_small_df(slicing_spark, COLUMNS, records)


def expected_quantile(values, quantile):
    return sorted(values)[max(math.ceil(quantile * len(values)), 1) - 1]


def expected_moments(values):
    if not values:
        return None
    sum_squared_deviations = statistics.pvariance(values) * len(values)
    return pytest.approx(
        (
            len(values),
            statistics.fmean(values),
            sum_squared_deviations,
            min(values),
            max(values),
        )
    )


@pytest.mark.parametrize("hot", [True, False])
def test_window_scans_match_python_reference_per_key(rows, series, hot):
    scans = {
        "so_far": ordering.sum_before("value"),
        "total": ordering.sum_over_key("value"),
        "latest": ordering.last_before("value"),
        "upcoming": ordering.next_value("place"),
        "past": ordering.moments_before("value"),
        "future": ordering.moments_after("value"),
    }
    actual = ordering.with_window_scans(
        rows, ["key"], ["place"], scans, hot, keep="place != 3"
    ).collect()
    assert len(actual) == rows.filter("place != 3").count()
    for row in actual:
        values = series[row.key]
        preceding = [value for value in values[: row.place] if value is not None]
        following = [value for value in values[row.place + 1 :] if value is not None]
        assert row.so_far == pytest.approx(sum(preceding))
        assert row.total == pytest.approx(sum(filter(None, values)))
        assert row.latest == (preceding[-1] if preceding else None)
        assert row.upcoming == (row.place + 1 if row.place + 1 < len(values) else None)
        assert row.past == expected_moments(preceding)
        assert row.future == expected_moments(following)


@pytest.mark.parametrize("hot", [True, False])
def test_runs_are_merged_across_slice_boundaries(rows, series, hot):
    expected = set()
    for key, values in series.items():
        for value, run in groupby(range(len(values)), values.__getitem__):
            if len(positions := list(run)) >= 3 and value is not None:
                expected.add(
                    (key, positions[0], positions[-1], len(positions), sum(positions))
                )
    runs_df = ordering.collapse_runs(
        rows,
        ["key"],
        ["place"],
        "earlier.value = later.value",
        hot,
        3,
        {"sum": ("sum", "place")},
    )
    actual = runs_df.select(
        "key", "first_row.place", "last_row.place", "length", "sum"
    ).collect()
    assert len(actual) == len(expected) and set(map(tuple, actual)) == expected


def test_hot_key_is_split_into_balanced_partitions(rows):
    scanned_df = ordering.with_window_scans(
        rows, ["key"], ["place"], {"so_far": ordering.sum_before("1")}
    )
    materialized_df = rows.sparkSession.read.parquet(*scanned_df.inputFiles())
    rows_per_file = [
        row["count"]
        for row in materialized_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert max(rows_per_file) < 1.5 * sum(rows_per_file) / 8


def test_row_numbers_are_consecutive_in_sort_order(rows):
    numbered_df = ordering.with_row_number(rows, ["key", "place"], "number").orderBy(
        "key", "place"
    )
    assert [row.number for row in numbered_df.collect()] == list(
        range(1, rows.count() + 1)
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.floats() | st.sampled_from([1.0, 2.0]), max_size=30))
@example([1.0, 2.0, 3.0, 4.0, math.nan, math.nan, None])
@example([-math.inf, -1.7e308, 5e-324, 1e-323, 1.5e-323, 1.7e308, math.inf, math.inf])
def test_histogram_quantiles_are_exact_for_any_doubles(spark, values):
    valid_values = [
        value for value in values if value is not None and not math.isnan(value)
    ]
    df = create_small_df(spark, {"value": "double"}, list(zip(values)))
    expected = (
        [expected_quantile(valid_values, p) for p in (0.25, 0.5, 0.75)]
        if valid_values
        else None
    )
    assert (
        exact_quantiles(df, "value", (0.25, 0.5, 0.75), (0.0, 100.0), bins=8)
        == expected
    )


@pytest.mark.parametrize("hot", [True, False])
def test_group_quantiles_use_nearest_rank(rows, series, hot):
    actual = group_quantiles(
        rows, ["key"], "place", {"low": 0.25, "middle": 0.5}, hot
    ).collect()
    assert {row.key: (row.low, row.middle) for row in actual} == {
        key: (
            expected_quantile(range(len(values)), 0.25),
            expected_quantile(range(len(values)), 0.5),
        )
        for key, values in series.items()
    }


@pytest.mark.parametrize("listed_keys", [10, 0])
def test_skew_handling_routes_each_row_once_by_key_frequency(
    monkeypatch, rows, listed_keys
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", listed_keys)
    routed_df = skew.apply_with_skew_handling(
        rows, ["key"], lambda df, hot: df.selectExpr("*", f"{hot} as hot")
    )
    assert routed_df.count() == rows.count()
    assert all(row.hot == (row.key == 2) for row in routed_df.collect())


def test_router_separates_regular_keys_from_thousands_of_hot_keys(spark):
    df = spark.range(5000).selectExpr("if(id < 4000, id % 2000, id) as key")
    regular_df, hot_df = skew.build_hot_key_router(df, ["key"], max_rows=1)(df)
    assert (regular_df.count(), hot_df.count()) == (1000, 4000)


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (inner_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        inner_file = inner_df.inputFiles()[0]
        assert Path(spark.conf.get(CHECKPOINT_DIR)).name in inner_file
        assert files.exists(spark, inner_file)
    assert not files.exists(spark, inner_file)
    assert outer_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_shared_storage_check_fails_when_executor_files_are_missing(
    spark, tmp_path, monkeypatch
):
    require_shared_storage(spark, str(tmp_path))
    original_count_matching = files.count_matching
    monkeypatch.setattr(
        files, "count_matching", lambda *args: original_count_matching(*args) - 1
    )
    with pytest.raises(RuntimeError, match="do not share"):
        require_shared_storage(spark, str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
