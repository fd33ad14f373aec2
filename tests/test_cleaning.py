"""Tests for data cleaning and anomaly detection on small, hand-computed cases."""

import math
from datetime import date

import pytest

from gustline import Settings
from gustline.operators import cleaning, star
from gustline.operators.anomalies import iterative_sigma_clip, daily_anomalies
from gustline.schema import LOADED_READING_COLUMNS, READING_COLUMNS
from gustline.toolkit.frames import create_small_df
from tests.fleets import HEADER

# Synthetic records with deliberate data quality issues.
CSV = f"""{HEADER}
2024-01-07 00:00:00,1,10,350,2
2024-01-07 00:00:00,1,10,350,2
2024-01-07 01:00:00,1,16,10,4
2024-01-07 02:00:00,1,,,3
2024-02-29 00:00:00,2,100,360,5000
2024-02-29 01:00:00,2,NaN,0,0
2024-02-29 02:00:00,2,oops,90,1
2024-02-30 00:00:00,3,,-1,1
"""


def readings(spark, speeds, powers):
    pairs = enumerate(zip(speeds, powers))
    rows = [
        (str(n), 1, speed, 180, power, date(2024, 1, 1)) for n, (speed, power) in pairs
    ]
    return create_small_df(spark, LOADED_READING_COLUMNS, rows)


def make_turbine_day_df(spark, powers):
    df = create_small_df(
        spark, {"record_sid": "bigint", "power_output": "double"}, [*enumerate(powers)]
    )
    return df.selectExpr("*", "1L as turbine_id", "'20240101' as date_key")


def test_outlier_fences_are_computed_sequentially_on_filtered_rows(spark):
    df = readings(spark, [*range(1, 9), 100, 100], [*range(10, 17), 23, 20, 21])
    sequential = cleaning.clean(df)
    assert sequential.rules.fences[2].upper_fence == 21
    assert sequential.survivors.count() == cleaning.clean_per_load(df).count() == 7
    power_only = cleaning.clean(df, Settings(outlier_measures=("power_output",)))
    assert (power_only.rules.fences[0].upper_fence, power_only.survivors.count()) == (
        32,
        10,
    )


@pytest.mark.parametrize(
    ("speeds", "survivors"),
    [
        ([5.0, 5.0, 5.0, 5.1], 3),
        ([1.0, 2.0, math.inf, math.inf], 4),
        ([-math.inf, -math.inf, -math.inf, 1.0], 0),
        ([math.inf] * 4, 0),
        ([None, None, math.nan, None], 0),
    ],
)
def test_handles_equal_infinite_and_missing_quartiles(spark, speeds, survivors):
    df = readings(spark, speeds, [10.0] * 4)
    assert cleaning.clean(df).survivors.count() == survivors
    assert cleaning.clean_per_load(df).count() == survivors


@pytest.mark.parametrize(
    ("powers", "anomalies"),
    [
        ([10] * 5 + [70], [70]),
        ([70] * 5 + [10], [10]),
        ([10] * 4 + [1000], []),
        ([0.1] * 50, []),
        ([10], []),
        ([10.0] * 9 + [math.inf], []),
    ],
)
def test_daily_anomalies_apply_two_sigma_rule(spark, powers, anomalies):
    rows = daily_anomalies(make_turbine_day_df(spark, powers)).collect()
    assert [row.power_output for row in rows] == anomalies


def test_sigma_clipping_detects_anomaly_masked_by_larger_outlier(spark):
    clipped_df = iterative_sigma_clip(make_turbine_day_df(spark, [10] * 8 + [70, 5000]))
    assert sorted((row.round_no, row.power_output) for row in clipped_df.collect()) == [
        (1, 5000),
        (2, 70),
    ]


def test_stable_keys_order_by_code_point_with_nulls_first_and_nan_last(spark):
    sorted_rows = [
        ("z", None, 1.0, 1.0, 1.0),
        (None, 1, 1.0, 1.0, 2.0),
        ("\N{FULLWIDTH DIGIT TWO}", 1, None, 1.0, 3.0),
        ("\N{FULLWIDTH DIGIT TWO}", 1, math.inf, 1.0, 4.0),
        ("\N{FULLWIDTH DIGIT TWO}", 1, math.nan, 1.0, 5.0),
        ("\N{WIND BLOWING FACE}", 1, 1.0, 1.0, 6.0),
    ]
    keyed_rows = star.with_stable_keys(
        create_small_df(spark, READING_COLUMNS, sorted_rows[::-1] * 2)
    ).collect()
    assert sorted(row.record_sid for row in keyed_rows) == [1, 2, 3, 4, 5, 6]
    assert all(row.record_sid == row.power_output for row in keyed_rows)


@pytest.mark.parametrize(
    "wrong",
    [{"sigmas": 0}, {"train_share": 1}, {"outlier_measures": ("x",)}, {"ranges": {}}],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
