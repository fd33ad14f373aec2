"""Check column expressions against hand-computed values."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from gustline.functions.clock import (
    date_key,
    day_from_key,
    parse_date,
    is_in_dates,
    parse_timestamp,
)
from gustline.functions.measures import (
    compass_sector,
    in_range,
    mean_direction,
    speed_bin,
)
from gustline.functions.statistics import mean, stddev
from gustline.functions.text import parse_capacity_kw, normalise_label
from gustline.models.examples import low_power_label
from gustline.toolkit.frames import create_small_df


def assert_expression_results(spark, column, data_type, expression, expected):
    df = create_small_df(spark, {column: data_type}, [(value,) for value in expected])
    assert (
        dict(zip(expected, (row[0] for row in df.select(expression).collect())))
        == expected
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def test_parse_date_returns_local_date(either_mode):
    expected = {
        "2024-03-01 23:30:00": date(2024, 3, 1),
        "2024-03-01T23:30:00-05:00": date(2024, 3, 1),
        " 2024-3-9 and more": date(2024, 3, 9),
        "2024-02-29\n": date(2024, 2, 29),
        "2024-3": date(2024, 3, 1),
        "2024": date(2024, 1, 1),
    } | dict.fromkeys(
        ["2023-02-29", "2024-03-01x", "2024/03/01", "1710000000", "", None]
    )
    assert_expression_results(
        either_mode, "timestamp", "string", parse_date(), expected
    )


def test_parse_timestamp_ignores_utc_offset_and_daylight_saving(either_mode):
    expected = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "\t2024-03-01T23:30:00.25Z ": datetime(2024, 3, 1, 23, 30, 0, 250000),
        "2024-03-01T23:30:00-05:00": datetime(2024, 3, 1, 23, 30),
        "2024-03-01T23:30:00+23:00": datetime(2024, 3, 1, 23, 30),
    } | dict.fromkeys(
        [
            "2024-03-01",
            "2024-03-01 24:00:00",
            "2024-02-30 00:00:00",
            "2024-3-1 01:00:00",
            None,
        ]
    )
    assert_expression_results(
        either_mode, "timestamp", "string", parse_timestamp(), expected
    )


def test_date_keys_round_trip_and_invalid_keys_return_null(either_mode):
    valid = {"20240229": date(2024, 2, 29), "09990101": date(999, 1, 1), None: None}
    invalid = dict.fromkeys(["20230229", "2024229", " 20240229", "2024-02-29"])
    assert_expression_results(
        either_mode, "date_key", "string", day_from_key(), valid | invalid
    )
    assert_expression_results(
        either_mode,
        "date",
        "date",
        date_key(),
        {day: key for key, day in valid.items()},
    )


@pytest.mark.parametrize(
    "days", [set(), {None}, {date(2024, 1, 1)}, {date(1582, 10, 10), None}]
)
def test_is_in_dates_matches_exactly_the_given_dates(spark, days):
    rows = [(None,), (date(2024, 1, 1),), (date(1582, 10, 10),)]
    filtered_df = create_small_df(spark, {"date": "date"}, rows).filter(
        is_in_dates("date", days)
    )
    assert {row.date for row in filtered_df.collect()} == days


def test_in_range_includes_bounds_and_excludes_nan_and_null(spark):
    out_of_range = dict.fromkeys([-0.1, 100.1, math.nan, math.inf, None], False)
    expected = {0.0: True, 100.0: True} | out_of_range
    assert_expression_results(
        spark, "wind_speed", "double", in_range("wind_speed"), expected
    )


def test_speed_bin_rounds_down_including_negative_and_large_values(spark):
    expected = {0.49: 0.0, 0.5: 0.5, -0.1: -0.5, 1.7e308: 1.7e308}
    assert_expression_results(spark, "wind_speed", "double", speed_bin(), expected)


def test_first_compass_sector_is_centred_on_north(spark):
    expected = {0.0: 0, 14.999: 0, 15.0: 1, 344.999: 11, 345.0: 0, 360.0: 0}
    assert_expression_results(
        spark, "wind_direction", "double", compass_sector(12), expected
    )


@pytest.mark.parametrize(
    ("directions", "expected"), [((350.0, 20.0), 5.0), ((90.0, 270.0), None)]
)
def test_mean_direction_uses_circular_mean(spark, directions, expected):
    df = create_small_df(spark, {"wind_direction": "double"}, list(zip(directions)))
    assert df.agg(mean_direction()).first()[0] == pytest.approx(expected)


def test_constant_column_has_exact_mean_and_zero_stddev(spark):
    df = spark.range(1000).select(F.lit(0.1).alias("value"))
    assert tuple(df.agg(mean("value"), stddev("value")).first()) == (0.1, 0.0)
    assert df.limit(1).agg(stddev("value")).first()[0] is None


def test_parses_capacity_in_kw_or_mw(spark):
    expected = {
        "2300 kW": 2300.0,
        "2.5MW": 2500.0,
        " 2 000 kw": 2000.0,
    } | dict.fromkeys(["tbd", "2300", "2,3 MW", "2. MW", "-1 kW", None])
    assert_expression_results(
        spark, "capacity", "string", parse_capacity_kw(), expected
    )


def test_normalise_label_lowercases_and_trims_but_preserves_accents(spark):
    expected = {" CÔTE Nord ": "côte nord", " ": "unknown", None: "unknown"}
    assert_expression_results(
        spark, "location", "string", normalise_label("location"), expected
    )


def test_low_power_label_requires_power_strictly_below_threshold(spark):
    expected = {-5.0: 1, 99.99: 1, 100.0: 0, math.nan: 0, None: 0}
    assert_expression_results(
        spark, "power_output", "double", low_power_label(), expected
    )
