"""Test queries on small synthetic datasets against hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from gustline.queries import anomalies, learning, production
from tests.fleets import write_dataset


@pytest.fixture
def check(spark, tmp_path):
    """Run a query on a dataset built from the given tables and assert it returns the expected rows."""

    def assert_query_result(query, expected, **tables):
        facts = [
            (record_sid, *row)
            for record_sid, row in enumerate(tables.pop("turbine_facts", ()))
        ]
        rows = query(
            spark, write_dataset(tmp_path, tables | {"turbine_facts": facts})
        ).collect()
        rounded_rows = [
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in rows
        ]
        assert sorted(rounded_rows, key=lambda row: str(row[:2])) == expected

    return assert_query_result


def make_fact(turbine_id, power, time="00:00", day=1, speed=5.0, direction=0.0):
    return (
        turbine_id,
        speed,
        direction,
        power,
        f"2024-01-0{day} {time}:00",
        f"2024010{day}",
    )


def at_hour(hour):
    return datetime(2024, 1, 1, hour)


def test_peer_baseline_excludes_the_scored_turbine(check):
    check(
        anomalies.peer_turbine_anomalies,
        [(4, "20240101", "moor", 130, 4, 100, round(math.sqrt(400 / 3), 9))],
        turbine_facts=[
            make_fact(n, power) for n, power in enumerate([90, 90, 110, 110, 130, 900])
        ],
        turbine_register=[(n, " Moor", None, None) for n in range(5)],
    )


def test_trailing_window_spans_exactly_24_hours(check):
    history = [
        make_fact(1, power, f"0{hour}:00")
        for hour, power in enumerate([900, *[90, 110] * 3])
    ]
    check(
        anomalies.trailing_day_anomalies,
        [(7, 1, 123, 6, 100, round(math.sqrt(120), 9))],
        turbine_facts=[
            *history,
            make_fact(1, 123, "01:00", day=2),
            make_fact(1, 121, "01:00", day=2),
        ],
    )


def test_daily_energy_caps_reading_duration_at_one_hour_or_midnight(check):
    readings = [(100, "10:00"), (999, "10:30"), (200, "10:30"), (400, "23:45")]
    check(
        production.daily_energy,
        [(1, date(2024, 1, 1), 1.75, 50 + 200 + 100, 2000, 0.1)],
        turbine_facts=[make_fact(1, *reading) for reading in readings],
        turbine_register=[(1, None, None, "2 MW")],
    )


def test_feature_drift_is_max_distance_between_cdfs(check):
    load_date = date(2024, 2, 1)
    check(
        learning.feature_drift,
        [(load_date, "power_output", 2, 0.25), (load_date, "wind_speed", 3, 0)],
        turbine_facts=[make_fact(1, power) for power in (10, 20, 30, 40)],
        turbine_readings=[
            ("t", 1, 5.0, None, power, load_date) for power in (20, 40, -1)
        ],
    )


def test_backtest_trains_only_on_prior_days(check):
    linear_facts = [
        make_fact(1, 10 * (n % 7) + n % 5, speed=n % 7, direction=n % 5)
        for n in range(100)
    ]
    check(
        learning.regression_backtest,
        [("20240102", 100, 2, 5, 4)],
        turbine_facts=[
            *linear_facts,
            make_fact(1, 50 + 1, day=2),
            make_fact(1, 50 - 7, day=2),
        ],
    )


def test_performance_ratio_compares_same_wind_bin_and_turbine_type(check):
    facts = [
        make_fact(1, 80),
        make_fact(1, 500, speed=9.0),
        make_fact(2, 90),
        make_fact(2, 110, speed=5.4),
        make_fact(3, 7),
    ]
    check(
        production.turbine_performance_ratio,
        [(1, 1, 80, 100, 0.8), (2, 2, 100, 80, 1.25)],
        turbine_facts=facts,
        turbine_register=[
            (1, None, "A", "2MW"),
            (2, None, "a ", "2000kW"),
            (3, None, "A", "3MW"),
        ],
    )


def test_power_ramps_ignore_turbines_that_stop_reporting(check):
    check(
        production.power_ramps,
        [("moor", "rise", 1, at_hour(1), 1, 100, 250, 150)],
        turbine_facts=[
            make_fact(1, 100),
            make_fact(2, 900),
            make_fact(1, 200, "01:00"),
            make_fact(1, 300, "01:59"),
        ],
        turbine_register=[(n, "Moor", None, None) for n in (1, 2)],
    )


def test_adjacent_faults_merge_and_open_outage_includes_later_faults(check):
    faults = [(0, 2, 5), (2, 3, 6), (5, 6, 4), (10, None, 5), (20, 21, 4)]
    check(
        production.turbine_reliability,
        [(1, 5, 3, True, (3 + 1) / 2, (2 + 4) / 2, 5)],
        status_events=[
            (event_id, 1, at_hour(start), end and at_hour(end), "fault", code)
            for event_id, (start, end, code) in enumerate(faults)
        ],
    )


def test_anomaly_confirms_overlapping_events(check):
    events = [(1, 4, "fault"), (2, 5, "FAULT"), (0, 3, None)]
    check(
        anomalies.anomaly_confirmation,
        [
            ("fault", 4, 1, 1, 2, 2, 5400),
            ("unknown", 3, 0, 0, 1, 0, None),
            (None, 3, 0, 0, 0, 0, None),
        ],
        turbine_facts=[
            make_fact(1, 0 if hour == 3 else 100, f"0{hour}:00") for hour in range(8)
        ],
        status_events=[
            (n, 1, at_hour(start), at_hour(end), cause, None)
            for n, (start, end, cause) in enumerate(events)
        ],
    )
