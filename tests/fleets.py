"""Small synthetic test datasets covering data quality issues that are rare in typical data."""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gustline.sources.datasets import DATASET_TABLES

HEADER = "timestamp,turbine_id,wind_speed,wind_direction,power_output"
HOT_TURBINE_ID = 7

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_TURBINES = (-3, 0, 1, 2, 3, 4, 5, 2**62)
_EDGE_CASE_MEASURES = (
    None,
    None,
    math.nan,
    math.inf,
    -math.inf,
    -99.0,
    32767.0,
    -0.0,
    0.0,
    100.0,
    360.0,
)
_EDGE_CASE_TIMESTAMPS = (
    "",
    " ",
    "CLOCK_UNSET",
    "2024",
    "2024-3",
    "2024-03 x",
    "2024-3-9 7:00",
    "2024-02-30 00:00:00",
    "2024-03-09 24:00:00",
    "2024-03-09 23:59:60",
    "2024-03-09x",
    "\t2024-03-09 10:00:00\n",
    "2024-03-09T23:30:00-05:00",
    "2024-03-09T23:59:59.999999Z",
    "2024-03-09 10:00:00.1234567",
    "2024-03-10 02:30:00",
    "1969-12-31 23:30:00",
    "1582-10-10 12:00:00",
    "2000-01-01 00:00:00",
    "9999-12-31 20:30:00",
    "1710000000",
    "２024-03-09",
    "\U0001f32c wind",
)
_EDGE_CASE_DATE_KEYS = (
    None,
    "",
    "2024039",
    "20240230",
    "19991231",
    " 20240309",
    "2024-03-09",
    "é",
)


def write_dataset(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each dataset table as Parquet; tables missing from ``tables`` are written empty."""
    for name, columns in DATASET_TABLES.items():
        schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
        )
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_measures(
    rng: random.Random, speed: float | None = None
) -> tuple[float, float, float]:
    speed = round(rng.weibullvariate(8, 2), 2) if speed is None else speed
    power = (
        min(2000.0, 1.5 * speed**3) * rng.gauss(1, 0.08) if rng.random() > 0.04 else 0.0
    )
    return speed, round(rng.gauss(220, 70) % 360, 1), power


def _generate_timeline(rng: random.Random, start: datetime) -> list[tuple]:
    """Generate four days of (time, turbine, speed, direction, power) rows.

    The data is skewed: a third of the rows come from one turbine within a single hour.
    """
    rows = []
    for turbine_id in _TURBINES:
        time = start
        while time < start + timedelta(days=4):
            is_sensor_stuck = turbine_id == 1 and 3 <= time.hour < 12
            speed, direction, power = _generate_measures(
                rng, 2.0 if is_sensor_stuck else None
            )
            is_curtailed = turbine_id == 2 and time < start + timedelta(hours=40)
            rows.append(
                (time, turbine_id, speed, direction, 1500.1 if is_curtailed else power)
            )
            time += timedelta(
                minutes=rng.choices((30, 150, 420, 480), (60, 1, 1, 1))[0]
            )
    for step in range(len(rows) // 2):
        time = start + timedelta(days=1, hours=5, milliseconds=step // 2 * 1500)
        speed = 1.0 if step % 200 < 120 else round(rng.uniform(9, 9.49), 2)
        rows.append((time, HOT_TURBINE_ID, *_generate_measures(rng, speed)))
    return rows


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for time, turbine_id, *measures in _generate_timeline(rng, datetime(2024, 3, 8)):
        raw_timestamp = (
            time.isoformat(" ")
            if rng.random() > 0.05
            else rng.choice((*_EDGE_CASE_TIMESTAMPS, None))
        )
        if rng.random() < 0.08:
            edge_values = _EDGE_CASE_MEASURES if turbine_id in (3, 4) else (None, -99.0)
            measures[rng.randrange(3)] = rng.choice(edge_values)
        if turbine_id == 5:
            measures[1] = None
        load_date = time.date() + timedelta(
            days=rng.choices((1, 2, 3, -1), (40, 2, 2, 1))[0]
        )
        row = (raw_timestamp, turbine_id if rng.random() > 0.01 else None, *measures)
        rows.append((*row, min(load_date, date(2024, 3, 12))))
        if rng.random() < 0.05:
            rows.append((*row, rng.choice((rows[-1][-1], date(2024, 3, 12)))))
    return rows + [rows[5]] * (len(rows) // 2)


def _generate_facts(rng: random.Random) -> list[tuple]:
    timeline = _generate_timeline(rng, datetime(2023, 12, 30))
    keys = [
        -(2**63),
        2**63 - 1,
        *rng.sample(range(-(10**6), 10**12), len(timeline) - 2),
    ]
    rows = []
    for key, (time, turbine_id, *measures) in zip(keys, timeline):
        raw_timestamp = (
            time.isoformat(" ")
            if rng.random() > 0.03
            else rng.choice(_EDGE_CASE_TIMESTAMPS)
        )
        date_key = (
            f"{time:%Y%m%d}"
            if rng.random() > 0.03
            else rng.choice(_EDGE_CASE_DATE_KEYS)
        )
        rows.append((key, turbine_id, *measures, raw_timestamp, date_key))
    return rows


def _generate_corrections(rng: random.Random, facts: list[tuple]) -> list[tuple]:
    target_keys = [(fact[5], fact[1]) for fact in rng.sample(facts, 60)]
    target_keys += [(raw_timestamp, 99) for raw_timestamp in _EDGE_CASE_TIMESTAMPS] + [
        (None, 1),
        ("2024-01-01", None),
    ]
    target_keys += [(f"2024-01-01 {hour:02}:10:00", 1) for hour in range(8)]
    rows = []
    for correction_id in rng.sample(range(1000), 160):
        measures = list(_generate_measures(rng))
        if rng.random() < 0.2:
            measures[rng.randrange(3)] = rng.choice((*_EDGE_CASE_MEASURES, 5000.0))
        rows.append(
            (
                correction_id,
                *rng.choice(target_keys),
                *measures,
                date(2024, 2, rng.randint(1, 3)),
            )
        )
    return rows + rows[:10]


def _generate_register_changes(rng: random.Random) -> list[tuple]:
    timestamps = [
        datetime(2023, 12, 30) + timedelta(hours=hours) for hours in range(0, 96, 1)
    ]
    rows = [
        (
            change_id,
            rng.choice(
                (HOT_TURBINE_ID, HOT_TURBINE_ID, HOT_TURBINE_ID, 1, -3, 404, None)
            ),
            rng.choice((*timestamps, *timestamps[29:30] * 20, None)),
            rng.choice((None, None, " ", "North Moor", " north moor ", "unknown")),
            rng.choice((None, None, "", "Éole", "Éole ")),
            rng.choice((None, None, None, "2 MW", "tbd")),
        )
        for change_id in rng.sample(range(500), 120)
    ]
    return rows + rows[:10] + [(501, 405, timestamps[0], None, " ", None)]


def _generate_status_events(rng: random.Random) -> list[tuple]:
    """Generate many short alarms in the skewed hour, plus overlapping, adjacent and open events."""
    rows = []
    for event_id in rng.sample(range(5000), 900):
        turbine_id = rng.choice((*_TURBINES[:5], 404, None, *[HOT_TURBINE_ID] * 20))
        is_hot = turbine_id == HOT_TURBINE_ID
        base_time, step = (
            (datetime(2023, 12, 31, 5), 3) if is_hot else (datetime(2023, 12, 30), 1800)
        )
        start = base_time + timedelta(
            seconds=step * rng.randrange(1200 if is_hot else 200)
        )
        end = start + timedelta(seconds=step * rng.randint(-1, 6))
        if turbine_id in (0, 1) and rng.random() < 0.1:
            end = None
        cause = rng.choice(("fault", "fault", "fault", " Fault ", "warning", " ", None))
        recorded_start = start if rng.random() > 0.02 else None
        rows.append(
            (
                event_id,
                turbine_id,
                recorded_start,
                end,
                cause,
                rng.choice((None, -1, 7, 8)),
            )
        )
    return rows + rows[:30]


def _generate_csv_files(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    lines_by_date: dict[date, list[str]] = {}
    for time, *fields in _generate_timeline(rng, datetime(2024, 3, 14)):
        lines_by_date.setdefault(time.date(), []).append(
            ",".join(map(str, (time, *fields)))
        )
    day1, day2, day3, day4 = lines_by_date.values()
    # Synthetic CSV lines, deliberately malformed.
    recoverable_lines = [
        '"2024-03-14 01:10:00","+1","7,5",n/a,"1.2e+2","gearbox, hot"',
        " 2024-03-14 01:20:00 ,003, NaN ,nan,  5.  ",
        "noise,4,Inf,-Inf,NaN",
        '2024-03-14 01:30:00,88,"",,32767',
        "2031-01-01 00:00:00,89,5,5,-Inf",
    ]
    corrupt_lines = [
        HEADER,
        "2024-03-14 01:",
        "x,12.0,1,1,1",
        "x, 12,1,1,1",
        ",1,1,1,1",
        "# restart",
        ",,",
    ]
    regular_files = [
        "\n".join([HEADER, *day1, "", *recoverable_lines, *day1[:9]]) + "\n",
        "\r\n".join(["\N{BYTE ORDER MARK}" + HEADER, *day2, " "]),
        "\n".join(["", " \t", HEADER.upper().replace(",", ", "), *day3]),
        "\n".join(["time,unit,ws,wd,kw", *day4]),
    ]
    regular_files += [regular_files[3], "", None, HEADER, HEADER, "\n\n"]
    dumps = [
        "\r\n".join(
            [
                "",
                HEADER,
                day1[0],
                "",
                *corrupt_lines,
                f"x,{2**63},1,1,1",
                day1[1],
                corrupt_lines[1],
            ]
        ),
        "\n".join(
            ["timestamp,turbine_id,wind_direction,wind_speed,power_output", *day2[:5]]
        ),
        "\n".join(day3[:5]),
        HEADER.replace(",", ";") + "\n2024-03-14 01:00:00;1;3,88;35,7;46,3",
        regular_files[3],
        None,
    ]

    def build_file_rows(contents: list[str | None], first_day: int) -> list[tuple]:
        return [
            (index - 1, "a/b *?: é.csv", date(2024, 3, first_day + index % 6), content)
            for index, content in enumerate(contents)
        ]

    return build_file_rows(regular_files, 15), build_file_rows(dumps, 13)


def generate_edge_case_fleet(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate a fleet dataset with a hot turbine, a heavily duplicated row and edge-case values."""
    rng = random.Random(seed)
    facts = _generate_facts(rng)
    regular_files, dumps = _generate_csv_files(rng)
    return {
        "turbine_readings": _generate_readings(rng),
        "turbine_facts": facts,
        "reading_corrections": _generate_corrections(rng, facts),
        "reading_files": regular_files,
        "logger_dumps": dumps,
        "register_changes": _generate_register_changes(rng),
        "status_events": _generate_status_events(rng),
        "turbine_register": [
            (0, "North Moor", "Éole", "2 MW"),
            (1, " north moor", "éole ", "2000kW"),
            (2, "NORTH MOOR ", "ÉOLE", "2.0004 mw"),
            (3, "North Moor", "Éole", "0 kW"),
            (4, "North Moor", " ", "2 MW"),
            (5, "Unknown", "Éole", "tbd"),
            (HOT_TURBINE_ID, "North Moor", "Éole", " 2 000 KW"),
            (2**62, None, None, None),
            (77, "Idle Hill", "Other", "2. MW"),
        ],
    }
