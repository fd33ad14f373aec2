"""Streaming anomaly detection: immediately against baselines, or daily after a grace period."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gustline.functions.clock import is_in_dates
from gustline.functions.columns import all_not_null
from gustline.functions.measures import in_range
from gustline.operators.anomalies import daily_anomalies, wind_anomalies
from gustline.operators.dating import replace_date_with_key, with_date, with_date_key
from gustline.operators.loads import first_arrivals
from gustline.schema import DATED_READING_COLUMNS, READING, READING_COLUMNS, TURBINE
from gustline.settings import DEFAULTS, Settings
from gustline.sources.warehouse import KEY_DAY, Table, Warehouse
from gustline.streaming.runner import start
from gustline.tables import BASELINE_COLUMNS, TURBINE_DAY_COLUMNS
from gustline.toolkit.joins import attach, find_existing_keys
from gustline.toolkit.scratch import materialize
from gustline.toolkit.session import run_concurrently

ALERTS = Table(
    "live_alerts",
    READING_COLUMNS | BASELINE_COLUMNS | {"date_key": "string"},
    (KEY_DAY,),
)
ON_TIME_READINGS = Table(
    "live_on_time_readings", DATED_READING_COLUMNS, ("date",), TURBINE
)
LATE_READINGS = Table("live_late_readings", DATED_READING_COLUMNS, ("date",), TURBINE)
FINALIZED_DAYS = Table("live_judged_days", {"up_to": "date"})
DAILY_ANOMALIES = Table(
    "live_daily_anomalies",
    TURBINE_DAY_COLUMNS
    | {"timestamp": "string", "power_output": "double"}
    | BASELINE_COLUMNS,
    (KEY_DAY,),
)


def raise_alerts(
    warehouse: Warehouse,
    readings: DataFrame,
    baselines: DataFrame,
    every: str | None = None,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Write one alert for each distinct reading that deviates from its ``wind_baselines``."""

    def process_batch(batch: DataFrame, _: int) -> None:
        alerts = wind_anomalies(batch.select(*READING), baselines, settings.sigmas)
        warehouse.insert_new(
            ALERTS, with_date_key(alerts.dropDuplicates(list(READING))), READING
        )

    return start(warehouse, ALERTS.name, readings, process_batch, every)


def judge_days(
    warehouse: Warehouse,
    readings: DataFrame,
    every: str | None = None,
    settings: Settings = DEFAULTS,
    grace_days: int = 2,
) -> StreamingQuery:
    """Detect each day's anomalies once, when a load dated more than ``grace_days`` later arrives.

    Progress is tracked by ``load_date``, and the input must arrive in that order. Event time is
    unsuitable because logger clocks can jump by years and would advance a watermark too far.
    Readings that first arrive after the grace period are written to ``LATE_READINGS``.
    """
    power_in_range = in_range("power_output", ranges=settings.ranges)

    def process_batch(batch: DataFrame, _: int) -> None:
        deduplicated = with_date(first_arrivals(batch.filter(power_in_range)))
        incoming = materialize(
            deduplicated.filter(all_not_null("turbine_id", "date")), warehouse.spark
        )
        days, latest_load_date = incoming.selectExpr(
            "collect_set(date)", "max(load_date)"
        ).first()
        last_finalized = _get_last_finalized_day(warehouse)
        is_on_time = f"datediff(load_date, date) <= {grace_days} and {_sql_date_after(last_finalized)}"
        existing = warehouse.read_for_update(ON_TIME_READINGS).filter(
            is_in_dates("date", days)
        )

        def write_late_readings() -> None:
            late = incoming.filter(f"not ({is_on_time})")
            duplicates = find_existing_keys(existing, late, READING)
            warehouse.insert_new(
                LATE_READINGS, attach(late, duplicates, READING, "left_anti"), READING
            )

        def write_on_time_and_finalize() -> None:
            warehouse.insert_new(ON_TIME_READINGS, incoming.filter(is_on_time), READING)
            if latest_load_date:
                cutoff = latest_load_date - timedelta(days=grace_days + 1)
                _finalize_day_range(warehouse, last_finalized, cutoff, settings)

        run_concurrently(
            warehouse.spark, write_late_readings, write_on_time_and_finalize
        )

    return start(warehouse, DAILY_ANOMALIES.name, readings, process_batch, every)


def finalize_open_days(warehouse: Warehouse, settings: Settings = DEFAULTS) -> None:
    """Finalize all pending days. Call only after the ``judge_days`` input has permanently ended."""
    _finalize_day_range(
        warehouse, _get_last_finalized_day(warehouse), date.max, settings
    )


def _get_last_finalized_day(warehouse: Warehouse) -> date | None:
    entries = warehouse.read_for_update(FINALIZED_DAYS).collect()
    return max((entry.up_to for entry in entries), default=None)


def _sql_date_after(day: date | None) -> str:
    return "true" if day is None else f"date > date'{day}'"


def _finalize_day_range(
    warehouse: Warehouse, last_finalized: date | None, cutoff: date, settings: Settings
) -> None:
    if last_finalized is not None and cutoff <= last_finalized:
        return
    in_date_range = (
        f"{_sql_date_after(last_finalized)} and not {_sql_date_after(cutoff)}"
    )
    pending = warehouse.read_for_update(ON_TIME_READINGS).filter(in_date_range)
    anomalies = daily_anomalies(
        pending, settings.sigmas, carry=["timestamp"], day="date"
    )
    warehouse.replace_partitions(DAILY_ANOMALIES, replace_date_with_key(anomalies))
    warehouse.record(FINALIZED_DAYS, [(cutoff,)])
