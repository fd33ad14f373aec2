"""Track turbine activity through each turbine's latest reading and reporting sessions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.functions.clock import date_key, period_start
from gustline.functions.columns import alias_columns
from gustline.functions.measures import is_finite
from gustline.operators.dating import with_valid_time
from gustline.schema import TURBINE, TURBINE_DAY
from gustline.sources.warehouse import KEY_DAY, Table, Warehouse
from gustline.streaming.runner import (
    BATCH_COLUMN,
    aggregate_incrementally,
    upsert_streaming_aggregate,
)

SESSION_GAP_MINUTES = 150

LATEST_READINGS = Table(
    "live_latest_readings",
    {
        "turbine_id": "bigint",
        "last_time": "timestamp_ntz",
        "last_power_output": "double",
        "last_load_date": "date",
        "readings": "bigint",
    },
)
DAILY_SESSIONS = Table(
    "live_daily_sessions",
    {
        "turbine_id": "bigint",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "readings": "bigint",
        "date_key": "string",
    }
    | BATCH_COLUMN,
    (KEY_DAY,),
)


def track_latest_readings(
    warehouse: Warehouse, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each turbine's latest reading by event time, so late data cannot overwrite a newer one."""
    latest_df = (
        with_valid_time(readings.filter(is_finite("power_output")))
        .groupBy(*TURBINE)
        .agg(
            *alias_columns(
                latest="max(struct(time, load_date, power_output))", readings="count(*)"
            )
        )
        .selectExpr(
            "turbine_id",
            "latest.time as last_time",
            "latest.power_output as last_power_output",
            "latest.load_date as last_load_date",
            "readings",
        )
    )
    return upsert_streaming_aggregate(
        warehouse, LATEST_READINGS, latest_df, TURBINE, every
    )


def get_turbine_status(
    warehouse: Warehouse, max_lag: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Return the latest readings, flagged ``silent`` if more than ``max_lag`` behind the fleet's newest."""
    latest_df = warehouse.read(LATEST_READINGS)
    max_event_time = latest_df.select(F.max("last_time")).scalar()
    return latest_df.withColumn(
        "silent", max_event_time - F.col("last_time") > F.lit(max_lag)
    )


def merge_intervals(
    intervals_df: DataFrame, keys: Sequence[str], gap_minutes: int
) -> DataFrame:
    """Merge each key's intervals that overlap or are less than ``gap_minutes`` apart.

    Each source produces at most one interval per ``gap_minutes``, so a turbine's window partition
    is bounded by the time range, regardless of its sampling rate.
    """
    window = f"partition by {', '.join(keys)} order by session_start, session_end"
    prev_max_end = f"max(session_end) over ({window} rows between unbounded preceding and 1 preceding)"
    is_new_session = f"ifnull(session_start - {prev_max_end} >= interval {gap_minutes} minutes, true)"
    session_aggs = alias_columns(
        session_start="min(session_start)",
        session_end="max(session_end)",
        readings="sum(readings)",
    )
    return (
        intervals_df.selectExpr("*", f"{is_new_session} as opens")
        .selectExpr("*", f"count_if(opens) over ({window}) as session_no")
        .groupBy(*keys, "session_no")
        .agg(*session_aggs)
        .drop("session_no")
    )


def track_sessions(
    warehouse: Warehouse,
    readings: DataFrame,
    every: str | None = None,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> StreamingQuery:
    """Sessionize readings per turbine and day, splitting on gaps of at least ``gap_minutes``.

    A late row can merge two existing sessions. Sessions are split at midnight so that a batch only
    touches its own dates, however long a turbine has been reporting. Spark's session windows would
    send all of a turbine's rows to one task, so rows are pre-aggregated into ``gap_minutes`` buckets.
    """

    def merge_sessions(intervals_df: DataFrame) -> DataFrame:
        return merge_intervals(intervals_df, TURBINE_DAY, gap_minutes)

    def sessionize_batch(batch_df: DataFrame) -> DataFrame:
        bucket_keys = alias_columns(
            date_key=date_key("time"),
            slot=period_start("time", f"{gap_minutes} minutes"),
        )
        session_aggs = alias_columns(
            session_start="min(time)", session_end="max(time)", readings="count(*)"
        )
        return merge_sessions(
            with_valid_time(batch_df).groupBy(*TURBINE, *bucket_keys).agg(*session_aggs)
        )

    return aggregate_incrementally(
        warehouse, DAILY_SESSIONS, readings, sessionize_batch, merge_sessions, every
    )


def get_reporting_sessions(
    warehouse: Warehouse, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return daily sessions merged across midnight. Use the same gap as for ``track_sessions``."""
    return merge_intervals(warehouse.read(DAILY_SESSIONS), TURBINE, gap_minutes)
