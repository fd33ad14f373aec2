"""Controller status log analysis: outage metrics and attribution of facts to events.

An event covers the half-open interval [start, end) for its turbine; a null end means it is still
open. Events are never range-joined to facts, because many open alarms would make that a cross join.
A sweep over each turbine's timeline is used instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import interval_to_seconds
from gustline.functions.columns import null_as_false, alias_columns, all_not_null
from gustline.functions.text import normalise_label
from gustline.operators.anomalies import is_anomaly, compute_power_baselines
from gustline.operators.dating import with_valid_time
from gustline.schema import TURBINE, TURBINE_DAY
from gustline.settings import DEFAULTS
from gustline.toolkit.joins import attach
from gustline.toolkit.ordering import (
    last_before,
    max_before,
    with_window_scans,
    sum_before,
)
from gustline.toolkit.scratch import materialize
from gustline.toolkit.skew import apply_with_skew_handling

_EPOCH = "timestamp_ntz'1970-01-01'"
_NEVER = "timestamp_ntz'+200000-01-01'"


def normalize_events(events: DataFrame) -> DataFrame:
    """Normalize causes and drop invalid or duplicate events. Open events get a far-future end."""
    normalized_cols = {
        "cause": normalise_label("cause"),
        "ended_at": F.expr(f"ifnull(ended_at, {_NEVER})"),
    }
    is_valid = all_not_null("turbine_id") & F.expr("started_at < ended_at")
    return events.withColumns(normalized_cols).filter(is_valid).distinct()


def _with_previous_max_end(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``reached``: the maximum end time of the preceding events with the same keys."""

    def add_running_max(df: DataFrame, hot: bool) -> DataFrame:
        order_cols = ["started_at", "event_id"]
        return with_window_scans(
            df, keys, order_cols, {"reached": max_before("ended_at")}, hot
        )

    return apply_with_skew_handling(events, keys, add_running_max)


def reliability_metrics(events: DataFrame) -> DataFrame:
    """Compute outage count, MTTR, MTBF and the most frequent initial alarm per turbine.

    Overlapping or adjacent fault events merge into one outage. Open outages are excluded from MTTR.
    """
    faults = materialize(
        _with_previous_max_end(
            normalize_events(events).filter("cause = 'fault'"), TURBINE
        ).withColumn("opens", F.expr("ifnull(started_at > reached, true)"))
    )
    most_frequent_alarms = (
        faults.filter("opens and alarm_code is not null")
        .groupBy("turbine_id", "alarm_code")
        .count()
        .groupBy("turbine_id")
        .agg(
            *alias_columns(
                main_alarm_code="min_by(alarm_code, struct(-count, alarm_code))"
            )
        )
    )
    totals = faults.groupBy("turbine_id").agg(
        *alias_columns(
            alarms="count(*)",
            outages="count_if(opens)",
            still_open=f"max(ended_at) = {_NEVER}",
            first_start="min(started_at)",
            last_start="max(started_at) filter (where opens)",
            last_end="max(ended_at)",
            running="sum(started_at - ifnull(reached, started_at)) filter (where opens)",
        )
    )
    closed_outage_seconds = interval_to_seconds(
        "if(still_open, last_start, last_end) - first_start - running"
    )
    mean_cols = alias_columns(
        mean_repair_hours=F.try_divide(
            closed_outage_seconds / 3600, F.expr("outages - int(still_open)")
        ),
        mean_hours_between=F.try_divide(
            interval_to_seconds("running") / 3600, F.expr("outages - 1")
        ),
    )
    metrics = totals.select("turbine_id", "alarms", "outages", "still_open", *mean_cols)
    return attach(metrics, most_frequent_alarms, TURBINE)


def _with_lookahead_stats(
    counts_by_time: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Add statistics on the turbine's facts at or after each boundary's ``time``.

    These are the counts ``later_readings`` and ``later_anomalies``, and the times ``next_reading``
    and ``next_anomaly``. The scan runs in reverse time order, with facts before boundaries on ties.
    """
    scans = {
        "later_readings": sum_before("readings"),
        "later_anomalies": sum_before("anomalies"),
        "next_reading": last_before("if(readings > 0, time, null)"),
        "next_anomaly": last_before("if(anomalies > 0, time, null)"),
    }

    def scan_timeline(df: DataFrame, hot: bool) -> DataFrame:
        return with_window_scans(
            df, TURBINE, ["age", "is_edge"], scans, hot, keep="is_edge"
        )

    timeline = counts_by_time.selectExpr("*", "false as is_edge").unionByName(
        boundaries.selectExpr("turbine_id", "time", "true as is_edge").distinct(), True
    )
    reverse_timeline = materialize(timeline.selectExpr("*", f"{_EPOCH} - time as age"))
    lookahead = apply_with_skew_handling(
        reverse_timeline, TURBINE, scan_timeline
    ).select("turbine_id", "time", *scans)
    return attach(boundaries, lookahead, ["turbine_id", "time"])


def _event_boundaries(events: DataFrame) -> DataFrame:
    """Return each event's start and both ends of the interval that no earlier event covers.

    An interval's fact count is the count from its start onwards minus the count from its end
    onwards, so ``sign`` is 1 at its start, -1 at its end and 0 at the event's own start. Intervals
    with a null cause represent all causes combined.
    """
    by_cause_and_overall = events.withColumn(
        "cause", F.expr("explode(array(cause, null))")
    )
    boundaries_sql = """stack(3,
        0, if(cause is null, null, started_at),
        1, if(ended_at <= reached, null, greatest(started_at, reached)),
        -1, if(ended_at <= reached, null, ended_at)) as (sign, time)"""
    events_with_max_end = _with_previous_max_end(
        by_cause_and_overall, ["turbine_id", "cause"]
    )
    return events_with_max_end.selectExpr(
        "turbine_id", "cause", "ended_at", boundaries_sql
    ).filter(all_not_null("time"))


def confirm_anomalies(
    facts: DataFrame, events: DataFrame, sigmas: float = DEFAULTS.sigmas
) -> DataFrame:
    """Count covered facts, daily anomalies and the events those anomalies detect, per cause.

    A fact counts once for each cause that covers it. The row with a null cause holds the facts that
    no event covers. Facts without a valid time contribute to daily baselines but are not counted.
    """
    baselines = compute_power_baselines(facts.filter(all_not_null(*TURBINE_DAY)))
    counts_by_time = materialize(
        attach(with_valid_time(facts), baselines, TURBINE_DAY)
        .groupBy("turbine_id", "time")
        .agg(
            *alias_columns(
                readings="count(*)",
                anomalies=F.count_if(null_as_false(is_anomaly(sigmas))),
            )
        )
    )
    # Count uncovered facts by subtracting those covered by any event from the total.
    weight_sql = "if(cause is null, -sign, sign)"
    boundary_stats = _with_lookahead_stats(
        counts_by_time, materialize(_event_boundaries(normalize_events(events)))
    ).selectExpr(
        "cause",
        f"{weight_sql} * later_readings as readings",
        f"{weight_sql} * later_anomalies as anomalies",
        "sign = 0 and next_reading < ended_at as matched",
        "if(sign = 0 and next_anomaly < ended_at, next_anomaly - time, null) as delay",
    )
    total_anomalies = F.lit(counts_by_time.agg(F.sum("anomalies")).first()[0] or 0)
    agg_exprs = alias_columns(
        readings="sum(readings)",
        anomalies="sum(anomalies)",
        anomaly_share=F.try_divide(F.sum("anomalies"), total_anomalies),
        events="count_if(matched)",
        detected_events="count(delay)",
        avg_delay_seconds=F.avg(interval_to_seconds("delay")),
    )
    combined = boundary_stats.unionByName(
        counts_by_time.select("readings", "anomalies"), True
    )
    return combined.groupBy("cause").agg(*agg_exprs).filter("readings > 0")
