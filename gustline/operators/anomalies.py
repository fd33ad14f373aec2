"""Sigma-rule anomaly detection against daily, trailing 24-hour and peer baselines.

Power output is an anomaly when it is strictly more than ``sigmas`` sample standard deviations from
the baseline mean. A baseline with zero variance flags no anomalies.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import period_start
from gustline.functions.columns import (
    prevent_filter_pushdown,
    null_as_false,
    alias_columns,
    all_not_null,
)
from gustline.functions.measures import is_finite, speed_bin
from gustline.functions.statistics import (
    exceeds_sigma_threshold,
    mean,
    sql_merged_moments,
    stddev,
)
from gustline.operators.dating import with_valid_time
from gustline.operators.register import with_turbine_attribute
from gustline.operators.summaries import power_summary
from gustline.schema import TURBINE, TURBINE_DAY, UNKNOWN
from gustline.settings import DEFAULTS
from gustline.toolkit.joins import attach
from gustline.toolkit.ordering import moments_after, moments_before, with_window_scans
from gustline.toolkit.scratch import materialize
from gustline.toolkit.skew import apply_with_skew_handling

BASELINE_COLUMNS = ("mean_power_output", "stddev_power_output")
MIN_BASELINE_ROWS = 6


def is_anomaly(sigmas: float = DEFAULTS.sigmas) -> Column:
    """Return the sigma-rule predicate for rows that have the ``BASELINE_COLUMNS``."""
    return exceeds_sigma_threshold("power_output", *BASELINE_COLUMNS, sigmas)


def _baseline_aggregates(
    power_expr: str = "power_output", partition_by: Sequence[str] = ()
) -> list[Column]:
    return alias_columns(
        mean_power_output=mean(power_expr, partition_by),
        stddev_power_output=stddev(power_expr, partition_by),
    )


def compute_power_baselines(
    facts: DataFrame, keys: Sequence[str] = TURBINE_DAY
) -> DataFrame:
    """Compute the row count and ``BASELINE_COLUMNS`` per group (turbine and day by default)."""
    return facts.groupBy(*keys).agg(
        *alias_columns(baseline_rows="count(*)"), *_baseline_aggregates()
    )


def with_daily_baseline(facts: DataFrame) -> DataFrame:
    """Join facts with a non-null turbine and day to their daily baseline, which includes them."""
    dated_facts = facts.filter(all_not_null(*TURBINE_DAY))
    return attach(dated_facts, compute_power_baselines(dated_facts), TURBINE_DAY)


def daily_anomalies(
    facts: DataFrame,
    sigmas: float = DEFAULTS.sigmas,
    carry: Sequence[str] = (),
    summary: DataFrame | None = None,
    day: str = "date_key",
    dealt: bool = False,
) -> DataFrame:
    """Return facts whose power is anomalous against their turbine's daily baseline.

    Each fact is part of its own baseline, so at two sigmas a day needs at least six facts for any
    to be flagged.

    Args:
        carry: Additional fact columns to include in the output.
        summary: Precomputed daily ``power_summary`` of the facts, if available. Saves a scan.
        day: Name of the column that identifies the day.
        dealt: Whether the facts are already partitioned by turbine and day. If so, they are
            evaluated without another shuffle.
    """
    keys = ["turbine_id", day]
    dated_facts = facts.filter(all_not_null(*keys))
    daily_stats = (
        power_summary(dated_facts, keys) if summary is None else summary
    ).withColumnRenamed("avg_power_output", "mean_power_output")
    # Only days whose minimum or maximum power breaches the threshold need to be joined.
    candidate_days = daily_stats.filter(
        exceeds_sigma_threshold("min_power_output", *BASELINE_COLUMNS, sigmas)
        | exceeds_sigma_threshold("max_power_output", *BASELINE_COLUMNS, sigmas)
    ).select(*keys, *BASELINE_COLUMNS)
    # The null-safe join in attach would reshuffle pre-partitioned facts.
    with_baseline = (
        dated_facts.join(candidate_days, keys)
        if dealt
        else attach(dated_facts, candidate_days, keys)
    )
    return with_baseline.filter(is_anomaly(sigmas)).select(
        *keys, *carry, "power_output", *BASELINE_COLUMNS
    )


def worst_turbines(
    facts: DataFrame,
    register: DataFrame,
    top_n: int = 3,
    sigmas: float = DEFAULTS.sigmas,
) -> DataFrame:
    """Return the ``top_n`` turbines in each wind farm, ranked by their rate of daily anomalies."""
    aggregates = alias_columns(
        readings="count(*)",
        anomalies="count_if(anomaly)",
        low_anomalies="count_if(anomaly and power_output < mean_power_output)",
        anomaly_rate="count_if(anomaly) / count(*)",
    )
    rates = (
        with_daily_baseline(facts)
        .withColumn("anomaly", is_anomaly(sigmas))
        .groupBy("turbine_id")
        .agg(*aggregates)
        .filter("anomalies > 0")
    )
    # Spark applies the rank limit before the shuffle, so no task receives all of a large farm.
    window_spec = "(partition by location order by anomaly_rate desc, turbine_id)"
    return (
        with_turbine_attribute(rates, register, "location")
        .selectExpr(
            "location", f"row_number() over {window_spec} as place", *rates.columns
        )
        .filter(f"place <= {top_n}")
    )


def iterative_sigma_clip(
    facts: DataFrame, iterations: int = 5, sigmas: float = DEFAULTS.sigmas
) -> DataFrame:
    """Repeat the daily sigma test, excluding earlier anomalies to detect those they masked.

    Returns each clipped fact with the number and baseline of the iteration that removed it.
    """
    fact_columns = ["record_sid", *TURBINE_DAY, "power_output"]
    exceeds_threshold = is_anomaly(sigmas)

    def clip(df: DataFrame, is_skewed: bool) -> DataFrame:
        baseline_exprs = _baseline_aggregates(
            "if(removal is null, power_output, null)", () if is_skewed else TURBINE_DAY
        )
        df = df.selectExpr("*", "null as removal")
        for iteration in range(1, iterations + 1):
            if is_skewed:
                daily_baselines = materialize(
                    df.groupBy(*TURBINE_DAY).agg(*baseline_exprs)
                )
                with_baseline = attach(df, daily_baselines, TURBINE_DAY)
            else:
                with_baseline = df.select("*", *baseline_exprs)
            removal = F.when(
                exceeds_threshold,
                F.expr(
                    f"struct({iteration} as round_no, {', '.join(BASELINE_COLUMNS)})"
                ),
            )
            df = with_baseline.withColumn("removal", F.ifnull("removal", removal)).drop(
                *BASELINE_COLUMNS
            )
        return df.filter(all_not_null("removal")).select(*fact_columns, "removal.*")

    return apply_with_skew_handling(
        facts.filter(all_not_null(*TURBINE_DAY)).select(*fact_columns),
        TURBINE_DAY,
        clip,
    )


def trailing_day_anomalies(
    facts: DataFrame, sigmas: float = DEFAULTS.sigmas, min_rows: int = MIN_BASELINE_ROWS
) -> DataFrame:
    """Return power anomalies against the trailing 24 hours, excluding each fact's own timestamp.

    A sliding window frame would be quadratic in a turbine's daily row count. Instead, the window is
    split into two running aggregates: the start of the fact's day and the rest of the previous day.
    Each fact is exploded into three rows: one to evaluate, one that contributes to its own day's
    baselines and one that contributes to the next day's.
    """
    probe_role, same_day_role, next_day_role = roles = tuple(range(3))
    partial_moments = {
        "today": moments_before(f"if(role = {same_day_role}, power_output, null)"),
        "yesterday": moments_after(f"if(role = {next_day_role}, power_output, null)"),
    }
    time_columns = alias_columns(
        own_date="date(time)", clock=F.col("time") - period_start("time", "1 day")
    )

    def with_partial_moments(df: DataFrame, is_skewed: bool) -> DataFrame:
        exploded = (
            with_valid_time(df)
            .select("turbine_id", *time_columns, "record_sid", "power_output")
            .selectExpr("*", f"explode(array{roles}) as role")
            .selectExpr(
                "* except (own_date)", f"own_date + int(role = {next_day_role}) as date"
            )
        )
        order_by = ["clock", "role", "record_sid"]
        return with_window_scans(
            exploded,
            ["turbine_id", "date"],
            order_by,
            partial_moments,
            is_skewed,
            keep=f"role = {probe_role}",
        )

    power_readings = facts.select(
        "turbine_id", "timestamp", "record_sid", "power_output"
    )
    return (
        apply_with_skew_handling(
            power_readings, TURBINE, with_partial_moments, fan_out=len(roles)
        )
        .withColumn(
            "baseline",
            prevent_filter_pushdown(F.expr(sql_merged_moments("yesterday", "today"))),
        )
        .filter(f"baseline.count >= {min_rows} and baseline.low < baseline.high")
        .selectExpr(
            "record_sid",
            "turbine_id",
            "power_output",
            "baseline.count as baseline_rows",
            "baseline.mean as mean_power_output",
            "sqrt(try_divide(baseline.scatter, baseline.count - 1)) as stddev_power_output",
        )
        .filter(is_anomaly(sigmas))
    )


def peer_anomalies(
    facts: DataFrame,
    register: DataFrame,
    sigmas: float = DEFAULTS.sigmas,
    min_peers: int = 4,
) -> DataFrame:
    """Return turbine-days whose mean power is anomalous against the farm's other turbines that day.

    Leave-one-out statistics are derived from farm-level aggregates, which avoids a pairwise join.
    """
    farm_day_keys = ["location", "date_key"]
    daily_means = power_summary(facts.filter(all_not_null(*TURBINE_DAY))).select(
        *TURBINE_DAY, "avg_power_output"
    )
    with_location = with_turbine_attribute(daily_means, register, "location").filter(
        f"location != '{UNKNOWN}'"
    )
    turbine_days = materialize(with_location)

    def build_peer_stats(condition: str) -> Column:
        value_expr = f"if({condition}, avg_power_output, null)"
        return F.struct(
            *alias_columns(peer_mean=mean(value_expr), peer_stddev=stddev(value_expr))
        )

    # Subtracting out the lowest or highest turbine can cause catastrophic cancellation in the
    # peer variance, so the statistics that exclude each of them are aggregated directly.
    sort_key = "struct(avg_power_output, turbine_id)"
    extremes = turbine_days.groupBy(*farm_day_keys).agg(
        *alias_columns(
            lowest=f"min({sort_key}).turbine_id", highest=f"max({sort_key}).turbine_id"
        )
    )
    aggregates = alias_columns(
        peers="count(*) - 1",
        everyone=build_peer_stats("true"),
        without_lowest=build_peer_stats("turbine_id != lowest"),
        without_highest=build_peer_stats("turbine_id != highest"),
    )
    farm_stats = (
        attach(turbine_days, extremes, farm_day_keys)
        .groupBy(*farm_day_keys, "lowest", "highest")
        .agg(*aggregates)
        .filter(f"peers >= {max(min_peers, 2)}")
    )

    deviation = "(avg_power_output - everyone.peer_mean)"
    sum_sq_deviations = f"pow(everyone.peer_stddev, 2) * peers - pow({deviation}, 2) * (peers + 1) / peers"
    peer_stats_expr = f"""case turbine_id
        when lowest then without_lowest
        when highest then without_highest
        else struct(
            everyone.peer_mean - {deviation} / peers as peer_mean,
            sqrt(({sum_sq_deviations}) / (peers - 1)) as peer_stddev)
        end"""
    return (
        attach(turbine_days, farm_stats, farm_day_keys)
        .selectExpr("*", f"{peer_stats_expr} as others")
        .select(*TURBINE_DAY, "location", "avg_power_output", "peers", "others.*")
        .filter(
            exceeds_sigma_threshold(
                "avg_power_output", "peer_mean", "peer_stddev", sigmas
            )
        )
    )


def wind_baselines(facts: DataFrame, min_rows: int = MIN_BASELINE_ROWS) -> DataFrame:
    """Compute power baselines per turbine and integer wind speed bin, for bins with enough data."""
    binned = facts.withColumn("speed_bin", speed_bin(1.0))
    return compute_power_baselines(binned, ["turbine_id", "speed_bin"]).filter(
        f"baseline_rows >= {min_rows} and stddev_power_output > 0"
    )


def wind_anomalies(
    readings: DataFrame, baselines: DataFrame, sigmas: float = DEFAULTS.sigmas
) -> DataFrame:
    """Return readings whose power is anomalous against their turbine's ``wind_baselines``."""
    valid_readings = readings.filter(is_finite("wind_speed", "power_output"))
    binned = valid_readings.withColumn("speed_bin", speed_bin(1.0))
    return (
        attach(binned, baselines, ["turbine_id", "speed_bin"])
        .filter(is_anomaly(sigmas))
        .select(*readings.columns, *BASELINE_COLUMNS)
    )


def compare_anomaly_flags(
    facts: DataFrame, sigmas: float = DEFAULTS.sigmas
) -> DataFrame:
    """Run the daily sigma test on both ``old_power`` (null for new facts) and ``power_output``.

    Returns the facts flagged by either, with ``was_anomaly``, ``is_anomaly`` and the new baseline.
    """
    baselines = facts.groupBy(*TURBINE_DAY).agg(
        *alias_columns(old_mean=mean("old_power"), old_stddev=stddev("old_power")),
        *_baseline_aggregates(),
    )
    anomaly_flags = {
        "was_anomaly": null_as_false(
            exceeds_sigma_threshold("old_power", "old_mean", "old_stddev", sigmas)
        ),
        "is_anomaly": null_as_false(is_anomaly(sigmas)),
    }
    return (
        attach(facts, baselines, TURBINE_DAY)
        .withColumns(anomaly_flags)
        .filter("was_anomaly or is_anomaly")
        .drop("old_mean", "old_stddev")
    )
