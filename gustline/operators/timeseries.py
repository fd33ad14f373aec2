"""Per-turbine time series analyses: gaps, consecutive runs, hourly resampling and energy."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import period_start, interval_to_seconds, sql_interval
from gustline.functions.columns import alias_columns, all_not_null, sql_double
from gustline.functions.measures import in_range, is_finite
from gustline.functions.text import parse_capacity_kw
from gustline.operators.dating import with_valid_time
from gustline.operators.imputation import deduplicate_readings
from gustline.schema import TURBINE
from gustline.settings import DEFAULTS, PLAUSIBLE_RANGES, Ranges
from gustline.toolkit.joins import attach
from gustline.toolkit.ordering import collapse_runs, next_value, with_window_scans
from gustline.toolkit.quantiles import small_group_quantile, with_quantiles
from gustline.toolkit.skew import deduplicate_rows, apply_with_skew_handling

MAX_HOLD = timedelta(hours=1)


def _intervals_for_skewed_turbines(times: DataFrame) -> DataFrame:
    """Pair each distinct ``gap_start`` with the turbine's next one as ``gap_end``.

    Avoids a large per-turbine sort by windowing over 10-minute blocks, whose size is bounded by the
    timestamp resolution. Only the first and last row of each block enter the per-turbine window,
    so its size is bounded by the time range.
    """
    block_window = "over (partition by turbine_id, block order by gap_start)"
    turbine_window = "over (partition by turbine_id order by gap_start)"
    intervals = times.withColumn(
        "block", period_start("gap_start", "10 minutes")
    ).selectExpr(
        "turbine_id",
        "gap_start",
        f"lead(gap_start) {block_window} as gap_end",
        f"lag(gap_start) {block_window} is null as opens",
    )
    cross_block_intervals = (
        intervals.filter("opens or gap_end is null")
        .selectExpr("*", f"lead(gap_start) {turbine_window} as next")
        .filter("gap_end is null")
        .selectExpr("turbine_id", "gap_start", "next as gap_end")
    )
    return intervals.drop("opens").union(cross_block_intervals)


def reporting_gaps(readings: DataFrame, median_multiplier: int = 3) -> DataFrame:
    """Find gaps longer than ``median_multiplier`` times the turbine's median reporting interval."""

    def with_median_interval(df: DataFrame, is_skewed: bool) -> DataFrame:
        times = with_valid_time(df).selectExpr("turbine_id", "time as gap_start")
        times = deduplicate_rows(times) if is_skewed else times.distinct()
        if is_skewed:
            pairs = _intervals_for_skewed_turbines(times)
        else:
            pairs = with_window_scans(
                times,
                TURBINE,
                ["gap_start"],
                {"gap_end": next_value("gap_start")},
                is_skewed,
            )
        intervals = pairs.filter(all_not_null("gap_end")).selectExpr(
            "*", "gap_end - gap_start as step"
        )
        if not is_skewed:
            return with_quantiles(intervals, TURBINE, "step", {"usual": 0.5}, is_skewed)
        # The aggregate keeps a count per distinct interval. Intervals sum to the turbine's time
        # range, so cardinality is low: at most about 250,000 for a year at millisecond resolution.
        medians = intervals.groupBy(*TURBINE).agg(
            small_group_quantile("step", 0.5).alias("usual")
        )
        return attach(intervals, medians, TURBINE)

    durations = alias_columns(
        gap_seconds=interval_to_seconds("step"),
        usual_seconds=interval_to_seconds("usual"),
    )
    return (
        apply_with_skew_handling(
            readings.select("turbine_id", "timestamp"), TURBINE, with_median_interval
        )
        .filter(f"step > usual * {median_multiplier}")
        .select("turbine_id", "gap_start", "gap_end", *durations)
    )


def hourly_power(
    readings: DataFrame, max_empty_hours: int = 6, ranges: Ranges = PLAUSIBLE_RANGES
) -> DataFrame:
    """Compute mean power per turbine and hour, linearly interpolating short gaps."""
    hourly = (
        with_valid_time(
            deduplicate_readings(
                readings.filter(in_range("power_output", ranges=ranges))
            )
        )
        .groupBy("turbine_id", period_start("time", "1 hour").alias("hour_start"))
        .agg(*alias_columns(readings="count(*)", power_output="avg(power_output)"))
        .selectExpr(
            "*", "unix_date(date(hour_start)) * 24 + hour(hour_start) as hour_no"
        )
    )

    # Window over fixed-size blocks of hours. The first hours of each block are also copied into
    # the previous block, so the overlap covers the longest gap that can be interpolated.
    max_distance = max_empty_hours + 1
    own_block, overlap_block = (
        f"floor((hour_no - {offset}) / {100 * max_distance})"
        for offset in (0, max_distance)
    )
    block_window = "(partition by turbine_id, block order by hour_no)"
    deltas = (
        hourly.selectExpr(
            "*", f"explode(sequence({overlap_block}, {own_block})) as block"
        )
        .selectExpr(
            "*",
            f"lead(hour_no) over {block_window} - hour_no as distance",
            f"lead(power_output) over {block_window} - power_output as rise",
        )
        .filter(f"block = {own_block}")
    )

    hours_to_fill = f"if(distance <= {max_distance}, distance - 1, 0)"
    return deltas.selectExpr(
        "*", f"explode(sequence(0, {hours_to_fill})) as ahead"
    ).selectExpr(
        "turbine_id",
        "if(ahead = 0, hour_start, hour_start + ahead * interval 1 hour) as hour_start",
        "if(ahead = 0, readings, 0) as readings",
        "if(ahead = 0, power_output, power_output + rise * ahead / distance) as power_output",
    )


def stuck_sensor_runs(
    readings: DataFrame,
    measure: str = "wind_speed",
    min_readings: int = 6,
    min_duration: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Find long runs of consecutive readings in which a sensor reports exactly the same value."""

    def find_runs(df: DataFrame, is_skewed: bool) -> DataFrame:
        values = with_valid_time(df).drop("timestamp")
        values = deduplicate_rows(values) if is_skewed else values.distinct()
        same_value = f"earlier.{measure} = later.{measure}"
        return collapse_runs(
            values, TURBINE, ["time", measure], same_value, is_skewed, min_readings
        )

    valid_readings = readings.filter(is_finite(measure)).select(
        "turbine_id", "timestamp", measure
    )
    return (
        apply_with_skew_handling(valid_readings, TURBINE, find_runs)
        .filter(f"last_row.time - first_row.time >= {sql_interval(min_duration)}")
        .selectExpr(
            "turbine_id",
            "first_row.time as run_start",
            "last_row.time as run_end",
            f"first_row.{measure} as {measure}",
            "length as readings",
        )
    )


def low_power_episodes(
    facts: DataFrame,
    low_power_kw: float = DEFAULTS.low_power_kw,
    max_gap: timedelta = timedelta(hours=2),
    min_readings: int = 3,
) -> DataFrame:
    """Find continuous low-power periods, with wind statistics to separate outages from low wind."""
    within_max_gap = f"later.time - earlier.time <= {sql_interval(max_gap)}"
    wind_aggregates = {
        "speed_sum": ("sum", "wind_speed"),
        "max_wind_speed": ("max", "wind_speed"),
    }

    def find_runs(df: DataFrame, is_skewed: bool) -> DataFrame:
        return collapse_runs(
            with_valid_time(df).drop("timestamp"),
            TURBINE,
            ["time", "record_sid"],
            f"earlier.low and later.low and {within_max_gap}",
            is_skewed,
            min_readings,
            wind_aggregates,
        )

    is_low = f"power_output < {sql_double(low_power_kw)} as low"
    flagged_facts = facts.selectExpr(
        "turbine_id", "timestamp", "record_sid", "wind_speed", is_low
    )
    return (
        apply_with_skew_handling(flagged_facts, TURBINE, find_runs)
        .filter("first_row.low")
        .selectExpr(
            "first_row.record_sid as first_sid",
            "turbine_id",
            "first_row.time as episode_start",
            "last_row.time as episode_end",
            "length as readings",
            "speed_sum / length as avg_wind_speed",
            "max_wind_speed",
        )
    )


def with_hours_held(facts: DataFrame, max_hold: timedelta = MAX_HOLD) -> DataFrame:
    """Return the facts that have a valid timestamp, adding ``date`` and ``hours_held``.

    Each power value is held constant until the turbine's next fact, capped at ``max_hold`` and at
    midnight. When facts share a timestamp, all but the one with the highest key get zero hours.
    """

    def with_next_time(df: DataFrame, is_skewed: bool) -> DataFrame:
        timestamped = with_valid_time(df).drop("timestamp")
        return with_window_scans(
            timestamped,
            TURBINE,
            ["time", "record_sid"],
            {"next_time": next_value("time")},
            is_skewed,
        )

    hold_duration = (
        f"least(least(next_time, whole_day.end) - time, {sql_interval(max_hold)})"
    )
    return (
        apply_with_skew_handling(facts, TURBINE, with_next_time)
        .withColumn("whole_day", F.window("time", "1 day"))
        .withColumns(
            {
                "date": F.expr("date(time)"),
                "hours_held": interval_to_seconds(hold_duration) / 3600,
            }
        )
        .drop("next_time", "whole_day")
    )


def daily_energy(
    facts: DataFrame, register: DataFrame, max_hold: timedelta = MAX_HOLD
) -> DataFrame:
    """Compute energy, coverage and capacity factor per turbine-day using ``with_hours_held``."""
    power_readings = facts.select(
        "turbine_id", "timestamp", "record_sid", "power_output"
    )
    daily_totals = (
        with_hours_held(power_readings, max_hold)
        .groupBy("turbine_id", "date")
        .agg(
            *alias_columns(
                covered_hours="sum(hours_held)",
                energy_kwh="sum(power_output * hours_held)",
            )
        )
    )
    capacities = register.select(
        "turbine_id", F.nullifzero(parse_capacity_kw()).alias("capacity_kw")
    )
    return attach(daily_totals, capacities, TURBINE).selectExpr(
        "*", "energy_kwh / (capacity_kw * covered_hours) as capacity_factor"
    )
