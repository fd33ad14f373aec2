"""Queries that detect readings and turbines with anomalous power output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators import anomalies, status
from gustline.operators.cleaning import clean
from gustline.operators.dating import replace_date_with_key, with_date
from gustline.operators.summaries import power_summary
from gustline.schema import TURBINE_DAY
from gustline.sources.datasets import load
from gustline.toolkit.scratch import materialize
from gustline.toolkit.skew import apply_partitioned_by_key


def facts_with_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the turbine-day mean and stddev to each dated fact so any threshold can be applied."""
    return anomalies.with_daily_baseline(load(spark, data_dir, "turbine_facts")).select(
        "record_sid",
        *TURBINE_DAY,
        "power_output",
        F.col("baseline_rows").alias("day_readings"),
        *anomalies.BASELINE_COLUMNS,
    )


def sigma_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts more than two standard deviations from their turbine's daily mean power."""
    return anomalies.daily_anomalies(load(spark, data_dir, "turbine_facts"))


def raw_to_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw readings and detect daily anomalies without persisting intermediate layers."""
    silver = with_date(clean(load(spark, data_dir, "turbine_readings")).survivors)
    keys = ["turbine_id", "date"]

    def detect_anomalies(df: DataFrame, is_partitioned: bool) -> DataFrame:
        daily_summary = materialize(power_summary(df, keys))
        return anomalies.daily_anomalies(
            df,
            carry=["timestamp"],
            summary=daily_summary,
            day="date",
            dealt=is_partitioned,
        )

    # Cleaning spreads each day's readings across partitions, so every scan task reads
    # turbine-days from the whole fleet.
    return replace_date_with_key(
        apply_partitioned_by_key(silver, keys, detect_anomalies)
    )


def sigma_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalies from five daily sigma-clipping passes, each excluding earlier anomalies."""
    return anomalies.iterative_sigma_clip(load(spark, data_dir, "turbine_facts"))


def trailing_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts that deviate from their turbine's trailing 24-hour baseline."""
    return anomalies.trailing_day_anomalies(load(spark, data_dir, "turbine_facts"))


def peer_turbine_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turbine-days that deviate from the other turbines in the same wind farm."""
    return anomalies.peer_anomalies(
        load(spark, data_dir, "turbine_facts"),
        load(spark, data_dir, "turbine_register"),
    )


def anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three turbines with the highest anomaly rate in each wind farm."""
    return anomalies.worst_turbines(
        load(spark, data_dir, "turbine_facts"),
        load(spark, data_dir, "turbine_register"),
    )


def anomaly_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, by cause, anomalies matched to status events and events detected by anomalies."""
    facts = load(spark, data_dir, "turbine_facts")
    return status.confirm_anomalies(facts, load(spark, data_dir, "status_events"))
