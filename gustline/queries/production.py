"""Turbine production queries: by day, calendar period, wind conditions and peer group."""

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import (
    maintenance,
    power_curves,
    ramps,
    sketches,
    status,
    summaries,
    timeseries,
)
from gustline.plans.incremental import POWER_SKETCHES, store_power_sketches
from gustline.sources.datasets import load
from gustline.sources.warehouse import Warehouse


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max, mean and standard deviation of power per turbine and day."""
    return summaries.power_summary(load(spark, data_dir, "turbine_facts"))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up power by manufacturer for each month, quarter and year, with totals."""
    return summaries.calendar_rollup(
        load(spark, data_dir, "turbine_facts"),
        load(spark, data_dir, "turbine_register"),
    )


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy, hours of data coverage and capacity factor per turbine and day."""
    return timeseries.daily_energy(
        load(spark, data_dir, "turbine_facts"),
        load(spark, data_dir, "turbine_register"),
    )


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency, mean speed and mean power per wind farm and direction sector."""
    return summaries.wind_rose(
        load(spark, data_dir, "turbine_readings"),
        load(spark, data_dir, "turbine_register"),
    )


def power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each turbine's measured power by wind-speed bin."""
    return power_curves.measured_curve(load(spark, data_dir, "turbine_facts"))


def power_curve_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's power curve after iteratively removing outliers (stops and spikes)."""
    return power_curves.normal_curve(load(spark, data_dir, "turbine_facts"))


def turbine_performance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each turbine's output with same-type peers by wind-speed bin to detect wear."""
    return power_curves.performance_ratios(
        load(spark, data_dir, "turbine_facts"),
        load(spark, data_dir, "turbine_register"),
    )


def low_power_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive low-power readings, with wind speed statistics for each."""
    return timeseries.low_power_episodes(load(spark, data_dir, "turbine_facts"))


def downtime_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute downtime in usable wind, availability and lost energy per turbine and day."""
    facts_df = load(spark, data_dir, "turbine_facts")
    return maintenance.downtime_losses(
        facts_df, load(spark, data_dir, "turbine_register")
    )


def power_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each wind farm's ten steepest hourly ramps up and down, which the grid must balance."""
    facts_df = load(spark, data_dir, "turbine_facts")
    return ramps.steepest_ramps(facts_df, load(spark, data_dir, "turbine_register"))


def turbine_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each turbine's outages: MTTR, MTBF and the most frequent first alarm."""
    return status.reliability_metrics(load(spark, data_dir, "status_events"))


def wind_vane_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each turbine's wind direction with the rest of its farm to find misaligned vanes."""
    return maintenance.vane_offsets(
        load(spark, data_dir, "turbine_facts"),
        load(spark, data_dir, "turbine_register"),
    )


def approx_power_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each wind farm's power percentiles using only the stored per-load sketches."""
    warehouse = Warehouse.temporary(spark)
    store_power_sketches(
        warehouse,
        load(spark, data_dir, "turbine_readings"),
        load(spark, data_dir, "turbine_register"),
    )
    return sketches.power_percentiles(warehouse.read(POWER_SKETCHES))
