"""Data quality queries for the raw readings and the stored facts."""

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import loads, quality, sketches, star, timeseries
from gustline.sources.datasets import load


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw readings that fail each of the five quality checks."""
    return quality.build_quality_report(load(spark, data_dir, "turbine_readings"))


def flagged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings that fail a row-level quality check, with a flag for each check."""
    return quality.flag_failures(load(spark, data_dir, "turbine_readings"))


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (turbine, timestamp) keys, whether their values match or conflict."""
    return quality.find_duplicate_keys(load(spark, data_dir, "turbine_readings"))


def turbine_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the quality checks by turbine to find loggers and sensors that need repair."""
    return quality.build_turbine_scorecard(load(spark, data_dir, "turbine_readings"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the readings' arrival lag to help size the lookback window for incremental runs."""
    return loads.lateness_profile(load(spark, data_dir, "turbine_readings"))


def approx_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duplicates per load from approximate distinct counts, avoiding a full shuffle."""
    return sketches.approximate_distinct_readings(
        load(spark, data_dir, "turbine_readings")
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each turbine's readings, relative to its median reporting interval."""
    return timeseries.reporting_gaps(load(spark, data_dir, "turbine_readings"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck wind sensors, whose repeated values pass every range and outlier check."""
    return timeseries.stuck_sensor_runs(load(spark, data_dir, "turbine_readings"))


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored facts' keys against their timestamps and the turbine register."""
    return star.integrity_findings(
        load(spark, data_dir, "turbine_facts"),
        load(spark, data_dir, "turbine_register"),
    )
