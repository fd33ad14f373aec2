"""Queries that run individual cleaning steps and report their effect on the raw readings."""

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import cleaning, imputation, outliers, sketches, timeseries
from gustline.settings import Settings
from gustline.sources.datasets import load


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate readings. Readings that differ in any field are kept."""
    return imputation.deduplicate_readings(load(spark, data_dir, "turbine_readings"))


def impute_turbine_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings and impute missing measures with the turbine's all-time mean."""
    return imputation.impute_turbine_means(load(spark, data_dir, "turbine_readings"))


def impute_invalid_as_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings and impute missing or invalid measures with the mean of valid values."""
    return imputation.impute_invalid_values(load(spark, data_dir, "turbine_readings"))


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's exact fleet-wide quartiles, IQR bounds and retained row count."""
    return cleaning.iqr_bounds_report(
        cleaning.clean(load(spark, data_dir, "turbine_readings"))
    )


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide quartiles and IQR bounds of the raw measures in a single scan."""
    return sketches.approximate_fences(load(spark, data_dir, "turbine_readings"))


def iqr_filter_power_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings with an IQR filter on power only, keeping outlying or missing wind values."""
    power_only = Settings(outlier_measures=("power_output",))
    return cleaning.clean(
        load(spark, data_dir, "turbine_readings"), power_only
    ).survivors


def turbine_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare power outliers under per-turbine and fleet-wide IQR bounds."""
    return outliers.turbine_and_fleet_outliers(
        load(spark, data_dir, "turbine_readings")
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-turbine row counts from bronze through each cleaning step to silver."""
    return cleaning.cleaning_funnel_report(load(spark, data_dir, "turbine_readings"))


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each turbine's power to a common hourly grid, interpolating short gaps."""
    return timeseries.hourly_power(load(spark, data_dir, "turbine_readings"))
