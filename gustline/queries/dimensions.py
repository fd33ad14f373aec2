"""Queries for dimension tables, surrogate keys and turbine register history."""

from pyspark.sql import DataFrame, SparkSession

from gustline.functions.columns import all_not_null
from gustline.operators import star
from gustline.operators.register import with_attributes_as_of
from gustline.plans import register
from gustline.sources.datasets import load
from gustline.sources.warehouse import Warehouse


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from the distinct dates in the raw timestamps."""
    return star.time_dimension(load(spark, data_dir, "turbine_readings"))


def turbine_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of turbines with readings, adding register attributes where available."""
    readings = load(spark, data_dir, "turbine_readings").filter(
        all_not_null("turbine_id")
    )
    return star.turbine_dimension(readings, load(spark, data_dir, "turbine_register"))


def stable_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign distinct readings consecutive surrogate keys, stable across reruns and clusters."""
    return star.with_stable_keys(load(spark, data_dir, "turbine_readings"))


def fact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 stored facts, ordered by surrogate key."""
    return star.preview(load(spark, data_dir, "turbine_facts"), "record_sid")


def turbine_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current turbine dimension after upserting all register changes."""
    warehouse = Warehouse.temporary(spark)
    register.seed_turbines(warehouse, load(spark, data_dir, "turbine_register"))
    register.apply_register_changes(
        warehouse, load(spark, data_dir, "register_changes")
    )
    return warehouse.read(register.CURRENT_TURBINES)


def turbine_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each turbine's attributes with its validity period (SCD Type 2)."""
    warehouse = Warehouse.temporary(spark)
    register.rebuild_turbine_versions(
        warehouse,
        load(spark, data_dir, "turbine_register"),
        load(spark, data_dir, "register_changes"),
    )
    return warehouse.read(register.TURBINE_VERSIONS)


def facts_with_register_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact to its turbine's attributes as of the measurement time."""
    return with_attributes_as_of(
        load(spark, data_dir, "turbine_facts"),
        load(spark, data_dir, "turbine_register"),
        load(spark, data_dir, "register_changes"),
    )
