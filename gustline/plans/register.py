"""Keep the turbine dimension in sync with changes to the asset register."""

from pyspark.sql import DataFrame

from gustline.operators.register import (
    filter_valid_changes,
    updated_dimension_rows,
    initial_dimension,
    build_scd2_versions,
)
from gustline.schema import (
    ATTRIBUTE_COLUMNS,
    REGISTER_CHANGE_COLUMNS,
    REGISTER_COLUMNS,
    TURBINE,
)
from gustline.sources.warehouse import Table, Warehouse
from gustline.toolkit.joins import attach
from gustline.toolkit.scratch import materialize, scratch_scope

CURRENT_TURBINES = Table(
    "gold_dim_turbine_current",
    REGISTER_COLUMNS | {"changes": "bigint", "last_changed_at": "timestamp_ntz"},
)
REGISTER_EDITS = Table("silver_register_edits", REGISTER_CHANGE_COLUMNS)
TURBINE_VERSIONS = Table(
    "gold_dim_turbine_versions",
    {"turbine_id": "bigint", "version": "int"}
    | ATTRIBUTE_COLUMNS
    | {"valid_from": "timestamp_ntz", "valid_to": "timestamp_ntz"},
)


def seed_turbines(warehouse: Warehouse, register: DataFrame) -> None:
    """Seed the current-state (SCD Type 1) turbine dimension from the asset register."""
    warehouse.replace(CURRENT_TURBINES, initial_dimension(register))


def apply_register_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Upsert register changes into the current-state turbine dimension.

    Each change is logged once, and affected turbines are recomputed from their full change history.
    A late-arriving change therefore cannot overwrite a newer one, and duplicates have no effect.
    """
    valid_changes = filter_valid_changes(changes).distinct()
    warehouse.insert_new(REGISTER_EDITS, valid_changes, ["change_id"])
    affected_turbines = valid_changes.select(*TURBINE).distinct()
    change_history = attach(
        warehouse.read(REGISTER_EDITS), affected_turbines, TURBINE, "left_semi"
    )
    upserts = updated_dimension_rows(
        warehouse.read_for_update(CURRENT_TURBINES), change_history
    )
    with scratch_scope(warehouse.spark):
        warehouse.merge(CURRENT_TURBINES, materialize(upserts), TURBINE)


def rebuild_turbine_versions(
    warehouse: Warehouse, register: DataFrame, changes: DataFrame
) -> None:
    """Rebuild the SCD Type 2 dimension from the asset register and its full change history."""
    warehouse.replace(TURBINE_VERSIONS, build_scd2_versions(register, changes))
