"""The asset register and its changes: current values, SCD2 history and point-in-time lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import parse_timestamp
from gustline.functions.columns import (
    prevent_filter_pushdown,
    alias_columns,
    all_not_null,
)
from gustline.functions.text import (
    parse_capacity_kw,
    normalise_label,
    coalesce_or_unknown,
    trim_to_null,
)
from gustline.schema import ATTRIBUTES, TURBINE, UNKNOWN
from gustline.toolkit.joins import attach
from gustline.toolkit.ordering import (
    last_before,
    next_value,
    with_window_scans,
    sum_before,
)
from gustline.toolkit.scratch import materialize
from gustline.toolkit.skew import build_hot_key_router, apply_with_skew_handling

# Turbines with more changes than this use a forward fill instead of a range join to their versions.
MAX_JOINED_EDITS = 32

_PREVIOUS_VALUES = {f"earlier_{name}": last_before(name) for name in ATTRIBUTES}


def labels(register: DataFrame, attribute: str) -> DataFrame:
    """Return one attribute per registered turbine, cleaned with ``normalise_label``."""
    return register.select("turbine_id", normalise_label(attribute).alias(attribute))


def with_turbine_attribute(
    df: DataFrame, register: DataFrame, attribute: str
) -> DataFrame:
    """Add the turbine's label for one attribute, or ``unknown`` if it is not in the register."""
    return attach(df, labels(register, attribute), TURBINE).fillna({attribute: UNKNOWN})


def turbine_types(register: DataFrame) -> DataFrame:
    """Return the normalized ``manufacturer`` and ``rated_kw`` of each turbine that has both."""
    type_cols = alias_columns(
        manufacturer=F.lower(trim_to_null("manufacturer")),
        rated_kw=F.round(parse_capacity_kw()),
    )
    return register.select("turbine_id", *type_cols).dropna()


def _normalize_attributes(df: DataFrame) -> DataFrame:
    return df.withColumns({name: trim_to_null(name) for name in ATTRIBUTES})


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that have a turbine ID and a timestamp. Null attributes mean unchanged."""
    return _normalize_attributes(
        changes.filter(all_not_null("turbine_id", "changed_at"))
    )


def _latest_values() -> list[Column]:
    """Build aggregates over changes that select the latest non-null value of each attribute."""
    return alias_columns(
        **{
            name: f"max_by({name}, if({name} is null, null, struct(changed_at, change_id)))"
            for name in ATTRIBUTES
        }
    )


def initial_dimension(register: DataFrame) -> DataFrame:
    """Build the current-values dimension before any changes are applied."""
    return register.select(
        "turbine_id",
        *alias_columns(**{name: coalesce_or_unknown(name) for name in ATTRIBUTES}),
        *alias_columns(changes="0L", last_changed_at="cast(null as timestamp_ntz)"),
    )


def updated_dimension_rows(dimension: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the dimension rows to upsert for the changed turbines.

    ``changes`` must hold all ``filter_valid_changes`` rows for those turbines, without duplicates.
    The dimension only supplies attributes that no change sets, so reapplying changes is idempotent.
    """
    updates = changes.groupBy("turbine_id").agg(
        *_latest_values(),
        *alias_columns(changes="count(*)", last_changed_at="max(changed_at)"),
    )
    existing = dimension.selectExpr(
        "turbine_id", f"struct({', '.join(ATTRIBUTES)}) as before"
    )
    return (
        updates.join(existing, "turbine_id", "left")
        .withColumns(
            {name: coalesce_or_unknown(name, f"before.{name}") for name in ATTRIBUTES}
        )
        .drop("before")
    )


def _build_change_log(register: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the valid changes with the register rows, which get a null ``changed_at``."""
    return filter_valid_changes(changes).unionByName(
        _normalize_attributes(register), allowMissingColumns=True
    )


def _collapse_changes_by_time(change_log: DataFrame) -> DataFrame:
    """Merge changes into one row per turbine and ``time``."""
    return change_log.groupBy("turbine_id", *alias_columns(time="changed_at")).agg(
        *_latest_values()
    )


def _build_versions(change_log: DataFrame, hot: bool) -> DataFrame:
    index_scan = {"place": sum_before("1")}
    has_changed = " or ".join(
        f"{name} != ifnull(earlier_{name}, '{UNKNOWN}')" for name in ATTRIBUTES
    )
    filled_attributes = {
        name: coalesce_or_unknown(name, f"earlier_{name}") for name in ATTRIBUTES
    }
    version_starts = (
        with_window_scans(
            _collapse_changes_by_time(change_log),
            TURBINE,
            ["time"],
            _PREVIOUS_VALUES | index_scan,
            hot,
        )
        .filter(f"place = 0 or {has_changed}")
        .select("turbine_id", *alias_columns(**filled_attributes, valid_from="time"))
    )
    version_scans = index_scan | {"valid_to": next_value("valid_from")}
    return with_window_scans(
        version_starts, TURBINE, ["valid_from"], version_scans, hot
    ).selectExpr(
        "turbine_id", "int(place + 1) as version", *ATTRIBUTES, "valid_from", "valid_to"
    )


def build_scd2_versions(register: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD2 history of each turbine's attributes, with a validity period per version."""
    return apply_with_skew_handling(
        _build_change_log(register, changes), TURBINE, _build_versions
    )


def with_attributes_as_of(
    facts: DataFrame,
    register: DataFrame,
    changes: DataFrame,
    max_joined_edits: int = MAX_JOINED_EDITS,
) -> DataFrame:
    """Return each fact's key, turbine and power, with the attributes valid at its timestamp.

    Facts without a valid timestamp get the register's initial values. Turbines with few changes
    use a range join to their versions, which avoids a sort. For the rest, that join would multiply
    facts by changes, so facts and changes are unioned and the attributes are forward-filled.
    """
    measurements = facts.select(
        "record_sid",
        "turbine_id",
        "power_output",
        prevent_filter_pushdown(parse_timestamp()).alias("time"),
    )
    change_log = _build_change_log(register, changes)
    split_hot_keys = build_hot_key_router(change_log, TURBINE, max_joined_edits)
    if split_hot_keys is None:
        return _look_up_versions(measurements, change_log)
    cold_inputs, hot_inputs = zip(
        split_hot_keys(measurements), split_hot_keys(change_log)
    )
    return _look_up_versions(*cold_inputs).union(_forward_fill_attributes(*hot_inputs))


def _look_up_versions(measurements: DataFrame, change_log: DataFrame) -> DataFrame:
    versions = materialize(_build_versions(change_log.repartition(*TURBINE), hot=False))
    join_condition = (
        "(valid_from is null or valid_from <= time) and ifnull(time < valid_to, true)"
    )
    return (
        attach(measurements, versions, TURBINE, where=join_condition)
        .fillna(UNKNOWN, list(ATTRIBUTES))
        .select("record_sid", "turbine_id", "power_output", *ATTRIBUTES)
    )


def _forward_fill_attributes(
    measurements: DataFrame, change_log: DataFrame
) -> DataFrame:
    # Nulls sort first, so facts with a null time come right after the register row, and a change
    # (null record_sid) comes before facts with the same timestamp.
    timeline = measurements.unionByName(
        _collapse_changes_by_time(change_log), allowMissingColumns=True
    )
    filled = with_window_scans(
        timeline,
        TURBINE,
        ["time", "record_sid"],
        _PREVIOUS_VALUES,
        keep="record_sid is not null",
    )
    as_of_attributes = {
        name: coalesce_or_unknown(f"earlier_{name}") for name in ATTRIBUTES
    }
    return filled.select(
        "record_sid", "turbine_id", "power_output", *alias_columns(**as_of_attributes)
    )
