"""Upsert late-arriving corrections and missing readings into stored facts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import all_not_null
from gustline.functions.measures import in_range
from gustline.operators.dating import with_date_key
from gustline.schema import MEASURES
from gustline.settings import PLAUSIBLE_RANGES, Ranges
from gustline.toolkit.joins import attach
from gustline.toolkit.scratch import materialize

_JOIN_KEYS = ("turbine_id", "timestamp")
_OLD_VALUE_EXPRS = ("record_sid as old_sid", "power_output as old_power")


def is_valid_correction(ranges: Ranges = PLAUSIBLE_RANGES) -> Column:
    """Return a predicate for corrections with non-null join keys and all measures in range."""
    return all_not_null(*_JOIN_KEYS) & in_range(*MEASURES, ranges=ranges)


def latest_corrections(valid_corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction per turbine and timestamp string, by load date then ID."""
    return (
        valid_corrections.groupBy(*_JOIN_KEYS)
        .agg(F.max(F.struct("load_date", "correction_id", *MEASURES)).alias("winner"))
        .select(*_JOIN_KEYS, *(f"winner.{measure}" for measure in MEASURES))
    )


def find_matching_corrections(
    corrections: DataFrame, correction_log: DataFrame
) -> DataFrame:
    """Return the logged corrections that match ``corrections`` on turbine and timestamp."""
    return attach(
        correction_log, corrections.select(*_JOIN_KEYS), _JOIN_KEYS, "left_semi"
    )


def with_corrected_measures(facts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Overwrite each fact's measures with its match from ``latest_corrections``, if any."""
    corrected = corrections.select(*_JOIN_KEYS, F.struct(*MEASURES).alias("corrected"))
    measure_exprs = {
        measure: F.coalesce(f"corrected.{measure}", measure) for measure in MEASURES
    }
    return (
        attach(facts, corrected, _JOIN_KEYS)
        .withColumns(measure_exprs)
        .drop("corrected")
    )


def changed_facts(facts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the facts to update or insert, materialized and without surrogate keys.

    ``corrections`` is the materialized output of ``latest_corrections``. An update applies to every
    fact with the same turbine and timestamp and preserves its date key. ``old_sid`` and
    ``old_power`` hold the previous values and are null for inserts.
    """
    existing = facts.selectExpr(*_JOIN_KEYS, "date_key", *_OLD_VALUE_EXPRS)
    updates = materialize(attach(existing, corrections, _JOIN_KEYS, "inner"))
    inserts = attach(
        corrections, updates.select(*_JOIN_KEYS).distinct(), _JOIN_KEYS, "left_anti"
    )
    return updates.unionByName(
        materialize(with_date_key(inserts)), allowMissingColumns=True
    )


def apply_fact_changes(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changed_facts`` output into the facts. The result has the columns of ``changes``."""
    existing = facts.selectExpr(*_JOIN_KEYS, "date_key", *MEASURES, *_OLD_VALUE_EXPRS)
    updated_sids = changes.filter(all_not_null("old_sid")).select("old_sid")
    return existing.join(updated_sids, "old_sid", "left_anti").unionByName(changes)
