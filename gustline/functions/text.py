"""Expressions for cleaning the manually entered strings in the asset list."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.schema import UNKNOWN

_CAPACITY_PATTERN = r"(?i)^(\d+(?:\.\d+)?)([km])w\z"


def trim_to_null(column: str) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return F.expr(f"nullif(trim({column}), '')")


def coalesce_or_unknown(*columns: str) -> Column:
    """Return the first non-null, non-blank value, trimmed, or ``unknown`` if there is none."""
    trimmed = ", ".join(f"nullif(trim({column}), '')" for column in columns)
    return F.expr(f"coalesce({trimmed}, '{UNKNOWN}')")


def normalise_label(column: str) -> Column:
    """Trim and lowercase a label, mapping null and blank values to ``unknown``."""
    return F.lower(coalesce_or_unknown(column))


def parse_capacity_kw(column: str = "capacity") -> Column:
    """Parse strings such as ``2300 kW`` or ``2.3MW`` as kilowatts, or null if unparseable."""
    amount, unit = (
        f"regexp_extract(replace({column}, ' '), r'{_CAPACITY_PATTERN}', {group})"
        for group in (1, 2)
    )
    return F.expr(f"try_cast({amount} as double) * if({unit} in ('m', 'M'), 1000, 1)")
