"""Date and time expressions for the timestamp strings written by data loggers.

Loggers record local wall-clock time. UTC offsets in the string are ignored, and results do not
depend on the session time zone or ANSI mode. Unparseable strings return null.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"^\s*(?!0000)\d{4}(?:-\d\d?-\d\d?[ T]|(?:-\d\d?){0,2}\s*\z)"
_TIMESTAMP_PATTERN = (
    r"^\s*((?!0000)\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)"
    r"(?:Z|[+-]\d\d:\d\d)?\s*\z"
)
_DATE_KEY_PATTERN = r"^(?!0000)\d{8}\z"


def parse_date(column: str = "timestamp") -> Column:
    """Parse the leading date of a string. A bare year or year-month resolves to its first day."""
    return F.expr(
        f"if({column} rlike r'{_DATE_PATTERN}', try_cast({column} as date), null)"
    )


def parse_timestamp(column: str = "timestamp") -> Column:
    """Parse a string with a full date and time, including seconds, as ``timestamp_ntz``."""
    # The cast already ignores valid UTC offsets; out-of-range offsets must be stripped first.
    direct_cast = f"try_cast({column} as timestamp_ntz)"
    without_offset = (
        f"try_cast(regexp_extract({column}, r'{_TIMESTAMP_PATTERN}') as timestamp_ntz)"
    )
    return F.expr(
        f"if({column} rlike r'{_TIMESTAMP_PATTERN}', coalesce({direct_cast}, {without_offset}), null)"
    )


def date_key(date_col: str = "date") -> Column:
    """Format a date as a ``yyyyMMdd`` string."""
    numeric_key = (
        f"year({date_col}) * 10000 + month({date_col}) * 100 + dayofmonth({date_col})"
    )
    return F.expr(f"lpad(string({numeric_key}), 8, '0')")


def _sql_date_key_to_iso(key: str) -> str:
    return f"concat_ws('-', substr({key}, 1, 4), substr({key}, 5, 2), substr({key}, 7))"


def day_from_key(key: str = "date_key") -> Column:
    """Parse a ``yyyyMMdd`` key as a date, returning null if it is invalid."""
    parsed = f"try_cast({_sql_date_key_to_iso(key)} as date)"
    return F.expr(f"if({key} rlike r'{_DATE_KEY_PATTERN}', {parsed}, null)")


def matches_date_key(column: str = "timestamp", key: str = "date_key") -> Column:
    """Null-safe check that a string's date matches a key. The standard format skips parsing."""
    fast_path = f"startswith({column}, {_sql_date_key_to_iso(key)} || ' ') and {key} rlike r'{_DATE_KEY_PATTERN}'"
    return F.expr(fast_path) | day_from_key(key).eqNullSafe(parse_date(column))


def period_start(time_col: str, duration: str) -> Column:
    """Return the start of the timestamp's tumbling window, such as ``1 hour`` or ``1 day``."""
    return F.window(time_col, duration)["start"]


def interval_to_seconds(interval: str) -> Column:
    """Convert an interval to fractional seconds."""
    return F.expr(f"double(cast({interval} as decimal(18, 6)))")


def sql_interval(duration: timedelta) -> str:
    """Return the SQL interval literal for a duration."""
    return f"interval {duration // timedelta(microseconds=1)} microseconds"


def is_in_dates(date_col: str, dates: Collection[date | None]) -> Column:
    """Check whether a date column is in ``dates``, in a form that allows partition pruning.

    Include ``None`` in ``dates`` to match null dates.
    """
    literals = ", ".join(f"date'{value}'" for value in sorted(filter(None, dates)))
    predicate = f"{date_col} in ({literals})" if literals else "false"
    return F.expr(f"{predicate} or {date_col} is null" if None in dates else predicate)
