"""Means, standard deviations and outlier bounds that are robust to floating-point rounding.

Summing identical doubles introduces rounding error, so their mean can differ slightly from the
value while their standard deviation is zero. A two-sigma test would then flag every row. These
aggregates avoid that by detecting constant groups from their minimum and maximum.
"""

from collections.abc import Sequence
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.functions.columns import sql_double

Number = TypeVar("Number", float, Column)


def _sql_aggregates(
    column: str, partition_by: Sequence[str], *functions: str
) -> list[str]:
    window = f" over (partition by {', '.join(partition_by)})" if partition_by else ""
    return [f"{function}({column}){window}" for function in functions]


def mean(column: str, partition_by: Sequence[str] = ()) -> Column:
    """Return the mean, exact for constant groups. Uses a window if ``partition_by`` is given."""
    min_sql, max_sql, avg_sql = _sql_aggregates(
        column, partition_by, "min", "max", "avg"
    )
    return F.expr(f"if({min_sql} = {max_sql}, {min_sql}, {avg_sql})")


def stddev(column: str, partition_by: Sequence[str] = ()) -> Column:
    """Return the sample standard deviation: null for a single value, 0 for a constant group.

    Uses a window if ``partition_by`` is given.
    """
    min_sql, max_sql, stddev_sql = _sql_aggregates(
        column, partition_by, "min", "max", "stddev_samp"
    )
    return F.expr(
        f"if({min_sql} = {max_sql} and {stddev_sql} is not null, 0, {stddev_sql})"
    )


def exceeds_sigma_threshold(
    column: str, mean_col: str, stddev_col: str, sigmas: float
) -> Column:
    """Flag values strictly more than ``sigmas`` non-zero standard deviations from the mean."""
    margin = f"{sql_double(sigmas)} * {stddev_col}"
    is_outlier = f"{column} > {mean_col} + {margin} or {column} < {mean_col} - {margin}"
    return F.expr(f"{stddev_col} > 0 and not isnan({stddev_col}) and ({is_outlier})")


def iqr_bounds(q1: Number, q3: Number, multiplier: float) -> tuple[Number, Number]:
    """Return the outlier bounds ``multiplier`` interquartile ranges below Q1 and above Q3."""
    margin = multiplier * (q3 - q1)
    return q1 - margin, q3 + margin


def sql_moments(
    count_sql: str, avg_sql: str, m2_sql: str, min_sql: str, max_sql: str
) -> str:
    """Return SQL for a struct of mergeable summary statistics, which is null for an empty set.

    ``m2_sql`` is the sum of squared deviations from the mean, stored in the ``scatter`` field.
    """
    fields = f"{count_sql} as count, {avg_sql} as mean, {m2_sql} as scatter"
    return f"if({count_sql} > 0, struct({fields}, {min_sql} as low, {max_sql} as high), null)"


def sql_merged_moments(a: str, b: str) -> str:
    """Return SQL that merges two summaries (the parallel algorithm of Chan, Golub and LeVeque)."""
    count = f"({a}.count + {b}.count)"
    delta = f"({b}.mean - {a}.mean)"
    merged = sql_moments(
        count,
        f"{a}.mean + {delta} * {b}.count / {count}",
        f"{a}.scatter + {b}.scatter + {delta} * {delta} * {a}.count * {b}.count / {count}",
        f"least({a}.low, {b}.low)",
        f"greatest({a}.high, {b}.high)",
    )
    return f"coalesce({merged}, {a}, {b})"
