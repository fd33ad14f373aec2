"""General-purpose helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(**expressions: Column | str) -> list[Column]:
    """Alias each column or SQL expression with its keyword name."""
    return [
        F.expr(f"{value} as `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def sql_double(value: float) -> str:
    """Return SQL for the exact double value, including infinity and NaN."""
    return f"double('{float(value)!r}')"


def all_not_null(*columns: str) -> Column:
    """Check that no column is null. Unlike ``dropna``, this is pushed down to the file scan."""
    return F.expr(" and ".join(f"{column} is not null" for column in columns))


def any_null(*columns: str) -> Column:
    """Check whether any of the columns is null."""
    return F.expr(" or ".join(f"{column} is null" for column in columns))


def null_count(*columns: str) -> Column:
    """Count the nulls across the given columns in each row."""
    return F.expr(" + ".join(f"int({column} is null)" for column in columns))


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be safely negated or stored."""
    return F.ifnull(condition, F.lit(False))


def prevent_filter_pushdown(expression: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so downstream filters do not re-evaluate it.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference in the filter. It does not do this for generator output.
    """
    return F.explode(F.array(expression))
