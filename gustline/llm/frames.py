"""DataFrame helpers shared by several operators."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def array_literal(values: Sequence, data_type: str) -> Column:
    """Build a single literal from a long list. ``lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(values, separators=(",", ":"))), data_type)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the struct's fields as top-level columns, replacing any with the same names."""
    struct_col = unique_column_name(rows, "fields")
    with_struct = rows.withColumn(struct_col, struct)
    field_names = with_struct.schema[struct_col].dataType.names
    return with_struct.withColumns(
        {name: F.col(struct_col)[name] for name in field_names}
    ).drop(struct_col)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialised, narrow DataFrame and add a broadcast hint if it is small enough.

    Larger tables use a shuffle join, where adaptive query execution handles skewed keys.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_lookup(
    rows: DataFrame, key: Column, table: DataFrame, output_col: str
) -> DataFrame:
    """Left join a ``(key, value)`` lookup table, adding the value (or null) as ``output_col``.

    The join uses null-safe equality, which also lets Spark split skewed join keys.
    """
    lookup_key = unique_column_name(rows, f"key_of{output_col}")
    table = table.toDF(lookup_key, output_col)
    return rows.join(table, key.eqNullSafe(F.col(lookup_key)), "left").drop(lookup_key)


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, label: str, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_examples`` labelled ids, sampled by hash.

    The ids are sampled first and then broadcast, so the corpus is scanned but not shuffled. Rows
    with a null label or id are ignored, and repeated labels or documents are deduplicated.
    """
    sampled_labels = (
        labels.select("doc_id", F.col(label).alias("label"))
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_examples)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    examples = texts.join(F.broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "label"
    )
    return examples.agg(F.min("text").alias("text")).select("text", "label")
