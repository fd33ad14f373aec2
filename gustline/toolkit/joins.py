"""Join helpers for skewed keys and inputs of very different sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Join each row to its single match in ``lookup_df``, using null-safe equality on the keys.

    A window sends all rows of a key to one task. Aggregating and joining back avoids this: Spark
    broadcasts the lookup if it is small enough, and otherwise splits skewed partitions across
    tasks. Skew join optimization only applies when both sides come directly from a shuffle. A plain
    join to an aggregate on the same keys does not meet that condition, but a null-safe join does,
    so use this function even when the keys cannot be null.

    Args:
        where: SQL predicate that selects the single match when the lookup has several rows per key.
    """
    if not join_keys:
        raise ValueError("attach needs at least one key")
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = " and ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases),
        F.expr(f"{join_condition} and ({where})"),
        how,
    )
    return joined_df.drop(*key_aliases.values())


def find_existing_keys(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys in ``existing_df`` that also appear in ``incoming_df``.

    An anti-join directly against the existing rows would shuffle all of them. An anti-join against
    this result only scans them, provided the incoming side is small enough to broadcast.
    """
    return attach(
        existing_df.select(*keys), incoming_df.select(*keys), keys, "left_semi"
    )
