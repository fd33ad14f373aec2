"""Compute row numbers and next-row values in ``doc_id`` order with one shuffle of the documents.

The id column is scanned first to build balanced ranges and count their rows. Each range is then
sorted in its own task. Null ids sort first, and ties are broken by a hash of the text. If a skewed
id has too many rows for one task, the rows are instead sorted and materialised in even partitions.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.frames import array_literal, unique_column_name
from gustline.toolkit.ordering import with_row_number
from gustline.toolkit.skew import get_max_key_rows

_SAMPLE_PER_RANGE = 64
_MAX_SAMPLE = 1_000_000


def _id_sort_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))


@dataclass(frozen=True)
class IdRanges:
    """The minimum id and row count of each id range, with at most one range per shuffle partition.

    Attributes:
        hot: Whether any range is oversized, for example because many rows share an id or have none.
    """

    firsts: list[int]
    sizes: list[int]
    hot: bool

    @classmethod
    def of(cls, documents: DataFrame) -> "IdRanges":
        """Choose range boundaries from a sample, then compute each range's exact minimum and size."""
        ids = documents.select(_id_sort_key().alias("doc_id"))
        n_partitions = int(
            documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sample_size = min(n_partitions * _SAMPLE_PER_RANGE, _MAX_SAMPLE)
        sampled = ids.filter(
            F.xxhash64("doc_id") % (ids.count() // sample_size + 1) == 0
        )
        sample = sorted(
            sampled.distinct().limit(2 * sample_size).toArrow()["doc_id"].to_pylist()
        )
        boundaries = sample[:: len(sample) // n_partitions + 1]
        range_stats = ids.groupBy(_find_range_index(boundaries)).agg(
            F.min("doc_id"), F.count("doc_id")
        )
        ranges = sorted(range_stats.collect())
        lower_bounds = [min_id for _, min_id, _ in ranges]
        sizes = [size for _, _, size in ranges]
        skew_threshold = max(
            2 * sum(sizes) / n_partitions, get_max_key_rows(documents.sparkSession)
        )
        return cls(lower_bounds, sizes, any(size > skew_threshold for size in sizes))


def _find_range_index(lower_bounds: list[int]) -> Column:
    """Binary search sorted ``lower_bounds`` for the index of the last one <= the id, or 0 if none."""
    starts = array_literal(lower_bounds, "array<long>")
    steps = [1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))]
    return F.aggregate(
        array_literal(steps, "array<int>"),
        F.lit(0),
        lambda index, step: F.when(
            F.get(starts, index + step) <= _id_sort_key(), index + step
        ).otherwise(index),
    )


def _add_row_numbers_by_slice(documents: DataFrame, output_col: str) -> DataFrame:
    """Add row numbers using a salted sort key, so even duplicate rows can span partitions."""
    salted = documents.select(
        F.struct("*").alias("document"),
        _id_sort_key().alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.monotonically_increasing_id().alias("salt"),
    )
    numbered = with_row_number(salted, ["doc_id", "text_hash", "salt"], "number")
    with_number = F.col("document").withField(output_col, F.col("number") - 1)
    return numbered.select(with_number.alias("document")).select("document.*")


def with_row_numbers(
    documents: DataFrame, ranges: IdRanges, output_col: str
) -> DataFrame:
    """Add consecutive, zero-based row numbers in ``doc_id`` order."""
    if ranges.hot:
        return _add_row_numbers_by_slice(documents, output_col)
    range_col = unique_column_name(documents, "range")
    range_window = Window.partitionBy(range_col).orderBy(
        _id_sort_key(), F.xxhash64("text")
    )
    range_offsets = array_literal([0, *accumulate(ranges.sizes)], "array<long>")
    return (
        documents.withColumn(range_col, _find_range_index(ranges.firsts))
        .repartitionById(max(len(ranges.firsts), 1), range_col)
        .withColumn(
            output_col,
            range_offsets[F.col(range_col)] + F.row_number().over(range_window) - 1,
        )
        .drop(range_col)
    )


def with_next_text(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``next_text`` in id order, wrapping around at the end.

    The first document of each range is also copied to the previous range to avoid a second pass.
    """
    rows = documents.selectExpr("doc_id", "doc_id as own_id", "text")
    ranges = IdRanges.of(rows)
    if ranges.hot:
        rows = with_row_numbers(rows, ranges, "doc_id")
        ranges = IdRanges.of(rows)
    lower_bounds = ranges.firsts
    n_partitions = max(len(ranges.firsts), 1)
    is_range_start = _id_sort_key() == F.get(
        array_literal(lower_bounds, "array<long>"), F.col("range")
    )
    replica_offsets = F.when(is_range_start, F.lit([0, 1])).otherwise(F.lit([0]))
    range_window = Window.partitionBy("range").orderBy(
        "visitor", _id_sort_key(), F.xxhash64("text")
    )
    return (
        rows.withColumn("range", _find_range_index(lower_bounds))
        .withColumn("visitor", F.explode(replica_offsets))
        .withColumn(
            "range", F.pmod(F.col("range") - F.col("visitor"), F.lit(n_partitions))
        )
        .repartitionById(n_partitions, "range")
        .withColumn("next_text", F.lead("text").over(range_window))
        .filter("visitor = 0")
        .selectExpr("own_id as doc_id", "text", "next_text")
    )
