"""Pack document pieces into training sequences using first-fit decreasing bin packing.

Pieces are hash-partitioned into groups of a fixed expected size, and each is packed independently.
A random group has the same length distribution as the corpus, so this is nearly as efficient as
packing globally, while the work per task does not grow with the corpus or with any one source.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.batches import release_memory
from gustline.toolkit.scratch import materialize


class TournamentTree:
    """Tracks the remaining capacity of bins. Each internal node holds the maximum of its subtree."""

    def __init__(self, n_bins: int, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin that fits, in O(log n), and return the bin and offset."""
        remaining = self._room
        if length > remaining[1]:
            raise ValueError(f"No bin has room for an item of length {length}")
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < length)
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= length
        while node > 1:
            node //= 2
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items first-fit in the given order and return their bin indices and offsets."""
    bins = TournamentTree(len(lengths), capacity)
    placements = np.array([bins.place(length) for length in lengths], np.int64).reshape(
        -1, 2
    )
    return placements[:, 0], placements[:, 1]


def pack_pieces(
    pieces: DataFrame, max_tokens: int, group_size: int = 4096, seed: int = 0
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, packing contiguously from offset 0.

    Pieces need ``doc_id``, ``start`` and a ``length`` of at most ``max_tokens``. Ties on length are
    broken by id and start, so the result does not depend on partitioning. Duplicate pieces and
    those with a null id are packed like any other. Sequence ids are not consecutive.

    Args:
        group_size: The expected number of pieces that are packed together.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    n_groups = pieces.count() // group_size + 1
    longest_first = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("start", "ascending"),
    ]

    def pack_group(table: pa.Table) -> pa.Table:
        release_memory()
        sorted_pieces = pa.Table.from_struct_array(table["piece"]).sort_by(
            longest_first
        )
        bins, offsets = first_fit(sorted_pieces["length"].to_pylist(), max_tokens)
        sequence_ids = bins * n_groups + table["group"][0].as_py()
        columns = [sorted_pieces.to_struct_array(), sequence_ids, offsets]
        return pa.table(columns, names=["piece", "sequence_id", "offset"])

    group = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "start", "length"), F.lit(n_groups)
    )
    with_group = pieces.select(group.alias("group"), F.struct("*").alias("piece"))
    output_template = with_group.selectExpr(
        "piece", "bigint(null) as sequence_id", "bigint(null) as offset"
    )
    packed = with_group.groupBy("group").applyInArrow(
        pack_group, output_template.schema
    )
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, max_tokens: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence. Requires the ``ids`` column.

    Returns ``sequence_id``, ``n_tokens``, the ``pieces`` in order, and the ``ids`` padded to
    ``max_tokens``. Sequences whose length is a power of two are left unpadded.
    """
    parts = F.struct("offset", "doc_id", "start", "length", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(parts)).alias("parts"),
    )
    n_pads = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        max_tokens - F.col("n_tokens")
    )
    padding = F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), n_pads.cast("int"))
    content = F.array_join(F.transform("parts", lambda part: F.hex(part["ids"])), "")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        F.unhex(F.concat(content, padding)).alias("ids"),
    )
