"""Deterministically shuffle documents into shards of equal row counts with a Feistel permutation.

Documents are numbered in id order and the row numbers are permuted. The mapping between a row
number and its shard and slot is computed arithmetically in both directions, so no lookup table is
stored and no task ever holds a whole shard.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.batches import chunked_arrow_udf, mix64, struct_array
from gustline.llm.frames import expand_struct
from gustline.llm.id_order import IdRanges, with_row_numbers

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class ShardLayout:
    """An invertible mapping from ``n_rows`` row numbers to ``(shard, slot)`` positions."""

    n_rows: int
    n_shards: int
    seed: int = 0

    def __post_init__(self) -> None:
        if self.n_shards < 1:
            raise ValueError("There must be at least one shard")

    def place(self, row_numbers: ArrayLike) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and slot of each row number."""
        slots, shards = np.divmod(
            self._walk(row_numbers, self._encipher), self.n_shards
        )
        return shards.astype(np.int32), slots

    def row_at(self, shards: ArrayLike, slots: ArrayLike) -> np.ndarray:
        """Return the row number at each ``(shard, slot)`` position."""
        return self._walk(
            np.asarray(slots, np.int64) * self.n_shards + shards, self._decipher
        )

    def _walk(
        self, numbers: ArrayLike, cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Cycle-walk the cipher until each value is below ``n_rows`` (under 4 steps on average)."""
        values = np.array(numbers, np.int64, ndmin=1).view(np.uint64)
        if (values >= self.n_rows).any():
            raise ValueError(f"The layout has only {self.n_rows} rows")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = cipher(values[pending])
            pending = pending[values[pending] >= self.n_rows]
        return values.view(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        return self._network(values, self._keys())

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        return self._network(values, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(b"%d" % self.seed).digest(8 * _FEISTEL_ROUNDS), "<u8"
        )

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = ((self.n_rows - 1).bit_length() + 1) // 2
        half_mask = np.uint64((1 << half_bits) - 1)
        left = values >> half_bits
        right = values & half_mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right ^ key) & half_mask)
        return (right << half_bits) | left


def assign_shards(documents: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` (position in the shard), each contiguous from 0.

    Shard sizes differ by at most one row. The result depends on the rows and the seed, not on file
    layout, partitioning or cluster size. Rows with null ids are numbered first. Rows with duplicate
    ids get distinct numbers, with ties broken by text, and heavily duplicated ids are split across
    tasks. With fewer rows than shards, the last shards are empty.
    """
    ranges = IdRanges.of(documents)
    layout = ShardLayout(sum(ranges.sizes), n_shards, seed)

    def assign_positions(row_numbers: pa.Array) -> pa.Array:
        shards, slots = layout.place(row_numbers.to_numpy())
        return struct_array(shard=shards, slot=slots)

    numbered_docs = with_row_numbers(documents, ranges, "row_number")
    return expand_struct(
        numbered_docs,
        chunked_arrow_udf(assign_positions, "shard int, slot long")(
            F.col("row_number")
        ),
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with file name order matching slot order."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
