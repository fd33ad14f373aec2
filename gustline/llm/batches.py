"""Vectorised work on Arrow batches of texts inside a task: chunks, words and their hashes."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 19

# The multipliers of the SplitMix64 generator, and its golden-ratio increment.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_SPAN_BYTES = 32


def release_memory() -> None:
    """Hand freed memory back to the system. Workers outlive their tasks and would keep it idle."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_chunk_slices(
    columns: Sequence[pa.Array], max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Cut rows into stretches with about ``max_bytes`` of text. No row is ever divided."""
    sizes = np.ones(len(columns[0]), np.int64)
    for column in columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // max_bytes)) + 1
    return (
        slice(start, stop) for start, stop in pairwise([0, *cuts.tolist(), len(sizes)])
    )


def chunked_arrow_udf(
    function: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """Turn a function of Arrow arrays into a function of columns.

    It is called on chunks, so its working arrays stay in the processor's cache and do not grow
    with Spark's batch size.
    """

    def in_chunks(*columns: pa.Array) -> pa.Array:
        release_memory()
        parts = (
            function(*(column[rows] for column in columns))
            for rows in iter_chunk_slices(columns)
        )
        return pa.concat_arrays(list(parts))

    in_chunks.__name__ = function.__name__
    # The result is repeatable. The mark only keeps Spark from copying the call into a filter.
    return F.arrow_udf(in_chunks, returns).asNondeterministic()


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """One struct for each position of the equally long arrays."""
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


def iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Regroup the batches of a partition that is sorted by integer keys, one batch per key."""
    unfinished: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*unfinished, batch])
        changes = np.any([np.diff(batch[key].to_numpy()) for key in keys], axis=0)
        starts = [0, *(np.flatnonzero(changes) + 1).tolist()]
        yield from (batch[start:stop] for start, stop in pairwise(starts))
        unfinished = [batch[starts[-1] :]]
    yield from (batch for batch in unfinished if batch.num_rows)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values in which every bit affects all others."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive parts of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, each followed by a line feed, and the texts' bounds in them."""
    joined = "\n".join([*texts, ""]).encode("utf-32-le")
    return np.frombuffer(joined, "<u4"), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each followed by a line feed, and the texts' bounds in them."""
    texts = texts.fill_null("").cast(pa.large_binary())
    nothing, line_feed = (pa.scalar(value, texts.type) for value in (b"", b"\n"))
    _, offsets, data = pc.binary_join_element_wise(texts, nothing, line_feed).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, bounds[-1]), bounds


def find_true_runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the longest stretches of true values."""
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of the bytes of each span. Short spans are read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_from = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    first = eight_from[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first + lengths.astype(np.uint64) * _GOLDEN_RATIO_64)
    rest = np.flatnonzero(lengths > 8)
    for done in range(8, _SHORT_SPAN_BYTES, 8):
        left = lengths[rest] - done
        more = eight_from[starts[rest] + done] & _BYTE_MASKS[np.minimum(left, 8)]
        hashes[rest] = mix64(hashes[rest] ^ more)
        rest = rest[left > 8]
    for span in rest:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes, in which their order counts."""
    count = max(len(hashes) - width + 1, 0)
    windows = hashes[:count].copy()
    for step in range(1, width):
        windows *= _GOLDEN_RATIO_64
        windows += hashes[step : step + count]
    return mix64(windows)


@dataclass(frozen=True)
class Words:
    """The words of some texts in a row. A word is a longest stretch without ASCII white space.

    Attributes:
        bounds: Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    hashes: np.ndarray
    n_bytes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, text_bounds: np.ndarray) -> "Words":
        """The words in the result of ``utf8_bytes``."""
        starts, ends = find_true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
        hashes = span_hashes(data, starts, ends - starts)
        return cls(hashes, ends - starts, np.searchsorted(starts, text_bounds))
