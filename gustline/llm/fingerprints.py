"""Document fingerprints and span comparisons based on polynomial prefix hashes.

A single pass over a text builds its modular prefix array. Any span can then be hashed in constant
time, and the longest common extension of two positions is found by binary search. A fingerprint
stores the full-text hash plus short hashes of increasingly long prefixes and suffixes, so two texts
can be compared from their fingerprints alone. Positions are zero-based code point offsets.

The hashes resist accidental collisions, but are not secure against an attacker who knows the bases.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm import batches
from gustline.llm.frames import array_literal

# A Mersenne prime and three of its primitive roots: three independent hashes of 31 bits each.
MODULUS = 2**31 - 1
BASES = (742_938_285, 950_706_376, 1_343_714_438)

# Prefix and suffix lengths hashed in a fingerprint: 1, 2, 3, then four per doubling.
CHECKPOINT_LENGTHS = (
    1,
    2,
    3,
    *(step << shift for shift in range(29) for step in (4, 5, 6, 7)),
)
_CHECKPOINT_DIGITS = 4

# This many products of a 21-bit code point and a 31-bit power can be summed without 64-bit overflow.
_BLOCK_SIZE = 2048


def _powers(bases: Sequence[int], count: int) -> np.ndarray:
    """Compute the first ``count`` modular powers of each base by repeatedly doubling the table."""
    table = np.ones((len(bases), 1), np.uint64)
    while (n_computed := table.shape[1]) < count:
        multipliers = np.array(
            [[pow(base, n_computed, MODULUS)] for base in bases], np.uint64
        )
        table = np.hstack([table, table * multipliers % MODULUS])
    return table[:, :count]


def _power_tables(exponent: int, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return powers of the bases, or their inverses, for in-block offsets and for whole blocks."""
    offset_powers = _powers(
        [pow(base, exponent, MODULUS) for base in BASES], _BLOCK_SIZE
    )
    return offset_powers, _powers(
        [pow(base, exponent * _BLOCK_SIZE, MODULUS) for base in BASES], n_blocks
    )


class PrefixHashes:
    """Prefix hash arrays for a sequence of code points, using 24 bytes per code point.

    Sums are stored per block and modular reduction is deferred until lookup, so building the arrays
    costs one multiplication and one addition per code point and base.
    """

    def __init__(self, code_points: np.ndarray):
        n_blocks = len(code_points) // _BLOCK_SIZE + 1
        padded = np.zeros(n_blocks * _BLOCK_SIZE, np.uint64)
        padded[1 : len(code_points) + 1] = code_points
        offset_powers, self._of_block = _power_tables(1, n_blocks)
        self._inverse_in_block, self._inverse_of_block = _power_tables(-1, n_blocks)
        self._sums = (
            padded.reshape(1, n_blocks, _BLOCK_SIZE) * offset_powers[:, None, :]
        )
        np.cumsum(self._sums, axis=2, out=self._sums)
        totals = self._sums[:, :, -1] % MODULUS * self._of_block % MODULUS
        self._carries = (np.cumsum(totals, axis=1) - totals) % MODULUS

    def _prefix(self, ends: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(ends, _BLOCK_SIZE)
        partial_sums = self._sums[:, block, offset] % MODULUS * self._of_block[:, block]
        return (self._carries[:, block] + partial_sums) % MODULUS

    def spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return position-independent span hashes, with one row per base."""
        shifted = (
            self._prefix(starts + lengths) + MODULUS - self._prefix(starts)
        ) % MODULUS
        block, offset = np.divmod(starts, _BLOCK_SIZE)
        inverse = (
            self._inverse_of_block[:, block]
            * self._inverse_in_block[:, offset]
            % MODULUS
        )
        return shifted * inverse % MODULUS

    def equal(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Check by hash whether the spans starting at ``left`` and ``right`` are equal."""
        return (self.spans(left, lengths) == self.spans(right, lengths)).all(axis=0)

    def extension(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the longest common extension of two positions in code points, up to ``limits``."""
        low, high = np.zeros_like(limits), limits
        while (low < high).any():
            mid = (low + high + 1) // 2
            matches = self.equal(left, right, mid)
            low = np.where(matches, mid, low)
            high = np.where(matches, high, mid - 1)
        return low


def _build_prefix_index(
    *columns: pa.Array,
) -> tuple[PrefixHashes, np.ndarray, np.ndarray]:
    """Return one prefix index over all texts, plus their starts and lengths (one row per column)."""
    texts = [text or "" for column in columns for text in column.to_pylist()]
    code_points, offsets = batches.code_points(texts)
    shape = (len(columns), -1)
    return (
        PrefixHashes(code_points),
        offsets[:-1].reshape(shape),
        (np.diff(offsets) - 1).reshape(shape),
    )


def _fingerprints(texts: pa.Array) -> pa.Array:
    hashes, (starts,), (lengths,) = _build_prefix_index(texts)
    text_idx, checkpoint_idx = np.nonzero(lengths[:, None] >= CHECKPOINT_LENGTHS)
    span_lengths = np.take(CHECKPOINT_LENGTHS, checkpoint_idx)
    prefix_hashes, suffix_hashes = (
        hashes.spans(span_starts, span_lengths)[0].astype(">u2").tobytes().hex()
        for span_starts in (
            starts[text_idx],
            (starts + lengths)[text_idx] - span_lengths,
        )
    )
    hex_offsets = _CHECKPOINT_DIGITS * batches.lengths_to_offsets(
        np.bincount(text_idx, minlength=len(texts))
    )
    full_hashes = hashes.spans(starts, lengths).T.astype(">u4")
    return pa.array(
        f"{length}:{full_hash.tobytes().hex()}:{prefix_hashes[start:end]}:{suffix_hashes[start:end]}"
        for length, full_hash, (start, end) in zip(
            lengths, full_hashes, pairwise(hex_offsets)
        )
    )


def _extensions(
    left: pa.Array, right: pa.Array, left_start: pa.Array, right_start: pa.Array
) -> pa.Array:
    hashes, starts, lengths = _build_prefix_index(left, right)
    offsets = np.array(
        [column.fill_null(-1).to_numpy() for column in (left_start, right_start)]
    )
    out_of_bounds = ((offsets < 0) | (offsets > lengths)).any(axis=0)
    offsets = np.clip(offsets, 0, lengths)
    match_lengths = hashes.extension(
        *(starts + offsets), (lengths - offsets).min(axis=0)
    )
    return pa.array(match_lengths, mask=out_of_bounds)


def _span_fingerprints(texts: pa.Array, spans: pa.Array) -> pa.Array:
    hashes, (starts,), (lengths,) = _build_prefix_index(texts)
    counts = spans.value_lengths().fill_null(0).to_numpy()
    text_idx = np.repeat(np.arange(len(spans)), counts)
    span_starts, span_ends = (
        field.fill_null(-1).to_numpy() for field in spans.flatten().flatten()
    )
    in_bounds = (
        (span_starts >= 0)
        & (span_starts <= span_ends)
        & (span_ends <= lengths[text_idx])
    )
    span_lengths = (span_ends - span_starts) * in_bounds
    span_hashes = hashes.spans(
        starts[text_idx] + span_starts * in_bounds, span_lengths
    ).T.astype(">u4")
    digests = [
        f"{length}:{digest.tobytes().hex()}"
        for length, digest in zip(span_lengths, span_hashes)
    ]
    values = pa.array(digests, pa.string(), mask=~in_bounds)
    return pa.ListArray.from_arrays(batches.lengths_to_offsets(counts), values)


def fingerprint(text: Column | str) -> Column:
    """Return the text's fingerprint as ``length:full_hash:prefix_hashes:suffix_hashes``.

    Its size is logarithmic in the text length. Equal texts have equal fingerprints, and null is
    treated as an empty string.
    """
    return batches.chunked_arrow_udf(_fingerprints, "string")(text)


def span_fingerprints(text: Column | str, spans: Column | str) -> Column:
    """Return ``length:hash`` for each ``(start, end)`` struct in an array, in O(1) per span.

    Equal fingerprints indicate equal span content, within or across texts. A null or out-of-bounds
    span yields null, and a null array yields an empty array.
    """
    return batches.chunked_arrow_udf(_span_fingerprints, "array<string>")(text, spans)


def longest_common_extension(
    left: Column | str,
    right: Column | str,
    left_start: Column | int = 0,
    right_start: Column | int = 0,
) -> Column:
    """Return the exact number of consecutive matching code points from the given start positions.

    Null texts are treated as empty. The result is null if either position is null or out of bounds.
    """
    starts = (F.lit(start).cast("long") for start in (left_start, right_start))
    return batches.chunked_arrow_udf(_extensions, "long")(left, right, *starts)


def _longest_matching_checkpoint(left: Column, right: Column) -> Column:
    """Binary search for the longest checkpoint length up to which two hash sequences match."""

    def advance(n_matched: Column, step: Column) -> Column:
        n_digits = (n_matched + step) * _CHECKPOINT_DIGITS
        matches = (F.length(left) >= n_digits) & F.startswith(
            right, F.left(left, n_digits)
        )
        return F.when(matches, n_matched + step).otherwise(n_matched)

    steps = [1 << bit for bit in reversed(range(len(CHECKPOINT_LENGTHS).bit_length()))]
    return array_literal([0, *CHECKPOINT_LENGTHS], "array<long>")[
        F.aggregate(F.lit(steps), F.lit(0), advance)
    ]


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate from two fingerprints the fraction of the longer text in a common prefix or suffix.

    Returns 1 for equal texts, including empty ones, and less than 1 otherwise. Texts are compared
    only at checkpoint lengths, so the result is a lower bound with a relative error below 20%.
    """
    left_parts = F.split(left, ":")
    right_parts = F.split(right, ":")
    match_lengths = F.zip_with(
        F.slice(left_parts, 3, 2),
        F.slice(right_parts, 3, 2),
        _longest_matching_checkpoint,
    )
    lengths = [left_parts[0].cast("long"), right_parts[0].cast("long")]
    overlap = F.aggregate(
        match_lengths, F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    capped_overlap = F.least(overlap, *lengths, F.greatest(*lengths) - 1)
    return F.when(left_parts == right_parts, 1.0).when(
        left_parts != right_parts, capped_overlap / F.greatest(*lengths)
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from the full text. Does not shuffle."""
    return documents.withColumn("fingerprint", fingerprint("text"))
