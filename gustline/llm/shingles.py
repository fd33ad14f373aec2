"""Compute word shingle sets, MinHash labels and exact Jaccard similarities within a task."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from gustline.llm import batches

LABEL_DIGITS = 8
DIGIT_BITS = 8

_MATRIX_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct 64-bit hashes of each text's shingles of ``width`` consecutive words.

    A shorter text yields a single shingle, and a text without words yields none.
    """
    words = batches.Words.of(*batches.utf8_bytes(texts))
    window_hashes = batches.window_hashes(words.hashes, width)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(window_hashes[start : end - width + 1])
            sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
        else:
            sets.append(
                batches.window_hashes(words.hashes[start:end], max(end - start, 1))
            )
    return sets


def minhash_labels(sets: list[np.ndarray], n_trees: int, seed: int) -> np.ndarray:
    """Return a 64-bit label per set and tree, whose bytes are eight independent MinHash digits.

    The probability that two sets match on a digit is approximately their Jaccard similarity.
    """
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    is_nonempty = sizes > 0
    starts = batches.lengths_to_offsets(sizes)[:-1][is_nonempty]
    keys = (np.concatenate(sets) >> 32).astype(np.uint32) | 1
    counters = np.arange(n_trees * LABEL_DIGITS, dtype=np.uint64) + np.uint64(
        seed % 2**32 << 32
    )
    multipliers = (batches.mix64(counters + 1) >> 32).astype(np.uint32) | 1

    min_hashes = np.empty((len(multipliers), len(starts)), np.uint32)
    permuted = np.empty_like(keys)
    for row, multiplier in zip(min_hashes, multipliers):
        np.minimum.reduceat(
            np.multiply(keys, multiplier, out=permuted), starts, out=row
        )
    digits = np.zeros((len(sets), len(multipliers)), np.uint8)
    digits[is_nonempty] = batches.mix64(min_hashes.T.astype(np.uint64)).astype(np.uint8)
    return digits.view("<i8")


def jaccard(one: np.ndarray, other: np.ndarray) -> float:
    """Return the exact Jaccard similarity of two sets. At least one must be non-empty."""
    intersection_size = len(np.intersect1d(one, other, assume_unique=True))
    return intersection_size / (len(one) + len(other) - intersection_size)


def jaccard_matrix(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return exact pairwise Jaccard similarities of the sets indexed by ``left`` and ``right``.

    Intersection sizes are computed by multiplying 0/1 incidence matrices in column chunks, using
    only the shingles that occur in at least two sets.
    """
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_idx = np.repeat(np.arange(len(sets)), sizes)[order]
    is_duplicate = np.concatenate([[False], shingles[1:] == shingles[:-1], [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    column_idx = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    set_idx = set_idx[is_shared]

    intersection_sizes = np.zeros((len(left), len(right)))
    n_columns = column_idx[-1] + 1 if len(column_idx) else 0
    chunk_size = max(_MATRIX_CELLS // len(sets), 1)
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(column_idx, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[set_idx[chunk], column_idx[chunk] - start] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes / (sizes[left, None] + sizes[right] - intersection_sizes)
