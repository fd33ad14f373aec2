"""A character 4-gram language model trained on the full corpus.

Characters are mapped to 32 symbols, so the model is a dense 4 MB table regardless of corpus size.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm import batches
from gustline.llm.frames import text_or_empty

ORDER = 4
SYMBOL_BITS = 5
N_SYMBOLS = 1 << SYMBOL_BITS
CONTEXT_MASK = N_SYMBOLS ** (ORDER - 1) - 1

# Symbols 1-26 are a-z. All other letters are hashed into three buckets starting at OTHER_LETTER.
BOUNDARY = 0
OTHER_LETTER = 27
DIGIT = 30
SIGN = 31
_SPECIAL_CHARS = "@$€£*|+"
_TABLE_SIZE = 0x10000


def char_to_symbol(char: str) -> int:
    """Map a lowercase character to its symbol. Whitespace and punctuation are word boundaries."""
    if "a" <= char <= "z":
        return ord(char) - ord("a") + 1
    category = unicodedata.category(char)[0]
    if category in "LM":
        return OTHER_LETTER + ord(char) % 3
    return DIGIT if category == "N" else SIGN if char in _SPECIAL_CHARS else BOUNDARY


def symbol_table() -> np.ndarray:
    """Build the symbol lookup table for the Unicode BMP. Higher code points use the last entry."""
    return np.array(
        [char_to_symbol(chr(code_point)) for code_point in range(_TABLE_SIZE)], np.uint8
    )


def is_letter(symbols: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the symbols that represent letters."""
    return (symbols != BOUNDARY) & (symbols < DIGIT)


@dataclass(frozen=True)
class CharacterModel:
    """``costs[context << SYMBOL_BITS | symbol]`` is the negative log probability of the symbol."""

    costs: np.ndarray
    symbols: np.ndarray

    def row_costs(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's negative log-likelihood. The first three symbols are context only."""
        windows = np.lib.stride_tricks.sliding_window_view(rows, ORDER, axis=1)
        return self.costs[windows @ N_SYMBOLS ** np.arange(ORDER)[::-1]].sum(axis=1)


def count_ngrams(
    texts: Sequence[str], symbol_lookup: np.ndarray, counts: np.ndarray
) -> None:
    """Add the 4-grams of the lowercased texts to ``counts``, excluding any that span two texts."""
    padding = " " * (ORDER - 1)
    code_points, offsets = batches.code_points(
        [padding + text.lower() for text in texts]
    )
    symbols = symbol_lookup.take(code_points, mode="clip").astype(np.int32)
    ngrams = symbols[: 1 - ORDER].copy()
    for i in range(1, ORDER):
        ngrams <<= SYMBOL_BITS
        ngrams |= symbols[i : i + len(ngrams)]
    np.add.at(counts, ngrams, 1)
    np.subtract.at(counts, ngrams[offsets[1:-1, None] - np.arange(1, ORDER)].ravel(), 1)


def smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Convert n-gram counts to negative log probabilities using Witten-Bell interpolation.

    Contexts with more distinct continuations give more weight to the lower-order model.
    """
    probabilities = np.full((1, N_SYMBOLS), 1 / N_SYMBOLS)
    for context_length in range(ORDER):
        ngram_counts = counts.reshape(-1, N_SYMBOLS**context_length, N_SYMBOLS).sum(
            axis=0
        )
        lower_order = np.tile(
            probabilities, (len(ngram_counts) // len(probabilities), 1)
        )
        n_distinct = np.maximum(
            np.count_nonzero(ngram_counts, axis=1, keepdims=True), 1
        )
        probabilities = (ngram_counts + n_distinct * lower_order) / (
            ngram_counts.sum(axis=1, keepdims=True) + n_distinct
        )
    return -np.log(probabilities).astype(np.float32).ravel()


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Train the model on every 4-gram in the corpus. An empty corpus gives a uniform model.

    Each task emits one count per distinct 4-gram, and the driver collects at most 32 ** 4 totals.
    """
    symbol_lookup = symbol_table()

    def count_partition_ngrams(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_SYMBOLS**ORDER, np.int64)
        for batch in record_batches:
            for chunk in batches.iter_chunk_slices(batch.columns):
                count_ngrams(batch["text"][chunk].to_pylist(), symbol_lookup, counts)
        ngram_ids = np.flatnonzero(counts)
        yield pa.record_batch({"gram": ngram_ids, "count": counts[ngram_ids]})

    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(count_partition_ngrams, "gram long, count long")
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(N_SYMBOLS**ORDER)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return CharacterModel(smoothed_costs(counts), symbol_lookup)
