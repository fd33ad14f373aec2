"""Rule-based quality filtering for documents and their hosts.

Each document is checked against a few rules. Failures are then counted by host, and each host's
failure rate is shrunk towards a beta prior fitted to all hosts. A mostly low-quality host is blocked
entirely, including documents that pass the rules, while a few failures do not block a small host.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm import batches
from gustline.llm.frames import (
    broadcast_if_small,
    join_lookup,
    unique_column_name,
    expand_struct,
)
from gustline.toolkit.scratch import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Bounds on the prior's effective sample size, in documents. The upper bound lets a host with enough
# data deviate from the prior even when all hosts look alike.
_PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two define the base rules; percentages are integers."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 20
    max_mean_word_length: int = 30
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        """Check whether a measured document is too short or too repetitive."""
        n_words = F.col("n_words")
        too_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        return (n_words < self.min_words) | too_repetitive

    def failed(self) -> Column:
        """Check whether a measured document fails any rule."""
        n_words = F.col("n_words")
        too_many_symbols = (
            100 * F.col("n_symbols") > self.max_symbols_per_100_words * n_words
        )
        words_too_long = F.col("word_chars") > self.max_mean_word_length * n_words
        return self.base_failed() | too_many_symbols | words_too_long


def _count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: batches.Words) -> np.ndarray:
    text_indices = np.repeat(
        np.arange(len(words.bounds) - 1, dtype=np.uint64), np.diff(words.bounds)
    )
    windows = batches.window_hashes(words.hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(
        text_indices[: len(windows)] == text_indices[REPEAT_WINDOW - 1 :]
    )
    keys = windows[starts] + text_indices[starts]
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return _count_per_text(is_repeated, words.bounds)


def _measure(texts: pa.Array) -> pa.Array:
    data, offsets = batches.utf8_bytes(texts)
    words = batches.Words.of(data, offsets)
    word_bytes = np.diff(batches.lengths_to_offsets(words.n_bytes)[words.bounds])
    continuation_bytes = _count_per_text(data & 0xC0 == 0x80, offsets)
    return batches.struct_array(
        n_words=np.diff(words.bounds),
        word_chars=word_bytes - continuation_bytes,
        n_symbols=_count_per_text(
            np.any([data == symbol for symbol in SYMBOLS], axis=0), offsets
        ),
        n_dup_lines=np.array(
            [_count_duplicate_lines(data[a:b].tobytes()) for a, b in pairwise(offsets)]
        ),
        n_repeat_words=_count_repeated_words(words),
    )


def measure_documents(documents: DataFrame) -> DataFrame:
    """Add the metrics used by the quality rules. All are 0 for a null or empty text.

    ``n_words`` counts words split on ASCII whitespace and ``word_chars`` counts their code points.
    ``n_symbols`` counts ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line. ``n_repeat_words`` counts words in 8-grams that occur more than once in the text.
    """
    metrics_udf = batches.chunked_arrow_udf(
        _measure, ", ".join(f"{name} long" for name in MEASURES)
    )
    return expand_struct(documents, metrics_udf(F.col("text")))


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit beta-binomial ``alpha`` and ``beta`` to host failure rates by the method of moments.

    Hosts are weighted equally regardless of size. Sampling variance is subtracted so that noise in
    the rates of small hosts is not mistaken for between-host variance.
    """
    rate = F.col("n_failed") / F.col("n_documents")
    mean, variance, mean_inverse_size = host_stats.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_documents"))
    ).first()
    if mean is None:
        return 1.0, 1.0
    min_strength, max_strength = _PRIOR_STRENGTH
    max_variance = mean * (1 - mean)
    excess_variance = variance - max_variance * mean_inverse_size
    if excess_variance <= 0 or mean_inverse_size == 1:
        strength = max_strength
    else:
        strength = min(
            max((max_variance - variance) / excess_variance, min_strength), max_strength
        )
    return mean * strength, (1 - mean) * strength


def host_verdicts(metrics: DataFrame, host_col: str, rules: QualityRules) -> DataFrame:
    """Return ``n_documents``, ``n_failed``, smoothed ``failure_rate`` and ``blocked`` per ``host``."""
    host_stats = materialize(
        metrics.filter(F.col(host_col).isNotNull())
        .groupBy(F.col(host_col).alias("host"))
        .agg(
            F.count("*").alias("n_documents"),
            F.count_if(rules.failed()).alias("n_failed"),
        )
    )
    alpha, beta = fit_beta_prior(host_stats)
    smoothed_rate = (F.col("n_failed") + alpha) / (F.col("n_documents") + alpha + beta)
    # The prior's last digits depend on summation order. Round so they cannot break a threshold tie.
    rate = F.round(smoothed_rate, 9)
    return host_stats.withColumns(
        {"failure_rate": rate, "blocked": rate > rules.max_host_failure_rate}
    )


def apply_quality_rules(
    documents: DataFrame,
    host_col: str = "source",
    rules: QualityRules = QualityRules(),
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Flag each document based on the quality rules and its host's failure rate.

    Adds the metrics from ``measure_documents``, ``base_failed``, ``rules_failed`` (any rule),
    ``host_failure_rate``, ``host_blocked`` and ``kept`` (passes all rules and its host is not
    blocked). Null and empty texts fail as too short. A document with a null host has a null rate
    and is checked against the rules only. Duplicate rows are counted separately, and a value
    exactly at a threshold passes.

    Args:
        host_col: The column that identifies a document's domain or other origin.
        carry: The input columns to return besides the host (default: all). Omit the text to avoid
            materializing it between the two passes.
    """
    metrics = measure_documents(documents)
    if carry is not None:
        metrics = metrics.select(*dict.fromkeys([*carry, host_col, *MEASURES]))
    metrics = materialize(metrics)
    host_lookup = host_verdicts(metrics, host_col, rules).select(
        F.xxhash64("host"), F.struct("failure_rate", "blocked")
    )
    lookup_col = unique_column_name(metrics, "host")
    joined = join_lookup(
        metrics, F.xxhash64(host_col), broadcast_if_small(host_lookup), lookup_col
    )
    blocked = F.coalesce(F.col(lookup_col)["blocked"], F.lit(False))
    results = {
        "base_failed": rules.base_failed(),
        "rules_failed": rules.failed(),
        "host_failure_rate": F.col(lookup_col)["failure_rate"],
        "host_blocked": blocked,
        "kept": ~rules.failed() & ~blocked,
    }
    return joined.withColumns(results).drop(lookup_col)
