"""Exact quantiles without collecting a large group's values in one task or on the driver.

The quantile ``p`` of ``n`` values is the value at ascending rank ``ceil(p * n)`` (the nearest-rank
method), so it is never interpolated. Spark's built-in exact aggregate holds every distinct value of a
group in one task. That works for small groups, but not for a whole fleet or a high-volume turbine.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.columns import alias_columns, sql_double
from gustline.functions.measures import sql_between
from gustline.toolkit.joins import attach
from gustline.toolkit.ordering import with_window_scans, sum_before, sum_over_key
from gustline.toolkit.scratch import materialize

HISTOGRAM_BINS = 2**17
QUARTILES = {"q1": 0.25, "q3": 0.75}

_ValueRange = tuple[float, float]
_UNBOUNDED_RANGE = (-math.inf, math.inf)


@dataclass(frozen=True)
class _RankTarget:
    """A value to search for, identified by its rank among the values in the range ``span``."""

    span: _ValueRange
    rank: int

    @property
    def found(self) -> bool:
        return self.span[0] == self.span[1]


@dataclass(frozen=True)
class _Histogram:
    """The count, minimum and maximum of each non-empty bin, in ascending order."""

    counts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def narrow(self, target: _RankTarget) -> _RankTarget:
        if target.found:
            return target
        cumulative_counts = np.cumsum(
            np.where(self.lows >= target.span[0], self.counts, 0)
        )
        bin_index = int(np.searchsorted(cumulative_counts, target.rank))
        count_below = int(cumulative_counts[bin_index] - self.counts[bin_index])
        return _RankTarget(
            (float(self.lows[bin_index]), float(self.highs[bin_index])),
            target.rank - count_below,
        )


def _sql_bin(value: str, bin_range: _ValueRange, bins: int) -> str:
    """Build SQL for a bin index that is non-decreasing in the value. Each end of the range gets its own bin."""
    low, high = map(sql_double, bin_range)
    # Halve before subtracting so that even the widest finite range does not overflow.
    half_width = bin_range[1] / 2 - bin_range[0] / 2
    interior_bin = "0"
    if 0 < half_width < math.inf:
        interior_bin = (
            f"floor(({value} / 2 - {low} / 2) / {sql_double(half_width)} * {bins})"
        )
    return (
        f"if({value} <= {low}, -1, if({value} >= {high}, {bins + 1}, {interior_bin}))"
    )


def _compute_histogram(
    df: DataFrame, column: str, bin_ranges: Mapping[_ValueRange, _ValueRange], bins: int
) -> _Histogram:
    """Compute a histogram. ``bin_ranges`` maps each value range to count to the range its bins cover."""
    range_filters = [sql_between(column, *value_range) for value_range in bin_ranges]
    when_clauses = " ".join(
        f"when {range_filter} then {index * (bins + 3)} + {_sql_bin(column, bin_range, bins)}"
        for index, (range_filter, bin_range) in enumerate(
            zip(range_filters, bin_ranges.values())
        )
    )
    bin_stats = (
        df.filter(" or ".join(range_filters))
        .groupBy(*alias_columns(cell=f"case {when_clauses} end"))
        .agg(
            *alias_columns(
                count="count(*)", low=f"min({column})", high=f"max({column})"
            )
        )
        .toArrow()
        .sort_by("low")
    )
    return _Histogram(
        *(bin_stats[name].to_numpy() for name in ("count", "low", "high"))
    )


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    range_hint: tuple[float, float] = _UNBOUNDED_RANGE,
    bins: int = HISTOGRAM_BINS,
) -> list[float] | None:
    """Return exact quantiles of a double column, ignoring null and NaN, or ``None`` if no values remain.

    Each pass builds a fixed-size histogram, and the next pass refines only the bins that contain
    the target ranks, until each has one distinct value. The data is never sorted, and only bin
    counts are shuffled and collected. Fixed-precision sensor data usually needs a single pass.

    Args:
        range_hint: Expected range of most values. A good hint saves a pass; a bad one is harmless.
    """
    histogram = _compute_histogram(df, column, {_UNBOUNDED_RANGE: range_hint}, bins)
    count = int(histogram.counts.sum())
    if count == 0:
        return None
    ranks = [
        max(1, math.ceil(Fraction(str(probability)) * count))
        for probability in probabilities
    ]
    targets = [histogram.narrow(_RankTarget(_UNBOUNDED_RANGE, rank)) for rank in ranks]
    while bin_ranges := {
        target.span: target.span for target in targets if not target.found
    }:
        histogram = _compute_histogram(df, column, bin_ranges, bins)
        targets = [histogram.narrow(target) for target in targets]
    return [target.span[0] for target in targets]


def small_group_quantile(column: str, probability: float) -> Column:
    """Return an exact quantile aggregate for groups that are known to fit in one task."""
    return F.expr(f"percentile_disc({probability}) within group (order by {column})")


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], column: str, skewed: bool = True
) -> DataFrame:
    """Return one row per group and distinct value, with its frequency and cumulative counts.

    ``copies`` counts the rows with that value, ``below`` the rows with a smaller value, and ``total``
    all rows in the group.
    """
    counts_df = df.groupBy(*keys, column).agg(*alias_columns(copies="count(*)"))
    scans = {"below": sum_before("copies"), "total": sum_over_key("copies")}
    return with_window_scans(
        materialize(counts_df) if skewed else counts_df, keys, [column], scans, skewed
    )


def ranked_quantile(column: str, probability: float) -> Column:
    """Return an exact quantile aggregate over the output of ``rank_distinct_values``."""
    ratio = Fraction(str(probability))
    reaches_rank = (
        f"(below + copies) * {ratio.denominator} >= total * {ratio.numerator}"
    )
    return F.expr(f"min(if({reaches_rank}, {column}, null))")


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    skewed: bool = True,
) -> DataFrame:
    """Return one row per group with the named quantiles. The column must not contain null or NaN.

    Args:
        skewed: Pass False only if every group fits in one task, as determined by ``apply_with_skew_handling``.
    """
    source_df = rank_distinct_values(df, keys, column) if skewed else df
    quantile_func = ranked_quantile if skewed else small_group_quantile
    return source_df.groupBy(*keys).agg(
        *(
            quantile_func(column, probability).alias(name)
            for name, probability in probabilities.items()
        )
    )


def with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    skewed: bool = True,
) -> DataFrame:
    """Add each group's quantiles, as defined by ``group_quantiles``, to every row in the group."""
    if skewed:
        return attach(
            df, materialize(group_quantiles(df, keys, column, probabilities)), keys
        )
    window = Window.partitionBy(*keys)
    return df.withColumns(
        {
            name: small_group_quantile(column, p).over(window)
            for name, p in probabilities.items()
        }
    )
