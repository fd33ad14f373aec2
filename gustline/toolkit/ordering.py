"""Skew-tolerant running totals, lag/lead lookups, run detection and row numbering.

Non-skewed keys use plain windows. A window would sort a hot key in a single task, so hot keys are
range-partitioned on the keys *and* the order columns, which splits them into evenly sized slices
regardless of the data distribution. The same windows then run within each slice, and a second
window, over one row per key and slice, propagates results across slice boundaries.

The keys and order columns together must uniquely identify a row: pre-aggregate or add a tie-breaker.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import alias_columns
from gustline.functions.statistics import sql_merged_moments, sql_moments
from gustline.toolkit.joins import attach
from gustline.toolkit.scratch import materialize
from gustline.toolkit.skew import estimate_num_partitions

# SQL builders: (keys, order columns) -> window spec, and (value, window spec) -> window expression.
_WindowFrame = Callable[[Sequence[str], Sequence[str]], str]
_WindowFunction = Callable[[str, str], str]


def _window_spec(keys: Sequence[str], order: Sequence[str]) -> str:
    partition_clause = f"partition by {', '.join(keys)} " if keys else ""
    return f"{partition_clause}order by {', '.join(order)}"


def _preceding_frame(keys: Sequence[str], order: Sequence[str]) -> str:
    return (
        f"{_window_spec(keys, order)} rows between unbounded preceding and 1 preceding"
    )


def _following_frame(keys: Sequence[str], order: Sequence[str]) -> str:
    # Spark recomputes a shrinking frame for every row, so reverse the sort and use a growing frame.
    return _preceding_frame(keys, [f"{column} desc" for column in order])


def _cumulative_frame(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"{_window_spec(keys, order)} rows unbounded preceding"


def _unbounded_frame(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"{_window_spec(keys, order)} rows between unbounded preceding and unbounded following"


def _sum(value: str, window: str) -> str:
    return f"zeroifnull(sum({value}) over ({window}))"


def _max(value: str, window: str) -> str:
    return f"max({value}) over ({window})"


def _first(value: str, window: str) -> str:
    return f"first({value}) ignore nulls over ({window})"


def _last(value: str, window: str) -> str:
    return f"last({value}) ignore nulls over ({window})"


def _lead(value: str, window: str) -> str:
    return f"lead({value}) over ({window})"


def _moments(value: str, window: str) -> str:
    count, mean, variance, min_value, max_value = (
        f"{function}({value}) over ({window})"
        for function in ("count", "avg", "var_pop", "min", "max")
    )
    return sql_moments(count, mean, f"{variance} * {count}", min_value, max_value)


def _pooled_moments(moments: str, window: str) -> str:
    # Center on the first slice's mean to avoid catastrophic cancellation between large sums.
    reference_mean = f"coalesce({_first(f'{moments}.mean', window)}, {moments}.mean)"
    delta = f"({moments}.mean - {reference_mean})"
    count = _sum(f"{moments}.count", window)
    mean_delta = f"({_sum(f'{moments}.count * {delta}', window)} / {count})"
    sum_squares = _sum(
        f"{moments}.scatter + {moments}.count * {delta} * {delta}", window
    )
    return sql_moments(
        count,
        f"{reference_mean} + {mean_delta}",
        f"{sum_squares} - {count} * {mean_delta} * {mean_delta}",
        f"min({moments}.low) over ({window})",
        f"max({moments}.high) over ({window})",
    )


@dataclass(frozen=True)
class WindowScan:
    """A window function that can also be evaluated per slice and merged across slices.

    Attributes:
        value: SQL expression for each row's input value.
        frame: Builds the window frame, used both for rows in a slice and for slices of a key.
        within: Window function applied to the rows in the frame.
        summary: Computes the partial aggregate of a whole slice, for use by other slices.
        across: Window function applied to the slice summaries in the frame.
        combined: SQL template that merges ``{within}`` and ``{across}`` into the final result.
            ``{across}`` is null for a key contained in a single slice.
    """

    value: str
    frame: _WindowFrame
    within: _WindowFunction
    summary: _WindowFunction
    across: _WindowFunction
    combined: str = "coalesce({within}, {across})"


def sum_before(value: str) -> WindowScan:
    """Build a scan for the sum over the key's preceding rows, or 0 if there are none."""
    return WindowScan(
        value, _preceding_frame, _sum, _sum, _sum, "{within} + zeroifnull({across})"
    )


def sum_over_key(value: str) -> WindowScan:
    """Build a scan for the sum over all of the key's rows."""
    return WindowScan(
        value, _unbounded_frame, _sum, _sum, _sum, "coalesce({across}, {within})"
    )


def max_before(value: str) -> WindowScan:
    """Build a scan for the maximum over the key's preceding rows."""
    return WindowScan(
        value, _preceding_frame, _max, _max, _max, "greatest({within}, {across})"
    )


def last_before(value: str) -> WindowScan:
    """Build a scan for the last non-null value in the key's preceding rows."""
    return WindowScan(value, _preceding_frame, _last, _last, _last)


def next_value(value: str) -> WindowScan:
    """Build a scan for the value in the key's next row. Only its first row may have a null value."""
    return WindowScan(value, _window_spec, _lead, _first, _lead)


def moments_before(value: str) -> WindowScan:
    """Build a scan for the ``sql_moments`` of the non-null values in the key's preceding rows."""
    merge_template = sql_merged_moments("{within}", "{across}")
    return WindowScan(
        value, _preceding_frame, _moments, _moments, _pooled_moments, merge_template
    )


def moments_after(value: str) -> WindowScan:
    """Build a scan for the ``sql_moments`` of the non-null values in the key's following rows."""
    merge_template = sql_merged_moments("{within}", "{across}")
    return WindowScan(
        value, _following_frame, _moments, _moments, _pooled_moments, merge_template
    )


def _repartition_into_slices(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    num_slices = estimate_num_partitions(df.sparkSession, df.count())
    partitioned_df = (
        df.repartitionByRange(num_slices, *columns)
        if num_slices
        else df.repartitionByRange(*columns)
    )
    sliced_df = partitioned_df.withColumn("_slice", F.spark_partition_id())
    # Partition by ID to keep one slice per task; hash partitioning could make a hot key's slices collide.
    num_partitions = num_slices or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return sliced_df.repartitionById(num_partitions, "_slice")


def with_window_scans(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scans: Mapping[str, WindowScan],
    skewed: bool = True,
    keep: str = "true",
) -> DataFrame:
    """Add one column per scan, partitioned by ``keys`` and ordered by ``order``.

    Args:
        skewed: Pass False only if every key fits in one task, as determined by ``apply_with_skew_handling``.
        keep: SQL predicate for the rows to return, when some are only needed as input to the scans.
    """
    if skewed:
        return _scan_slices(df, keys, order, scans, keep)
    window_exprs = (
        f"{s.within(s.value, s.frame(keys, order))} as {name}"
        for name, s in scans.items()
    )
    return df.selectExpr("*", *window_exprs).filter(keep)


def _scan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scans: Mapping[str, WindowScan],
    keep: str,
) -> DataFrame:
    slice_keys = ["_slice", *keys]
    within_exprs = [
        f"row_number() over ({_window_spec(slice_keys, order)}) = 1 as _head",
        f"{keep} as _keep",
    ]
    across_exprs = [f"count(*) over ({_unbounded_frame(keys, ['_slice'])}) as _slices"]
    result_exprs = []
    for name, scan in scans.items():
        aliases = {"within": f"_within_{name}", "across": f"_across_{name}"}
        summary_col = f"_summary_{name}"
        within_exprs.append(
            f"{scan.within(scan.value, scan.frame(slice_keys, order))} as {aliases['within']}"
        )
        within_exprs.append(
            f"{scan.summary(scan.value, _unbounded_frame(slice_keys, order))} as {summary_col}"
        )
        across_exprs.append(
            f"{scan.across(summary_col, scan.frame(keys, ['_slice']))} as {aliases['across']}"
        )
        result_exprs.append(f"{scan.combined.format(**aliases)} as {name}")

    # Range boundaries are sampled, so materialize the slices to keep them consistent across both uses.
    sliced_df = materialize(
        _repartition_into_slices(df, [*keys, *order])
        .selectExpr("*", *within_exprs)
        .filter("_keep or _head")
    )
    # Each boundary splits at most one key, so this has at most two rows per shuffle partition.
    cross_slice_df = (
        sliced_df.filter("_head")
        .selectExpr(*slice_keys, *across_exprs)
        .filter("_slices > 1")
    )
    joined_df = attach(
        sliced_df.filter("_keep"), F.broadcast(cross_slice_df), slice_keys
    )
    return joined_df.selectExpr(*df.columns, *result_exprs)


def with_row_number(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add a global 1-based row number, ascending by ``order`` (one shuffle) or unordered (no shuffle)."""
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_exprs = (
        "spark_partition_id() as _slice",
        "monotonically_increasing_id() as _id",
    )
    indexed_df = materialize(df.selectExpr("*", *id_exprs))
    # Collects only one row per shuffle partition.
    partition_stats = sorted(
        indexed_df.groupBy("_slice").agg(F.min("_id"), F.count("_id")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    offset_expr = f"array({', '.join(map(str, offsets))})[_slice]"
    return indexed_df.selectExpr(f"_id + {offset_expr} as {output_col}", *df.columns)


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    continues_run: str,
    skewed: bool = True,
    min_length: int = 1,
    aggregations: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Collapse each maximal run of consecutive rows into one row (gaps and islands).

    The result contains the keys, the run's ``first_row`` and ``last_row`` as structs, its ``length``
    and any additional aggregations.

    Args:
        continues_run: SQL predicate on two adjacent rows, exposed as the structs ``earlier`` and
            ``later``, that is true when they belong to the same run.
        skewed: Pass False only if every key is known to fit in one task.
        min_length: Minimum number of rows in a run. Shorter runs are dropped.
        aggregations: Maps each extra output column to ``sum``, ``min`` or ``max`` and its input expression.
    """
    aggregations = {
        "first_row": ("min", "later"),
        "last_row": ("max", "later"),
        "length": ("sum", "1"),
        **(aggregations or {}),
    }
    starts_run = f"not ifnull({continues_run}, false)"
    meets_min_length = f"length >= {min_length}"
    if not skewed:
        runs_df = _aggregate_runs(df, keys, order, starts_run, min_length, aggregations)
        return runs_df.filter(meets_min_length).select(*keys, *aggregations)

    # Only a key's first and last run in a slice can cross a slice boundary. Those share one window
    # partition per key (null ``_lane``); the rest are complete and stay partitioned by slice.
    sliced_df = _repartition_into_slices(df, [*keys, *order])
    partial_runs_df = _aggregate_runs(
        sliced_df, ["_slice", *keys], order, starts_run, min_length, aggregations
    )
    at_boundary = "_piece = 1 or _at_end"
    merge_keys = [*keys, "_lane"]
    merge_order = ["_slice", "_piece"]
    return (
        partial_runs_df.filter(f"{at_boundary} or {meets_min_length}")
        .selectExpr(
            "*", f"if({at_boundary}, null, _slice) as _lane", "first_row as later"
        )
        .selectExpr(
            "*",
            f"lag(last_row) over ({_window_spec(merge_keys, merge_order)}) as earlier",
        )
        .selectExpr(
            "*",
            f"count_if(_piece > 1 or {starts_run}) over ({_cumulative_frame(merge_keys, merge_order)}) as _run",
        )
        .groupBy(*merge_keys, "_run")
        .agg(
            *alias_columns(
                **{
                    name: f"{agg_func}({name})"
                    for name, (agg_func, _) in aggregations.items()
                }
            )
        )
        .filter(meets_min_length)
        .select(*keys, *aggregations)
    )


def _aggregate_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    starts_run: str,
    min_length: int,
    aggregations: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Aggregate runs for keys that fit in one task, numbering each key's runs from 1 in ``_piece``."""
    fields = [
        *order,
        *(column for column in df.columns if column not in (*keys, *order)),
    ]
    window = _window_spec(keys, order)
    agg_exprs = {
        name: f"{agg_func}({value})" for name, (agg_func, value) in aggregations.items()
    }
    is_interior_singleton = "_opens and ifnull(_closes, false) and _piece > 1"
    return (
        df.selectExpr("*", f"struct({', '.join(fields)}) as later")
        .selectExpr("*", f"lag(later) over ({window}) as earlier")
        .selectExpr("* except (earlier)", f"{starts_run} as _opens")
        .selectExpr(
            "*",
            f"count_if(_opens) over ({_cumulative_frame(keys, order)}) as _piece",
            f"lead(_opens) over ({window}) as _closes",
        )
        .filter(f"not ({is_interior_singleton})" if min_length > 1 else "true")
        .groupBy(*keys, "_piece")
        .agg(*alias_columns(_at_end="bool_or(_closes is null)", **agg_exprs))
    )
