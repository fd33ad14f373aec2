"""Power curves by wind-speed bin: measured, outlier-filtered and compared with peer turbines."""

from functools import reduce

from pyspark.sql import DataFrame

from gustline.functions.columns import alias_columns, sql_double
from gustline.functions.measures import SPEED_BIN_WIDTH, speed_bin
from gustline.operators.outliers import with_iqr_bounds
from gustline.operators.register import turbine_types
from gustline.operators.summaries import pooled_means, power_summary
from gustline.schema import TURBINE
from gustline.settings import DEFAULTS
from gustline.toolkit.joins import attach
from gustline.toolkit.quantiles import (
    QUARTILES,
    group_quantiles,
    ranked_quantile,
    small_group_quantile,
    rank_distinct_values,
)
from gustline.toolkit.scratch import materialize
from gustline.toolkit.skew import apply_with_skew_handling

TURBINE_BIN = ("turbine_id", "speed_bin")

# Bins with more values than this are never collected into a single array.
MAX_ARRAY_VALUES = 100_000

_NORMAL_CURVE_COLUMNS = (
    *TURBINE_BIN,
    "readings",
    "kept",
    "passes",
    "min_power_output",
    "max_power_output",
    "avg_power_output",
)


def _binned_power(facts: DataFrame, bin_width: float) -> DataFrame:
    return facts.select(
        "turbine_id", speed_bin(bin_width).alias("speed_bin"), "power_output"
    )


def measured_curve(facts: DataFrame, bin_width: float = SPEED_BIN_WIDTH) -> DataFrame:
    """Compute mean, exact median and stddev of power per turbine and speed bin, including stops."""

    def aggregate_bins(df: DataFrame, hot: bool) -> DataFrame:
        if hot:
            medians = group_quantiles(df, TURBINE_BIN, "power_output", {"median": 0.5})
            return power_summary(df, TURBINE_BIN).join(medians, list(TURBINE_BIN))
        return power_summary(
            df, TURBINE_BIN, median=small_group_quantile("power_output", 0.5)
        )

    return apply_with_skew_handling(
        _binned_power(facts, bin_width), TURBINE_BIN, aggregate_bins
    ).selectExpr(
        *TURBINE_BIN,
        "readings",
        "avg_power_output",
        "median as median_power_output",
        "stddev_power_output",
    )


def normal_curve(
    facts: DataFrame,
    bin_width: float = SPEED_BIN_WIDTH,
    fence_width: float = DEFAULTS.fence_width,
) -> DataFrame:
    """Aggregate power per turbine and speed bin after iterating the IQR filter to convergence."""

    def remove_outliers(df: DataFrame, hot: bool) -> DataFrame:
        return (_trim_by_ranks if hot else _trim_as_arrays)(df, fence_width)

    return apply_with_skew_handling(
        _binned_power(facts, bin_width), TURBINE_BIN, remove_outliers, MAX_ARRAY_VALUES
    )


def _trim_as_arrays(binned: DataFrame, fence_width: float) -> DataFrame:
    """Apply the iterative IQR filter to small bins with a two-pointer scan of the sorted values.

    Spark copies the accumulator at every step, so it holds indexes and fences but not the array.
    """
    q1, q3 = (
        f"powers[s.low - 1 + int(ceil(s.kept * {p}))]" for p in QUARTILES.values()
    )
    iqr_margin = f"{sql_double(fence_width)} * ({q3} - {q1})"

    def build_state_sql(**overrides: str) -> str:
        fields = ("low", "kept", "lower_fence", "upper_fence", "passes", "trimmed")
        values = {name: f"s.{name}" for name in fields} | overrides
        return f"struct({', '.join(f'{value} as {name}' for name, value in values.items())})"

    initial_state = build_state_sql(
        low="0",
        kept="size(powers)",
        lower_fence="double('-inf')",
        upper_fence="double('inf')",
        passes="-1",
        trimmed="true",
    )
    drop_lowest = build_state_sql(low="s.low + 1", kept="s.kept - 1", trimmed="true")
    drop_highest = build_state_sql(kept="s.kept - 1", trimmed="true")
    next_pass = build_state_sql(
        lower_fence=f"{q1} - {iqr_margin}",
        upper_fence=f"{q3} + {iqr_margin}",
        passes="s.passes + 1",
        trimmed="false",
    )
    step_sql = f"""(s, _) -> case
        when powers[s.low] < s.lower_fence then {drop_lowest}
        when powers[s.low + s.kept - 1] > s.upper_fence then {drop_highest}
        when s.trimmed then {next_pass}
        else s end"""
    # Each step drops a value or starts a new pass after a drop, so two steps per value are enough.
    return (
        binned.groupBy(*TURBINE_BIN)
        .agg(
            *alias_columns(
                readings="count(*)", powers="sort_array(collect_list(power_output))"
            )
        )
        .selectExpr(
            "*",
            f"reduce(sequence(1, 2 * size(powers)), {initial_state}, {step_sql}) as outcome",
        )
        .selectExpr("*", "slice(powers, outcome.low + 1, outcome.kept) as rest")
        .selectExpr(
            *TURBINE_BIN,
            "readings",
            "bigint(outcome.kept) as kept",
            "outcome.passes",
            "array_min(rest) as min_power_output",
            "array_max(rest) as max_power_output",
            "reduce(rest, 0D, (total, power) -> total + power) / size(rest) as avg_power_output",
        )
    )


def _trim_by_ranks(binned: DataFrame, fence_width: float) -> DataFrame:
    """Apply the iterative IQR filter to large bins by aggregating over values ranked only once.

    The retained values always form a contiguous range, so each pass only updates its bounds.
    """
    ranked = materialize(rank_distinct_values(binned, TURBINE_BIN, "power_output"))
    quartiles = [
        ranked_quantile("power_output", p).alias(q) for q, p in QUARTILES.items()
    ]
    has_converged = (
        "min_power_output >= lower_fence and max_power_output <= upper_fence"
    )
    agg_exprs = alias_columns(
        readings="max(total)",
        kept="sum(copies)",
        min_power_output="min(power_output)",
        max_power_output="max(power_output)",
        avg_power_output="sum(power_output * copies) / sum(copies)",
        cut_below="min(below)",
    )
    remaining, converged_dfs = ranked, []
    while True:
        bin_stats = materialize(remaining.groupBy(*TURBINE_BIN).agg(*agg_exprs))
        reranked = attach(ranked, bin_stats, TURBINE_BIN, "inner").selectExpr(
            "* except (below, total)",
            "below - cut_below as below",
            "kept as total",
            f"{len(converged_dfs)} as passes",
        )
        pass_result = materialize(
            with_iqr_bounds(
                reranked.groupBy(*_NORMAL_CURVE_COLUMNS).agg(*quartiles), fence_width
            )
        )
        converged_dfs.append(
            pass_result.filter(has_converged).select(*_NORMAL_CURVE_COLUMNS)
        )
        bounds = pass_result.filter(f"not ({has_converged})").selectExpr(
            *TURBINE_BIN,
            "greatest(min_power_output, lower_fence) as low",
            "least(max_power_output, upper_fence) as high",
        )
        if bounds.isEmpty():
            return reduce(DataFrame.unionByName, converged_dfs)
        remaining = attach(
            ranked,
            bounds,
            TURBINE_BIN,
            "left_semi",
            "power_output between low and high",
        )


def performance_ratios(
    facts: DataFrame, register: DataFrame, bin_width: float = SPEED_BIN_WIDTH
) -> DataFrame:
    """Compare each turbine's power with its peers' for the same manufacturer, rating and bin."""
    peer_keys = ["manufacturer", "rated_kw", "speed_bin"]
    per_bin = (
        _binned_power(facts, bin_width)
        .groupBy(*TURBINE_BIN)
        .agg(*alias_columns(readings="count(*)", power_sum="sum(power_output)"))
    )
    # Materialize so the sum subtracted from a type's total is bit-identical to the one added to it.
    turbine_totals = materialize(
        attach(per_bin, turbine_types(register), TURBINE, "inner")
    )
    type_totals = turbine_totals.groupBy(*peer_keys).agg(
        *alias_columns(type_readings="sum(readings)", type_power_sum="sum(power_sum)")
    )
    ratio_sql = (
        "if(avg_expected_power > 0, avg_power_output / avg_expected_power, null)"
    )
    return (
        attach(turbine_totals, type_totals, peer_keys)
        .filter("type_readings > readings")
        .selectExpr(
            "*",
            "power_sum / readings as avg_power_output",
            "(type_power_sum - power_sum) / (type_readings - readings) as avg_expected_power",
        )
        .groupBy("turbine_id")
        .agg(
            *alias_columns(readings="sum(readings)"),
            *pooled_means("avg_power_output", "avg_expected_power"),
        )
        .selectExpr("*", f"{ratio_sql} as performance_ratio")
    )
