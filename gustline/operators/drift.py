"""Measure distribution drift between new loads and the stored facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import alias_columns, all_not_null
from gustline.functions.measures import null_if_out_of_range
from gustline.schema import MEASURES
from gustline.settings import PLAUSIBLE_RANGES, Ranges
from gustline.toolkit.joins import attach
from gustline.toolkit.ordering import with_window_scans, sum_before, sum_over_key
from gustline.toolkit.quantiles import rank_distinct_values
from gustline.toolkit.scratch import materialize
from gustline.toolkit.session import run_concurrently
from gustline.toolkit.skew import apply_with_skew_handling

_CDF_KEYS = ("measure_no", "value")


def compute_drift_per_load(
    facts: DataFrame, readings: DataFrame, ranges: Ranges = PLAUSIBLE_RANGES
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from the facts, per load and measure.

    Two empirical CDFs differ most at, or just before, a step of the first. The baseline CDF of the
    facts is therefore looked up only at each load's own values, which avoids cross joining the
    loads with all fact values.
    """
    unpivoted_measures = F.posexplode(
        F.array(*(null_if_out_of_range(m, ranges) for m in MEASURES))
    ).alias(*_CDF_KEYS)

    def unpivot_valid_values(df: DataFrame, extra_expr: str) -> DataFrame:
        return df.select(F.expr(extra_expr), unpivoted_measures).filter(
            all_not_null("value")
        )

    def rank_load_values(df: DataFrame, is_skewed: bool) -> DataFrame:
        values = unpivot_valid_values(df, "load_date")
        return rank_distinct_values(
            values, ["load_date", "measure_no"], "value", is_skewed
        )

    def compute_baseline_cdf() -> DataFrame:
        counts = (
            unpivot_valid_values(facts, "1 as weight")
            .union(unpivot_valid_values(readings, "0 as weight"))
            .groupBy(*_CDF_KEYS)
            .agg(*alias_columns(weight="sum(weight)"))
        )
        window_sums = {"below": sum_before("weight"), "total": sum_over_key("weight")}
        cdf_columns = alias_columns(
            base_before="try_divide(below, total)",
            base_after="try_divide(below + weight, total)",
        )
        return materialize(
            with_window_scans(counts, ["measure_no"], ["value"], window_sums).select(
                *_CDF_KEYS, *cdf_columns
            )
        )

    load_ranks, baseline_cdf = run_concurrently(
        facts.sparkSession,
        lambda: apply_with_skew_handling(
            readings.select("load_date", *MEASURES), ["load_date"], rank_load_values
        ),
        compute_baseline_cdf,
    )
    cdf_differences = (
        "abs(below / total - base_before), abs((below + copies) / total - base_after)"
    )
    return (
        attach(load_ranks, baseline_cdf, _CDF_KEYS)
        .groupBy("load_date", "measure_no")
        .agg(
            *alias_columns(
                readings="max(total)", distance=f"max(greatest({cdf_differences}))"
            )
        )
        .selectExpr(
            "load_date",
            f"array{MEASURES}[measure_no] as measure",
            "readings",
            "distance",
        )
    )
