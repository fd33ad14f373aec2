"""Outlier detection using interquartile range (IQR) bounds, also known as Tukey's fences."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import all_not_null
from gustline.functions.measures import is_finite, is_number, sql_between
from gustline.functions.statistics import iqr_bounds
from gustline.operators.imputation import deduplicate_readings
from gustline.schema import MEASURES, TURBINE
from gustline.settings import DEFAULTS, PLAUSIBLE_RANGES
from gustline.toolkit.joins import attach
from gustline.toolkit.quantiles import (
    QUARTILES,
    exact_quantiles,
    group_quantiles,
    with_quantiles,
)
from gustline.toolkit.scratch import materialize
from gustline.toolkit.session import run_concurrently
from gustline.toolkit.skew import apply_with_skew_handling


@dataclass(frozen=True)
class IqrBounds:
    """The fleet-wide quartiles and bounds of one measure; all ``None`` if it had no values."""

    measure: str
    q1: float | None = None
    q3: float | None = None
    lower_fence: float | None = None
    upper_fence: float | None = None

    @property
    def admits(self) -> str:
        """SQL predicate that is true within the inclusive bounds, and false for null and NaN."""
        bounds = (self.lower_fence, self.upper_fence)
        if any(bound is None or math.isnan(bound) for bound in bounds):
            return "false"
        return sql_between(self.measure, *bounds)


def within(measure_bounds: Iterable[IqrBounds]) -> Column:
    """Return a predicate for rows within all of the given IQR bounds."""
    return F.expr(" and ".join(bounds.admits for bounds in measure_bounds) or "true")


def fleet_fence(
    readings: DataFrame, measure: str, iqr_multiplier: float = DEFAULTS.fence_width
) -> IqrBounds:
    """Compute the IQR bounds of one measure over all rows."""
    expected_range = PLAUSIBLE_RANGES.get(measure, (-math.inf, math.inf))
    quartiles = exact_quantiles(
        readings, measure, list(QUARTILES.values()), expected_range
    )
    if quartiles is None:
        return IqrBounds(measure)
    return IqrBounds(measure, *quartiles, *iqr_bounds(*quartiles, iqr_multiplier))


def sequential_iqr_bounds(
    readings: DataFrame,
    measures: Sequence[str] = MEASURES,
    iqr_multiplier: float = DEFAULTS.fence_width,
) -> list[IqrBounds]:
    """Compute IQR bounds for each measure in turn, using only rows within the earlier bounds.

    The order matters: dropping storm readings first narrows the power bounds. The input is
    scanned at least once per measure, so it should be stored or materialized.
    """
    measure_bounds: list[IqrBounds] = []
    for measure in measures:
        measure_bounds.append(
            fleet_fence(
                readings.filter(within(measure_bounds)), measure, iqr_multiplier
            )
        )
    return measure_bounds


def with_iqr_bounds(
    quartiles: DataFrame, iqr_multiplier: float = DEFAULTS.fence_width
) -> DataFrame:
    """Add ``lower_fence`` and ``upper_fence`` to rows that have ``q1`` and ``q3``."""
    lower, upper = iqr_bounds(F.col("q1"), F.col("q3"), iqr_multiplier)
    return quartiles.withColumns({"lower_fence": lower, "upper_fence": upper})


def drop_group_outliers(
    readings: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = MEASURES,
    iqr_multiplier: float = DEFAULTS.fence_width,
) -> DataFrame:
    """Filter materialized rows by per-group ``sequential_iqr_bounds``, all groups in parallel."""

    def drop_outliers(df: DataFrame, is_skewed: bool) -> DataFrame:
        for measure in measures:
            quartiles_df = with_quantiles(
                df.filter(is_number(measure)), keys, measure, QUARTILES, is_skewed
            )
            # Infinite quartiles produce NaN bounds, which reject every row.
            df = (
                with_iqr_bounds(quartiles_df, iqr_multiplier)
                .filter(
                    f"{measure} between lower_fence and upper_fence and not isnan(upper_fence)"
                )
                .select(*df.columns)
            )
        return df

    return apply_with_skew_handling(readings, keys, drop_outliers)


def turbine_and_fleet_outliers(
    readings: DataFrame, iqr_multiplier: float = DEFAULTS.fence_width
) -> DataFrame:
    """Return readings whose power is an outlier for their own turbine, the fleet or both."""
    valid_readings = readings.filter(all_not_null("turbine_id")).filter(
        is_finite("power_output")
    )
    power_readings = materialize(
        deduplicate_readings(valid_readings).select(
            "turbine_id", "timestamp", "power_output"
        )
    )

    def compute_turbine_quartiles(df: DataFrame, is_skewed: bool) -> DataFrame:
        return group_quantiles(df, TURBINE, "power_output", QUARTILES, is_skewed)

    turbine_quartiles, fleet_bounds = run_concurrently(
        readings.sparkSession,
        lambda: materialize(
            apply_with_skew_handling(
                power_readings.drop("timestamp"), TURBINE, compute_turbine_quartiles
            )
        ),
        lambda: fleet_fence(power_readings, "power_output", iqr_multiplier),
    )
    return (
        attach(
            power_readings,
            with_iqr_bounds(turbine_quartiles, iqr_multiplier).drop(*QUARTILES),
            TURBINE,
        )
        .selectExpr(
            "*",
            "power_output < lower_fence or power_output > upper_fence as turbine_outlier",
            f"not {fleet_bounds.admits} as fleet_outlier",
        )
        .filter("turbine_outlier or fleet_outlier")
    )
