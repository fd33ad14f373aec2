"""Bronze-to-silver cleaning: deduplicate, impute nulls, then drop outliers one measure at a time.

The order affects the result. Means exclude duplicates but include outliers, and imputed values
count towards the quartiles.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import any_null, alias_columns, sql_double
from gustline.operators.imputation import (
    deduplicate_readings,
    impute_nulls,
    group_means,
)
from gustline.operators.outliers import (
    IqrBounds,
    drop_group_outliers,
    sequential_iqr_bounds,
    within,
)
from gustline.operators.quality import count_copies
from gustline.schema import MEASURES, TURBINE
from gustline.settings import DEFAULTS, Settings
from gustline.toolkit.scratch import materialize


@dataclass(frozen=True)
class CleaningRules:
    """Imputation means and IQR bounds fitted on one set of readings, for reuse on others."""

    means: DataFrame
    fences: Sequence[IqrBounds]

    def judge(self, readings: DataFrame) -> DataFrame:
        """Impute nulls and add ``passes``, true if the imputed row is within all IQR bounds."""
        return impute_nulls(readings, self.means).withColumn(
            "passes", within(self.fences)
        )


@dataclass(frozen=True)
class CleaningResult:
    """Deduplicated, imputed readings and the cleaning rules fitted on them."""

    filled: DataFrame
    rules: CleaningRules

    @property
    def survivors(self) -> DataFrame:
        """The imputed readings with outliers removed."""
        return self.filled.filter(within(self.rules.fences))


def _impute_materialized(
    deduplicated: DataFrame, means: DataFrame, keys: Sequence[str] = TURBINE
) -> DataFrame:
    """Apply ``impute_nulls`` to materialized rows that are scanned repeatedly.

    Only the few rows with a null measure are joined and rewritten.
    """
    has_nulls = any_null(*MEASURES)
    imputed = materialize(impute_nulls(deduplicated.filter(has_nulls), means, keys))
    return deduplicated.filter(~has_nulls).unionByName(imputed)


def clean_deduplicated(
    deduplicated: DataFrame, settings: Settings = DEFAULTS
) -> CleaningResult:
    """Clean materialized, already deduplicated readings. Extra columns are passed through."""
    # Materialize so that the means in the rules are bit-for-bit identical to the imputed values.
    means = materialize(group_means(deduplicated))
    imputed = _impute_materialized(deduplicated, means)
    measure_bounds = sequential_iqr_bounds(
        imputed, settings.outlier_measures, settings.fence_width
    )
    return CleaningResult(imputed, CleaningRules(means, measure_bounds))


def clean(readings: DataFrame, settings: Settings = DEFAULTS) -> CleaningResult:
    """Clean raw readings. The input is scanned and shuffled once."""
    return clean_deduplicated(materialize(deduplicate_readings(readings)), settings)


def clean_per_load(deduplicated: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Impute nulls and drop outliers per ``load_date`` in materialized, deduplicated readings."""
    turbine_load_keys = ("load_date", *TURBINE)
    imputed = _impute_materialized(
        deduplicated, group_means(deduplicated, turbine_load_keys), turbine_load_keys
    )
    return drop_group_outliers(
        imputed, ["load_date"], settings.outlier_measures, settings.fence_width
    )


def iqr_bounds_report(result: CleaningResult) -> DataFrame:
    """Return one row per IQR filter with its quartiles, bounds, and input and output row counts."""
    report_rows, input_condition = [], "true"
    for round_no, bounds in enumerate(result.rules.fences, start=1):
        output_condition = f"{input_condition} and {bounds.admits}"
        bound_literals = {
            name: "double(null)" if value is None else sql_double(value)
            for name, value in asdict(bounds).items()
            if name != "measure"
        }
        report_columns = alias_columns(
            round_no=str(round_no),
            measure=f"'{bounds.measure}'",
            rows_in=f"count_if({input_condition})",
            **bound_literals,
            rows_kept=f"count_if({output_condition})",
        )
        report_rows.append(F.struct(*report_columns))
        input_condition = output_condition
    return result.filled.agg(F.array(*report_rows).alias("lines")).selectExpr(
        "inline(lines)"
    )


def cleaning_funnel_report(
    readings: DataFrame, iqr_multiplier: float = DEFAULTS.fence_width
) -> DataFrame:
    """Count the rows that each bronze-to-silver cleaning step removes, per turbine."""
    deduplicated = materialize(
        count_copies(readings).withColumn("had_gap", any_null(*MEASURES))
    )
    result = clean_deduplicated(deduplicated, Settings(fence_width=iqr_multiplier))
    speed_in_bounds, direction_in_bounds, power_in_bounds = (
        bounds.admits for bounds in result.rules.fences
    )
    return result.filled.groupBy("turbine_id").agg(
        *alias_columns(
            bronze_rows="sum(copies)",
            duplicate_rows="sum(copies) - count(*)",
            gap_rows="count_if(had_gap)",
            dropped_speed=f"count_if(not {speed_in_bounds})",
            dropped_direction=f"count_if({speed_in_bounds} and not {direction_in_bounds})",
            dropped_power=f"count_if({speed_in_bounds} and {direction_in_bounds} and not {power_in_bounds})",
            silver_rows=f"count_if({speed_in_bounds} and {direction_in_bounds} and {power_in_bounds})",
        )
    )
