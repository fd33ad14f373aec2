"""Exploratory pipeline from CSV files to statistics and predictions, with per-stage previews."""

from dataclasses import replace

from pyspark.sql import DataFrame

from gustline.functions.measures import is_finite
from gustline.models.examples import build_examples, held_out
from gustline.models.fleet import (
    LINEAR,
    LOGISTIC,
    fit_models,
    predict_low_power,
    predict_power,
)
from gustline.operators.star import PREVIEW_ROWS, preview
from gustline.plans.gold import build_star, refresh_stats
from gustline.plans.silver import build_bronze_and_silver
from gustline.schema import MEASURES, TURBINE
from gustline.settings import DEFAULTS, Settings
from gustline.sources.warehouse import Table, Warehouse
from gustline.tables import CORE_TABLES, FACT
from gustline.toolkit.scratch import scratch_scope
from gustline.toolkit.session import run_concurrently

HELD_OUT_SCORES = Table(
    "gold_held_out_scores",
    {"record_sid": "bigint"}
    | dict.fromkeys((*MEASURES, "predicted_power"), "double")
    | {"label": "int", "predicted_label": "int", "probability_low": "double"},
)


def explore(
    warehouse: Warehouse, csv_path: str, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Rebuild all tables, score the held-out facts, and return a preview of each stage.

    This retains more data than the full refresh: only power is filtered for outliers, and the
    dimensions also include days and turbines whose facts were all filtered out.
    """
    settings = replace(settings, outlier_measures=("power_output",))
    with scratch_scope(warehouse.spark):
        cleaning_result = build_bronze_and_silver(warehouse, csv_path, settings)
        build_star(
            warehouse,
            members_from=cleaning_result.filled,
            silver=cleaning_result.survivors,
        )
        run_concurrently(
            warehouse.spark,
            lambda: refresh_stats(warehouse, settings),
            lambda: _score_held_out_facts(warehouse, settings),
        )
    stages = CORE_TABLES | {"held_out_scores": HELD_OUT_SCORES}
    return {stage: _preview_table(warehouse, table) for stage, table in stages.items()}


def _preview_table(warehouse: Warehouse, table: Table) -> DataFrame:
    """Preview a table. Turbine partitions are never empty, so reading a few of them is enough."""
    is_partitioned_by_turbine = table.partition_by == TURBINE
    df = (
        warehouse.read_some(table, PREVIEW_ROWS)
        if is_partitioned_by_turbine
        else warehouse.read(table)
    )
    return preview(df)


def _score_held_out_facts(warehouse: Warehouse, settings: Settings) -> None:
    examples = build_examples(
        warehouse.read(FACT).filter(is_finite(*MEASURES)), settings
    )
    models = fit_models(examples)
    predictions = predict_power(models.get(LINEAR), held_out(examples))
    warehouse.replace(
        HELD_OUT_SCORES, predict_low_power(models.get(LOGISTIC), predictions)
    )
