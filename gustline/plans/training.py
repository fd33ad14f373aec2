"""Train the fleet-wide models on the fact table and save them to the warehouse."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import alias_columns, sql_double
from gustline.functions.measures import is_finite
from gustline.models.examples import build_examples
from gustline.models.fleet import (
    LINEAR,
    LOGISTIC,
    MODEL_CLASSES,
    MODELS,
    Model,
    coefficients,
    fit_points,
    predict_low_power,
    predict_power,
    aggregate_training_points,
)
from gustline.models.metrics import LOG_LOSS
from gustline.plans.gold import read_facts
from gustline.schema import MEASURES
from gustline.settings import DEFAULTS, Settings
from gustline.sources.warehouse import Warehouse
from gustline.toolkit.frames import create_empty_df
from gustline.toolkit.scratch import scratch_scope
from gustline.toolkit.session import run_concurrently

log = logging.getLogger(__name__)

REPORT_COLUMNS = {
    "model": "string",
    "train_rows": "bigint",
    "low_power_rows": "bigint",
    "intercept": "double",
    "speed_coef": "double",
    "direction_coef": "double",
    "train_loss": "double",
}
_POINT_LOSSES = {
    LINEAR: "pow(predicted_power - power_output, 2) + power_variance",
    LOGISTIC: LOG_LOSS,
}


def _load_training_points(
    warehouse: Warehouse, settings: Settings, table_name: str | None
) -> DataFrame:
    facts = read_facts(warehouse, table_name).filter(is_finite(*MEASURES))
    return aggregate_training_points(build_examples(facts, settings))


def _fit_and_save(
    warehouse: Warehouse, points: DataFrame, names: Sequence[str]
) -> list[str]:
    models = fit_points(points, names)
    if not models:
        log.warning("There are no training rows, so no model was replaced")
    save_tasks = [
        partial(model.write().overwrite().save, warehouse.path("models", name))
        for name, model in models.items()
    ]
    run_concurrently(warehouse.spark, *save_tasks)
    return list(models)


def train_models(
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    fact_table_name: str | None = None,
    names: Sequence[str] = MODELS,
) -> list[str]:
    """Fit the named models, overwrite their saved versions and return the names of those saved."""
    with scratch_scope(warehouse.spark):
        return _fit_and_save(
            warehouse,
            _load_training_points(warehouse, settings, fact_table_name),
            names,
        )


def train_and_report(
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    fact_table_name: str | None = None,
) -> DataFrame:
    """Train both models and return the ``training_report`` for the saved versions.

    The training points are aggregated once and reused for the report.
    """
    points = _load_training_points(warehouse, settings, fact_table_name)
    saved_names = _fit_and_save(warehouse, points, MODELS)
    return training_report(load_models(warehouse, saved_names), points)


def load_models(
    warehouse: Warehouse, names: Sequence[str] = MODELS
) -> dict[str, Model]:
    """Load the named models from the warehouse."""
    load_tasks = [
        partial(MODEL_CLASSES[name].load, warehouse.path("models", name))
        for name in names
    ]
    return dict(zip(names, run_concurrently(warehouse.spark, *load_tasks)))


def training_report(models: Mapping[str, Model], points: DataFrame) -> DataFrame:
    """Return each model's coefficients and its loss on the examples aggregated into ``points``."""
    if not models:
        return create_empty_df(points.sparkSession, REPORT_COLUMNS)
    scored = predict_low_power(models[LOGISTIC], predict_power(models[LINEAR], points))
    columns_per_model = [
        alias_columns(
            model=f"'{name}'",
            train_rows="sum(weight)",
            low_power_rows="sum(weight * label)",
            **{
                term: sql_double(value)
                for term, value in coefficients(models[name]).items()
            },
            train_loss=f"sum(weight * ({loss})) / sum(weight)",
        )
        for name, loss in _POINT_LOSSES.items()
    ]
    report_rows = F.array(*(F.struct(*columns) for columns in columns_per_model))
    return scored.agg(report_rows.alias("lines")).selectExpr("inline(lines)")
