"""Queries that train, score and evaluate the power models."""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.models import binned, fleet, forecast, grouped, metrics, regimes, robust
from gustline.models.examples import build_examples, held_out
from gustline.operators.drift import compute_drift_per_load
from gustline.operators.imputation import deduplicate_readings
from gustline.plans import training
from gustline.schema import MEASURES, WIND
from gustline.sources.datasets import load, register_view
from gustline.sources.warehouse import Warehouse
from gustline.toolkit.frames import create_small_df


def train_and_reload_models(
    spark: SparkSession, data_dir: str, model_names: Sequence[str] = fleet.MODELS
) -> dict[str, fleet.Model]:
    """Train the named models on the dataset's fact table, save them, and load them back."""
    warehouse = Warehouse.temporary(spark)
    facts_view = register_view(spark, data_dir, "turbine_facts")
    saved_models = training.train_models(
        warehouse, fact_table_name=facts_view, names=model_names
    )
    return training.load_models(warehouse, saved_models)


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_examples(load(spark, data_dir, "turbine_facts"))


def _with_predicted_power(examples_df: DataFrame) -> DataFrame:
    model = fleet.fit_models(examples_df, [fleet.LINEAR]).get(fleet.LINEAR)
    return fleet.predict_power(model, examples_df)


def _with_low_power_prediction(examples_df: DataFrame) -> DataFrame:
    model = fleet.fit_models(examples_df, [fleet.LOGISTIC]).get(fleet.LOGISTIC)
    return fleet.predict_low_power(model, examples_df)


def _select_power_predictions(scored_df: DataFrame) -> DataFrame:
    return scored_df.selectExpr(
        "record_sid", *MEASURES, "predicted_power as prediction"
    )


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's features, low-power label and deterministic 80/20 train/test subset."""
    return _load_examples(spark, data_dir).select(
        "record_sid",
        F.array(*WIND).alias("features"),
        "power_output",
        "label",
        "subset",
    )


def model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both models, then report the saved coefficients and training loss."""
    facts_view = register_view(spark, data_dir, "turbine_facts")
    return training.train_and_report(
        Warehouse.temporary(spark), fact_table_name=facts_view
    )


def power_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict power for the test set with the linear model."""
    return _select_power_predictions(
        held_out(_with_predicted_power(_load_examples(spark, data_dir)))
    )


def low_power_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's predicted labels and class probabilities for the test set."""
    return held_out(
        _with_low_power_prediction(_load_examples(spark, data_dir))
    ).selectExpr(
        "record_sid",
        *WIND,
        "label",
        "predicted_label as prediction",
        "1 - probability_low as probability_normal",
        "probability_low",
    )


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score deduplicated raw readings with both models after reloading them from storage."""
    readings_df = deduplicate_readings(load(spark, data_dir, "turbine_readings"))
    return fleet.score_raw_readings(
        train_and_reload_models(spark, data_dir), readings_df
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the linear model on the training and test sets."""
    return metrics.regression_report(
        _with_predicted_power(_load_examples(spark, data_dir))
    )


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logistic low-power classifier on the test set."""
    return metrics.classifier_report(
        held_out(_with_low_power_prediction(_load_examples(spark, data_dir)))
    )


def per_turbine_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear power model for each turbine and report its test error."""
    return grouped.fit_per_turbine_models(_load_examples(spark, data_dir))


def regression_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model, reporting each day's error after training on all prior days."""
    return grouped.backtest(load(spark, data_dir, "turbine_facts"))


def nonlinear_power_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict power for the test set with a tuned, binned power curve model."""
    examples_df = _load_examples(spark, data_dir)
    return _select_power_predictions(
        binned.fit_binned_model(examples_df).predict(held_out(examples_df))
    )


def robust_power_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear power model that minimizes Huber loss over all facts."""
    fit = robust.fit_huber(load(spark, data_dir, "turbine_facts"))
    fit_schema = dict.fromkeys(
        ("intercept", "speed_coef", "direction_coef", "mean_loss"), "double"
    )
    return create_small_df(
        spark, {"readings": "bigint"} | fit_schema, [astuple(fit)] if fit else []
    )


def wind_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the facts into six wind regimes and summarize the power output of each."""
    facts_df = load(spark, data_dir, "turbine_facts")
    return regimes.describe_regimes(facts_df, regimes.find_centres(facts_df))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each load's wind and power distribution drift from the facts used for training."""
    return compute_drift_per_load(
        load(spark, data_dir, "turbine_facts"),
        load(spark, data_dir, "turbine_readings"),
    )


def power_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest six-hour-ahead forecasts of hourly power per turbine on the last 20% of facts."""
    return forecast.backtest_forecasts(load(spark, data_dir, "turbine_facts"))
