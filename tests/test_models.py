"""Tests for fleet-wide model parity with plain MLlib, and for models fitted on degenerate data."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from gustline import Settings
from gustline.models import binned, fleet, forecast, metrics, regimes, robust
from gustline.models.examples import build_examples, held_out, get_train_set
from gustline.plans.training import load_models, train_models, training_report
from gustline.sources.datasets import load, register_view
from gustline.toolkit.frames import create_small_df
from gustline.toolkit.skew import TASK_ROWS_SETTING
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def examples(spark, awkward):
    return build_examples(load(spark, awkward, "turbine_facts"))


@pytest.fixture(scope="module")
def models(examples):
    return fleet.fit_models(examples)


def test_aggregating_duplicate_features_does_not_change_coefficients(examples):
    rounded = examples.withColumns(
        {name: F.rint(name) for name in ("wind_speed", "wind_direction")}
    )
    baseline = LinearRegression(labelCol="power_output").fit(
        fleet.with_features(get_train_set(rounded))
    )
    model = fleet.fit_models(rounded, [fleet.LINEAR])[fleet.LINEAR]
    assert fleet.coefficients(model) == pytest.approx(
        fleet.coefficients(baseline), rel=1e-9
    )


def test_training_point_aggregation_sizes_partitions_by_row_count(spark):
    def build_training_points(session):
        facts = session.range(0, 6_000, numPartitions=2).selectExpr(
            "id as record_sid",
            "if(id % 3 = 0, 0, id % 2000 / 100) as wind_speed",
            "if(id % 3 = 0, 0, id % 2000 / 10) as wind_direction",
            "double(id % 300) as power_output",
        )
        return fleet.aggregate_training_points(build_examples(facts))

    small_task_session = spark.newSession()
    small_task_session.conf.set(TASK_ROWS_SETTING, "200")
    points_df = build_training_points(small_task_session)
    assert_same_rows(points_df, build_training_points(spark))
    assert (
        max(
            size for _, size in points_df.groupBy(F.input_file_name()).count().collect()
        )
        < 300
    )


def test_losses_use_aggregated_points_without_rescanning_facts(examples, models):
    rounded = examples.withColumn("wind_speed", F.rint("wind_speed"))
    rounded = rounded.withColumn("wind_direction", F.lit(90.0))
    scored = fleet.predict_power(models[fleet.LINEAR], get_train_set(rounded))
    scored = fleet.predict_low_power(models[fleet.LOGISTIC], scored)
    *counts, squared_error, log_loss = scored.selectExpr(
        "count(*)", "sum(label)", metrics.MEAN_SQUARED_ERROR, f"avg({metrics.LOG_LOSS})"
    ).first()
    report = training_report(models, fleet.aggregate_training_points(rounded))
    assert report.select("train_rows", "low_power_rows", "train_loss").collect() == [
        (*counts, pytest.approx(squared_error)),
        (*counts, pytest.approx(log_loss)),
    ]
    assert set(report.inputFiles()).isdisjoint(examples.inputFiles())


def test_predictions_match_mllib_transform(examples, models):
    linear = models[fleet.LINEAR]
    logistic = models[fleet.LOGISTIC]
    scored = fleet.predict_low_power(logistic, fleet.predict_power(linear, examples))
    assembled = fleet.with_features(examples)
    assert_same_rows(
        scored.selectExpr("record_sid", "predicted_power as prediction"),
        linear.transform(assembled).select("record_sid", "prediction"),
    )
    probability_low = vector_to_array(F.col("probability"))[1].alias("probability_low")
    assert_same_rows(
        scored.selectExpr(
            "record_sid", "probability_low", "double(predicted_label) as prediction"
        ),
        logistic.transform(assembled).select(
            "record_sid", probability_low, "prediction"
        ),
    )


def test_held_out_targets_do_not_leak_into_training(examples, models):
    corrupted = examples.withColumn(
        "power_output", F.expr("if(subset = 'test', 1e9, power_output)")
    )
    refitted = fleet.fit_models(build_examples(corrupted))
    for name, model in models.items():
        assert fleet.coefficients(refitted[name]) == pytest.approx(
            fleet.coefficients(model)
        )
    assert_same_rows(
        binned.fit_binned_model(corrupted).predict(held_out(examples)),
        binned.fit_binned_model(examples).predict(held_out(examples)),
    )


def test_retraining_overwrites_saved_models(spark, warehouse, awkward, models):
    facts_view = register_view(spark, awkward, "turbine_facts")
    train_models(warehouse, Settings(seed=7), facts_view)
    previous_coefficients = fleet.coefficients(load_models(warehouse)[fleet.LINEAR])
    train_models(warehouse, fact_table_name=facts_view)
    for name, saved_model in load_models(warehouse).items():
        assert fleet.coefficients(saved_model) == pytest.approx(
            fleet.coefficients(models[name])
        )
    assert previous_coefficients != pytest.approx(
        fleet.coefficients(models[fleet.LINEAR])
    )


def test_tuning_selects_direction_sectors_for_wake_effect(spark):
    wake_facts = spark.range(6000).selectExpr(
        "id as record_sid",
        "double(5 + id % 7) as wind_speed",
        "double(id % 360) as wind_direction",
        "wind_speed * if(wind_direction < 30, 50, 100) as power_output",
    )
    assert binned.fit_binned_model(build_examples(wake_facts)).grid.sectors == 12


def test_auc_counts_ties_as_half_and_undefined_metrics_are_null(spark):
    rows = [(1, -1.0), (1, -2.0), (0, -2.0), (0, -3.0)]
    scored = create_small_df(
        spark, {"label": "int", "log_odds": "double"}, rows
    ).selectExpr(
        "*", "1 / (1 + exp(-log_odds)) as probability_low", "0 as predicted_label"
    )
    report = metrics.classifier_report(scored).first()
    assert (report.auc, report.accuracy, report.recall, report.precision) == (
        0.875,
        0.5,
        0,
        None,
    )
    assert metrics.classifier_report(scored.filter("label = 1")).first().auc is None


def test_models_handle_constant_input(spark):
    facts = spark.range(40).selectExpr(
        "id as record_sid",
        "3D as wind_speed",
        "90D as wind_direction",
        "50D as power_output",
    )
    scores = fleet.score_raw_readings(
        fleet.fit_models(build_examples(facts)), facts
    ).first()
    assert (scores.predicted_power, scores.probability_low) == pytest.approx((50, 1))
    assert robust.fit_huber(facts).mean_loss == 0
    np.testing.assert_allclose(regimes.find_centres(facts), [(3, 0)], atol=1e-12)


def test_wind_outliers_are_clustered_separately_from_normal_regimes(spark):
    facts = spark.range(3000).selectExpr(
        "if(id < 3, pow(1000, id + 2), id % 19) as wind_speed",
        "double(id % 360) as wind_direction",
        "0D as power_output",
    )
    clusters = regimes.describe_regimes(facts, regimes.find_centres(facts)).collect()
    assert len(clusters) == 6 and sum(cluster.readings for cluster in clusters) == 3000
    assert sum(cluster.readings == 1 for cluster in clusters) == 3


def test_forecasts_have_no_lookahead_leakage(spark):
    def run_backtest(future_power):
        facts = spark.range(206).selectExpr(
            "1L as turbine_id",
            "string(timestamp_ntz'2024-01-01' + id * interval 1 hour) as timestamp",
            f"double(if(id < 190, id % 17, {future_power})) as power_output",
        )
        return [
            row.forecast for row in sorted(forecast.backtest_forecasts(facts).collect())
        ]

    # Forecast origins start at hour 165, so the first 25 precede the change at hour 190.
    baseline = run_backtest(0)
    perturbed = run_backtest(5000)
    assert [a == pytest.approx(b) for a, b in zip(baseline, perturbed)] == [
        True
    ] * 25 + [False] * 10
