"""Test approximate queries and fitted models against brute-force results and simple baselines."""

import math

import numpy as np
import pytest

from gustline.queries import cleaning, learning, production, quality
from gustline.queries.common_sql import (
    DISTINCT_READINGS,
    IS_TRAINING_ROW,
    HOURLY_MEANS,
    LOCATION,
    POWER_IN_RANGE,
    READING,
)
from gustline.schema import MEASURES
from tests.compare import assert_same_rows, run_sql

parametrize_fleets = pytest.mark.parametrize("fleet", ["awkward", "sample"])


def of(query):
    return pytest.mark.parametrize("query", [query])


def load_facts(data_dir, where="true"):
    return run_sql(
        f"FROM turbine_facts WHERE {where} ORDER BY record_sid", data_dir
    ).to_pandas()


def build_design_matrix(df):
    return np.column_stack([np.ones(len(df)), df.wind_speed, df.wind_direction])


def fit_linear_regression(df):
    return np.linalg.lstsq(build_design_matrix(df), df.power_output)[0]


def predict_probability(df, weights):
    return 1 / (1 + np.exp(-build_design_matrix(df) @ weights))


def fit_logistic_regression(df):
    x, weights = build_design_matrix(df), np.zeros(3)
    for _ in range(30):
        p = predict_probability(df, weights)
        weights += np.linalg.solve(
            x.T * (p * (1 - p)) @ x, x.T @ ((df.power_output < 100) - p)
        )
    return weights


def log_loss(df, weights):
    p = predict_probability(df, weights)
    return -np.log(np.where(df.power_output < 100, p, 1 - p)).mean()


def get_weights(row):
    return np.array([row["intercept"], row["speed_coef"], row["direction_coef"]])


def assert_near_rank(estimate, sorted_values, quantile, tolerance):
    min_rank = max(math.floor((quantile - tolerance) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + tolerance) * len(sorted_values)), len(sorted_values)
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


@parametrize_fleets
@of(cleaning.approx_iqr_fences)
def test_approx_quartiles_are_within_rank_tolerance(result, data_dir):
    assert result["measure"].to_pylist() == list(MEASURES)
    for row in result.to_pylist():
        sql = "SELECT {0} FROM turbine_readings WHERE isfinite({0}) ORDER BY 1"
        sorted_values = run_sql(sql.format(row["measure"]), data_dir)[0].to_pylist()
        q1, q3 = row["q1"], row["q3"]
        assert row["value_count"] == len(sorted_values)
        assert_near_rank(q1, sorted_values, 0.25, 0.001)
        assert_near_rank(q3, sorted_values, 0.75, 0.001)
        assert row["lower_fence"] == q1 - 1.5 * (q3 - q1)
        assert row["upper_fence"] == q3 + 1.5 * (q3 - q1)


@parametrize_fleets
@of(production.approx_power_percentiles)
def test_sketch_percentiles_are_within_two_percent_rank_error(result, data_dir):
    farms = run_sql(
        f"""SELECT {LOCATION} AS farm, list_sort(list(power_output)) AS powers
        FROM turbine_readings LEFT JOIN turbine_register USING (turbine_id)
        WHERE turbine_id IS NOT NULL AND {POWER_IN_RANGE} GROUP BY 1""",
        data_dir,
    )
    powers_by_farm = dict(zip(*farms.to_pydict().values()))
    assert sorted(result["location"].to_pylist()) == sorted(powers_by_farm)
    for row in result.to_pylist():
        assert row["readings"] == len(powers_by_farm[row["location"]])
        for column, quantile in {"p10": 0.1, "p50": 0.5, "p90": 0.9}.items():
            assert_near_rank(
                row[column], powers_by_farm[row["location"]], quantile, 0.02
            )


@parametrize_fleets
@of(quality.approx_duplicate_check)
def test_approx_distinct_counts_are_within_one_percent(result, data_dir):
    exact = run_sql(
        f"""SELECT up_to, count_if(load_date = up_to)::BIGINT, count(*),
            count(DISTINCT ({READING})) FILTER (load_date = up_to), count(DISTINCT ({READING}))
        FROM (SELECT DISTINCT load_date AS up_to FROM turbine_readings)
        JOIN turbine_readings ON load_date <= up_to GROUP BY 1 ORDER BY 1""",
        data_dir,
    )
    estimated = result.sort_by("load_date")
    for column in range(3):
        assert estimated[column].to_pylist() == exact[column].to_pylist()
    for column in (3, 4):
        assert estimated[column].to_pylist() == pytest.approx(
            exact[column].to_pylist(), 0.01, 2
        )


@parametrize_fleets
@of(learning.model_training)
def test_saved_models_minimize_training_loss(result, data_dir):
    train_df = load_facts(data_dir, IS_TRAINING_ROW)
    linear, logistic = result.sort_by("model").to_pylist()
    for row in (linear, logistic):
        assert row["train_rows"] == len(train_df)
        assert row["low_power_rows"] == (train_df.power_output < 100).sum()
    errors = (
        build_design_matrix(train_df) @ fit_linear_regression(train_df)
        - train_df.power_output
    )
    assert get_weights(linear) == pytest.approx(
        fit_linear_regression(train_df), rel=1e-8
    )
    assert linear["train_loss"] == pytest.approx((errors**2).mean(), rel=1e-10)
    assert logistic["train_loss"] == pytest.approx(
        log_loss(train_df, get_weights(logistic)), rel=1e-10
    )
    assert logistic["train_loss"] == pytest.approx(
        log_loss(train_df, fit_logistic_regression(train_df)), rel=1e-8
    )


@parametrize_fleets
@of(learning.low_power_predictions)
def test_holdout_probabilities_match_reference_model(result, data_dir):
    test_df = load_facts(data_dir, f"NOT {IS_TRAINING_ROW}")
    scored_df = result.sort_by("record_sid").to_pandas()
    expected = predict_probability(
        test_df, fit_logistic_regression(load_facts(data_dir, IS_TRAINING_ROW))
    )
    assert list(scored_df.record_sid) == list(test_df.record_sid)
    assert list(scored_df.label) == list(test_df.power_output < 100)
    assert list(scored_df.prediction) == list(scored_df.probability_low > 0.5)
    np.testing.assert_allclose(scored_df.probability_low, expected, atol=1e-5)
    np.testing.assert_allclose(scored_df.probability_normal, 1 - expected, atol=1e-5)


@parametrize_fleets
@of(learning.classifier_metrics)
def test_classifier_metrics_match_brute_force(result, data_dir):
    test_df = load_facts(data_dir, f"NOT {IS_TRAINING_ROW}")
    weights = fit_logistic_regression(load_facts(data_dir, IS_TRAINING_ROW))
    p = predict_probability(test_df, weights)
    is_low_power = (test_df.power_output < 100).to_numpy()
    expected = {
        "readings": len(test_df),
        "positives": is_low_power.sum(),
        "accuracy": ((p > 0.5) == is_low_power).mean(),
        "precision": is_low_power[p > 0.5].mean(),
        "recall": (p[is_low_power] > 0.5).mean(),
        "log_loss": log_loss(test_df, weights),
        "auc": np.mean(
            [
                (np.sign(score - p[~is_low_power]).mean() + 1) / 2
                for score in p[is_low_power]
            ]
        ),
    }
    assert result.to_pylist() == [pytest.approx(expected, rel=1e-5)]


@parametrize_fleets
@of(learning.saved_model_scoring)
def test_only_readings_with_valid_wind_features_are_scored(result, data_dir):
    train_df = load_facts(data_dir, IS_TRAINING_ROW)
    scored_df = result.to_pandas()
    has_valid_wind = scored_df.wind_speed.between(
        0, 100
    ) & scored_df.wind_direction.between(0, 360)
    assert_same_rows(
        result.select(range(5)), run_sql(f"FROM {DISTINCT_READINGS}", data_dir)
    )
    assert result["predicted_power"].is_valid().to_pylist() == list(has_valid_wind)
    assert result["probability_low"].is_valid().to_pylist() == list(has_valid_wind)
    scored_df = scored_df[has_valid_wind]
    np.testing.assert_allclose(
        scored_df.predicted_power,
        build_design_matrix(scored_df) @ fit_linear_regression(train_df),
        atol=1e-6,
    )
    np.testing.assert_allclose(
        scored_df.probability_low,
        predict_probability(scored_df, fit_logistic_regression(train_df)),
        atol=1e-5,
    )


@parametrize_fleets
@of(learning.nonlinear_power_model)
def test_tuned_model_beats_linear_fit_and_is_comparable_to_binned_baseline(
    result, data_dir
):
    train_df = load_facts(data_dir, IS_TRAINING_ROW)
    test_df = load_facts(data_dir, f"NOT {IS_TRAINING_ROW}")
    scored_df = result.sort_by("record_sid").to_pandas()

    def rmse(predictions):
        return np.sqrt(((predictions - test_df.power_output) ** 2).mean(skipna=False))

    bin_means = train_df.groupby(np.floor(train_df.wind_speed * 2)).power_output.mean()
    binned_predictions = (
        np.floor(test_df.wind_speed * 2)
        .map(bin_means)
        .fillna(train_df.power_output.mean())
    )
    assert list(scored_df.record_sid) == list(test_df.record_sid)
    assert rmse(scored_df.prediction) < rmse(
        build_design_matrix(test_df) @ fit_linear_regression(train_df)
    )
    assert rmse(scored_df.prediction) <= 1.05 * rmse(binned_predictions)


@parametrize_fleets
@of(learning.robust_power_fit)
def test_huber_loss_matches_converged_irls(result, data_dir):
    facts_df = load_facts(data_dir)
    x = build_design_matrix(facts_df)
    power = facts_df.power_output.to_numpy()
    irls_coefs = fit_linear_regression(facts_df)

    def huber_loss(coefs):
        abs_residuals = np.abs(power - x @ coefs)
        return np.where(
            abs_residuals <= 200, abs_residuals**2 / 2, 200 * (abs_residuals - 100)
        ).mean()

    for _ in range(200):
        sample_weights = 200 / np.maximum(np.abs(power - x @ irls_coefs), 200)
        irls_coefs = np.linalg.solve(
            x.T * sample_weights @ x, x.T * sample_weights @ power
        )
    (model,) = result.to_pylist()
    assert model["readings"] == len(facts_df)
    assert model["mean_loss"] == pytest.approx(
        huber_loss(get_weights(model)), rel=1e-10
    )
    assert model["mean_loss"] == pytest.approx(huber_loss(irls_coefs), rel=1e-9)


@parametrize_fleets
@of(learning.wind_regime_clusters)
def test_clusters_use_nearest_centroid_and_beat_compass_sector_baseline(
    result, data_dir
):
    facts_df = load_facts(data_dir)
    regimes_df = result.sort_by("regime").to_pandas()
    wind_vectors = (
        facts_df.wind_speed * np.exp(1j * np.radians(facts_df.wind_direction))
    ).to_numpy()
    centroids = (regimes_df.centre_north + 1j * regimes_df.centre_east).to_numpy()
    squared_distances = np.abs(wind_vectors[:, None] - centroids) ** 2
    clusters = facts_df.assign(distance=squared_distances.min(axis=1)).groupby(
        squared_distances.argmin(axis=1)
    )
    assert list(regimes_df.regime) == [1, 2, 3, 4, 5, 6]
    assert list(regimes_df.readings) == list(clusters.size())
    np.testing.assert_allclose(
        regimes_df.avg_power_output, clusters.power_output.mean()
    )
    np.testing.assert_allclose(regimes_df.squared_distance, clusters.distance.sum())
    cluster_means = [
        wind_vectors[squared_distances.argmin(axis=1) == regime].mean()
        for regime in range(6)
    ]
    np.testing.assert_allclose(centroids, cluster_means, atol=0.005)

    sectors = [
        wind_vectors[facts_df.wind_direction % 360 // 60 == sector]
        for sector in range(6)
    ]
    assert regimes_df.squared_distance.sum() <= 0.95 * sum(
        vectors.var() * len(vectors) for vectors in sectors
    )


@parametrize_fleets
@of(learning.power_forecast)
def test_forecasts_cover_holdout_period_and_are_comparable_to_linear_baseline(
    result, data_dir
):
    examples_sql = f"""SELECT turbine_id, now.hour_start, origin.power_output AS origin_power,
        now.power_output FROM {HOURLY_MEANS} now JOIN {HOURLY_MEANS} origin USING (turbine_id)
        WHERE now.hour_start = origin.hour_start + INTERVAL 6 HOURS"""
    cutoff_sql = f"(SELECT quantile_disc(hour_start, 0.8) FROM ({examples_sql}))"
    train_set = run_sql(f"{examples_sql} AND now.hour_start <= {cutoff_sql}", data_dir)
    holdout_set = run_sql(
        f"{examples_sql} AND origin.hour_start >= {cutoff_sql}", data_dir
    )
    assert_same_rows(result.drop_columns("forecast"), holdout_set)
    baseline_coefs = np.polyfit(train_set["origin_power"], train_set["power_output"], 1)
    actual = result["power_output"].to_numpy()
    error = np.linalg.norm(result["forecast"].to_numpy() - actual)
    assert error <= 1.05 * np.linalg.norm(
        np.polyval(baseline_coefs, result["origin_power"]) - actual
    )


@pytest.mark.parametrize("fleet", ["empty"])
@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (cleaning.approx_iqr_fences, 3),
        (production.approx_power_percentiles, 0),
        (quality.approx_duplicate_check, 0),
        (learning.model_training, 0),
        (learning.low_power_predictions, 0),
        (learning.classifier_metrics, 1),
        (learning.saved_model_scoring, 0),
        (learning.nonlinear_power_model, 0),
        (learning.robust_power_fit, 0),
        (learning.wind_regime_clusters, 0),
        (learning.power_forecast, 0),
    ],
)
def test_empty_input_returns_no_rows_or_null_metrics(result, rows):
    assert result.num_rows == rows
    assert all(
        column.null_count == rows
        for column in result.columns
        if column.type == "double"
    )
