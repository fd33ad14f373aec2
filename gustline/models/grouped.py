"""Grouped linear power models: one per turbine, or one per day of a backtest.

With two features, least squares has a closed-form solution in terms of means and covariances.
These are built-in aggregates, so all models are fitted in one pass without collecting any group.
In their column names, ``s``, ``d`` and ``p`` stand for speed, direction and power.
"""

from pyspark.sql import Column, DataFrame

from gustline.functions.columns import alias_columns, all_not_null
from gustline.models.examples import HELD_OUT, IN_TRAINING, held_out
from gustline.models.metrics import MAE, RMSE
from gustline.schema import MEASURES, TURBINE, WIND
from gustline.toolkit.joins import attach
from gustline.toolkit.scratch import materialize

MAX_SQUARED_CORRELATION = 0.999999

_VARIABLES = dict(zip("sdp", MEASURES))
_COVARIANCE_PAIRS = ("ss", "sd", "dd", "sp", "dp")
_COEFFICIENTS = ("intercept", "speed_coef", "direction_coef")
_PREDICTION_SQL = (
    "intercept + speed_coef * wind_speed + direction_coef * wind_direction"
)


def _moments(condition: str = "true") -> list[Column]:
    """Return aggregates for the means (e.g. ``mean_s``) and covariances (e.g. ``cov_sd``)."""
    filter_clause = f"filter (where {condition})"
    means = {
        f"mean_{x}": f"avg({column}) {filter_clause}"
        for x, column in _VARIABLES.items()
    }
    covariances = {
        f"cov_{x}{y}": f"covar_pop({_VARIABLES[x]}, {_VARIABLES[y]}) {filter_clause}"
        for x, y in _COVARIANCE_PAIRS
    }
    return alias_columns(**means, **covariances)


def _with_coefficients(moments: DataFrame, usable: str = "true") -> DataFrame:
    """Solve least squares per row of ``_moments``. Collinear features give null coefficients."""
    determinant = f"if({usable}, cov_ss * cov_dd - cov_sd * cov_sd, null)"
    return moments.selectExpr(
        "*",
        f"try_divide(cov_sp * cov_dd - cov_dp * cov_sd, {determinant}) as speed_coef",
        f"try_divide(cov_dp * cov_ss - cov_sp * cov_sd, {determinant}) as direction_coef",
    ).selectExpr(
        "*", "mean_p - speed_coef * mean_s - direction_coef * mean_d as intercept"
    )


def fit_per_turbine_models(examples: DataFrame, min_rows: int = 10) -> DataFrame:
    """Fit a linear power model per turbine and compute its RMSE on that turbine's test set.

    Coefficients are null if a turbine has too few training rows, or if its features are constant
    or nearly collinear in those rows.
    """
    train_filter = f"filter (where {IN_TRAINING})"
    aggregates = alias_columns(
        train_rows=f"count_if({IN_TRAINING})",
        test_rows=f"count_if({HELD_OUT})",
        features_vary=" and ".join(
            f"min({x}) {train_filter} < max({x}) {train_filter}" for x in WIND
        ),
    )
    not_collinear = f"cov_sd * cov_sd <= {MAX_SQUARED_CORRELATION} * cov_ss * cov_dd"
    turbine_models = materialize(
        _with_coefficients(
            examples.groupBy("turbine_id").agg(*aggregates, *_moments(IN_TRAINING)),
            usable=f"train_rows >= {min_rows} and features_vary and {not_collinear}",
        ).select("turbine_id", "train_rows", "test_rows", *_COEFFICIENTS)
    )
    test_errors = (
        attach(held_out(examples), turbine_models, TURBINE)
        .selectExpr("*", f"{_PREDICTION_SQL} as predicted_power")
        .groupBy("turbine_id")
        .agg(*alias_columns(test_rmse=RMSE))
    )
    return turbine_models.join(test_errors, "turbine_id", "left")


def _cumulative_prior_moments(daily_moments: DataFrame) -> DataFrame:
    """For each day, compute the pooled ``_moments`` and ``train_rows`` of all earlier days."""
    # Unpartitioned windows are safe here: there is only one row per calendar day.
    prior_window = (
        "(order by date_key rows between unbounded preceding and 1 preceding)"
    )
    train_rows = f"sum(day_rows) over {prior_window}"

    # Shift by the first day's means to avoid catastrophic cancellation between large sums.
    origins = {
        f"origin_{x}": f"first(mean_{x}) over (order by date_key)" for x in _VARIABLES
    }
    offsets = {x: f"(mean_{x} - origin_{x})" for x in _VARIABLES}
    terms = offsets | {
        x + y: f"(cov_{x}{y} + {offsets[x]} * {offsets[y]})"
        for x, y in _COVARIANCE_PAIRS
    }
    weighted_means = {
        name: f"sum(day_rows * {term}) over {prior_window} / {train_rows}"
        for name, term in terms.items()
    }
    return (
        daily_moments.select("*", *alias_columns(**origins))
        .select(
            "date_key",
            *origins,
            *alias_columns(train_rows=train_rows, **weighted_means),
        )
        .selectExpr(
            "date_key",
            "train_rows",
            *(f"origin_{x} + {x} as mean_{x}" for x in _VARIABLES),
            *(f"{x}{y} - {x} * {y} as cov_{x}{y}" for x, y in _COVARIANCE_PAIRS),
        )
    )


def backtest(facts: DataFrame, min_train_rows: int = 100) -> DataFrame:
    """Compute each day's error for a linear power model fitted on all earlier days.

    Running totals of daily moments give every day's model without refitting from the rows.
    """
    dated_facts = facts.filter(all_not_null("date_key"))
    daily_moments = dated_facts.groupBy("date_key").agg(
        *alias_columns(day_rows="count(*)"), *_moments()
    )
    daily_models = materialize(
        _with_coefficients(_cumulative_prior_moments(daily_moments))
        .filter(f"train_rows >= {min_train_rows}")
        .select("date_key", "train_rows", *_COEFFICIENTS)
    )
    return (
        attach(dated_facts, daily_models, ["date_key"], "inner")
        .selectExpr("*", f"{_PREDICTION_SQL} as predicted_power")
        .groupBy("date_key", "train_rows")
        .agg(*alias_columns(test_rows="count(*)", rmse=RMSE, mae=MAE))
    )
