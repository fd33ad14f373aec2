"""Fleet-wide models: linear regression for power and logistic regression for the low-power label.

Both are unregularised MLlib models with wind speed and direction as features. An empty training
set produces no model, and a missing model predicts null.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import alias_columns, sql_double
from gustline.functions.measures import in_range
from gustline.models.examples import get_train_set
from gustline.schema import WIND
from gustline.settings import PLAUSIBLE_RANGES, Ranges
from gustline.toolkit.scratch import materialize
from gustline.toolkit.session import run_concurrently
from gustline.toolkit.skew import aggregate_high_cardinality

LINEAR, LOGISTIC = MODELS = ("linear", "logistic")
MODEL_CLASSES = {LINEAR: LinearRegressionModel, LOGISTIC: LogisticRegressionModel}

Model = LinearRegressionModel | LogisticRegressionModel

# By default MLlib stops after 100 iterations, even if the fit has not converged.
_NO_LIMIT = 2**31 - 1

_ESTIMATORS = {
    LINEAR: partial(LinearRegression, labelCol="power_output", solver="normal"),
    # The default tolerance can stop while probabilities are still off in the third decimal.
    LOGISTIC: partial(
        LogisticRegression,
        labelCol="label",
        family="binomial",
        tol=1e-9,
        maxIter=_NO_LIMIT,
    ),
}


def with_features(df: DataFrame) -> DataFrame:
    """Assemble unscaled wind speed and direction into ``features``. Null or NaN is an error."""
    return VectorAssembler(inputCols=list(WIND), outputCol="features").transform(df)


def aggregate_training_points(examples: DataFrame) -> DataFrame:
    """Aggregate the training set by wind speed, direction and label, and materialize the result.

    Each point holds its group's row count as ``weight``, mean ``power_output`` and
    ``power_variance``. Fits and losses are unchanged, but the facts are aggregated only once and
    the solvers iterate over a number of points bounded by sensor resolution. That can still be
    millions, so for large inputs the aggregation tasks are sized by row count.
    """
    keys = [*WIND, "label"]
    aggregates = alias_columns(
        weight="count(*)",
        power_output="avg(power_output)",
        power_variance="var_pop(power_output)",
    )
    # Apply the split inside the aggregation so that task sizing need not hash every fact's key.
    points = aggregate_high_cardinality(
        examples, keys, lambda df: get_train_set(df).groupBy(*keys).agg(*aggregates)
    )
    return materialize(points)


def fit_points(
    points: DataFrame, model_names: Sequence[str] = MODELS
) -> dict[str, Model]:
    """Fit the named models on ``aggregate_training_points`` output, or return ``{}`` if empty."""
    if points.isEmpty():
        return {}
    points = with_features(points)
    fit_tasks = [
        partial(_ESTIMATORS[name](weightCol="weight").fit, points)
        for name in model_names
    ]
    return dict(zip(model_names, run_concurrently(points.sparkSession, *fit_tasks)))


def fit_models(
    examples: DataFrame, model_names: Sequence[str] = MODELS
) -> dict[str, Model]:
    """Fit the named models on the training set, or return ``{}`` if it is empty."""
    return fit_points(aggregate_training_points(examples), model_names)


def coefficients(model: Model) -> dict[str, float]:
    """Return a fitted model's intercept and coefficients for unscaled speed and direction."""
    speed_coef, direction_coef = model.coefficients.toArray().tolist()
    return {
        "intercept": model.intercept,
        "speed_coef": speed_coef,
        "direction_coef": direction_coef,
    }


def _linear_predictor(model: Model | None) -> Column:
    # Gives the same value as transform(), but avoids building a feature vector for every row.
    if model is None:
        return F.expr("double(null)")
    intercept, speed_coef, direction_coef = map(
        sql_double, coefficients(model).values()
    )
    return F.expr(
        f"{speed_coef} * wind_speed + {direction_coef} * wind_direction + {intercept}"
    )


def predict_power(model: Model | None, df: DataFrame) -> DataFrame:
    """Add ``predicted_power``. It is not clipped, so it may be negative."""
    return df.withColumn("predicted_power", _linear_predictor(model))


def predict_low_power(model: Model | None, df: DataFrame) -> DataFrame:
    """Add the ``log_odds`` and ``probability_low`` of low power, and the ``predicted_label``."""
    return (
        df.withColumn("log_odds", _linear_predictor(model))
        .selectExpr("*", "1 / (1 + exp(-log_odds)) as probability_low")
        .selectExpr("*", "int(probability_low > 0.5) as predicted_label")
    )


def score_raw_readings(
    models: dict[str, Model], readings: DataFrame, ranges: Ranges = PLAUSIBLE_RANGES
) -> DataFrame:
    """Add ``predicted_power`` and ``probability_low``, null where the wind values are invalid."""
    has_valid_wind = in_range(*WIND, ranges=ranges)
    predictions = predict_low_power(
        models.get(LOGISTIC), predict_power(models.get(LINEAR), readings)
    )
    score_columns = {
        name: F.when(has_valid_wind, F.col(name))
        for name in ("predicted_power", "probability_low")
    }
    return predictions.select(*readings.columns, *alias_columns(**score_columns))
