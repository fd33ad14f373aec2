"""Forecast each turbine's hourly power when no wind forecast is available.

Power tends to revert from its current value to the turbine's historical mean. A single fleet-wide
least-squares fit estimates the degree of mean reversion, and each turbine's expanding mean accounts
for differences in turbine size.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from gustline.functions.columns import alias_columns, all_not_null
from gustline.operators.ramps import hourly_means, lagged_power_sql
from gustline.toolkit.scratch import materialize

_EXAMPLE_COLUMNS = ("turbine_id", "hour_start", "origin_power", "power_output")


def _sql_train_cutoff(examples: DataFrame) -> str | None:
    """Return a SQL literal for the hour when the cumulative example count first reaches 80%."""
    # Unpartitioned windows are safe here: there is only one row per calendar hour.
    reached_sql = (
        "5 * sum(count) over (order by hour_start) >= 4 * sum(count) over () as reached"
    )
    hours = examples.groupBy("hour_start").count().selectExpr("hour_start", reached_sql)
    cutoff_hour = hours.selectExpr(
        "string(min(hour_start) filter (where reached))"
    ).first()[0]
    return cutoff_hour and f"timestamp_ntz'{cutoff_hour}'"


def backtest_forecasts(facts: DataFrame, horizon_hours: int = 6) -> DataFrame:
    """Fit on the earliest 80% of examples and forecast those with an origin from the cutoff on.

    Each example pairs a turbine's target hour with its forecast origin, ``horizon_hours`` earlier.
    No data from after an example's origin leaks into its ``forecast``.
    """
    lag_features = {
        "origin_power": lagged_power_sql(horizon_hours),
        "usual_power": lagged_power_sql(horizon_hours, and_before=True),
    }
    hourly_features = hourly_means(facts).select("*", *alias_columns(**lag_features))
    examples = materialize(hourly_features.filter(all_not_null("origin_power")))
    cutoff = _sql_train_cutoff(examples)
    if cutoff is None:
        return examples.selectExpr(*_EXAMPLE_COLUMNS, "origin_power as forecast")

    assembler = VectorAssembler(inputCols=list(lag_features), outputCol="features")
    features_df = assembler.transform(examples)
    estimator = LinearRegression(
        labelCol="power_output", predictionCol="forecast", solver="normal"
    )
    model = estimator.fit(features_df.filter(f"hour_start <= {cutoff}"))
    test_df = features_df.filter(
        f"hour_start >= {cutoff} + interval {horizon_hours} hours"
    )
    return model.transform(test_df).select(*_EXAMPLE_COLUMNS, "forecast")
