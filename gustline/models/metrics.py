"""Evaluation metrics for regression and classification models."""

from pyspark.sql import DataFrame

from gustline.functions.columns import alias_columns
from gustline.toolkit.ordering import with_window_scans, sum_before

# SQL aggregates over scored rows.
MEAN_SQUARED_ERROR = "avg(pow(predicted_power - power_output, 2))"
RMSE = f"sqrt({MEAN_SQUARED_ERROR})"
MAE = "avg(abs(predicted_power - power_output))"

# Per-row log loss (natural log), computed from log odds to avoid overflow on confident predictions.
LOG_LOSS = "(greatest(log_odds * (1 - 2 * label), 0) + log1p(exp(-abs(log_odds))))"


def regression_report(predictions: DataFrame) -> DataFrame:
    """Compute RMSE, MAE and R-squared of ``predicted_power`` for each ``subset``."""
    raw_r2 = f"1 - try_divide({MEAN_SQUARED_ERROR}, var_pop(power_output))"
    r2 = f"if(min(power_output) < max(power_output), {raw_r2}, null)"
    return predictions.groupBy("subset").agg(
        *alias_columns(readings="count(*)", rmse=RMSE, mae=MAE, r2=r2)
    )


def classifier_report(predictions: DataFrame) -> DataFrame:
    """Return one row with accuracy, precision, recall, log loss and exact ROC AUC.

    AUC is the fraction of positive-negative pairs that the model ranks correctly. A running total
    counts the negatives that score below each positive, which avoids generating the pairs.
    """
    score_counts = predictions.groupBy(
        "probability_low", *alias_columns(flagged="predicted_label")
    ).agg(
        *alias_columns(
            low="count_if(label = 1)",
            normal="count_if(label = 0)",
            loss=f"sum({LOG_LOSS})",
        )
    )
    cumulative_counts = with_window_scans(
        score_counts, [], ["probability_low"], {"normal_below": sum_before("normal")}
    )
    metrics = alias_columns(
        readings="zeroifnull(sum(low + normal))",
        positives="zeroifnull(sum(low))",
        accuracy="try_divide(sum(low * flagged + normal * (1 - flagged)), sum(low + normal))",
        precision="try_divide(sum(low * flagged), sum((low + normal) * flagged))",
        recall="try_divide(sum(low * flagged), sum(low))",
        log_loss="try_divide(sum(loss), sum(low + normal))",
        auc="try_divide(sum(low * (normal_below + normal / 2)), double(sum(low)) * sum(normal))",
    )
    return cumulative_counts.agg(*metrics)
