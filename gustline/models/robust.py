"""Huber regression: a linear power model robust to outliers such as shutdowns and spikes.

MLlib's Huber regression estimates its own threshold. Here the threshold is fixed in kilowatts, so
the solver is implemented directly: each iteration is one aggregation over the facts and a 3x3
linear solve.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import sql_double
from gustline.functions.statistics import mean, stddev
from gustline.schema import WIND

_N_TERMS = 1 + len(WIND)


@dataclass(frozen=True)
class HuberFit:
    """Fitted coefficients for unscaled features, and the resulting mean Huber loss."""

    readings: int
    intercept: float
    speed_coef: float
    direction_coef: float
    mean_loss: float


@dataclass(frozen=True)
class _LossEvaluation:
    """The mean loss, negative gradient and curvature matrices at the given weights."""

    weights: np.ndarray
    loss: float
    descent: np.ndarray
    inlier_curvature: np.ndarray
    outlier_curvature: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        """Return a Newton step at damping 0, or at 1 an IRLS step, which never raises the loss."""
        curvature = self.inlier_curvature + damping * self.outlier_curvature
        return np.linalg.lstsq(curvature, self.descent, rcond=1e-13)[0]


def _evaluate_loss(
    scaled_df: DataFrame, weights: np.ndarray, threshold: float
) -> _LossEvaluation:
    """Evaluate the loss and derivatives in one pass over ``power_output`` and ``x0`` to ``x2``."""
    prediction_sql = " + ".join(
        f"x{i} * {sql_double(weight)}" for i, weight in enumerate(weights)
    )
    delta = sql_double(threshold)
    is_inlier = f"abs(residual) <= {delta}"
    residuals = scaled_df.selectExpr(
        "*", f"power_output - ({prediction_sql}) as residual"
    ).selectExpr(
        "*",
        f"if({is_inlier}, residual * residual / 2, {delta} * (abs(residual) - {delta} / 2)) as loss",
        f"if({is_inlier}, residual, {delta} * signum(residual)) as pull",
        f"double({is_inlier}) as inlier",
        f"if({is_inlier}, 0, {delta} / abs(residual)) as outlier",
    )

    def build_means_sql(terms: list[str]) -> str:
        return f"array({', '.join(f'avg({term})' for term in terms)})"

    index_pairs = [sorted(pair) for pair in product(range(_N_TERMS), repeat=2)]
    loss, negative_gradient, inlier_curvature, outlier_curvature = residuals.selectExpr(
        "avg(loss)",
        build_means_sql([f"pull * x{i}" for i in range(_N_TERMS)]),
        build_means_sql([f"inlier * x{i} * x{j}" for i, j in index_pairs]),
        build_means_sql([f"outlier * x{i} * x{j}" for i, j in index_pairs]),
    ).first()
    shape = (_N_TERMS, _N_TERMS)
    return _LossEvaluation(
        weights,
        loss,
        np.array(negative_gradient),
        np.reshape(inlier_curvature, shape),
        np.reshape(outlier_curvature, shape),
    )


def fit_huber(
    facts: DataFrame, threshold_kw: float = 200.0, tolerance: float = 1e-11
) -> HuberFit | None:
    """Fit a Huber regression of power on wind speed and direction; ``None`` for empty input.

    The loss is quadratic for residuals up to ``threshold_kw`` and linear beyond. There is no
    iteration limit: fitting stops only when the mean loss cannot be reduced further.

    Args:
        tolerance: Stop once the next step's predicted decrease is below this fraction of the loss.
    """
    row_count, mean_power, feature_means, feature_stds = facts.agg(
        F.count("*"),
        F.avg("power_output"),
        F.array(*(mean(feature) for feature in WIND)),
        F.array(*(stddev(feature) for feature in WIND)),
    ).first()
    if row_count == 0:
        return None
    scales = [1 / std if std else 0.0 for std in feature_stds]
    scaled_df = facts.selectExpr(
        "power_output",
        "1D as x0",
        *(
            f"({feature} - {sql_double(feature_mean)}) * {sql_double(scale)} as x{i}"
            for i, (feature, feature_mean, scale) in enumerate(
                zip(WIND, feature_means, scales), start=1
            )
        ),
    )

    best = _evaluate_loss(scaled_df, np.array([mean_power, 0.0, 0.0]), threshold_kw)
    damping = 1.0
    while best.descent @ best.step(1e-6) > tolerance * best.loss:
        trial = _evaluate_loss(
            scaled_df, best.weights + best.step(damping), threshold_kw
        )
        if trial.loss < best.loss:
            best, damping = trial, damping / 10
        elif damping < 1:
            damping = min(1.0, damping * 100)
        else:
            break

    slopes = best.weights[1:] * scales
    return HuberFit(
        row_count,
        float(best.weights[0] - slopes @ feature_means),
        *slopes.tolist(),
        best.loss,
    )
