"""Identify wind regimes by k-means clustering of wind vectors."""

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame

from gustline.functions.columns import alias_columns, sql_double
from gustline.schema import WIND
from gustline.settings import DEFAULTS
from gustline.toolkit.scratch import materialize, scratch_scope
from gustline.toolkit.session import run_concurrently

# Cells per radian of direction in the grid, which is used only to initialise the centres.
SEED_GRID_RESOLUTION = 16
# The centres have converged when none moves by more than this many metres per second.
TOLERANCE = 1e-3

# Outliers can leave k-means|| with too few initial centres, so one run uses random initialisation.
INIT_MODES = ("k-means||", "k-means||", "random")

Centre = tuple[float, float]


def _with_wind_components(facts: DataFrame) -> DataFrame:
    return facts.selectExpr(
        "*",
        "wind_speed * sin(radians(wind_direction)) as east",
        "wind_speed * cos(radians(wind_direction)) as north",
    )


def _seed_grid(wind_vectors: DataFrame) -> DataFrame:
    """Compute the weighted centroids of a polar grid whose cell size increases with wind speed."""
    cell_keys = alias_columns(
        ring=f"rint(asinh(wind_speed) * {SEED_GRID_RESOLUTION})",
        ray=f"rint(radians(pmod(wind_direction, 360)) * {SEED_GRID_RESOLUTION})",
    )
    return materialize(
        wind_vectors.groupBy(*cell_keys).agg(
            *_centroid(), *alias_columns(weight="sum(weight)")
        )
    )


def _centroid() -> list[Column]:
    return alias_columns(
        **{axis: f"sum({axis} * weight) / sum(weight)" for axis in ("east", "north")}
    )


def _initialise_centres(
    wind_vectors: DataFrame, num_regimes: int, seed: int
) -> list[Centre]:
    """Return initial centres from the best of several k-means runs on the grid."""
    cells = _seed_grid(wind_vectors)
    if cells.count() <= num_regimes:
        return [(cell.east, cell.north) for cell in cells.collect()]
    points = VectorAssembler(
        inputCols=["east", "north"], outputCol="features"
    ).transform(cells)
    make_kmeans = partial(
        KMeans, k=num_regimes, weightCol="weight", tol=20 * TOLERANCE, maxIter=50
    )
    estimators = [
        make_kmeans(initMode=mode, seed=seed + i) for i, mode in enumerate(INIT_MODES)
    ]
    models = run_concurrently(
        wind_vectors.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    best_model = min(
        models,
        key=lambda model: (-len(model.clusterCenters()), model.summary.trainingCost),
    )
    return [(float(east), float(north)) for east, north in best_model.clusterCenters()]


def _assign_nearest_centre(points: DataFrame, centres: list[Centre]) -> DataFrame:
    """Add the nearest centre's 1-based index as ``regime``, and the squared ``distance`` to it."""
    squared_distances = (
        f"pow(east - {sql_double(east)}, 2) + pow(north - {sql_double(north)}, 2)"
        for east, north in centres
    )
    return (
        points.selectExpr("*", f"array({', '.join(squared_distances)}) as distances")
        .selectExpr("*", "array_min(distances) as distance")
        .selectExpr("*", "int(array_position(distances, distance)) as regime")
    )


def _run_lloyd_iteration(
    wind_vectors: DataFrame, centres: np.ndarray, num_regimes: int
) -> tuple[np.ndarray, float]:
    """Return the updated centroids and the weighted sum of squared distances to ``centres``."""
    aggregates = alias_columns(
        cost="sum(distance * weight)", outermost="max(struct(distance, east, north))"
    )
    grouped = _assign_nearest_centre(wind_vectors, centres.tolist()).groupBy("regime")
    clusters = sorted(grouped.agg(*_centroid(), *aggregates).collect())
    means = [(cluster.east, cluster.north) for cluster in clusters]
    farthest_point = max(cluster.outermost for cluster in clusters)
    if len(means) < num_regimes and farthest_point.distance > TOLERANCE**4:
        means.append((farthest_point.east, farthest_point.north))
    return np.array(means), sum(cluster.cost for cluster in clusters)


def _run_until_converged(
    wind_vectors: DataFrame, initial_centres: list[Centre], num_regimes: int
) -> list[Centre]:
    """Run Lloyd's algorithm with momentum, resetting the momentum whenever the cost increases."""
    centres = previous_means = np.array(initial_centres)
    best_cost, momentum_steps = np.inf, 0
    while True:
        means, cost = _run_lloyd_iteration(wind_vectors, centres, num_regimes)
        same_count = len(means) == len(centres)
        if same_count and np.allclose(means, centres, rtol=1e-12, atol=TOLERANCE):
            return sorted(map(tuple, means.tolist()))
        if momentum_steps and cost > best_cost:
            centres, momentum_steps = previous_means, 0
            continue
        momentum_steps = momentum_steps + 1 if same_count else 0
        centres = (
            means + momentum_steps / (momentum_steps + 2) * (means - previous_means)
            if momentum_steps
            else means
        )
        previous_means, best_cost = means, cost


def find_centres(
    facts: DataFrame, num_regimes: int = 6, seed: int = DEFAULTS.seed
) -> list[Centre]:
    """Run k-means on all facts and return the converged centres as east and north components.

    Identical wind vectors are aggregated into one weighted point, which makes iterations cheaper
    without changing the result. An empty cluster is reinitialised at the point farthest from its
    nearest centre, so fewer than ``num_regimes`` centres are returned only if there are fewer
    distinct wind vectors.
    """
    with scratch_scope(facts.sparkSession):
        wind_vectors = materialize(
            _with_wind_components(
                facts.groupBy(*WIND).agg(*alias_columns(weight="count(*)"))
            )
        )
        initial_centres = _initialise_centres(wind_vectors, num_regimes, seed)
        return (
            _run_until_converged(wind_vectors, initial_centres, num_regimes)
            if initial_centres
            else []
        )


def describe_regimes(facts: DataFrame, centres: list[Centre]) -> DataFrame:
    """Return each regime's centre, reading count, mean power and sum of squared distances."""
    centres = centres or [(0, 0)]
    east_sql, north_sql = (
        ", ".join(map(sql_double, coordinates)) for coordinates in zip(*centres)
    )
    aggregates = alias_columns(
        centre_east=f"array({east_sql})[regime - 1]",
        centre_north=f"array({north_sql})[regime - 1]",
        readings="count(*)",
        avg_power_output="avg(power_output)",
        squared_distance="sum(distance)",
    )
    return (
        _assign_nearest_centre(_with_wind_components(facts), centres)
        .groupBy("regime")
        .agg(*aggregates)
    )
