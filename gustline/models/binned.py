"""Binned power curve model: mean power per wind bin, tuned by cross-validation.

The coarse bins match those of the measured power curve. Each candidate grid subdivides them into
speed and direction cells and shrinks each cell mean towards its bin mean, with stronger shrinkage
for cells with fewer rows. Counts and sums per finest cell and fold are sufficient statistics for
fitting and validating every candidate, so the training rows are scanned once. Every window
partition lies within one speed bin, which has a fixed number of cells and folds.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from gustline.functions.columns import alias_columns, sql_double
from gustline.functions.measures import SPEED_BIN_WIDTH, speed_bin
from gustline.models.examples import get_train_set
from gustline.toolkit.joins import attach
from gustline.toolkit.scratch import materialize

FINEST_SPEED_CELLS = 4
FINEST_SECTORS = 12


@dataclass(frozen=True)
class Grid:
    """Hyperparameters for one candidate model.

    Attributes:
        speed_cells: Cells per speed bin; a divisor of ``FINEST_SPEED_CELLS``.
        sectors: Compass sectors; a divisor of ``FINEST_SECTORS``.
        prior_rows: Weight of the bin mean in each cell's estimate, as a pseudo-count of rows.
    """

    speed_cells: int
    sectors: int
    prior_rows: int

    def __post_init__(self) -> None:
        if FINEST_SPEED_CELLS % self.speed_cells or FINEST_SECTORS % self.sectors:
            raise ValueError(f"{self} does not divide the finest grid")


CANDIDATES = tuple(
    Grid(*params) for params in product((1, 2, 4), (1, 4, 12), (30, 300))
)


def _with_finest_cell(df: DataFrame) -> DataFrame:
    return df.withColumn("speed_bin", speed_bin()).selectExpr(
        "*",
        f"floor((wind_speed - speed_bin) / {SPEED_BIN_WIDTH} * {FINEST_SPEED_CELLS}) as speed_cell",
        f"floor(pmod(wind_direction, 360) / 360 * {FINEST_SECTORS}) % {FINEST_SECTORS} as sector",
    )


def _sql_cell(speed_cells: int | str, sectors: int | str) -> str:
    """Return SQL mapping a finest-grid cell to a coarser grid's cell index within the same bin."""
    speed_cell = f"(speed_cell * {speed_cells} div {FINEST_SPEED_CELLS})"
    return f"{speed_cell} * {sectors} + (sector * {sectors} div {FINEST_SECTORS})"


@dataclass(frozen=True)
class BinnedPowerModel:
    """The selected grid, each bin's ``bin_power`` and ``cell_powers``, and the overall mean."""

    grid: Grid
    bins: DataFrame
    overall_power: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_power``: the cell estimate, else the bin mean, else the overall mean."""
        cell_index = _sql_cell(self.grid.speed_cells, self.grid.sectors)
        estimates = (
            f"cell_powers[{cell_index}], bin_power, {sql_double(self.overall_power)}"
        )
        return attach(_with_finest_cell(df), self.bins, ["speed_bin"]).selectExpr(
            *df.columns, f"coalesce({estimates}) as predicted_power"
        )


def _validation_errors(
    cell_stats: DataFrame, candidates: Sequence[Grid], num_folds: int
) -> np.ndarray:
    """Return the out-of-fold squared error for each candidate and fold.

    Terms that are constant across candidates are omitted: the sum of squared power values, and
    rows in bins that appear in no other fold.
    """
    grid_structs = ", ".join(
        f"struct({grid.speed_cells} speed_cells, {grid.sectors} sectors, {grid.prior_rows} prior)"
        for grid in candidates
    )
    candidate_stats = (
        cell_stats.repartition(
            cell_stats.sparkSession.sparkContext.defaultParallelism, "speed_bin"
        )
        .selectExpr("*", f"explode(array({grid_structs})) as grid")
        .groupBy(
            "grid",
            "speed_bin",
            "fold",
            *alias_columns(cell=_sql_cell("grid.speed_cells", "grid.sectors")),
        )
        .agg(*alias_columns(readings="sum(readings)", power="sum(power)"))
    )

    def sum_other_folds(column: str, partition_keys: str) -> str:
        window_prefix = f"sum({column}) over (partition by grid, {partition_keys}"
        return f"({window_prefix}) - {window_prefix}, fold))"

    bin_keys = "speed_bin"
    cell_keys = "speed_bin, cell"
    bin_power = f"try_divide({sum_other_folds('power', bin_keys)}, {sum_other_folds('readings', bin_keys)})"
    estimate = (
        f"({sum_other_folds('power', cell_keys)} + grid.prior * {bin_power})"
        f" / ({sum_other_folds('readings', cell_keys)} + grid.prior)"
    )
    fold_errors = (
        candidate_stats.selectExpr("*", f"{estimate} as estimate")
        .groupBy("grid", "fold")
        .agg(
            *alias_columns(
                error="zeroifnull(sum(estimate * (readings * estimate - 2 * power)))"
            )
        )
    )
    errors = np.zeros((len(candidates), num_folds))
    for grid, fold, error in fold_errors.collect():
        errors[candidates.index(Grid(*grid)), fold] = error
    return errors


def fit_binned_model(
    examples: DataFrame, candidates: Sequence[Grid] = CANDIDATES, num_folds: int = 10
) -> BinnedPowerModel:
    """Select a grid by cross-validation on the training set, then fit it on that whole set.

    The first candidate is the baseline and should be the simplest. Another is selected only if it
    beats the baseline in at least ``num_folds - 1`` folds, so that a few outliers cannot determine
    the selection.
    """
    fold = alias_columns(fold=f"pmod(xxhash64(record_sid), {num_folds})")
    cell_stats = materialize(
        _with_finest_cell(get_train_set(examples))
        .groupBy("speed_bin", "speed_cell", "sector", *fold)
        .agg(*alias_columns(readings="count(*)", power="sum(power_output)"))
    )
    errors = _validation_errors(cell_stats, candidates, num_folds)
    gains = errors[0] - errors
    beats_baseline = (gains > 0).sum(axis=1) >= num_folds - 1
    best_grid = candidates[np.argmax(np.where(beats_baseline, gains.sum(axis=1), 0))]

    bin_window = "(partition by speed_bin)"
    prior_rows = best_grid.prior_rows
    cell_power = f"(power + {prior_rows} * bin_power) / (readings + {prior_rows})"
    bins = (
        cell_stats.repartition("speed_bin")
        .groupBy(
            "speed_bin",
            *alias_columns(cell=_sql_cell(best_grid.speed_cells, best_grid.sectors)),
        )
        .agg(*alias_columns(readings="sum(readings)", power="sum(power)"))
        .selectExpr(
            "*",
            f"sum(power) over {bin_window} / sum(readings) over {bin_window} as bin_power",
        )
        .groupBy("speed_bin", "bin_power")
        .agg(
            *alias_columns(
                cell_powers=f"map_from_entries(collect_list(struct(cell, {cell_power})))"
            )
        )
    )
    overall_power = (
        cell_stats.selectExpr("sum(power) / sum(readings)").first()[0] or 0.0
    )
    return BinnedPowerModel(best_grid, materialize(bins), overall_power)
