"""Full refresh: run tasks by name and resume interrupted runs."""

import logging
import re
from collections.abc import Iterable
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame

from gustline.operators.cleaning import CleaningResult
from gustline.plans.bronze import build_bronze
from gustline.plans.gold import build_star, refresh_stats
from gustline.plans.silver import build_bronze_and_silver, build_silver
from gustline.plans.training import train_models
from gustline.settings import DEFAULTS, Settings
from gustline.sources.warehouse import Warehouse
from gustline.tables import CORE_TABLES
from gustline.toolkit import files
from gustline.toolkit.scratch import scratch_scope

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")
STEPS = (*LAYERS, "stats", "models")
TASKS = {layer: (layer,) for layer in LAYERS} | {
    "warehouse": LAYERS,
    "stats": ("stats",),
    "ml": ("models",),
}


def resolve_steps(tasks: Iterable[str]) -> list[str]:
    """Expand task names into ordered steps, ignoring case and surrounding whitespace."""
    requested = {task.strip().lower() for task in tasks}
    if unknown := sorted(requested - TASKS.keys()):
        raise ValueError(f"Unknown tasks {unknown}; choose from {list(TASKS)}")
    return [step for step in STEPS if any(step in TASKS[task] for task in requested)]


def run_tasks(
    warehouse: Warehouse,
    tasks: Iterable[str],
    csv_path: str | None = None,
    settings: Settings = DEFAULTS,
    run_id: str | None = None,
    stop_after: str | None = None,
    fact_table_name: str | None = None,
) -> list[str]:
    """Run any of ``bronze``, ``silver``, ``gold``, ``stats`` and ``ml``, and return the steps run.

    The ``warehouse`` task is shorthand for the first three. Each step reads its upstream output and
    overwrites its own tables, so steps are idempotent. Rejected input, a missing table or a failed
    write raises an error; tables not yet overwritten are unchanged, and later steps do not run.

    Args:
        csv_path: The CSV files, directory or glob pattern that ``bronze`` loads.
        run_id: Identifier for this run. Rerunning with the same ID skips completed steps.
        stop_after: The last step to run.
        fact_table_name: Spark catalog table for ``stats`` and ``ml`` to read. Defaults to the
            warehouse's fact table.
    """
    steps = resolve_steps(tasks)
    if "bronze" in steps and csv_path is None:
        raise ValueError("The bronze layer needs the path of the CSV files")
    if run_id is not None and not re.fullmatch(r"\w[\w.-]*", run_id):
        raise ValueError("A run id consists of letters, digits, '_', '.' and '-'")
    if stop_after is not None:
        if stop_after not in steps:
            raise ValueError(f"Cannot stop after {stop_after!r}; the steps are {steps}")
        steps = steps[: steps.index(stop_after) + 1]

    results = {}

    def build_gold() -> None:
        cleaning_result = results.get("silver")
        build_star(
            warehouse, silver=cleaning_result.survivors if cleaning_result else None
        )

    actions = {
        "bronze": lambda: build_bronze(warehouse, csv_path, settings),
        "silver": lambda: build_silver(warehouse, settings),
        "gold": build_gold,
        "stats": lambda: refresh_stats(warehouse, settings, fact_table_name),
        "models": lambda: train_models(warehouse, settings, fact_table_name),
    }
    if "bronze" in steps and "silver" in steps:
        # When run together, the two layers share a shuffle and count as one step.
        steps.remove("bronze")
        actions["silver"] = lambda: build_bronze_and_silver(
            warehouse, csv_path, settings
        )
    with ExitStack() as scratch_stack:
        for step in steps:
            marker_path = warehouse.path("_runs", run_id, step) if run_id else None
            if marker_path and files.exists(warehouse.spark, marker_path):
                log.info("Skipping %s, which run %s has finished", step, run_id)
                continue
            log.info("Running %s", step)
            scratch_stack.enter_context(scratch_scope(warehouse.spark))
            results[step] = actions[step]()
            # Keep the cleaned rows in scratch space until gold has been built from them.
            if not isinstance(results[step], CleaningResult):
                scratch_stack.close()
            if marker_path:
                files.touch(warehouse.spark, marker_path)
    return list(results)


def table_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each of the seven core tables."""
    counts = [
        warehouse.read(table).selectExpr(
            f"'{name}' as table_name", "count(*) as row_count"
        )
        for name, table in CORE_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, counts)
