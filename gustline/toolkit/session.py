"""Spark session helpers: recommended configuration and concurrent action execution."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

# For ``SparkSession.builder.config(map=...)``. The library never modifies the caller's config.
RECOMMENDED_SETTINGS = {
    # Cap partition discovery parallelism to avoid launching one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Split small inputs too, since a few megabytes of Parquet can hold a million rows.
    "spark.sql.files.openCostInBytes": "512k",
    # Keep small shuffles spread across all cores, which matters when writing many files.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Do not inspect Python's call stack for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs reuse a few hundred plans, but the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_spark_session() -> SparkSession:
    """Return a session for CLI commands, applying recommended settings the cluster has not set."""
    launch_conf = SparkContext.getOrCreate(SparkConf().setAppName("gustline")).getConf()
    defaults = {
        k: v for k, v in RECOMMENDED_SETTINGS.items() if not launch_conf.contains(k)
    }
    return SparkSession.builder.config(map=defaults).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to improve core utilisation.

    Returns the results in input order. If an action fails, its error is raised after all finish.
    """
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
    return [future.result() for future in futures]
