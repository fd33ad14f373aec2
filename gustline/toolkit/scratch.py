"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is written there survives the loss of any executor. Every folder gets a fresh random name, and
only folders made here, by this application, are ever removed.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from gustline.toolkit import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)
_verified_roots: set[str] = set()


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="gustline-")


def _new_scratch_path(spark: SparkSession, root: str) -> str:
    return files.qualify_path(spark, f"{root}/gustline-{uuid.uuid4().hex}")


def require_shared_storage(spark: SparkSession, root: str) -> None:
    """Raise if files written by executors under ``root`` are not visible to the driver.

    A ``file:`` path may be a network mount or node-local disk. On local disk, Spark reports a
    successful write even though the rows written by other nodes are missing.
    """
    probe_path = _new_scratch_path(spark, root)
    if not probe_path.startswith("file:"):
        return
    num_tasks = spark.sparkContext.defaultParallelism
    spark.range(num_tasks, numPartitions=num_tasks).write.csv(probe_path)
    num_visible_files = files.count_matching(spark, f"{probe_path}/part-*")
    fs, hadoop_path = files.get_fs_and_path(spark, probe_path)
    fs.delete(hadoop_path, True)
    if num_visible_files < num_tasks:
        raise RuntimeError(
            f"{CHECKPOINT_DIR} is {root}, which the executors do not share"
        )


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It may only be left unset in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if re.fullmatch(r"local(\[.*])?", sc.master):
        return root or _local_root()
    if not root:
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    if root not in _verified_roots:
        require_shared_storage(spark, root)
        _verified_roots.add(root)
    return root


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the enclosing scope or the application exits."""
    scratch_dir = _new_scratch_path(spark, get_scratch_root(spark))
    fs, hadoop_path = files.get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    scoped_dirs = _scope.get()
    if scoped_dirs is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scoped_dirs.append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the block on exit.

    Jobs use this to clean up after writing their results, so a long-running application does not
    fill the shared directory. DataFrames materialized inside the block must not be used after it.
    """
    scoped_dirs: list[str] = []
    token = _scope.set(scoped_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scoped_dirs:
            fs, hadoop_path = files.get_fs_and_path(spark, scratch_dir)
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write a DataFrame to scratch storage and read it back.

    This truncates the lineage like ``checkpoint()``, but uses Parquet, so later reads benefit from
    column pruning and Spark knows the actual size when choosing a join strategy.

    Args:
        spark: Session used to read the data back. Defaults to the DataFrame's own, which for a
            micro-batch is the stream's session, where adaptive query execution may be disabled.
    """
    spark = spark or df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_job_result(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Run a job, materialize its result, and delete its intermediate scratch directories."""
    path = f"{create_scratch_dir(spark)}/rows"
    with scratch_scope(spark):
        result_df = job()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)
