"""A file-based warehouse of named tables, with overwrite, append and merge operations.

Tables are plain directories written by Spark's built-in writer. Each has two storage slots, ``a``
and ``b``. A full overwrite writes to the inactive slot and then marks it as the latest version, so
a failed write leaves the table unchanged. Partition updates use Spark's dynamic partition
overwrite, which stages the new partitions and then swaps them in.
"""

import secrets
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from gustline.functions.clock import day_from_key, is_in_dates
from gustline.toolkit import files
from gustline.toolkit.frames import (
    to_ddl,
    collect_distinct_dates,
    create_small_df,
    create_empty_df,
)
from gustline.toolkit.joins import attach, find_existing_keys
from gustline.toolkit.scratch import materialize, create_scratch_dir, scratch_scope

# A partition column that the warehouse derives from ``date_key`` and hides from readers.
KEY_DAY = "key_day"

_STORAGE_SLOTS = ("a", "b")
_VERSION, _RECOVERED = "VERSION", "_RECOVERED"
_WHOLE = "whole"
_PARTITIONS = "partitions"
_APPEND = "append"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# On a ``file:`` root Hadoop writes a checksum sidecar for each file, and without its native library
# spawns five processes to set their permissions. Parquet pages have their own checksums.
_NO_CHECKSUM_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
    "parquet.page.write-checksum.enabled": True,
}
_PAGE_CHECKSUM_OPTIONS = {"parquet.page.verify-checksum.enabled": True}

Days = Collection[date | None]


class TableUnavailable(LookupError):
    """The table was never written, or a job was killed while committing a partition overwrite."""


@dataclass(frozen=True)
class Table:
    """A table's name, schema and partition layout.

    If the first partition column is a date, reads, inserts and merges prune partitions to the
    relevant dates. Filters on ``sort_by`` columns skip most of each file.

    Attributes:
        key_day: Builds the expression for the hidden partition column ``KEY_DAY``.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    key_day: Callable[[], Column] = day_from_key

    @property
    def stored_columns(self) -> dict[str, str]:
        """The declared columns and any hidden partition column."""
        return dict(self.columns) | (
            {KEY_DAY: "date"} if KEY_DAY in self.partition_by else {}
        )

    @property
    def day_column(self) -> str | None:
        """The leading partition column, if it is a date."""
        leading_column = self.partition_by[0] if self.partition_by else None
        return (
            leading_column
            if self.stored_columns.get(leading_column) == "date"
            else None
        )

    def with_hidden_columns(self, df: DataFrame) -> DataFrame:
        """Add the hidden partition column, if the table has one."""
        return (
            df.withColumn(KEY_DAY, self.key_day())
            if KEY_DAY in self.partition_by
            else df
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns in order, then add any hidden partition column."""
        casts = (
            f"cast(`{name}` as {dtype}) as `{name}`"
            for name, dtype in self.columns.items()
        )
        return self.with_hidden_columns(df.selectExpr(*casts))


class Warehouse:
    """Tables, models and stream checkpoints under one root directory. Each table has one writer.

    Args:
        root: A directory on storage shared by all executors.
        database: If given, every table is also registered under this database in Spark's catalog.
        file_format: A self-describing Spark file format, such as ``parquet`` or ``orc``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.database = database
        self.file_format = file_format

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in a scratch directory."""
        return cls(spark, create_scratch_dir(spark))

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join((self.root, *parts))

    def folder(self, table: Table) -> str | None:
        """Return the directory of the table's latest committed version, or None."""
        return self._highest_note(self.path(table.name, "?"), _VERSION)[1]

    def exists(self, table: Table) -> bool:
        """Return whether the table has a committed version."""
        return self.folder(table) is not None

    def read(self, table: Table, days: Days | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions for ``days``."""
        return self._load(table, self._readable_folder(table), days).drop(KEY_DAY)

    def read_some(self, table: Table, num_partitions: int) -> DataFrame:
        """Read a sample of ``num_partitions`` partitions without listing files in the others."""
        if not table.partition_by:
            return self.read(table)
        table_dir = self._readable_folder(table)
        paths = files.sample_glob_paths(
            self.spark, f"{table_dir}/{table.partition_by[0]}=*", num_partitions
        )
        return self._load(table, table_dir, parts=paths).drop(KEY_DAY)

    def read_for_update(self, table: Table, days: Days | None = None) -> DataFrame:
        """Recover any interrupted merge, then read the table. For use by the table's writer only.

        Returns an empty DataFrame if the table does not exist.
        """
        return (
            self.read(table, days)
            if self.recover(table)
            else create_empty_df(self.spark, table.columns)
        )

    def recover(self, table: Table) -> bool:
        """Commit any partitions left staged by a killed job and return whether the table exists."""
        table_dir = self.folder(table)
        for staging_dir in self._unfinished_swaps(table_dir) if table_dir else ():
            self._save(table, self._load(table, staging_dir), _PARTITIONS)
            files.touch(self.spark, f"{staging_dir}/{_RECOVERED}")
        return table_dir is not None

    def note(self, table: Table, name: str, value: int) -> None:
        """Advance a named counter on an existing table by writing a marker file.

        A full overwrite of the table discards its counters.
        """
        files.touch(self.spark, f"{self.folder(table)}/_{name}.{value}")

    def noted(self, table: Table, name: str) -> int | None:
        """Return the highest value that ``note`` has recorded for this counter, or None."""
        table_dir = self.folder(table)
        return self._highest_note(table_dir, name)[0] if table_dir else None

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table atomically. The old version stays current until the write commits."""
        self._save(table, table.conform(df), _WHOLE)

    def replace_partitions(
        self, table: Table, df: DataFrame, regroup: bool = True
    ) -> None:
        """Overwrite the partitions present in ``df``, which may read from those same partitions.

        Args:
            regroup: Set to False to skip the shuffle when the source has the same partitioning.
        """
        self.recover(table)
        self._save(table, table.conform(df), _PARTITIONS, regroup)

    def clear_days(self, table: Table, days: Days) -> None:
        """Truncate the partitions for ``days``. The table must be partitioned by date only."""
        if not days or not self.recover(table):
            return
        table_dir = self.folder(table)
        empty_df = create_empty_df(self.spark, table.stored_columns).drop(
            table.day_column
        )
        for day in days:
            partition_dir = f"{table_dir}/{table.day_column}={day or _NULL_PARTITION}"
            empty_df.write.save(partition_dir, self.file_format, "overwrite")
        self._list_in_catalog(table, table_dir)

    def record(self, table: Table, entries: Sequence[tuple]) -> None:
        """Append a few entries to a log table as a single file, so the write is atomic."""
        self._save(table, create_small_df(self.spark, table.columns, entries), _APPEND)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows that are known to be new, without checking for duplicates."""
        self.recover(table)
        self._save(table, table.conform(df), _APPEND)

    def insert_new(self, table: Table, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows whose keys are not in the table yet. Keys must be unique within ``df``.

        The keys must determine a row's partition date and its ``sort_by`` columns. Only existing
        rows that share those values with an incoming row are compared by key.
        """
        if not self.recover(table):
            self.replace(table, df)
            return
        with scratch_scope(self.spark):
            incoming = materialize(table.conform(df), self.spark)
            existing = self._load(
                table, self.folder(table), self._days_of(table, incoming)
            )
            if table.sort_by:
                group_columns = [*filter(None, [table.day_column]), *table.sort_by]
                affected_groups = materialize(incoming.select(group_columns).distinct())
                existing = attach(existing, affected_groups, group_columns, "left_semi")
            existing_keys = find_existing_keys(existing, incoming, keys)
            self._save(
                table, attach(incoming, existing_keys, keys, "left_anti"), _APPEND
            )

    def merge(
        self,
        table: Table,
        df: DataFrame,
        keys: Sequence[str],
        scope: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing all existing rows with matching keys.

        Only affected partitions are rewritten, once each, so a key must stay in its partition.
        ``df`` is evaluated several times and should read from stored tables other than the target.

        Args:
            scope: The distinct keys to replace. Any with no rows in ``df`` are deleted. If the
                table is partitioned by ``KEY_DAY``, ``date_key`` must be among the keys.
        """
        if not self.recover(table):
            self.replace(table, df)
            return
        incoming = table.conform(df)
        merge_scope = incoming if scope is None else table.with_hidden_columns(scope)
        days = self._days_of(table, merge_scope)
        existing = self._load(table, self.folder(table), days)
        merged = attach(
            existing, merge_scope.select(*keys), keys, "left_anti"
        ).unionByName(incoming)
        # Dynamic overwrite skips partitions with no output rows, so truncate those separately.
        empty_days = (
            days - self._days_of(table, merged) if days and scope is not None else ()
        )
        self._save(table, merged, _PARTITIONS)
        self.clear_days(table, empty_days)

    def _readable_folder(self, table: Table) -> str:
        table_dir = self.folder(table)
        if table_dir is None:
            raise TableUnavailable(f"There is no table {table.name} in {self.root}")
        if self._unfinished_swaps(table_dir):
            raise TableUnavailable(
                f"A merge into {table.name} is unfinished; run its job again"
            )
        return table_dir

    def _highest_note(
        self, dir_glob: str, name: str
    ) -> tuple[int, str] | tuple[None, None]:
        paths = files.glob_paths(self.spark, f"{dir_glob}/_{name}.*")
        markers = (path.rsplit(f"/_{name}.", 1) for path in paths)
        return max(
            ((int(value), table_dir) for table_dir, value in markers),
            default=(None, None),
        )

    def _unfinished_swaps(self, table_dir: str) -> list[str]:
        """Return the staging directories of interrupted overwrites that still need recovery.

        Spark writes ``_SUCCESS`` to its staging directory when all tasks finish, and deletes the
        directory after swapping in the partitions.
        """
        markers = files.glob_paths(self.spark, f"{table_dir}/.spark-staging-*/_SUCCESS")
        staging_dirs = [marker.removesuffix("/_SUCCESS") for marker in markers]
        return [
            path
            for path in staging_dirs
            if not files.exists(self.spark, f"{path}/{_RECOVERED}")
        ]

    def _days_of(self, table: Table, df: DataFrame) -> set[date | None] | None:
        return (
            collect_distinct_dates(df, table.day_column) if table.day_column else None
        )

    def _load(
        self,
        table: Table,
        base_dir: str,
        days: Days | None = None,
        parts: list[str] | None = None,
    ) -> DataFrame:
        reader = self.spark.read.options(**_PAGE_CHECKSUM_OPTIONS)
        if parts:
            reader = reader.option("basePath", base_dir)
        df = reader.load(
            parts or base_dir, self.file_format, to_ddl(table.stored_columns)
        )
        df = df.selectExpr(*table.stored_columns)
        return df if days is None else df.filter(is_in_dates(table.day_column, days))

    def _save(
        self, table: Table, df: DataFrame, strategy: str, regroup: bool = True
    ) -> None:
        if table.partition_by:
            # Rebalancing writes one file per small partition and splits skewed ones across tasks.
            balanced = df.hint("rebalance", *table.partition_by) if regroup else df
            df = balanced.sortWithinPartitions(*table.partition_by, *table.sort_by)
        elif table.sort_by:
            df = df.sortWithinPartitions(*table.sort_by)
        if strategy == _PARTITIONS and not table.partition_by:
            strategy = _WHOLE
        version, table_dir = self._highest_note(self.path(table.name, "?"), _VERSION)
        if table_dir and strategy != _WHOLE:
            self._write(table, df, table_dir, strategy)
        else:
            version = 0 if version is None else version + 1
            table_dir = self.path(
                table.name, _STORAGE_SLOTS[version % len(_STORAGE_SLOTS)]
            )
            self._write(table, df, table_dir, _WHOLE)
            files.touch(self.spark, f"{table_dir}/_{_VERSION}.{version}")
        self._list_in_catalog(table, table_dir)

    def _write(
        self, table: Table, df: DataFrame, table_dir: str, strategy: str
    ) -> None:
        options = {
            "partitionOverwriteMode": (
                "dynamic" if strategy == _PARTITIONS else "static"
            ),
            # With the default attempt ID, this write would also commit files left by a killed job.
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31),
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
        }
        if "turbine_id" in table.partition_by and self.file_format == "parquet":
            options |= _NO_CHECKSUM_FILE_OPTIONS
        mode = "append" if strategy == _APPEND else "overwrite"
        df.write.save(
            table_dir,
            self.file_format,
            mode,
            list(table.partition_by) or None,
            **options,
        )

    def _list_in_catalog(self, table: Table, table_dir: str) -> None:
        """Register the table as a view of the declared columns in its active storage slot."""
        if not self.database:
            return
        view_name = f"`{self.database}`.{table.name}"
        slot_table = f"{view_name}_{table_dir.rsplit('/', 1)[1]}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        if self.spark.catalog.tableExists(slot_table):
            self.spark.catalog.refreshTable(slot_table)
        else:
            schema = create_empty_df(self.spark, table.stored_columns).schema
            self.spark.catalog.createTable(
                slot_table, table_dir, self.file_format, schema
            )
        columns = ", ".join(table.columns)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT {columns} FROM {slot_table}"
        )
