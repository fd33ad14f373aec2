"""Test warehouse table writes, and reads after a failed or interrupted write."""

import shutil
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from gustline import Warehouse
from gustline.sources.warehouse import KEY_DAY, Table, TableUnavailable
from gustline.toolkit.frames import create_small_df

COLUMNS = {"turbine_id": "bigint", "date_key": "string", "power": "double"}
BY_TURBINE = Table("by_turbine", COLUMNS, ("turbine_id",))
BY_DAY = Table("by_day", COLUMNS, (KEY_DAY,))
UNPARTITIONED = Table("plain", COLUMNS)
KEYS = ["turbine_id", "date_key"]
ROWS = [
    (1, "20240101", 1.0),
    (2, "20240101", 2.0),
    (1, "20240102", 3.0),
    (None, None, 4.0),
]


def frame(warehouse, rows):
    return create_small_df(warehouse.spark, COLUMNS, rows)


def assert_rows_equal(actual_df, expected_rows):
    assert actual_df.dtypes == list(COLUMNS.items())
    assert sorted(map(tuple, actual_df.collect()), key=str) == sorted(
        expected_rows, key=str
    )


def folder(warehouse, table, *parts):
    return Path(warehouse.folder(table).removeprefix("file:"), *parts)


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_replace_removes_stale_partitions(spark, tmp_path, file_format):
    warehouse = Warehouse(spark, str(tmp_path), file_format=file_format)
    for rows in (ROWS, ROWS[1:2], []):
        warehouse.replace(BY_TURBINE, frame(warehouse, rows))
        assert_rows_equal(warehouse.read(BY_TURBINE), rows)
        assert folder(warehouse, BY_TURBINE, "turbine_id=2").exists() == bool(rows)


def test_tables_are_readable_by_catalog_name(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), database="by_name")
    for table in (BY_TURBINE, BY_DAY, UNPARTITIONED):
        for rows in ([], ROWS, ROWS[:1]):
            warehouse.replace(table, frame(warehouse, rows))
            assert_rows_equal(spark.table(f"by_name.{table.name}"), rows)


@pytest.mark.parametrize("table", [BY_DAY, UNPARTITIONED], ids=lambda table: table.name)
def test_failed_write_preserves_existing_rows(spark, tmp_path, table):
    warehouse = Warehouse(spark, str(tmp_path), database=f"failing_{table.name}")
    failing_df = spark.range(4).selectExpr(
        "id as turbine_id",
        "if(id = 3, raise_error('lost'), '20240101') as date_key",
        "0 as power",
    )
    with pytest.raises(PySparkException):
        warehouse.replace(table, failing_df)
    with pytest.raises(TableUnavailable):
        warehouse.read(table)

    for rows in (ROWS, ROWS[1:], ROWS[:2]):
        warehouse.replace(table, frame(warehouse, rows))
        for write in (
            warehouse.replace,
            partial(warehouse.replace_partitions, regroup=False),
        ):
            with pytest.raises(PySparkException):
                write(table, failing_df)
        assert_rows_equal(warehouse.read(table), rows)
        assert_rows_equal(spark.table(f"{warehouse.database}.{table.name}"), rows)


def test_insert_skips_existing_keys_including_nulls(warehouse):
    warehouse.insert_new(BY_DAY, frame(warehouse, ROWS[1:]), KEYS)
    warehouse.insert_new(BY_DAY, frame(warehouse, [ROWS[0], (None, None, 9.0)]), KEYS)
    assert_rows_equal(warehouse.read(BY_DAY), ROWS)


def test_insert_does_not_commit_orphaned_files_from_interrupted_write(warehouse):
    warehouse.replace(UNPARTITIONED, frame(warehouse, ROWS[1:]))
    (data_file,) = folder(warehouse, UNPARTITIONED).glob("part-*")
    committed_task_dir = folder(
        warehouse, UNPARTITIONED, "_temporary/0/task_202401010000_0001_m_000000"
    )
    committed_task_dir.mkdir(parents=True)
    shutil.copy(data_file, committed_task_dir / "part-left-behind.parquet")
    warehouse.insert_new(UNPARTITIONED, frame(warehouse, ROWS), KEYS)
    assert_rows_equal(warehouse.read(UNPARTITIONED), ROWS)


def test_merge_rewrites_only_affected_partitions(warehouse):
    warehouse.merge(BY_DAY, frame(warehouse, ROWS), KEYS)
    unaffected_files = set(folder(warehouse, BY_DAY, "key_day=2024-01-02").iterdir())
    upserts = [(1, "20240101", 7.0), (None, None, 8.0), (3, "20240103", 9.0)]
    warehouse.merge(BY_DAY, frame(warehouse, upserts), KEYS)
    assert_rows_equal(warehouse.read(BY_DAY), ROWS[1:3] + upserts)
    assert_rows_equal(warehouse.read(BY_DAY, [date(2024, 1, 3), None]), upserts[1:])
    assert (
        set(folder(warehouse, BY_DAY, "key_day=2024-01-02").iterdir())
        == unaffected_files
    )


def test_merge_can_delete_all_rows_in_a_partition(warehouse):
    warehouse.replace(BY_DAY, frame(warehouse, ROWS))
    warehouse.merge(
        BY_DAY, frame(warehouse, []), KEYS, scope=frame(warehouse, ROWS[1:])
    )
    assert_rows_equal(warehouse.read(BY_DAY), ROWS[:1])


def test_merge_performs_a_single_write(monkeypatch, warehouse):
    warehouse.replace(BY_DAY, frame(warehouse, ROWS))
    write_calls = []
    original_write = type(frame(warehouse, [])).write
    write_spy = property(lambda df: write_calls.append(df) or original_write.fget(df))
    monkeypatch.setattr(type(frame(warehouse, [])), "write", write_spy)
    warehouse.merge(BY_DAY, frame(warehouse, [(1, "20240101", 7.0)]), KEYS)
    assert len(write_calls) == 1


def test_interrupted_partition_swap_recovers_without_data_loss(warehouse):
    warehouse.replace(BY_DAY, frame(warehouse, ROWS))
    # Simulate a Spark crash mid-swap: the new partition is fully staged and the old one is corrupt.
    staged_rows = [(1, "20240101", 7.0), ROWS[1]]
    staging_dir = str(folder(warehouse, BY_DAY, ".spark-staging-killed"))
    BY_DAY.conform(frame(warehouse, staged_rows)).write.partitionBy(KEY_DAY).parquet(
        staging_dir
    )
    for path in folder(warehouse, BY_DAY, "key_day=2024-01-01").glob("part-*"):
        path.write_bytes(b"")

    with pytest.raises(TableUnavailable):
        warehouse.read(BY_DAY)
    assert_rows_equal(warehouse.read_for_update(BY_DAY), staged_rows + ROWS[2:])
    warehouse.merge(BY_DAY, frame(warehouse, ROWS[:1]), KEYS)
    assert_rows_equal(warehouse.read_for_update(BY_DAY), ROWS)
