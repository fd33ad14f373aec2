"""Helpers for comparing results with DuckDB reference queries over the same tables."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gustline.sources.datasets import DATASET_TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against a dataset and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table in DATASET_TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql).arrow())


def _flatten_columns(table: pa.Table) -> dict[str, pa.ChunkedArray]:
    columns = {}
    for name, values in zip(table.column_names, table.columns):
        if pa.types.is_list(values.type):
            max_length = pc.max(pc.list_value_length(values)).as_py() or 0
            columns |= {
                f"{name}_{i}": pc.list_element(values, i) for i in range(max_length)
            }
        else:
            columns[name] = values
    return columns


def _sort_canonically(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by float columns cast to float32 to mask rounding error."""
    columns = _flatten_columns(table)
    exact_cols = {
        name: v for name, v in columns.items() if not pa.types.is_floating(v.type)
    }
    float_cols = {
        name: v.cast(pa.float32())
        for name, v in columns.items()
        if name not in exact_cols
    }
    sort_keys = pa.table(exact_cols | float_cols)
    indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns).take(indices)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual, expected = _sort_canonically(actual), _sort_canonically(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-8,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"
