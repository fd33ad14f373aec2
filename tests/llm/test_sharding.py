"""Check that sharding is a balanced permutation, independent of input order and partitioning."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gustline.llm import queries
from gustline.llm.id_order import with_next_text
from gustline.llm.sharding import ShardLayout, assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_dicts,
    multisets_equal,
    table,
    with_conflicting_columns,
)

ROWS = [
    *((doc_id * doc_id, f"text {doc_id}") for doc_id in range(300)),
    *EDGE_CASE_ROWS,
]


@settings(deadline=None, database=None)
@given(st.integers(0, 700), st.integers(1, 30), st.integers())
def test_layout_is_an_invertible_permutation(n_rows, n_shards, seed):
    layout = ShardLayout(n_rows, n_shards, seed)
    shards, slots = layout.place(np.arange(n_rows))
    assert sorted(slots * n_shards + shards) == list(range(n_rows))
    assert layout.row_at(shards, slots).tolist() == list(range(n_rows))


def test_adjacent_rows_are_shuffled_uniformly_at_trillion_row_scale():
    layout = ShardLayout(3 * 10**12, 24)
    shards, slots = layout.place(np.arange(24_000))
    assert 850 < np.bincount(shards).min() and np.bincount(shards).max() < 1150
    assert abs(np.corrcoef(slots[1:], slots[:-1])[0, 1]) < 0.03
    with pytest.raises(ValueError, match="only"):
        layout.place([-1])


def test_shard_assignment_depends_only_on_rows_and_seed(spark):
    rows = collect_dicts(
        assign_shards(
            with_conflicting_columns(table(spark, ROWS), "_range", "shard"), 7
        )
    )
    assert multisets_equal([(row["doc_id"], row["text"]) for row in rows], ROWS)
    assert sorted(row["slot"] * 7 + row["shard"] for row in rows) == list(
        range(len(ROWS))
    )
    assert_columns_preserved(rows, "_range")

    def get_assignments(sharded_rows):
        return [
            (row["doc_id"], row["text"], row["shard"], row["slot"])
            for row in sharded_rows
        ]

    reordered_df = table(spark, ROWS[::-1]).coalesce(1)
    assert multisets_equal(
        get_assignments(collect_dicts(assign_shards(reordered_df, 7))),
        get_assignments(rows),
    )
    assert not multisets_equal(
        get_assignments(collect_dicts(assign_shards(reordered_df, 7, seed=1))),
        get_assignments(rows),
    )


def test_skewed_ids_are_split_without_changing_assignments(spark, slicing_spark):
    rows = [
        *ROWS,
        *((None, f"no id {n}") for n in range(600)),
        *[(49, "one row")] * 600,
    ]
    unsplit_df, split_df = (
        assign_shards(
            with_conflicting_columns(table(session, rows), "document", "row_number"), 7
        )
        for session in (spark, slicing_spark)
    )
    assert multisets_equal(collect_dicts(split_df), collect_dicts(unsplit_df))
    assert max(pq.read_metadata(file).num_rows for file in split_df.inputFiles()) < 300
    unsplit_df, split_df = (
        with_next_text(table(session, rows)) for session in (spark, slicing_spark)
    )
    assert multisets_equal(split_df.collect(), unsplit_df.collect())


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(assign_shards(table(spark, ROWS), 3), str(tmp_path / "shards"))
    texts = []
    for shard in range(3):
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("part-*"))
        shard_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        texts += [row["text"] for row in shard_rows]
    assert multisets_equal(texts, [text for _, text in ROWS])


def test_empty_input_returns_no_assignments(spark):
    assert assign_shards(table(spark, []), 24).collect() == []


@pytest.mark.parametrize("n_rows", [0, 1, 200])
def test_next_text_wraps_around(spark, n_rows):
    rows = [(3 * i, str(i)) for i in range(n_rows)]
    expected = [(3 * i, str(i), str((i + 1) % n_rows)) for i in range(n_rows)]
    assert multisets_equal(
        map(tuple, with_next_text(table(spark, rows)).collect()), expected
    )


def test_edge_case_rows_each_have_one_successor(spark):
    rows = with_next_text(table(spark, EDGE_CASE_ROWS)).collect()
    assert multisets_equal(
        [row.next_text for row in rows], [text for _, text in EDGE_CASE_ROWS]
    )


def test_shuffled_shards_query_returns_metadata_for_every_document(spark, sample):
    texts = dict(
        queries.read_documents(spark, sample).select("doc_id", "text").collect()
    )
    rows = sorted(queries.shuffled_shards(spark, sample).collect())
    shards, slots = ShardLayout(len(texts), 24).place(np.arange(len(texts)))
    assert [(row.shard, row.slot) for row in rows] == list(zip(shards, slots))
    for row in rows:
        data = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(data) + 8,
            zlib.crc32(data),
            "rows",
        )
