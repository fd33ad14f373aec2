"""Verify LSH forest candidate pairs exactly, without materializing the pairs as rows.

Texts that share a prefix in a tree are split into blocks of bounded size, and a task compares a
pair of blocks, a *tile*, in memory. Each candidate pair is assigned to the first tree in which it
matches, so it is verified once. Subtree size is not capped: larger subtrees produce more tiles.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import alias_columns
from gustline.llm import batches, shingles
from gustline.llm.lsh_forest import LSHForestConfig, prefixes_match, label_prefix
from gustline.toolkit.joins import attach

# Converts a tile's members and edges (two indexes and a similarity each) into REPORT_SCHEMA rows.
# A row's similarity is a lower bound on that of every edge it represents.
ReportFn = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch
]
REPORT_SCHEMA = "node long, other long, n_documents long, similarity double"

_SUBTREE_KEY = ["tree", "prefix"]
_TILE_KEY = [*_SUBTREE_KEY, "low_block", "high_block"]
_ROWS_PER_BATCH = 4096
_LABEL_CHUNK_SIZE = 32


def _block_counts(members: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Count the blocks inside and outside the ``main_core`` of each subtree with pairs to verify."""
    block_fraction = F.greatest(
        F.lit(1 / config.block_texts), F.col("n_bytes") / config.block_bytes
    )
    core_stats = members.groupBy(*_SUBTREE_KEY, "core").agg(
        F.sum(F.least(block_fraction, F.lit(1.0)).cast("decimal(18, 9)")).alias(
            "blocks"
        ),
        *alias_columns(
            size="count(*)", first="min(node)", roster="bit_xor(xxhash64(node))"
        ),
    )
    subtrees = core_stats.groupBy(*_SUBTREE_KEY).agg(
        *alias_columns(
            size="sum(size)",
            first="min(first)",
            roster="bit_xor(roster)",
            blocks="sum(blocks)",
            main="max(struct(blocks, core)) filter (where core is not null)",
        )
    )
    layout_cols = alias_columns(
        main_core="main.core",
        core_blocks="bigint(ceil(zeroifnull(main.blocks)))",
        rest_blocks="bigint(ceil(blocks - zeroifnull(main.blocks)))",
    )
    return (
        subtrees.filter("size > 1")
        # Deduplicate subtrees with identical members: all their pairs belong to the first tree.
        .groupBy("first", "roster")
        .agg(F.min(F.struct(*_SUBTREE_KEY, *layout_cols)).alias("subtree"))
        .select("subtree.*")
        .filter("rest_blocks > 0")
    )


def _tile_members(
    leaves: DataFrame, texts: DataFrame, config: LSHForestConfig, depth: int
) -> DataFrame:
    """Return each text that shares a prefix at ``depth``, with its labels, once per tile it is in.

    The blocks of a subtree's main core are numbered last and are not paired with each other.
    """
    members = leaves.filter(F.col("matched") >= depth).withColumn(
        "prefix", label_prefix(depth)
    )
    block_expr = (
        "if(inside, rest_blocks + pmod(draw, core_blocks), pmod(draw, rest_blocks))"
    )
    paired_blocks_expr = "sequence(0, rest_blocks + if(inside, 0, core_blocks) - 1)"
    return (
        attach(members, _block_counts(members, config), _SUBTREE_KEY, "inner")
        .join(texts.select("node", "labels"), "node")
        .selectExpr("*", "core = main_core as inside", "xxhash64(node) as draw")
        .selectExpr(
            "*", f"{block_expr} as block", f"explode({paired_blocks_expr}) as facing"
        )
        .selectExpr(
            *_SUBTREE_KEY,
            "least(block, facing) as low_block",
            "greatest(block, facing) as high_block",
            "block",
            "node",
            "ifnull(core, ~node) as core",
            "labels",
        )
    )


def _get_candidate_pairs(
    tile: pa.RecordBatch, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indexes of a tile's two blocks and a mask of the pairs to verify.

    The mask excludes pairs that share a core or match in an earlier tree.
    """
    tree, low_block, high_block = (
        tile[name][0].as_py() for name in ("tree", "low_block", "high_block")
    )
    blocks = tile["block"].to_numpy()
    cores = tile["core"].to_numpy()
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)
    labels = (
        tile["labels"].flatten().to_numpy().view(np.uint64).reshape(len(blocks), -1)
    )
    is_candidate = ((left[:, None] < right) | (low_block != high_block)) & (
        cores[left, None] != cores[right]
    )
    for start in range(0, len(left), _LABEL_CHUNK_SIZE):
        chunk = slice(start, start + _LABEL_CHUNK_SIZE)
        label_diffs = labels[left[chunk], None] ^ labels[right]
        is_candidate[chunk] &= prefixes_match(label_diffs, depth).argmax(axis=2) == tree
    return left, right, is_candidate


def _coalesce_batches(
    record_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for batch in record_batches:
        buffer.append(batch)
        buffer_size += 1 + batch.num_rows
        if buffer_size >= _ROWS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _apply_per_tile(
    members: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each tile.

    Avoids the per-group overhead of ``applyInArrow``, since most tiles contain only two texts.
    """

    def process_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _coalesce_batches(
            map(func, batches.iter_sorted_groups(record_batches, _TILE_KEY))
        )
        batches.release_memory()

    return (
        members.repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "node")
        .mapInArrow(process_partition, schema)
    )


def verify_level(
    leaves: DataFrame,
    texts: DataFrame,
    config: LSHForestConfig,
    report_fn: ReportFn,
    depth: int,
) -> DataFrame:
    """Verify the pairs that match at ``depth`` and report those that meet the similarity threshold.

    Tiles are prefiltered on labels, so a text is only shuffled to tiles where it has a pair to
    verify.

    Args:
        leaves: The result of ``find_candidate_leaves``, with each node's ``core`` or null.
        texts: The ``labels``, ``copies`` and ``text`` of each of those nodes.
    """

    def prefilter_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        left, right, is_candidate = _get_candidate_pairs(tile, depth)
        return tile.take(
            np.union1d(left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)])
        )

    def verify_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        left, right, is_candidate = _get_candidate_pairs(tile, depth)
        sets = shingles.shingle_sets(tile["text"], config.shingle_words)
        similarity = shingles.jaccard_matrix(sets, left, right)
        rows, columns = np.nonzero(is_candidate & (similarity >= config.threshold))
        return report_fn(tile, left[rows], right[columns], similarity[rows, columns])

    members = _tile_members(leaves, texts, config, depth)
    candidates = _apply_per_tile(members, prefilter_tile, members.schema.toDDL())
    return _apply_per_tile(
        candidates.join(texts.select("node", "copies", "text"), "node"),
        verify_tile,
        REPORT_SCHEMA,
    )
