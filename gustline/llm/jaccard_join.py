"""Self-join a corpus on the Jaccard similarity of word shingles.

Two documents are *linked* if the similarity of their shingle sets (five-word shingles by default)
is at least the threshold. Words are split on ASCII whitespace and are case-sensitive. A shorter
text forms a single shingle. Null, empty and blank texts are never linked, even to each other.

Identical texts are first deduplicated into one node, so exact duplicates add no search cost. The
corpus is scanned twice, and only texts with a candidate match are shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.components import connected_components
from gustline.llm.crowds import find_cores
from gustline.llm.frames import (
    broadcast_if_small,
    join_lookup,
    text_or_empty,
    unique_column_name,
)
from gustline.llm.lsh_forest import LSHForestConfig, find_candidate_leaves
from gustline.llm.tiles import ReportFn, verify_level
from gustline.toolkit.joins import attach
from gustline.toolkit.scratch import materialize

_ROW_KEY = ["doc_id", "digest"]


def _text_digest() -> Column:
    return F.unhex(F.left(F.sha2(text_or_empty(), 256), F.lit(32)))


@dataclass(frozen=True)
class _CorpusIndex:
    """Materialized tables that index a corpus for similarity search.

    Attributes:
        rows: The id and text digest of each document.
        nodes: One row per distinct non-blank text, with its lowest id and row count (``copies``).
        leaves: The LSH forest leaves of nodes that have a candidate match.
        texts: The candidate nodes with their ``text``.
    """

    rows: DataFrame
    nodes: DataFrame
    leaves: DataFrame
    texts: DataFrame


def _build_index(documents: DataFrame, forest: LSHForestConfig) -> _CorpusIndex:
    keyed = documents.select("doc_id", _text_digest().alias("digest"), "text")
    rows = materialize(
        keyed.select(
            *_ROW_KEY,
            F.octet_length("text").alias("n_bytes"),
            forest.labels(F.col("text")).alias("labels"),
        )
    )
    nodes = materialize(
        rows.filter("labels is not null")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("n_bytes", "labels")),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    leaves = materialize(find_candidate_leaves(nodes, forest))
    candidates = materialize(nodes.join(leaves.select("node").distinct(), "node"))
    candidate_keys = broadcast_if_small(candidates.select(*_ROW_KEY, "node"))
    candidate_texts = attach(keyed, candidate_keys, _ROW_KEY, "inner").select(
        "node", "text"
    )
    texts = materialize(
        candidate_texts.dropDuplicates(["node"]).join(candidates, "node")
    )
    return _CorpusIndex(rows, nodes, leaves, texts)


def _search(
    index: _CorpusIndex,
    forest: LSHForestConfig,
    report: ReportFn,
    cores: DataFrame | None,
) -> DataFrame:
    """Verify all candidate pairs at the forest's search depth, skipping pairs in the same core."""
    if cores is None:
        leaves = index.leaves.selectExpr("*", "bigint(null) as core")
    else:
        leaves = materialize(
            index.leaves.join(cores.select("node", "core"), "node", "left")
        )
    return materialize(
        verify_level(leaves, index.texts, forest, report, forest.search_depth)
    )


def _report_pairs(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray, similarity: np.ndarray
) -> pa.RecordBatch:
    """Return one row per linked pair."""
    return pa.record_batch(
        {
            "node": tile["node"].take(left),
            "other": tile["node"].take(right),
            "n_documents": tile["copies"].take(right),
            "similarity": similarity,
        }
    )


def _report_totals(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray, similarity: np.ndarray
) -> pa.RecordBatch:
    """Return each linked text's aggregates and the lowest node of its component in the tile."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    size = tile.num_rows
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    root = np.arange(size)
    while (root[left] != root[right]).any():
        np.minimum.at(root, src, root[dst])
        root = root[root]
    min_similarity = np.ones(size)
    np.minimum.at(min_similarity, src, np.tile(similarity, 2))
    is_linked = np.bincount(src, minlength=size) > 0
    return pa.record_batch(
        {
            "node": nodes[is_linked],
            "other": nodes[root[is_linked]],
            "n_documents": np.bincount(src, copies[dst], size)[is_linked].astype(
                np.int64
            ),
            "similarity": min_similarity[is_linked],
        }
    )


def _find_links(
    index: _CorpusIndex, forest: LSHForestConfig, core_threshold: float
) -> DataFrame:
    """Return ``(node, other, n_documents)`` edges that connect each class and count neighbours."""
    cores = find_cores(index.leaves, index.texts, forest, core_threshold)
    links = _search(index, forest, _report_totals, cores).select(
        "node", "other", "n_documents"
    )
    if cores is None:
        return links
    sizes = cores.groupBy("core").agg(F.sum("copies").alias("size"))
    return links.union(
        attach(cores, sizes, ["core"]).selectExpr("node", "core", "size - copies")
    )


def _assign_similarity_classes(
    documents: DataFrame, forest: LSHForestConfig, core_threshold: float
) -> DataFrame:
    """Return each row's key with its ``original``, class representative (``leader``) and ``n_links``.

    Args:
        core_threshold: Texts at least this similar to the same pivot are linked without comparison.
    """
    index = _build_index(documents, forest)
    links = _find_links(index, forest, core_threshold)
    nodes = index.nodes.select(
        "node", "digest", "copies", F.struct(*_ROW_KEY).alias("original")
    )
    members = connected_components(links).join(nodes.select("node", "original"), "node")
    nulls_last = F.struct(F.isnull("original.doc_id"), "original")
    leaders = members.groupBy("root").agg(
        F.min_by("original", nulls_last).alias("leader")
    )
    link_counts = links.groupBy("node").agg(F.sum("n_documents").alias("partners"))
    linked = attach(members.drop("original"), leaders, ["root"]).join(
        link_counts, "node"
    )
    classes = nodes.join(linked, "node", "left")
    row_key = F.struct(*_ROW_KEY)
    return attach(index.rows.select(*_ROW_KEY), classes, ["digest"]).select(
        *_ROW_KEY,
        F.coalesce("original", row_key).alias("original"),
        F.coalesce("leader", "original", row_key).alias("leader"),
        F.expr("zeroifnull(copies - 1) + zeroifnull(partners) as n_links"),
    )


def similarity_classes(
    documents: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``original_id`` for each document.

    A class is a connected component of linked documents, identified by its lowest non-null id.
    ``n_links`` counts the other directly linked rows, including identical texts and duplicate rows.
    ``original_id`` is the lowest id with the same text. Other columns are not returned.
    """
    # By the triangle inequality, two texts within half the allowed distance of a third are linked.
    return _assign_similarity_classes(
        documents, forest, (1 + forest.threshold) / 2
    ).selectExpr(
        "doc_id",
        "leader.doc_id as class_id",
        "n_links",
        "original.doc_id as original_id",
    )


def find_similar_pairs(
    documents: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``similarity`` once per linked pair of distinct texts.

    Texts are identified by their ``original_id`` from ``similarity_classes``. Prefer that function
    unless you need the pairs themselves, as their number is quadratic in the class size.
    """
    index = _build_index(documents, forest)
    ids = index.nodes.select("node", "doc_id")
    return (
        _search(index, forest, _report_pairs, cores=None)
        .join(ids.toDF("node", "one"), "node")
        .join(ids.toDF("other", "two"), "other")
        .selectExpr("sort_array(array(one, two)) as ids", "similarity")
        .selectExpr("ids[0] as left_id", "ids[1] as right_id", "similarity")
    )


def drop_near_duplicates(
    documents: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Deduplicate to one row per similarity class, keeping the lowest id and all its columns."""
    # Only class membership is needed here, and all texts linked to the same pivot share a class.
    duplicates = materialize(
        _assign_similarity_classes(documents, forest, forest.threshold)
        .groupBy(F.struct(*_ROW_KEY).alias("key"))
        .agg(F.count("*").alias("n_rows"), F.first("leader").alias("leader"))
        .selectExpr("key", "key <=> leader as leads", "n_rows")
        .filter("n_rows > 1 or not leads")
        .drop("n_rows")
    )
    key = F.struct("doc_id", _text_digest().alias("digest"))
    is_leader_col = unique_column_name(documents, "leads")
    key_col = unique_column_name(documents, "identity")
    flagged = join_lookup(documents, key, broadcast_if_small(duplicates), is_leader_col)
    deduplicated = flagged.filter(F.col(is_leader_col).isNull())
    # A shuffle is only needed for class representatives duplicated on both id and text.
    if not duplicates.filter("leads").isEmpty():
        duplicate_leaders = flagged.filter(F.col(is_leader_col)).withColumn(
            key_col, key
        )
        deduplicated = deduplicated.union(
            duplicate_leaders.dropDuplicates([key_col]).drop(key_col)
        )
    return deduplicated.drop(is_leader_col)
