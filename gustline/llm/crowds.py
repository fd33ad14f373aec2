"""Find the cores of very large near-duplicate clusters in linear time.

All-pairs comparison within such a cluster takes quadratic time. Instead, each text is compared with
one central text, the pivot. Texts similar enough to the pivot form a *core*, within which no further
comparisons are needed. Texts outside a core are still compared with all of their candidates.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm import shingles
from gustline.llm.batches import chunked_arrow_udf
from gustline.llm.lsh_forest import LSHForestConfig
from gustline.toolkit.joins import attach
from gustline.toolkit.scratch import materialize

_LEAF_KEY = ["tree", "label"]


def _select_pivots(leaf_members: DataFrame) -> DataFrame:
    """Select each node's pivot: the node sharing a leaf that is in the most oversized leaves."""
    ranks = leaf_members.groupBy("node").agg(
        F.struct(F.count("*"), "node").alias("rank")
    )
    max_ranks = (
        leaf_members.join(ranks, "node")
        .groupBy(*_LEAF_KEY)
        .agg(F.max("rank").alias("rank"))
    )
    return (
        attach(leaf_members, max_ranks, _LEAF_KEY)
        .groupBy("node")
        .agg(F.max("rank")["node"].alias("core"))
    )


def find_cores(
    leaves: DataFrame, texts: DataFrame, config: LSHForestConfig, min_similarity: float
) -> DataFrame | None:
    """Find texts whose Jaccard similarity to their pivot is at least ``min_similarity``.

    Return ``node``, ``copies`` and the pivot as ``core``, or ``None`` if no leaf is oversized.
    A leaf is oversized if it holds more than ``config.block_texts`` texts.
    """
    leaf_sizes = leaves.groupBy(*_LEAF_KEY).count()
    oversized_leaves = materialize(
        leaf_sizes.filter(F.col("count") > config.block_texts).select(*_LEAF_KEY)
    )
    if oversized_leaves.isEmpty():
        return None

    def compute_similarity(member_texts: pa.Array, pivot_texts: pa.Array) -> pa.Array:
        shingle_sets = (
            shingles.shingle_sets(side, config.shingle_words)
            for side in (member_texts, pivot_texts)
        )
        return pa.array(map(shingles.jaccard, *shingle_sets), pa.float64())

    pivots = materialize(
        _select_pivots(attach(leaves, oversized_leaves, _LEAF_KEY, "left_semi"))
    )
    pivot_texts = texts.selectExpr("node as core", "text as centre")
    pivot_texts = pivot_texts.join(pivots.select("core").distinct(), "core")
    pairs = attach(texts.join(pivots, "node"), pivot_texts, ["core"], "inner")
    similarity = chunked_arrow_udf(compute_similarity, "double")("text", "centre")
    core_members = pairs.withColumn("similarity", similarity).filter(
        F.col("similarity") >= min_similarity
    )
    return materialize(core_members.select("node", "core", "copies"))
