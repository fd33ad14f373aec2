"""A MinHash LSH forest (Bawa et al., 2005) over the distinct texts of a corpus.

Each text has one label per tree, and each tree is a flattened prefix trie stored as sorted labels.
Search uses the longest prefix that still meets the target recall for pairs exactly at the
threshold, so the probability of finding a link is independent of the rest of the corpus.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm import batches, shingles
from gustline.llm.shingles import DIGIT_BITS, LABEL_DIGITS


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity and search settings for the LSH forest.

    Attributes:
        target_recall: The minimum probability of finding each link.
        n_trees: More trees meet the target with longer prefixes, giving fewer false positives.
        block_texts, block_bytes: The expected block size. These only bound memory use per task.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.9999
    n_trees: int = 32
    seed: int = 0
    block_texts: int = 512
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and a shingle needs a word"
            )
        if self.match_chance(self.threshold, 1) < self.target_recall:
            raise ValueError(
                "So few trees cannot reach the target recall at this threshold"
            )

    def match_chance(self, similarity: float, depth: int) -> float:
        """Return the probability that two texts share a prefix of length ``depth`` in any tree."""
        return 1 - (1 - similarity**depth) ** self.n_trees

    def depth_for_recall(self, link_counts: Mapping[float, float], depth: int) -> int:
        """Return the longest prefix length, up to ``depth``, expected to meet the target recall.

        Args:
            link_counts: The number of links found at ``depth``, by similarity. Each is weighted by
                the inverse of its match probability. One extra link is assumed at the threshold,
                so an empty mapping gives a depth that is safe for any corpus.
        """
        estimated_links = [
            (s, count / self.match_chance(s, depth)) for s, count in link_counts.items()
        ]
        estimated_links.append((self.threshold, 1.0))
        target_count = self.target_recall * sum(count for _, count in estimated_links)
        while (
            depth > 1
            and sum(n * self.match_chance(s, depth) for s, n in estimated_links)
            < target_count
        ):
            depth -= 1
        return depth

    @property
    def search_depth(self) -> int:
        """The longest prefix length that meets the target recall for pairs at the threshold."""
        return self.depth_for_recall({}, LABEL_DIGITS)

    def labels(self, text: Column) -> Column:
        """Return the text's MinHash label for each tree, or null if it has no words."""

        def compute_labels(texts: pa.Array) -> pa.Array:
            shingle_sets = shingles.shingle_sets(texts, self.shingle_words)
            labels = shingles.minhash_labels(shingle_sets, self.n_trees, self.seed)
            is_empty = pa.array([not len(shingle_set) for shingle_set in shingle_sets])
            offsets = np.arange(len(shingle_sets) + 1) * self.n_trees
            return pa.ListArray.from_arrays(offsets, labels.ravel(), mask=is_empty)

        return batches.chunked_arrow_udf(compute_labels, "array<long>")(text)


def prefixes_match(label_xors: np.ndarray, depth: int) -> np.ndarray:
    """Check whether label pairs share their first ``depth`` digits, given each pair's XOR."""
    return label_xors < np.uint64(1 << DIGIT_BITS * (LABEL_DIGITS - depth))


def label_prefix(depth: int) -> Column:
    """Return the first ``depth`` digits of a leaf's ``label``."""
    return F.shiftrightunsigned("label", DIGIT_BITS * (LABEL_DIGITS - depth))


def find_candidate_leaves(nodes: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Sort each tree and keep the leaves whose prefix matches a neighbour's at the search depth.

    Args:
        nodes: One row per distinct text, with ``node``, ``n_bytes`` and ``labels``.
    """
    min_depth = forest.search_depth

    def filter_candidates(
        sorted_leaves: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in sorted_leaves:
            labels = batch["label"].to_numpy().view(np.uint64)
            label_xors = labels[1:] ^ labels[:-1]
            # Keep the first and last leaves, since their neighbours may be in another batch.
            prefix_lengths = np.full(len(labels) + 1, LABEL_DIGITS, np.int32)
            prefix_lengths[1:-1] = sum(
                prefixes_match(label_xors, d + 1).astype(int)
                for d in range(LABEL_DIGITS)
            )
            match_depths = np.maximum(prefix_lengths[:-1], prefix_lengths[1:])
            yield batch.append_column("matched", pa.array(match_depths)).filter(
                match_depths >= min_depth
            )

    leaves = nodes.select(
        F.posexplode("labels").alias("tree", "label"), "node", "n_bytes"
    )
    tries = leaves.repartitionByRange("tree", "label", "node").sortWithinPartitions(
        "tree", "label"
    )
    return tries.mapInArrow(
        filter_candidates, "tree int, label long, node long, n_bytes int, matched int"
    )
