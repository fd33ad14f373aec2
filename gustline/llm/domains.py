"""Naive Bayes domain classification of documents, using only built-in DataFrame functions."""

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.arrays import let
from gustline.llm.frames import array_literal, sample_labelled_examples

N_BUCKETS = 1 << 14

_UNITS_PER_NAT = 1000


def _word_buckets(text: Column) -> Column:
    """Split the text on ASCII whitespace and return the hash bucket of each word."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]"), "")
    return F.transform(words, lambda word: F.hash(word).bitwiseAND(N_BUCKETS - 1))


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes domain classifier over hashed words.

    Attributes:
        costs: Per domain, the negative log probability of each word bucket, in 1/1000 nats.
        evidence_words: Cap on the effective word count. Longer documents are scaled down to this
            many average words. Words are far from independent, so without the cap every posterior
            would saturate at 0 or 1.
    """

    costs: dict[str, list[int]]
    evidence_words: int = 8

    def membership(self, text: Column) -> Column:
        """Return a struct of ``n_tokens`` (the word count) and ``posteriors`` in domain order.

        The prior is uniform, so null or empty text gets equal posteriors for all domains.
        """

        def compute_posteriors(buckets: Column) -> Column:
            scale = self.evidence_words / F.greatest(
                F.size(buckets), F.lit(self.evidence_words)
            )
            costs = F.transform(
                array_literal(list(self.costs.values()), "array<array<int>>"),
                lambda bucket_costs: scale
                / _UNITS_PER_NAT
                * _sum_bucket_costs(buckets, bucket_costs),
            )
            return F.struct(
                F.size(buckets).cast("long").alias("n_tokens"),
                _softmin(costs).alias("posteriors"),
            )

        return let(_word_buckets(text), compute_posteriors)


def _sum_bucket_costs(buckets: Column, bucket_costs: Column) -> Column:
    return F.aggregate(
        buckets, F.lit(0).cast("long"), lambda acc, bucket: acc + bucket_costs[bucket]
    )


def _softmin(costs: Column) -> Column:
    def normalise(weights: Column) -> Column:
        total = F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
        return F.transform(weights, lambda weight: weight / total)

    weights = let(
        costs,
        lambda values: F.transform(
            values, lambda cost: F.exp(F.array_min(values) - cost)
        ),
    )
    return let(weights, normalise)


def train_domain_classifier(
    documents: DataFrame, labels: DataFrame, max_examples: int = 5_000
) -> DomainClassifier:
    """Train a classifier from per-domain word counts. With no examples, it has no domains.

    Args:
        labels: Rows of ``doc_id`` and ``domain``. Rows with a null in either are ignored.
        max_examples: Maximum number of labelled documents to train on, sampled by hash.
    """
    examples = sample_labelled_examples(documents, labels, "domain", max_examples)
    words = examples.select(
        F.col("label").cast("string"), F.explode(_word_buckets(F.col("text")))
    )
    totals = words.groupBy(*words.columns).count().toArrow()
    counts: dict[str, list[int]] = defaultdict(lambda: [0] * N_BUCKETS)
    for domain, bucket, count in zip(*totals.to_pydict().values()):
        counts[domain][bucket] = count

    def compute_costs(bucket_counts: list[int]) -> list[int]:
        # Fixed-weight smoothing gives unseen words the same cost in small and large domains.
        n_words = sum(bucket_counts)
        probabilities = (
            0.9 * count / n_words + 0.1 / N_BUCKETS for count in bucket_counts
        )
        return [
            round(-math.log(probability) * _UNITS_PER_NAT)
            for probability in probabilities
        ]

    return DomainClassifier(
        {domain: compute_costs(counts[domain]) for domain in sorted(counts)}
    )
