"""Tests for domain mixing: posteriors, sampling rates and domain shares of the sampled corpus."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gustline.llm import queries
from gustline.llm.domains import train_domain_classifier
from gustline.llm.mixing import materialise_mix, fit_rates, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    generate_text,
    collect_dicts,
    multisets_equal,
    table,
    with_conflicting_columns,
)

LABEL_COLUMNS = {"doc_id": "bigint", "domain": "string"}
MEMBER_COLUMNS = {"n_tokens": "bigint", "posteriors": "array<double>"}
SYLLABLES = {
    "code": ["if", "x", "()"],
    "news": ["ba", "de", "fi"],
    "talk": ["oh", "um", "ha"],
}
DOMAINS = ["news"] * 1400 + ["talk"] * 400 + ["code"] * 200
ROWS = [
    (n, generate_text(n, 20 + n % 30, SYLLABLES[domain]))
    for n, domain in enumerate(DOMAINS)
]


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [*list(enumerate(DOMAINS))[::3], (0, "news"), (1, None), (None, "news")]
    return train_domain_classifier(
        table(spark, ROWS), table(spark, labels, LABEL_COLUMNS), 300
    )


def expected_totals(spark, token_counts, posteriors, weights, max_rate):
    membership_df = table(
        spark, list(zip(token_counts.tolist(), posteriors.tolist())), MEMBER_COLUMNS
    )
    rows = membership_df.withColumn(
        "rate", fit_rates(membership_df, weights, 1.0, max_rate, 1e-4)
    ).collect()
    assert all(0 <= row.rate <= max_rate for row in rows)
    return sum(row.rate * row.n_tokens * np.array(row.posteriors) for row in rows)


def test_posteriors_are_confident_only_for_single_domain_text(spark, classifier):
    df = table(
        spark,
        [(1, "oh um ha oh um"), (2, "oh ba um de ha fi"), (3, None), (4, "unseen")],
    )
    actual = dict(df.select("doc_id", classifier.membership(F.col("text"))).collect())
    assert actual[1].n_tokens == 5 and actual[1].posteriors == pytest.approx(
        [0, 0, 1], abs=1e-6
    )
    assert actual[2].posteriors == pytest.approx([0, 0.5, 0.5], abs=0.1)
    assert actual[3].posteriors == actual[4].posteriors == pytest.approx([1 / 3] * 3)


def test_soft_membership_meets_targets_that_require_zero_rates(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 500, 300)
    posteriors = rng.dirichlet([1.5, 0.6, 0.3], 300)
    totals = expected_totals(
        spark, token_counts, posteriors, [0.3, 0.35, 0.35], max_rate=20
    )
    assert totals / token_counts.sum() == pytest.approx([0.3, 0.35, 0.35], abs=1e-4)


def test_infeasible_targets_are_approximated_and_logged(spark, caplog):
    totals = expected_totals(
        spark, np.array([900, 100]), np.eye(2), [0.5, 0.5], max_rate=2
    )
    assert totals == pytest.approx([500, 200]) and "for targets of" in caplog.text


def test_sampled_corpus_matches_target_shares_and_is_deterministic(spark, classifier):
    weights = {"news": 2, "talk": 1, "code": 1, "poems": 1}
    df = table(spark, ROWS)
    sampled = materialise_mix(plan_mix(df, classifier, weights)).collect()
    token_counts = Counter()
    for row in sampled:
        token_counts[DOMAINS[row.doc_id]] += len(row.text.split())
    total_tokens = sum(len(text.split()) for _, text in ROWS)
    assert [token_counts[name] / total_tokens for name in SYLLABLES] == pytest.approx(
        [0.25, 0.5, 0.25], abs=0.03
    )
    rerun = materialise_mix(
        plan_mix(df.coalesce(1), classifier, weights, carry=["doc_id"])
    ).collect()
    assert multisets_equal(
        [(r.doc_id, r.copy) for r in rerun], [(r.doc_id, r.copy) for r in sampled]
    )


def test_assigns_a_rate_to_every_edge_case_row(spark, classifier):
    df = table(spark, ROWS[::20] + EDGE_CASE_ROWS)
    df = with_conflicting_columns(df, "rate", "posteriors", "_draw", "current")
    rows = collect_dicts(plan_mix(df, classifier, {"news": 1}, size=0.5, max_rate=1))
    assert multisets_equal(
        [(row["doc_id"], row["text"]) for row in rows], ROWS[::20] + EDGE_CASE_ROWS
    )
    assert {row["copies"] for row in rows} == {0, 1}
    assert_columns_preserved(rows, "_draw", "current")


def test_handles_empty_corpus_and_empty_training_set(spark, classifier):
    assert plan_mix(table(spark, []), classifier, {"news": 1}).collect() == []
    empty_classifier = train_domain_classifier(
        table(spark, ROWS), table(spark, [], LABEL_COLUMNS)
    )
    plan_df = plan_mix(table(spark, ROWS[:9]), empty_classifier, {"news": 1})
    assert {row.rate for row in plan_df.collect()} == {1}


def test_language_mix_query_matches_target_weights(spark, sample):
    rows = queries.language_mix(spark, sample).collect()
    total_tokens = sum(row.n_tokens for row in rows)
    for language, weight in queries.LANGUAGE_WEIGHTS.items():
        estimated_tokens = sum(
            row.rate * row.n_tokens * row[f"p_{language}"] for row in rows
        )
        true_tokens = sum(
            row.rate * row.n_tokens for row in rows if row.lang == language
        )
        assert estimated_tokens / total_tokens == pytest.approx(weight, abs=1e-4)
        assert true_tokens / total_tokens == pytest.approx(weight, abs=0.06)
