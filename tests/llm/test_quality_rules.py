"""Check quality measures against Python and SQL references, and host verdicts on known cases."""

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from gustline.llm import queries, queries_sql
from gustline.llm.quality_rules import MEASURES, apply_quality_rules, fit_beta_prior
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    DOCUMENT_COLUMNS,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    generate_text,
    collect_dicts,
    table,
    with_conflicting_columns,
)

COLUMNS = DOCUMENT_COLUMNS | {"source": "string"}
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_measures(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_measures_match_brute_force_on_random_and_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a\n",
        "b ",
        "é#\r\n",
        "\n",
        "\xa0",
        "w" * 40 + " ",
        "\x0b",
    ]
    random_rows = [
        (n, "".join(rng.choices(fragments[: 2 + n % 8], k=n % 90))) for n in range(400)
    ]
    rows = [
        (*row, rng.choice(["a", "b", None])) for row in random_rows + EDGE_CASE_ROWS
    ]
    documents_df = with_conflicting_columns(
        table(spark, rows, COLUMNS), "kept", "_host"
    )
    results = collect_dicts(apply_quality_rules(documents_df))
    assert len(results) == len(rows)
    for row in results:
        n_words, *_, n_repeats = expected = brute_force_measures(row["text"] or "")
        assert tuple(row[name] for name in MEASURES) == expected
        assert row["base_failed"] == (n_words < 20 or 100 * n_repeats > 30 * n_words)
        assert not (row["base_failed"] and row["kept"])
    assert_columns_preserved(results, "_host")


def test_blocks_low_quality_host_but_not_host_with_few_documents(spark):
    hosts = {"junk": (48, 12), "unlucky": (2, 1), None: (9, 1)}
    hosts |= {f"site{n}": (n % 4, 20) for n in range(30)}
    rows = [
        (0, text, host)
        for host, (n_failed, n_passed) in hosts.items()
        for text in ["$$$ ### " * 15] * n_failed
        + [generate_text(n, 40) for n in range(n_passed)]
    ]
    results = apply_quality_rules(table(spark, rows, COLUMNS), carry=[]).collect()
    assert {row.source for row in results if row.host_blocked} == {"junk"}
    kept_counts = Counter(row.source for row in results if row.kept)
    assert kept_counts == {
        host: n_passed for host, (_, n_passed) in hosts.items() if host != "junk"
    }


def test_recovers_beta_prior_from_hosts_of_varying_size(spark):
    rng = np.random.default_rng(0)
    sizes = rng.choice([2, 10, 50, 10**6], 4000)
    counts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(3, 12, len(sizes))).tolist()
    )
    hosts_df = table(
        spark, list(counts), {"n_documents": "bigint", "n_failed": "bigint"}
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((3, 12), rel=0.2)


def test_empty_input_returns_no_verdicts(spark):
    assert apply_quality_rules(table(spark, [], COLUMNS)).collect() == []


def test_quality_verdicts_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = pa.table(connection.sql(queries_sql.QUALITY_VERDICTS).arrow())
    assert_same_rows(queries.quality_verdicts(spark, sample), expected)
