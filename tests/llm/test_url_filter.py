"""Check URL rules against known cases and SQL, and link propagation against exact PageRank.

All hosts and their reputations are synthetic test data.
"""

import random

import duckdb
import numpy as np
import pytest

from gustline.llm import queries, queries_sql
from gustline.llm.url_filter import (
    PropagationConfig,
    Rule,
    extract_host_links,
    compute_host_reputation,
    classify_urls,
)
from tests.llm.corpora import (
    assert_columns_preserved,
    collect_dicts,
    multisets_equal,
    table,
    with_conflicting_columns,
)

PAGE_COLUMNS = {"url": "string", "html": "string"}
LINK_COLUMNS = {"source": "string", "target": "string"}
SEED_COLUMNS = {"host": "string", "verdict": "string"}


def make_page(host, *targets):
    return f"http://{host}/", "".join(
        f'<a href="https://{target}/x">x</a>' for target in targets
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        ("http://Shop.COM/A?b", "shop.com", "/A", "com/", "allow"),
        (
            "http://a.example.com/en/1#x",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "x://b.www.example.com/en/",
            "b.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://net/fr/", "net", "/fr/", "net/fr/", "block"),
        ("http://net/fr/", "net", "/fr/", "net/fr/", "block"),
        ("http://b.net/fr", "b.net", "/fr", None, "allow"),
        ("http://bare.com?u=http://c.net/es/", "bare.com", "", None, "allow"),
        ("http://É.com:80/\n", "É.com:80", "/\n", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = table(spark, [(case[0], None) for case in cases], PAGE_COLUMNS)
    rows = collect_dicts(
        classify_urls(
            with_conflicting_columns(pages_df, "host", "verdict", "_rule"),
            queries.URL_RULES,
        )
    )
    columns = ("url", "host", "path", "rule", "verdict")
    assert multisets_equal(
        [tuple(row[name] for name in columns) for row in rows], cases
    )
    assert_columns_preserved(rows, "_rule")


def test_extracts_only_anchor_links_to_other_hosts(spark):
    html = (
        "<A class=x HREF = 'HTTP://B.org/p'><a href=//c.org><a href='/local'>"
        "<a href='http://a.org'>"
        "<img src='http://d.org'><a data-href='http://e.org'><a href='https://b.org?q'>"
    )
    pages_df = table(
        spark, [("http://a.org/", html + "<a " * 50_000), (None, html)], PAGE_COLUMNS
    )
    assert sorted(extract_host_links(pages_df).collect()) == [
        ("a.org", "b.org"),
        ("a.org", "c.org"),
    ]


def test_trust_propagates_forward_and_distrust_backward(spark):
    pages = [
        make_page("good.org", "vouched.org"),
        make_page("vouched.org", "spam.org"),
        make_page("feeder.org", "spam.org"),
        make_page("farm.org", "feeder.org"),
        make_page("spam.org", "victim.org"),
        make_page("victim.org"),
        make_page("fan.org", "listed.org"),
    ]
    rules = [Rule("allow", "good.org", "/"), Rule("block", "spam.org", "/")]
    seeds_df = table(spark, [("listed.org", "block"), (None, "block")], SEED_COLUMNS)
    rows = classify_urls(table(spark, pages, PAGE_COLUMNS), rules, seeds_df).collect()
    blocked_hosts = {row.host for row in rows if row.verdict == "block"}
    assert blocked_hosts == {"spam.org", "feeder.org", "farm.org", "fan.org"}


def test_scores_match_exact_pagerank_solution(spark):
    rng, n_hosts, damping = random.Random(2), 30, 0.4
    links = {
        (rng.randrange(n_hosts), rng.choice([0, rng.randrange(n_hosts)]))
        for _ in range(120)
    }
    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*links))] = 1
    verdicts = [("1", "allow"), ("1", "allow"), ("2", "allow"), ("0", "block")]
    rows = compute_host_reputation(
        table(spark, [(str(a), str(b)) for a, b in links], LINK_COLUMNS),
        table(spark, verdicts, SEED_COLUMNS),
        PropagationConfig(damping, tolerance=1e-4),
    ).collect()
    for score_column, edges, seeds in (
        ("trust", adjacency, [1, 2]),
        ("distrust", adjacency.T, [0]),
    ):
        transition = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(n_hosts) - damping * transition.T, np.isin(range(n_hosts), seeds)
        )
        scores = {int(row.host): row[score_column] for row in rows}
        assert [scores.get(host, 0) for host in range(n_hosts)] == pytest.approx(
            expected, abs=1e-4
        )


def test_empty_input_returns_no_verdicts(spark):
    assert classify_urls(table(spark, [], PAGE_COLUMNS), []).collect() == []


def test_url_verdicts_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/pages.parquet").create_view("pages")
        expected = connection.sql(queries_sql.URL_RULE_MATCHES).fetchall()
    rows = queries.url_verdicts(spark, sample).collect()
    assert multisets_equal(
        [(*row[:4], row.rule and row.verdict) for row in rows], expected
    )
