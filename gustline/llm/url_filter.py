"""Allow or block pages using URL rules, falling back to link-based host reputation.

Trust propagates from trusted hosts along links, as personalised PageRank. Distrust propagates from
blocked hosts along reversed links, since linking to spam is itself a spam signal. Both scores are
computed together by iterative joins on the host graph, and each host is classified from its two
scores. Only built-in DataFrame functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.frames import (
    broadcast_if_small,
    array_literal,
    join_lookup,
    unique_column_name,
)
from gustline.toolkit.joins import attach
from gustline.toolkit.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_STEPS_PER_PASS = 4


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation and classification settings. Every seed starts with a score of 1.

    Attributes:
        damping: The fraction of a host's score that propagates to its neighbours.
        tolerance: Iteration stops when a pass increases the total score by less than this fraction.
        min_distrust: A host is blocked if its distrust is at least this and exceeds its trust.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.05

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError(
                "Scores converge only with damping in [0, 1) and a positive tolerance"
            )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _host() -> Column:
    return _ascii_lower(F.coalesce(F.regexp_extract("url", _URL_PATTERN, 1), F.lit("")))


def _extract_path() -> Column:
    return F.coalesce(F.regexp_extract("url", _URL_PATTERN, 2), F.lit(""))


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest rule matching a row's ``host`` and ``path``. Block rules win ties."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict must be {ALLOW} or {BLOCK}")
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    rules_array = array_literal(
        [rule._asdict() for rule in sorted_rules],
        "array<struct<verdict: string, host: string, path: string>>",
    )

    def matches_url(rule: Column) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return host_matches & F.col("path").startswith(rule["path"])

    return F.get(F.filter(rules_array, matches_url), 0)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract the distinct cross-host links ``(source, target)`` from the pages' ``html``."""
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN), 1)
    )
    return (
        pages.select(_host().alias("source"), F.explode(targets).alias("target"))
        .withColumn("target", _ascii_lower(F.col("target")))
        .filter("source != '' and source != target")
        .distinct()
    )


def seeds_from_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``(host, verdict)`` for hosts where rules give over half the pages that verdict."""
    urls = pages.select(_host().alias("host"), _extract_path().alias("path")).filter(
        "host != ''"
    )
    urls = urls.select(
        "host", _longest_matching_rule(rules)["verdict"].alias("verdict")
    )
    mostly_allowed, mostly_blocked = (
        F.expr(f"2 * count_if(verdict = '{v}') > count(*)") for v in (ALLOW, BLOCK)
    )
    majority_verdict = F.when(mostly_allowed, ALLOW).when(mostly_blocked, BLOCK)
    return urls.groupBy("host").agg(majority_verdict.alias("verdict")).dropna()


def _transition_weights(links: DataFrame, damping: float) -> DataFrame:
    """Compute the damped transition weight of each edge. Distrust uses reversed edges."""
    bidirectional_sql = (
        f"stack(2, '{ALLOW}', source, target, '{BLOCK}', target, source)"
    )
    edges = materialize(links).selectExpr(
        f"{bidirectional_sql} as (verdict, host, receiver)"
    )
    weights = edges.groupBy("verdict", "host").agg(
        (damping / F.count("*")).alias("share")
    )
    return materialize(attach(edges, weights, ["verdict", "host"]))


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Return ``host``, ``trust``, ``distrust`` and ``verdict`` for hosts reachable from a seed.

    A score is the host's personalised PageRank up to a common factor, scaled so that it does not
    shrink as seeds are added. Dangling hosts keep the score they receive and do not propagate it.

    Args:
        links: Distinct rows of ``(source, target)``.
        seeds: Rows of ``(host, verdict)``. Duplicates and rows containing a null are dropped.
    """
    transitions = _transition_weights(links, config.damping)
    seed_scores = materialize(
        seeds.select("verdict", "host")
        .dropna()
        .distinct()
        .withColumn("score", F.lit(1.0))
    )

    def propagate(scores: DataFrame) -> DataFrame:
        scored_edges = attach(transitions, scores, ["verdict", "host"], "inner")
        contributions = scored_edges.selectExpr(
            "verdict", "receiver as host", "score * share as score"
        )
        return (
            contributions.union(seed_scores)
            .groupBy("verdict", "host")
            .agg(F.sum("score").alias("score"))
        )

    # Scores never decrease, so the increase in their sum equals the L1 change between passes.
    scores, total, previous_total = seed_scores, seed_scores.count(), 0
    while total - previous_total > config.tolerance * total:
        for _ in range(_STEPS_PER_PASS):
            scores = propagate(scores)
        scores = materialize(scores)
        previous_total = total
        total = scores.agg(F.sum("score")).first()[0]

    trust, distrust = (
        F.round(
            F.sum(F.when(F.col("verdict") == verdict, F.col("score")).otherwise(0.0)), 9
        )
        for verdict in (ALLOW, BLOCK)
    )
    is_blocked = (distrust >= config.min_distrust) & (distrust > trust)
    return scores.groupBy("host").agg(
        trust.alias("trust"),
        distrust.alias("distrust"),
        F.when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict"),
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, ``verdict``, ``trust`` and ``distrust``.

    The host runs from the URL's first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased,
    and the path runs from there up to ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``. The longest matching rule sets the verdict, with host reputation as the fallback.
    Unknown hosts and hosts with tied scores are allowed. Null ``html`` contributes no links.

    Args:
        seeds: Rows of ``(host, verdict)``, such as a blocklist of any size. They are unioned with
            the seeds from ``seeds_from_rules``.
    """
    all_seeds = seeds_from_rules(pages, rules)
    if seeds is not None:
        all_seeds = all_seeds.unionByName(seeds.select("host", "verdict"))
    reputation_lookup = materialize(
        compute_host_reputation(extract_host_links(pages), all_seeds, config).select(
            F.xxhash64("host").alias("key"),
            F.struct("trust", "distrust", "verdict").alias("value"),
        )
    )
    rule_col = unique_column_name(pages, "rule")
    reputation_col = unique_column_name(pages, "reputation")
    parsed = pages.withColumns({"host": _host(), "path": _extract_path()})
    parsed = parsed.withColumn(rule_col, _longest_matching_rule(rules))
    output_columns = {
        "rule": F.concat(F.col(rule_col)["host"], F.col(rule_col)["path"]),
        "verdict": F.coalesce(
            F.col(rule_col)["verdict"], F.col(reputation_col)["verdict"], F.lit(ALLOW)
        ),
        "trust": F.zeroifnull(F.col(reputation_col)["trust"]),
        "distrust": F.zeroifnull(F.col(reputation_col)["distrust"]),
    }
    with_reputation = join_lookup(
        parsed,
        F.xxhash64("host"),
        broadcast_if_small(reputation_lookup),
        reputation_col,
    )
    return with_reputation.withColumns(output_columns).drop(rule_col, reputation_col)
