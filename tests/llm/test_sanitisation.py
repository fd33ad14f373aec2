"""Check PII spans against Python regexes and disclosure risk against hand-computed values.

All names, addresses, card numbers and phone numbers here are synthetic test data.
"""

import hashlib
import math
import random
import re
from collections import defaultdict
from itertools import product

import pytest

from gustline.llm import frames, queries, sanitisation
from gustline.llm.sanitisation import sanitise
from gustline.toolkit.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    generate_text,
    collect_dicts,
    table,
    with_conflicting_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits[::-1])
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def brute_force_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def brute_force_text(text, spans):
    parts, cursor = [], 0
    for span in spans:
        if span["end"] > cursor:
            parts += [text[cursor : span["start"]], span["replacement"]]
            cursor = span["end"]
    return "".join(parts) + text[cursor:]


def test_spans_and_texts_match_brute_force_on_random_and_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = [
        *"😀é \n.-+@_a7\ufeff",
        *(
            "a.b@c.example",
            "4111 1111 1111 1111",
            "4111111111111112",
            "+1 (555) 010-0199",
        ),
        *("192.0.2.1", "0000192.0.2.256", "99999999999.1.1.1"),
        *("+4111111111111111", "+30569309025904"),
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 14))) for n in range(1500)
    ] + EDGE_CASE_ROWS
    results = collect_dicts(
        sanitise(
            with_conflicting_columns(
                table(spark, rows), "spans", "_spans", "key", "risks"
            )
        )
    )
    assert len(results) == len(rows)
    for row in results:
        base_spans = [
            (s["kind"], s["start"], s["end"])
            for s in row["spans"]
            if s["kind"] != "term"
        ]
        assert base_spans == brute_force_spans(row["text"] or "")
        assert row["sanitised"] == (
            row["text"] and brute_force_text(row["text"], row["spans"])
        )
    assert_columns_preserved(results, "_spans", "key", "risks")


def test_long_runs_and_many_matches_do_not_overflow_the_stack(spark):
    many_emails = " ".join(f"u{i}@mail.example é" for i in range(5000))
    rows = [
        (1, "1 " * 100_000),
        (2, "a" * 200_000 + " @"),
        (3, "a@b" + ".c" * 50_000),
        (4, many_emails),
    ]
    texts = dict(sanitise(table(spark, rows)).select("doc_id", "sanitised").collect())
    assert texts == dict(rows) | {3: "[EMAIL]", 4: " ".join(["[EMAIL] é"] * 5000)}


@pytest.fixture(scope="module")
def sanitised(spark):
    """Return the sanitised texts of a 1,000-document corpus, ordered by doc_id.

    One email address occurs in six documents, so its information content is log(1000 / 6).
    "Quillon" occurs in those six and in one more: disclosure 1 - log(7 / 6) / 5.12 = 0.97.
    "Marlwick" occurs in those six and in four more: disclosure 1 - log(10 / 6) / 5.12 = 0.90.
    "Harbour" occurs in those six and in 24 more: disclosure 1 - log(30 / 6) / 5.12 = 0.69.

    A phone number occurs in one document, so its information content is log(1000).
    "Vexley" and "k77" occur only there: disclosure 1 - log(2) / 6.91 = 0.90.
    "Call" occurs there and in two more: disclosure 1 - log(4) / 6.91 = 0.80.
    """

    def make_filler(seed):
        return generate_text(seed, 6, ["ba", "de", "fi"])

    texts = [
        *(
            f"{make_filler(n)} Quillon {make_filler(n + 10)} Marlwick {make_filler(n + 20)} Harbour q@mail.example"
            for n in range(6)
        ),
        "Ask QUILLON.",
        *["Marlwick"] * 4,
        *["Harbour"] * 24,
        *(f"{make_filler(n)} account zq81 card 4111 1111 1111 1111" for n in range(8)),
        "model zq81",
        *["unheard 192.0.2.1"] * 5,
    ]
    texts += [make_filler(n) for n in range(997 - len(texts))]
    texts += [
        "Call Vexley, badge k77, on +1 555 010 0199",
        "Call Ombry, badge k78",
        "call",
    ]
    rows = (
        sanitise(table(spark, list(enumerate(texts))))
        .select("doc_id", "sanitised")
        .collect()
    )
    return [text for _, text in sorted(rows)]


def test_terms_are_removed_generalised_or_kept_by_disclosure_risk(sanitised):
    expected = r"[a-z ]+ \[REMOVED] [a-z ]+ \[NAME] [a-z ]+ Harbour \[EMAIL]"
    assert all(re.fullmatch(expected, text) for text in sanitised[:6])


def test_redacts_identifying_name_in_documents_without_the_entity(sanitised):
    assert sanitised[6:12] == ["Ask [REMOVED].", *["[NAME]"] * 4, "Harbour"]


def test_single_context_or_duplicate_text_does_not_trigger_redaction_elsewhere(
    sanitised,
):
    assert all(
        text.endswith("[REMOVED] [REMOVED] [REMOVED] [CARD]")
        for text in sanitised[35:43]
    )
    assert sanitised[43:49] == ["model zq81", *["unheard [IP]"] * 5]
    assert "[" not in "".join(sanitised[49:997])


def test_redacts_rare_name_or_number_that_cooccurs_with_entity_once(sanitised):
    assert sanitised[997] == "Call [NAME], badge [NUMBER], on [PHONE]"
    assert sanitised[998:] == ["Call Ombry, badge k78", "call"]


def test_redacts_term_regardless_of_distance_from_entity(spark):
    body = "ba de fi " * 40
    texts = [
        *(f"{body}{'ba ' * n}Quillon q@mail.example" for n in range(2)),
        *(f"Quillon {body}{'ba ' * n}q@mail.example" for n in range(8)),
        f"Vexley k77 {body}+1 555 010 0199",
        *[body] * 300,
    ]
    rows = (
        sanitise(table(spark, list(enumerate(texts))))
        .select("doc_id", "sanitised")
        .collect()
    )
    redacted = [text for _, text in sorted(rows)]
    assert all(
        "Quillon" not in text and text.count("[REMOVED]") == 1 for text in redacted[:10]
    )
    assert redacted[10:] == [f"[NAME] [NUMBER] {body}[PHONE]", *[body] * 300]


def test_detected_terms_match_brute_force_pairwise_scoring(spark):
    rng, texts = random.Random(0), []
    for doc_id in range(300):
        person_ids = rng.sample(range(25), rng.randint(1, 3)) if doc_id < 50 else []
        names = [
            f"N{n}" for n in [*person_ids, rng.randrange(200)] if rng.random() < 0.8
        ]
        texts.append(
            " ".join(
                [
                    *names,
                    generate_text(doc_id, 40),
                    *(f"u{n}@mail.example" for n in person_ids),
                ]
            )
        )
    texts += texts[:5]
    docs_by_entity = defaultdict(set)
    docs_by_term = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for _, start, end in brute_force_spans(text):
            docs_by_entity[text[start:end]].add(doc_id)
        for term in re.findall(r"\w+", text):
            docs_by_term[term].add(doc_id)
    risky_terms = set()
    for entity_docs, (term, term_docs) in product(
        docs_by_entity.values(), docs_by_term.items()
    ):
        shared_docs = entity_docs & term_docs
        n_texts = len({texts[doc_id] for doc_id in shared_docs})
        if n_texts > 1 or n_texts and not term.isalpha():
            probability = (
                len(shared_docs) / len(term_docs)
                if n_texts > 1
                else 1 / (len(term_docs - entity_docs) + 2)
            )
            if (
                1 + math.log(probability) / math.log(len(texts) / len(entity_docs))
                >= 0.85
            ):
                risky_terms.add(term)
    rows = (
        sanitise(table(spark, list(enumerate(texts))))
        .filter("text like '%@%'")
        .collect()
    )
    actual = [
        [r.text[s.start : s.end] for s in r.spans if s.kind == "term"] for r in rows
    ]
    assert actual == [
        [word for word in row.text.split() if word in risky_terms] for row in rows
    ]
    assert any(actual)


def test_clean_documents_are_not_shuffled_when_broadcast_is_disabled(
    spark, monkeypatch
):
    for module in (frames, sanitisation):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (0, "Vexley is at v@mail.example"),
        *((n, generate_text(n, 5)) for n in range(1, 300)),
    ]
    sanitised_df = sanitise(materialize(table(session, rows).coalesce(1)))
    pii_row, *clean_rows = sorted(
        sanitised_df.selectExpr("*", "spark_partition_id() as task").collect()
    )
    assert pii_row.sanitised == "[NAME] is at [EMAIL]"
    assert len(clean_rows) == 299 and len({row.task for row in clean_rows}) == 1


def test_empty_input_returns_no_spans(spark):
    assert sanitise(table(spark, [])).collect() == []


def test_personal_data_query_lists_base_spans_and_none_for_clean_documents(
    spark, sample
):
    texts = dict(
        queries.read_documents(spark, sample).select("doc_id", "text").collect()
    )
    rows = queries.personal_data_spans(spark, sample).collect()
    assert len(rows) == len(texts)
    for row in rows:
        base_spans = brute_force_spans(texts[row.doc_id] or "")
        expected = [f"{kind}:{start}:{end}" for kind, start, end in base_spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in base_spans) for kind in PATTERNS
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span and "term" not in span
        ] == expected
        assert base_spans or not row.spans
