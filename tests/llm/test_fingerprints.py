"""Test prefix hashes against big-integer arithmetic and direct string comparison."""

from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gustline.llm import fingerprints
from gustline.llm.batches import code_points
from gustline.llm.fingerprints import BASES, MODULUS, PrefixHashes, fingerprint
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    generate_text,
    collect_dicts,
    table,
    with_conflicting_columns,
)

PAIR_COLUMNS = {"a": "string", "b": "string"}


def test_span_hash_matches_polynomial_hash_of_code_points():
    text = generate_text(1, 900) + "\U0010ffff" * 5000
    hashes = PrefixHashes(code_points([text])[0])
    for start, length in [
        (0, 0),
        (0, 2047),
        (1, 2048),
        (2048, 1),
        (77, 9000),
        (0, len(text)),
    ]:
        span = list(enumerate(text[start : start + length], start=1))
        expected = [
            sum(ord(c) * pow(b, k, MODULUS) for k, c in span) % MODULUS for b in BASES
        ]
        assert (
            hashes.spans(np.array([start]), np.array([length]))[:, 0].tolist()
            == expected
        )


@settings(deadline=None, database=None)
@given(st.text("ab\0", min_size=1, max_size=40))
def test_extension_matches_common_prefix_for_all_offset_pairs(text):
    left, right = np.divmod(np.arange(len(text) ** 2), len(text))
    limits = len(text) - np.maximum(left, right)
    actual = PrefixHashes(code_points([text])[0]).extension(left, right, limits)
    assert actual.tolist() == [
        len(commonprefix([text[i:], text[j:]])) for i, j in zip(left, right)
    ]


def test_fingerprints_match_iff_texts_are_equal(spark):
    docs_df = table(
        spark, [*EDGE_CASE_ROWS, (1, "\0"), (2, "\0\0"), (3, "ab"), (4, "ba")]
    )
    rows = collect_dicts(
        fingerprints.fingerprint_documents(
            with_conflicting_columns(docs_df, "fingerprint")
        )
    )
    pairs = {(row["text"] or "", row["fingerprint"]) for row in rows}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({value for _, value in pairs})
    )
    assert max(len(value) for _, value in pairs) < 600
    assert_columns_preserved(rows)
    assert fingerprints.fingerprint_documents(table(spark, [])).collect() == []


def test_similarity_is_tight_lower_bound_on_prefix_and_suffix_overlap(spark):
    text = generate_text(1, 2000)
    other = generate_text(2, 2000, ["X", "YZ"])
    pairs = [
        *(
            (text, text[:offset] + other[: len(text) - offset])
            for offset in (0, 1, 7, 100, 4095, 7000)
        ),
        (text, text[:3000] + "!" + text[3001:]),
        (text, text[500:]),
        ("aaaa", "aaaaa"),
        ("", "a"),
        (None, ""),
        (text, text),
    ]
    similarity = fingerprints.fingerprint_similarity(fingerprint("a"), fingerprint("b"))
    for a, b, actual in (
        table(spark, pairs, PAIR_COLUMNS).select("a", "b", similarity).collect()
    ):
        a = a or ""
        overlap = len(commonprefix([a, b])) + len(commonprefix([a[::-1], b[::-1]]))
        exact = min(overlap, len(a), len(b)) / max(len(a), len(b), 1)
        assert actual == 1 if a == b else 0.8 * exact <= actual <= exact


@pytest.mark.parametrize(
    ("starts", "expected"),
    [((0, 0), 0), ((2, 1), 5), ((8, 0), 0), ((9, 0), None), ((-1, 0), None)],
)
def test_longest_common_extension_of_two_texts(spark, starts, expected):
    pair_df = table(spark, [("xy😀abcd!", "z😀abcd")], PAIR_COLUMNS)
    assert (
        pair_df.select(
            fingerprints.longest_common_extension("a", "b", *starts)
        ).first()[0]
        == expected
    )


def test_equal_spans_of_different_texts_have_equal_fingerprints(spark):
    spans = F.expr("array((0, 3), (4, 7), (8, 11), (8, 12), null)")
    docs_df = table(spark, [(1, "one two one"), (2, "two"), (3, None)])
    actual = dict(
        docs_df.select(
            "doc_id", fingerprints.span_fingerprints("text", spans)
        ).collect()
    )
    assert actual[1][0] == actual[1][2] != actual[1][1] == actual[2][0]
    assert actual[1][3:] + actual[2][1:] + actual[3] == [None] * 11
