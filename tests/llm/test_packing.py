"""Check token ids against the reference tokenizer and packing against a naive first-fit scan."""

import os
import pickle
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gustline.llm import queries, tokenizing
from gustline.llm.packing import assemble_sequences, first_fit, pack_pieces
from gustline.llm.tokenizing import (
    CachingEncoder,
    encodes_word_by_word,
    tokenize_into_pieces,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    generate_text,
    collect_dicts,
    multisets_equal,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_to_lists(tokenizer, texts, **options):
    chunks = CachingEncoder(tokenizer, **options).encode(pa.array(texts))
    return [ids for chunk in chunks for ids in chunk.to_pylist()]


def assert_no_gaps(pieces, capacity):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 20))) == expected


FRAGMENTS = st.sampled_from([*" \n\x0b\x1c\xa0\0\u0301Σ'", "'s", "<|endoftext|>"])


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=3)).map("".join), min_size=1, max_size=4
    )
)
def test_caching_encoder_matches_tokenizer(tokenizer, texts):
    assert encode_to_lists(tokenizer, texts) == [
        get_token_ids(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("memory_bytes", [0, 3000, 1 << 20])
def test_token_ids_are_independent_of_chunking_and_cache_size(
    tokenizer, monkeypatch, memory_bytes
):
    monkeypatch.setattr(tokenizing, "_SPLIT_CHUNK_BYTES", 1)
    texts = [generate_text(seed, seed % 5 * 40) for seed in range(31)] * 2
    expected = [get_token_ids(tokenizer, text) for text in texts]
    assert encode_to_lists(tokenizer, texts, memory_bytes=memory_bytes) == expected


def test_whitespace_preserving_tokenizer_encodes_whole_texts(tokenizer, tokenizer_dir):
    byte_tokenizer = Tokenizer.from_file(
        os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    )
    assert encodes_word_by_word(tokenizer) and not encodes_word_by_word(byte_tokenizer)
    assert encode_to_lists(byte_tokenizer, ["a  b\nc", ""]) == [
        get_token_ids(byte_tokenizer, "a  b\nc"),
        [],
    ]


def test_documents_round_trip_through_packed_sequences(
    spark, tokenizer, tokenizer_file
):
    rows = [*((n, generate_text(n, n % 70)) for n in range(300)), *EDGE_CASE_ROWS]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(table(spark, rows), "ids"), tokenizer_file, 96, 2
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "_group"), 96, group_size=200
    )
    assert_no_gaps(packed_rows := collect_dicts(packed_df), 96)
    assert_columns_preserved(packed_rows, "_group")

    actual = []
    for sequence in assemble_sequences(packed_df, 96, pad_id=7).collect():
        ids, n_tokens = np.frombuffer(sequence.ids, "<u4").tolist(), sequence.n_tokens
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (96 - n_tokens)
        )
        actual += [
            (p.doc_id, p.start, ids[p.offset : p.offset + p.length])
            for p in sequence.pieces
        ]
    encoded_docs = [
        (doc_id, [*get_token_ids(tokenizer, text), 2]) for doc_id, text in rows
    ]
    expected = [
        (n, s, ids[s : s + 96])
        for n, ids in encoded_docs
        for s in range(0, len(ids), 96)
    ]
    assert multisets_equal(actual, expected)


def test_broadcast_tokenizer_does_not_require_gustline_on_executors(
    spark, tokenizer_file, monkeypatch
):
    broadcasts = []
    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcasts.append)
    tokenize_into_pieces(table(spark, []), tokenizer_file, 96, 2)
    assert len(broadcasts) == 1 and b"gustline" not in pickle.dumps(broadcasts)


def test_empty_input_returns_no_pieces(spark, tokenizer_dir):
    assert (
        queries.build_packing_manifest(table(spark, []), tokenizer_dir).collect() == []
    )


def test_packed_sequences_query_packs_each_token_once_with_little_padding(
    spark, sample, tokenizer
):
    pieces = collect_dicts(queries.packed_sequences(spark, sample))
    expected = []
    for document in queries.read_documents(spark, sample).collect():
        ids = np.array([*get_token_ids(tokenizer, document.text), 2], "<u4")
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            expected.append(
                (document.doc_id, start, len(piece), zlib.crc32(piece), len(ids))
            )
    assert multisets_equal([tuple(piece.values())[:5] for piece in pieces], expected)
    assert sum(piece["length"] for piece in pieces) > 0.99 * 4096 * assert_no_gaps(
        pieces, 4096
    )
