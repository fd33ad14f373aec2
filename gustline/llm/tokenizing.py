"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from gustline.llm import batches
from gustline.llm.frames import text_or_empty

_ID_BYTES = 4
_SPLIT_CHUNK_BYTES = 4 << 20
_WORDS_PER_CALL = 256
_WORD_SEPARATOR = "\x00"
_PROBE_TEXT = "It's  12 o'clock,\tsays Zoë.\n\nYes? (No.) x\u0301 \x00 end"


def _encode_to_ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def encodes_word_by_word(tokenizer: Tokenizer) -> bool:
    """Check whether whitespace only delimits words, so a word always encodes to the same ids."""
    text_ids, separator_ids, *word_ids = _encode_to_ids(
        tokenizer, [_PROBE_TEXT, _WORD_SEPARATOR, *_PROBE_TEXT.split()]
    )
    return len(separator_ids) == 1 and text_ids == [
        token_id for ids in word_ids for token_id in ids
    ]


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    return pa.array(_encode_to_ids(tokenizer, texts.to_pylist()), pa.list_(pa.uint32()))


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode the words as one joined text, which is twice as fast, then split the ids by word."""
    joined = f" {_WORD_SEPARATOR} ".join([*words.to_pylist(), ""])
    ids = np.array(_encode_to_ids(tokenizer, [joined])[0], np.uint32)
    is_separator = ids == ids[-1]
    if np.count_nonzero(is_separator) != len(words):
        return _encode_each(tokenizer, words)
    ends = np.flatnonzero(is_separator) - np.arange(len(words))
    return pa.ListArray.from_arrays(np.append(0, ends), ids[~is_separator])


class CachingEncoder:
    """A tokenizer wrapper that caches ids per word when doing so does not change the output.

    Words are cached in first-seen order, which covers the common ones, until the cache reaches
    ``memory_bytes``. Uncached words are encoded once per chunk of texts that contains them.
    """

    def __init__(self, tokenizer: Tokenizer, memory_bytes: int = 32 << 20):
        self._tokenizer = tokenizer
        self._by_word = encodes_word_by_word(tokenizer)
        self._memory_bytes = memory_bytes
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text in input order, one chunk of texts at a time."""
        if not self._by_word:
            return (
                _encode_each(self._tokenizer, texts[chunk])
                for chunk in batches.iter_chunk_slices([texts])
            )
        chunks = batches.iter_chunk_slices([texts], _SPLIT_CHUNK_BYTES)
        return (self._from_words(texts[chunk]) for chunk in chunks)

    def _from_words(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        text_offsets = batches.lengths_to_offsets(word_lists.value_lengths().to_numpy())
        word_ids = self._look_up(words.dictionary.cast(pa.string())).take(words.indices)
        return pa.ListArray.from_arrays(
            word_ids.offsets.take(text_offsets), word_ids.values
        )

    def _look_up(self, vocabulary: pa.Array) -> pa.ListArray:
        """Return the token ids of each distinct word in ``vocabulary``, encoding cache misses."""
        vocab_idx = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(vocab_idx >= 0)
        positions = np.full(len(vocabulary), -1)
        positions[vocab_idx[cache_hits]] = np.arange(len(cache_hits))
        new_words = vocabulary.filter(positions < 0)
        positions[positions < 0] = np.arange(len(cache_hits), len(vocabulary))
        chunks = (
            new_words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        new_ids = [_encode_words(self._tokenizer, words) for words in chunks]
        if self._words.nbytes + self._word_ids.nbytes < self._memory_bytes:
            self._words = pa.concat_arrays([self._words, new_words])
            self._word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        return pa.concat_arrays([self._word_ids.take(cache_hits), *new_ids]).take(
            positions
        )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, end_id: int, size: int
) -> pa.RecordBatch:
    n_ids = encoded.value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(n_ids), end_id).astype(
        "<u4"
    )
    doc_tokens = n_ids + 1
    n_pieces = -(-doc_tokens // size)
    doc_idx = np.repeat(np.arange(len(n_pieces)), n_pieces)
    start = (
        np.arange(len(doc_idx)) - batches.lengths_to_offsets(n_pieces)[doc_idx]
    ) * size
    length = np.minimum(doc_tokens[doc_idx] - start, size)
    offsets = (_ID_BYTES * batches.lengths_to_offsets(length)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_idx],
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }
    )


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``max_tokens``.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and the ``ids`` as little-endian unsigned 32-bit values. A null or empty text
    yields one piece containing only ``end_id``. Duplicate rows yield duplicate pieces. Other columns
    are dropped.

    Args:
        tokenizer_file: Path to a ``tokenizers`` JSON file. It only needs to exist on the driver.
    """
    if max_tokens < 1:
        raise ValueError("A piece must hold at least one token")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # A worker deserializes a broadcast once, so its tasks reuse the encoder added by the first one.
    # Broadcasting the encoder itself would require this library to be installed on the executors.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"tokenizer": tokenizer}
    )

    def tokenize(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = broadcast_state.value.setdefault(
            "encoder", CachingEncoder(broadcast_state.value["tokenizer"])
        )
        for batch in record_batches:
            offset = 0
            for encoded in encoder.encode(batch["text"]):
                doc_ids = batch["doc_id"].slice(offset, len(encoded))
                yield _split_into_pieces(doc_ids, encoded, end_id, max_tokens)
                offset += len(encoded)
            batches.release_memory()

    texts = documents.select(
        documents["doc_id"].cast("long"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )
