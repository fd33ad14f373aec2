"""Score texts for toxicity after deobfuscating them.

Each text is deobfuscated with a character model of the whole corpus (see ``deobfuscation``), then
scored by logistic regression on the presence of *cues*: words and word stems that are typical of
toxic examples. Weights are non-negative, so adding benign words cannot offset an insult. There is
no built-in blocklist; all cues are learned from labels.

Per-cue weights take many labels to learn, so the regression also uses aggregate cue strength
features, which need only a few. During training, cue strengths are computed leave-one-out, without
the example's own label, so that its features match those of an unseen example.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm import batches
from gustline.llm.character_model import (
    CharacterModel,
    is_letter,
    train_character_model,
)
from gustline.llm.deobfuscation import Deobfuscator
from gustline.llm.frames import sample_labelled_examples
from gustline.llm.logistic import SparseMatrix, fit_nonnegative_logistic, sigmoid
from gustline.toolkit.scratch import materialize

STEM_LENGTHS = (3, 4, 5, 6, 7, 8)

_PREFILTER_BITS = 18
_MIN_TOXIC_EXAMPLES = 2
# Pseudo-counts of non-toxic examples that smooth a cue's toxic rate into its typicality and its
# strength. Typicality selects cues from a very large feature set, so it needs more smoothing.
_TYPICALITY_DOUBT, _STRENGTH_DOUBT = 10, 4
_STRENGTH_LEVELS = (0.2, 0.3, 0.4, 0.5, 0.7)
_PENALTY = 0.03


def word_features(
    texts: Sequence[str], symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield text indexes and feature hashes for whole words, then for stems of each length."""
    code_points, offsets = batches.code_points(texts)
    starts, ends = batches.find_true_runs(
        is_letter(symbols.take(code_points, mode="clip"))
    )
    letters = (code_points ^ (code_points >> 8) * 157).astype(np.uint8)
    letters[ends] = 0
    lengths = ends - starts
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    yield text_idx, batches.span_hashes(letters, starts, lengths + 1)
    for stem_length in STEM_LENGTHS:
        eligible_idx = np.flatnonzero(lengths >= stem_length)
        text_idx = text_idx[eligible_idx]
        starts = starts[eligible_idx]
        lengths = lengths[eligible_idx]
        yield text_idx, batches.span_hashes(
            letters, starts, np.full(len(starts), stem_length)
        )


def find_cues(
    texts: Sequence[str], symbols: np.ndarray, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, cue index) pairs of all matches. ``cues`` must be sorted."""
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[cues >> 64 - _PREFILTER_BITS] = True
    pairs = []
    for text_idx, hashes in word_features(texts, symbols):
        candidates = np.flatnonzero(
            prefilter[(hashes >> 64 - _PREFILTER_BITS).view(np.int64)]
        )
        cue_idx = np.searchsorted(cues, hashes[candidates], "right") - 1
        pairs.append(
            (text_idx[candidates] * len(cues) + cue_idx)[
                cues[cue_idx] == hashes[candidates]
            ]
        )
    return np.divmod(np.unique(np.concatenate(pairs)), max(len(cues), 1))


def _cue_strength(n_toxic: np.ndarray, n_examples: np.ndarray) -> np.ndarray:
    return np.where(
        n_toxic >= _MIN_TOXIC_EXAMPLES, n_toxic / (n_examples + _STRENGTH_DOUBT), 0
    )


def _build_profile_features(
    text_idx: np.ndarray, strengths: np.ndarray, n_chars: np.ndarray
) -> np.ndarray:
    """Build one feature row per text: aggregate cue strength above each level and a length penalty.

    The length penalty is needed because longer texts contain more cues by chance.
    """
    excesses = (np.maximum(strengths - level, 0) for level in _STRENGTH_LEVELS)
    totals = (
        np.sqrt(np.bincount(text_idx, excess, len(n_chars))) for excess in excesses
    )
    return np.column_stack([*totals, -np.log1p(n_chars / 1000)])


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: character model, sorted cue hashes, strengths and log-odds weights."""

    characters: CharacterModel
    cues: np.ndarray
    strengths: np.ndarray
    cue_weights: np.ndarray
    profile_weights: np.ndarray
    intercept: float

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is toxic. Texts must already be deobfuscated."""
        text_idx, cue_idx = find_cues(texts, self.characters.symbols, self.cues)
        profiles = _build_profile_features(
            text_idx, self.strengths[cue_idx], np.array([len(text) for text in texts])
        )
        cue_logits = np.bincount(text_idx, self.cue_weights[cue_idx], len(texts))
        return sigmoid(self.intercept + profiles @ self.profile_weights + cue_logits)


def _make_deobfuscating_udf(
    char_model: CharacterModel,
    postprocess: Callable[[list[str]], pa.Array],
    return_type: str,
) -> Callable[..., Column]:
    """Build a UDF that deobfuscates text with one decoder per task, then applies ``postprocess``."""

    def deobfuscate(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscator = Deobfuscator(char_model)
        for texts in text_batches:
            chunks = (
                deobfuscator.restore(texts[rows].to_pylist())
                for rows in batches.iter_chunk_slices([texts])
            )
            yield pa.concat_arrays([postprocess(chunk) for chunk in chunks])

    # The UDF is deterministic. The flag only stops Spark from duplicating the call into a filter.
    return F.arrow_udf(deobfuscate, return_type).asNondeterministic()


def deobfuscate_text(text: Column | str, char_model: CharacterModel) -> Column:
    """Return the lower-cased, deobfuscated text. Null becomes an empty string."""
    return _make_deobfuscating_udf(
        char_model, lambda texts: pa.array(texts, pa.string()), "string"
    )(text)


def _count_document_frequencies(
    hashes: np.ndarray, text_idx: np.ndarray, labels: np.ndarray
) -> pa.RecordBatch:
    """Count each feature once per text that contains it."""
    features, feature_idx = np.unique(hashes, return_inverse=True)
    pairs = np.sort(feature_idx * len(labels) + text_idx)
    feature_idx, text_idx = np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], len(labels)
    )
    counts = np.bincount(feature_idx), np.bincount(
        feature_idx, labels[text_idx]
    ).astype(np.int64)
    return pa.record_batch([features.view(np.int64), *counts], ["hash", "n", "toxic"])


def _feature_counts(examples: DataFrame, symbols: np.ndarray) -> DataFrame:
    """Count the total and toxic examples that contain each word and stem."""

    def count_features(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for chunk in batches.iter_chunk_slices(
                batch.columns, 8 * batches.CHUNK_BYTES
            ):
                labels = batch["toxic"][chunk].to_numpy()
                for text_idx, hashes in word_features(
                    batch["text"][chunk].to_pylist(), symbols
                ):
                    yield _count_document_frequencies(hashes, text_idx, labels)

    partial_counts = examples.mapInArrow(
        count_features, "hash long, n long, toxic long"
    )
    return partial_counts.groupBy("hash").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )


def _select_top_cues(
    examples: DataFrame, symbols: np.ndarray, max_cues: int
) -> list[np.ndarray]:
    """Select the features most typical of toxic examples.

    Returns their sorted hashes, toxic example counts and total example counts.
    """
    n_examples, n_toxic = examples.selectExpr("count(*)", "count_if(toxic = 1)").first()
    typicality = F.col("toxic") / (F.col("n") + _TYPICALITY_DOUBT)
    top_cues = (
        _feature_counts(examples, symbols)
        .filter(F.col("toxic") >= _MIN_TOXIC_EXAMPLES)
        .filter(F.col("toxic") * n_examples > F.col("n") * n_toxic)
        .orderBy(typicality.desc(), "hash")
        .limit(max_cues)
        .toArrow()
    )
    hashes = top_cues["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return [
        hashes[order],
        *(top_cues[name].to_numpy()[order] for name in ("toxic", "n")),
    ]


def _collect_example_cues(
    examples: DataFrame, symbols: np.ndarray, cues: np.ndarray
) -> pa.Table:
    """Collect each example's ``toxic``, ``n_chars`` and ``cues`` indexes, in deterministic order."""

    def find_cue_indexes(texts: pa.Array) -> pa.Array:
        text_idx, cue_idx = find_cues(texts.to_pylist(), symbols, cues)
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, cue_idx.astype(np.int32))

    example_cues = examples.select(
        "toxic",
        F.length("text").alias("n_chars"),
        batches.chunked_arrow_udf(find_cue_indexes, "array<int>")("text").alias("cues"),
        F.xxhash64("text", "toxic").alias("order"),
    )
    return example_cues.toArrow().sort_by("order")


def _fit_weights(
    example_cues: pa.Table, n_toxic: np.ndarray, n_examples: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the regression and return the cue weights, profile weights and intercept."""
    cue_lists = example_cues["cues"].combine_chunks()
    labels = example_cues["toxic"].to_numpy()
    example_idx = cue_lists.value_parent_indices().to_numpy()
    cue_idx = cue_lists.flatten().to_numpy()
    leave_one_out_strengths = _cue_strength(
        n_toxic[cue_idx] - labels[example_idx], n_examples[cue_idx] - 1
    )
    profiles = _build_profile_features(
        example_idx, leave_one_out_strengths, example_cues["n_chars"].to_numpy()
    )
    rows, columns = np.nonzero(profiles)
    # Scaling a cue's column down regularises its weight more, favouring the most reliable cues.
    scales = (n_toxic / (n_examples + _TYPICALITY_DOUBT)) ** 2
    features = SparseMatrix(
        rows=np.concatenate([example_idx, rows]),
        columns=np.concatenate([cue_idx, len(scales) + columns]),
        values=np.concatenate([scales[cue_idx], profiles[rows, columns]]),
        shape=(len(labels), len(scales) + profiles.shape[1]),
    )
    weights, intercept = fit_nonnegative_logistic(features, labels, _PENALTY)
    return weights[: len(scales)] * scales, weights[len(scales) :], intercept


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_cues: int = 2_000,
) -> ToxicityModel:
    """Train the character model on all documents and learn the cues from the labelled ones.

    Labels that are null or match no document are ignored, and duplicate texts count once. Without
    toxic examples the model has no cues and gives every text the same score, at most 0.5.

    Args:
        labels: Rows of ``doc_id`` and ``toxic``, which is 1 or 0.
        max_examples: Maximum number of labelled documents to train on, sampled by hash.
        max_cues: Maximum number of words and stems used as features. Together with
            ``max_examples``, this bounds the example-by-cue matrix collected to the driver.
    """
    char_model = train_character_model(documents)
    sample = sample_labelled_examples(
        documents, labels, "toxic", max_examples
    ).distinct()
    is_toxic = (F.col("label").cast("int") == 1).cast("int")
    examples = materialize(
        sample.select(
            deobfuscate_text("text", char_model).alias("text"), is_toxic.alias("toxic")
        )
    )
    cues, n_toxic, n_examples = _select_top_cues(examples, char_model.symbols, max_cues)
    example_cues = _collect_example_cues(examples, char_model.symbols, cues)
    weights = _fit_weights(example_cues, n_toxic, n_examples)
    return ToxicityModel(char_model, cues, _cue_strength(n_toxic, n_examples), *weights)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a document-level toxicity ``score`` between 0 and 1.

    Scoring uses only the text column and needs no shuffle. A null or empty text has no cues, so its
    score is determined by the model's intercept.
    """
    score_udf = _make_deobfuscating_udf(
        model.characters, lambda texts: pa.array(model.scores(texts)), "double"
    )
    return documents.withColumn("score", F.round(score_udf("text"), 9))
