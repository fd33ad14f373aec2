"""Tests for deobfuscation and toxicity scoring. The insults and obfuscations are synthetic."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from gustline.llm import queries
from gustline.llm.character_model import (
    N_SYMBOLS,
    ORDER,
    count_ngrams,
    char_to_symbol,
    symbol_table,
)
from gustline.llm.deobfuscation import Deobfuscator, build_lattice
from gustline.llm.logistic import SparseMatrix, fit_nonnegative_logistic, sigmoid
from gustline.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    generate_text,
    collect_dicts,
    table,
    with_conflicting_columns,
)

LABEL_COLUMNS = {"doc_id": "bigint", "toxic": "int"}
INSULTS = ["nitwit", "blockhead", "useless", "buffoon"]
DISGUISES = {
    "n1tw1t": "nitwit",
    "N!TW!T": "nitwit",
    "bl0ckh3@d": "blockhead",
    "usele$$": "useless",
    "n i t w i t": "nitwit",
    "b.u.f.f.o.o.n": "buffoon",
    "nit\u200bwit": "nitwit",
    "buuufffoooooon": "buffoon",
    "u-s-3-l-3-s-s": "useless",
    "n*i*t*w*i*t": "nitwit",
    "nniittwwiitt": "nitwit",
    "nitwiit": "nitwit",
    "uuseeleess": "useless",
    "bl*ckhead": "blockhead",
    "us\u0435l\u0435ss": "useless",
}


def generate_text_with_words(seed, words):
    return f"{generate_text(seed, 30)} {', '.join(words)}. {generate_text(-seed, 30)}"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(1, 400)]
    rows = [
        (
            n,
            generate_text_with_words(
                n, rng.sample(INSULTS, is_toxic * rng.randint(1, 2))
            ),
        )
        for n, is_toxic in labels
    ]
    labels += [labels[0], (None, 1), (5, None), (-7, 0), (9999, 1)]
    return train_toxicity_model(
        table(spark, rows + EDGE_CASE_ROWS), table(spark, labels, LABEL_COLUMNS)
    )


def get_ngram_ids(text):
    symbols = [
        char_to_symbol(character) for character in f"{' ' * (ORDER - 1)}{text.lower()} "
    ]
    ngrams = zip(*(symbols[offset:] for offset in range(ORDER)))
    return [np.ravel_multi_index(ngram, [N_SYMBOLS] * ORDER) for ngram in ngrams]


def test_ngrams_are_counted_within_each_text():
    texts = ["Ab, ab", "", "é1$😀", "a"]
    counts = np.zeros(N_SYMBOLS**ORDER, np.int64)
    count_ngrams(texts, symbol_table(), counts)
    expected = Counter(ngram_id for text in texts for ngram_id in get_ngram_ids(text))
    assert {
        ngram_id: counts[ngram_id] for ngram_id in np.flatnonzero(counts)
    } == expected


def test_probabilities_sum_to_one_for_every_context(model):
    totals = np.exp(-model.characters.costs.reshape(-1, N_SYMBOLS)).sum(axis=1)
    np.testing.assert_allclose(totals, 1, rtol=1e-5)


@pytest.mark.parametrize(
    "stretch", ["n1tw1t", "b4d3f1", "k-a-l-3", "miiino0", "5e t1", "x*x"]
)
def test_viterbi_finds_minimum_cost_path(model, stretch):
    def compute_cost(path):
        text = "".join(output for output, _ in path)
        return (
            sum(channel_cost for _, channel_cost in path)
            + model.characters.costs[get_ngram_ids(text)].sum()
        )

    best_path = min(product(*build_lattice(stretch)), key=compute_cost)
    assert Deobfuscator(model.characters).decode(stretch) == "".join(
        output for output, _ in best_path
    )


def test_restores_obfuscated_words_and_preserves_plain_text(model):
    restore = Deobfuscator(model.characters).restore
    assert restore([f"Ba {word}, de" for word in DISGUISES]) == [
        f"ba {word}, de" for word in DISGUISES.values()
    ]
    plain_texts = [generate_text(1, 200), "ba 2024, 3.5 | de!! (fi) é 😀", "", "a"]
    assert restore([*plain_texts, None]) == [*plain_texts, ""]


@pytest.mark.parametrize(
    "split",
    [
        *("nit wit", "ni twit", "ni tw it", "n it w it", "nit -- wit", "n1t w1t"),
        *("n. i. t. w. i. t", "n - i - t - w - i - t", "n  i  t  w  i  t"),
    ],
)
def test_restores_word_split_by_spaces_and_separators(model, split):
    restored = Deobfuscator(model.characters).restore(
        [generate_text_with_words(1, [split])]
    )
    assert (
        restored == [generate_text_with_words(1, ["nitwit"])]
        and model.scores(restored)[0] >= 0.7
    )


def test_fragments_are_not_merged_across_texts_or_with_adjacent_words(model):
    restore = Deobfuscator(model.characters).restore
    assert restore(["nit ", " wit", "nit, wit"]) == ["nit ", " wit", "nit, wit"]
    assert restore(["bade ni tw it figo"]) == ["bade nitwit figo"]


def test_obfuscated_and_plain_insults_score_as_toxic(spark, model):
    toxic = [
        (n, generate_text_with_words(1000 + n, [word]))
        for n, word in enumerate([*INSULTS, *DISGUISES])
    ]
    toxic.append((99, f"{generate_text(7, 50_000)} n1tw1t buffoon"))
    clean = [
        *((n, generate_text_with_words(1000 + n, [])) for n in range(100, 130)),
        *EDGE_CASE_ROWS,
    ]
    rows = collect_dicts(
        score_toxicity(
            with_conflicting_columns(table(spark, toxic + clean), "score"), model
        )
    )
    assert len(rows) == len(toxic + clean) and all(
        0 <= row["score"] <= 1 for row in rows
    )
    assert {row["doc_id"] for row in rows if row["score"] >= 0.7} == {
        n for n, _ in toxic
    }
    assert model.scores([generate_text_with_words(1, ["n1tw1t"])])[0] < 0.1
    assert_columns_preserved(rows)


def test_empty_training_set_gives_neutral_scores(spark):
    empty_model = train_toxicity_model(
        table(spark, []), table(spark, [], LABEL_COLUMNS)
    )
    assert score_toxicity(table(spark, []), empty_model).collect() == []
    assert {
        row.score
        for row in score_toxicity(table(spark, EDGE_CASE_ROWS), empty_model).collect()
    } == {0.5}


def test_logistic_fit_matches_observed_rates_subject_to_nonnegative_weights():
    groups = np.repeat([0, 1, 2], 10)
    labels = np.concatenate([np.arange(10) < n for n in (8, 1, 3)])
    row_indices = np.flatnonzero(groups < 2)
    features = SparseMatrix(row_indices, groups[row_indices], np.ones(20), (30, 2))
    weights, intercept = fit_nonnegative_logistic(features, labels.astype(int))
    assert sigmoid(intercept + weights) == pytest.approx([0.8, 0.2], abs=0.005)


def test_toxicity_scores_query_is_accurate_on_held_out_labels(spark, sample):
    scores_df = queries.toxicity_scores(spark, sample)
    test_df = scores_df.join(
        queries.read_table(spark, sample, "labels"), "doc_id"
    ).filter("held_out")
    confusion = Counter((row.toxic, row.predicted) for row in test_df.collect())
    assert (
        confusion[1, 1] >= 2.5 * confusion[1, 0]
        and confusion[0, 0] >= 50 * confusion[0, 1]
    )
