"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gustline.llm import jaccard_join, queries, shingles
from gustline.llm.components import connected_components
from gustline.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_classes,
)
from gustline.llm.lsh_forest import LSHForestConfig, prefixes_match
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    generate_text,
    collect_dicts,
    multisets_equal,
    table,
    with_conflicting_columns,
)

parametrize_forests = pytest.mark.parametrize(
    "forest", [LSHForestConfig(), LSHForestConfig(block_texts=7)], ids=["whole", "cut"]
)


def get_shingles(text):
    words = (text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_links(rows):
    shingle_sets = [get_shingles(text) for _, text in rows]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 5 * overlap >= 4 * (len(a) + len(b) - overlap):
            yield i, j, overlap / (len(a) + len(b) - overlap)


def brute_force_classes(rows):
    components = [{i} for i in range(len(rows))]
    n_links = [0] * len(rows)
    for i, j, _ in brute_force_links(rows):
        n_links[i] += 1
        n_links[j] += 1
        for member in (merged := components[i] | components[j]):
            components[member] = merged
    member_ids = (
        [rows[i][0] for i in component if rows[i][0] is not None]
        for component in components
    )
    return [
        (row[0], min(ids, default=None), n)
        for row, ids, n in zip(rows, member_ids, n_links)
    ]


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    chain_words = generate_text(1, 400).split()
    shared_prefix = generate_text(2, 70)
    threshold_words = generate_text(3, 104).split()
    texts = [
        *(
            apply_random_edits(generate_text(4, 150), seed, seed % 5)
            for seed in range(60)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(
            f"{shared_prefix} {generate_text(100 + seed, 5 + seed)}"
            for seed in range(30)
        ),
        *(" ".join(threshold_words[:n]) for n in (104, 84, 83)),
        *(f"{generate_text(5, 200)} serial{seed % 25}" for seed in range(30)),
        *(
            apply_random_edits(generate_text(5, 200), seed, seed)
            for seed in range(1, 8)
        ),
        *["two words"] * 3,
        "two  words\n",
        "Two words",
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@parametrize_forests
def test_classes_and_link_counts_match_brute_force(spark, corpus, forest):
    classes_df = similarity_classes(
        with_conflicting_columns(table(spark, corpus), "labels", "digest"), forest
    )
    assert multisets_equal(
        map(tuple, classes_df.drop("original_id").collect()),
        brute_force_classes(corpus),
    )


def test_returns_each_similar_pair_of_distinct_texts_once(spark, corpus):
    first_id_by_text = {text: doc_id for doc_id, text in reversed(corpus)}
    rows = [(doc_id, text) for text, doc_id in first_id_by_text.items()]
    expected = [
        (*sorted((rows[i][0], rows[j][0])), s) for i, j, s in brute_force_links(rows)
    ]
    assert min(similarity for _, _, similarity in expected) == 0.8
    assert multisets_equal(
        map(tuple, find_similar_pairs(table(spark, corpus)).collect()), expected
    )


@parametrize_forests
def test_deduplication_keeps_one_row_per_class(spark, corpus, forest):
    docs_df = with_conflicting_columns(table(spark, corpus), "_leads", "key")
    deduped = collect_dicts(drop_near_duplicates(docs_df, forest))
    canonical_ids = {
        doc_id
        for doc_id, class_id, _ in brute_force_classes(corpus)
        if doc_id == class_id
    }
    expected = {row for row in corpus if row[0] in canonical_ids}
    assert multisets_equal([(row["doc_id"], row["text"]) for row in deduped], expected)
    assert_columns_preserved(deduped, "_leads", "key")


def test_counts_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_report_totals", None)
    template = generate_text(1, 100)
    docs_df = table(
        spark, [(doc_id, f"{template} serial{doc_id}") for doc_id in range(3000)]
    )
    classes_df = similarity_classes(docs_df).select("class_id", "n_links").distinct()
    assert classes_df.collect() == [(0, 2999)]


def test_large_cluster_does_not_mask_unrelated_pair_at_threshold(spark):
    forest = LSHForestConfig()

    def requires_short_prefix(pair):
        shingle_sets = shingles.shingle_sets(pa.array(pair), forest.shingle_words)
        left, right = shingles.minhash_labels(
            shingle_sets, forest.n_trees, forest.seed
        ).view(np.uint64)
        return (
            prefixes_match(left ^ right, 6).any()
            and not prefixes_match(left ^ right, 8).any()
        )

    pairs = (
        [generate_text(seed, 104), generate_text(seed, 84)] for seed in range(2, 10_000)
    )
    threshold_pair = next(filter(requires_short_prefix, pairs))
    texts = [
        *threshold_pair,
        *(f"{generate_text(1, 200)} serial{i}" for i in range(200)),
    ]
    classes_df = similarity_classes(table(spark, list(enumerate(texts))), forest)
    assert sorted(classes_df.filter("doc_id < 2").collect()) == [
        (0, 0, 1, 0),
        (1, 0, 1, 1),
    ]


def test_texts_with_equal_minhash_labels_are_split_across_tiles(spark, monkeypatch):
    original_report = jaccard_join._report_totals

    def report_with_size_check(tile, *args):
        if tile.num_rows > 100:
            raise ValueError(
                f"A tile of two blocks of about 20 holds {tile.num_rows} texts"
            )
        return original_report(tile, *args)

    monkeypatch.setattr(jaccard_join, "_report_totals", report_with_size_check)
    texts = [
        *(f"{generate_text(1, 1500)} serial{i}" for i in range(300)),
        generate_text(1, 1300),
    ]
    classes_df = similarity_classes(
        table(spark, list(enumerate(texts))), LSHForestConfig(block_texts=20)
    )
    assert classes_df.select("class_id", "n_links").distinct().collect() == [(0, 300)]


def test_deduplication_handles_empty_corpus(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample):
    rows = queries.read_documents(spark, sample).select("doc_id", "text").collect()
    classes = queries.near_duplicate_classes(spark, sample).collect()
    assert multisets_equal(map(tuple, classes), brute_force_classes(rows))


def test_prefix_depth_is_reduced_only_as_needed_for_recall():
    forest = LSHForestConfig()
    assert forest.depth_for_recall({0.95: 1000}, 8) == 8
    assert forest.depth_for_recall({0.95: 1000, 0.8: 100}, 8) == 7
    assert forest.depth_for_recall({0.8: 100}, 8) == forest.depth_for_recall({}, 8) == 6
    with pytest.raises(ValueError, match="few trees"):
        LSHForestConfig(threshold=0.1, n_trees=4)


def test_minhash_collision_rate_approximates_jaccard_similarity():
    words = [f"w{i}" for i in range(304)]
    shingle_sets = shingles.shingle_sets(
        pa.array([" ".join(words[:204]), " ".join(words[100:])]), 5
    )
    left, right = shingles.minhash_labels(shingle_sets, n_trees=500, seed=1).view(
        np.uint8
    )
    assert np.mean(left == right) == pytest.approx(1 / 3, abs=0.03)


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (900, 900),
    ]
    components_df = connected_components(
        table(spark, edges, {"node": "bigint", "other": "bigint"})
    )
    expected = [
        *((node, 0) for node in path),
        *((node, 200) for node in [500, *range(200, 260)]),
    ]
    assert multisets_equal(map(tuple, components_df.collect()), expected)
