"""Test the effect of each corpus pipeline stage. Injected texts and the email are synthetic."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gustline.llm import frames, queries, sanitisation
from gustline.toolkit.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    generate_text,
    collect_dicts,
    table,
    with_conflicting_columns,
)

ORIGINAL_TEXT = generate_text(1, 300)
INJECTED_DOCS = {
    10_001: ORIGINAL_TEXT,
    10_002: ORIGINAL_TEXT,
    10_003: f"{ORIGINAL_TEXT} and a little more",
    10_004: f"{generate_text(2, 50)} ann@mail.example",
    10_005: "buy now " * 50,
}


def run_stages(spark, docs_df, data_dir):
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        outputs[name] = docs_df
    return outputs


def test_each_stage_processes_previous_stage_output(spark, sample, tokenizer_dir):
    injected_df = table(spark, [*INJECTED_DOCS.items(), *EDGE_CASE_ROWS]).withColumn(
        "n_chars", F.length("text")
    )
    docs_df = queries.read_documents(spark, sample).unionByName(
        injected_df, allowMissingColumns=True
    )
    docs_df = with_conflicting_columns(docs_df, "kept", "spans", "rate", "others")
    *stage_dfs, packed_df = run_stages(spark, docs_df, sample).values()
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    filtered, deduped, sanitised, mixed = (
        {row["doc_id"]: row for row in collect_dicts(df)} for df in stage_dfs
    )

    assert INJECTED_DOCS.keys() - filtered.keys() == {10_005}
    assert INJECTED_DOCS.keys() & deduped.keys() == {10_001, 10_004} and stage_dfs[
        1
    ].count() == len(deduped)
    assert sanitised.keys() == deduped.keys() and sanitised[10_001] == deduped[10_001]
    assert sanitised[10_004]["text"] == f"{generate_text(2, 50)} [EMAIL]"
    assert all(row["n_chars"] == len(row["text"]) for row in sanitised.values())
    assert all(row == sanitised[doc_id] for doc_id, row in mixed.items())
    assert 0.3 < len(mixed) / len(sanitised) < 0.7 and stage_dfs[3].count() == len(
        mixed
    )
    assert {row.doc_id for row in packed_df.collect()} == mixed.keys()
    assert_columns_preserved(list(mixed.values()), "kept", "spans", "rate", "others")


@pytest.mark.parametrize(
    ("supply", "size"), [((900, 400, 400, 300), 1), ((1100, 400, 400, 100), 1 / 3)]
)
def test_mix_size_is_limited_by_scarcest_language(spark, tmp_path, supply, size):
    weights = queries.LANGUAGE_WEIGHTS
    langs = [lang for lang, count in zip(weights, supply) for _ in range(count)]
    rows = [
        (n, generate_text(n, 30, [f"{lang}a", f"{lang}o"]), lang)
        for n, lang in enumerate(langs)
    ]
    docs_df = table(
        spark, rows, {"doc_id": "bigint", "text": "string", "lang": "string"}
    )
    docs_df.selectExpr("doc_id", "1 as quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    mixed_df = corpus_pipeline.mix_to_weights(spark, docs_df, str(tmp_path))
    lang_counts = Counter(row.lang for row in mixed_df.collect())
    assert lang_counts["es"] == langs.count("es")
    for lang, weight in weights.items():
        assert lang_counts[lang] / len(rows) == pytest.approx(weight * size, abs=0.02)


@pytest.mark.usefixtures("tokenizer_dir")
def test_result_is_unchanged_without_broadcast_joins(spark, sample, monkeypatch):
    data_dir = str(Path(sample).with_name("sf0.001"))
    expected = sorted(corpus_pipeline.run(spark, data_dir).collect())
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    for module in (frames, sanitisation):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", -1)
    assert sorted(corpus_pipeline.run(session, data_dir).collect()) == expected != []


@pytest.mark.usefixtures("tokenizer_dir")
def test_empty_dataset_produces_no_sequences(spark, sample, tmp_path):
    for name in ("documents", "labels"):
        queries.read_table(spark, sample, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
