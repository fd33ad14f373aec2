"""Predefined queries that run each operator on a full dataset table with production settings.

A dataset is a directory containing ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality, toxic) and ``pages.parquet`` (page_id, url, html).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm import mixing, packing, quality_rules, toxicity, url_filter
from gustline.llm.domains import DomainClassifier, train_domain_classifier
from gustline.llm.frames import text_or_empty
from gustline.llm.html_extraction import extract_main_text
from gustline.llm.jaccard_join import similarity_classes
from gustline.llm.personal_data import PII_TYPES
from gustline.llm.sanitisation import TERM_KIND, sanitise
from gustline.llm.sharding import assign_shards
from gustline.llm.tokenizing import tokenize_into_pieces
from gustline.llm.url_filter import ALLOW, BLOCK, Rule
from gustline.sources.datasets import repartition_small_input, table_path

N_SHARDS = 24
ID_BYTES = 8
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
TOXICITY_THRESHOLD = 0.7
LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the dataset."""
    return spark.read.parquet(table_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning for parallelism if it has only a few files."""
    return repartition_small_input(read_table(spark, data_dir, "documents"), "doc_id")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of similar documents."""
    return similarity_classes(read_documents(spark, data_dir)).drop("original_id")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shuffled shards of equal row count, adding their size and checksum.

    The sharding strategy (``law``) is ``rows``. This layout is recomputed when the shard count
    changes, so ``grown_shard`` is null.
    """
    return assign_shards(read_table(spark, data_dir, "documents"), N_SHARDS).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + ID_BYTES).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing menus, ads, comments and markup."""
    pages = extract_main_text(
        repartition_small_input(read_table(spark, data_dir, "pages"), "page_id")
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to host reputation."""
    classified = url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the ids as a test set."""
    in_test_set = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").filter(~in_test_set)
    scored = toxicity.score_toxicity(
        documents, toxicity.train_toxicity_model(documents, labels)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", in_test_set.alias("held_out"), "score", predicted)


def train_language_classifier(
    documents: DataFrame, labels: DataFrame
) -> DomainClassifier:
    """Train a language classifier on the documents labelled as high quality."""
    high_quality_ids = labels.filter("quality = 1").select("doc_id")
    examples = documents.select("doc_id", F.col("lang").alias("domain"))
    return train_domain_classifier(
        documents, examples.join(high_quality_ids, "doc_id", "left_semi")
    )


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling rates and copies for a corpus-sized mix of ``LANGUAGE_WEIGHTS``."""
    documents = read_documents(spark, data_dir)
    classifier = train_language_classifier(
        documents, read_table(spark, data_dir, "labels")
    )
    passthrough_cols = ["doc_id", "lang", "source"]
    mix_plan = mixing.plan_mix(
        documents, classifier, LANGUAGE_WEIGHTS, carry=passthrough_cols
    )
    posteriors = {
        f"p_{lang}": F.zeroifnull(F.col("posteriors")[lang])
        for lang in LANGUAGE_WEIGHTS
    }
    return mix_plan.withColumns(posteriors).drop("posteriors")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and the results of the rule and host checks."""
    flagged = quality_rules.apply_quality_rules(
        read_documents(spark, data_dir), carry=["doc_id"]
    )
    result_cols = (
        "base_failed",
        "kept",
        "rules_failed",
        "host_failure_rate",
        "host_blocked",
    )
    return flagged.select("doc_id", *quality_rules.MEASURES, *result_cols)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of PII and PII-revealing terms, as ``kind:start:end``."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    pii_spans = F.filter("spans", lambda span: span["kind"] != TERM_KIND)
    return sanitise(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            count_spans(pii_type.name).alias(f"n_{pii_type.name}")
            for pii_type in PII_TYPES
        ),
        F.sha2(format_spans(pii_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents, returning each piece's sequence, offset and token id checksum.

    Args:
        tokenizer_dir: The directory containing the tokenizer file. Defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    piece_metadata = pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    return packing.pack_pieces(piece_metadata, SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return one row per piece."""
    return build_packing_manifest(read_documents(spark, data_dir))
