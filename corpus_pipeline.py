"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the dataset directory. All stages
except the last preserve the input columns. Every stage accepts empty input, nulls, duplicate rows
and extra columns; see the underlying operator for how each case is handled.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm import queries
from gustline.llm.jaccard_join import drop_near_duplicates
from gustline.llm.mixing import materialise_mix, plan_mix
from gustline.llm.quality_rules import apply_quality_rules
from gustline.llm.sanitisation import sanitise
from gustline.toolkit.scratch import materialize_job_result

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches at 4 MB, unless the session already sets a limit.

    Larger batches allocate off-heap buffers that executors do not release.
    """
    if spark.conf.get(_BATCH_BYTES, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_BYTES, "4m")
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES)


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select the required columns and pack all columns except ``text`` into struct ``others``."""
    return docs.selectExpr(*required_cols, "struct(* except (text)) as others")


def _unpack_passthrough_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Reverse ``_pack_passthrough_columns`` and drop any columns added by the operator."""
    quoted_cols = (f"`{name.replace('`', '``')}`" for name in docs.columns)
    return packed_df.select("others.*", "text").select(*quoted_cols)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    with _limit_arrow_batch_size(spark):
        checked_df = apply_quality_rules(
            _pack_passthrough_columns(docs, "text", "source")
        )
    return _unpack_passthrough_columns(checked_df.filter("kept"), docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id per cluster."""
    with _limit_arrow_batch_size(spark):
        return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the terms that reveal it, and update ``n_chars``."""
    sanitised_df = sanitise(_pack_passthrough_columns(docs, "doc_id", "text"))
    n_chars = F.when(F.size("spans") > 0, F.length("sanitised")).otherwise(
        F.col("others.n_chars")
    )
    passthrough = F.col("others").withField("n_chars", n_chars)
    return _unpack_passthrough_columns(
        sanitised_df.withColumns({"text": F.col("sanitised"), "others": passthrough}),
        docs,
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample without replacement, keeping as many tokens as the target language weights allow."""
    classifier = queries.train_language_classifier(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    packed_df = _pack_passthrough_columns(docs, "doc_id", "text")
    mix_plan = plan_mix(
        packed_df, classifier, queries.LANGUAGE_WEIGHTS, size=None, max_rate=1
    )
    return _unpack_passthrough_columns(materialise_mix(mix_plan), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning one row per document segment."""
    with _limit_arrow_batch_size(spark):
        return queries.build_packing_manifest(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", remove_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materialising each stage's output as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_job_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
