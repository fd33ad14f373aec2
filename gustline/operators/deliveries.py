"""Audit delivered CSV files for problems that ingestion would not report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import parse_date
from gustline.functions.columns import prevent_filter_pushdown, alias_columns
from gustline.schema import READING
from gustline.sources.csv_files import has_text, parse_line
from gustline.toolkit.joins import attach
from gustline.toolkit.scratch import materialize


def header_status(header: Column) -> Column:
    """Classify a CSV header as ``empty``, ``expected``, ``reordered`` or ``other``."""
    normalized_header = F.lower(F.translate(header, '\N{BYTE ORDER MARK} "', ""))
    sorted_header = F.array_join(F.sort_array(F.split(normalized_header, ",")), ",")
    return (
        F.when(F.isnull(header), "empty")
        .when(normalized_header == ",".join(READING), "expected")
        .when(sorted_header == ",".join(sorted(READING)), "reordered")
        .otherwise("other")
    )


def audit_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each file's header status, record stats and the first file it duplicates, if any."""
    file_lines = deliveries.select(
        "source",
        "file_id",
        *alias_columns(
            digest="unhex(sha2(content, 256))",
            text_lines=F.filter(F.split("content", r"\r?\n"), has_text),
        ),
    )
    records = (
        file_lines.withColumn(
            "header_status", header_status(F.expr("try_element_at(text_lines, 1)"))
        )
        .selectExpr(
            "*", "explode_outer(slice(text_lines, 2, size(text_lines))) as line"
        )
        .withColumn("reading", parse_line(F.col("line")))
        .withColumn("date", prevent_filter_pushdown(parse_date("reading.timestamp")))
    )
    aggregates = alias_columns(
        records="count(line)",
        turbines="count(distinct reading.turbine_id)",
        first_day="min(date)",
        last_day="max(date)",
    )
    file_stats = materialize(
        records.groupBy("source", "file_id", "header_status", "digest").agg(*aggregates)
    )
    originals = (
        file_stats.filter("records > 0")
        .groupBy("source", "digest")
        .agg(*alias_columns(copy_of="min(file_id)"))
    )
    return (
        attach(file_stats, originals, ["source", "digest"])
        .withColumn("copy_of", F.nullif("copy_of", "file_id"))
        .drop("digest")
    )
