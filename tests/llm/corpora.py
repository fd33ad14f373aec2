"""Small test corpora. All texts, names, addresses and numbers are synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.toolkit.frames import to_ddl, create_empty_df

DOCUMENT_COLUMNS = {"doc_id": "bigint", "text": "string"}
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo".split()


def generate_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate seeded random text from words of one to three syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


# Nulls, blanks, multibyte characters, a very long text and word, and a duplicate row and id.
EDGE_CASE_ROWS = [
    (-(2**63), "the lowest id"),
    (-7, None),
    (-6, ""),
    (-5, " \t\n\x0b\x0c\r "),
    (-4, "\ufeff😀 Zoë\xa0İstanbul 漢字 e\u0301 \x00 ΟΔΟΣ\u2028end"),
    (-3, generate_text(-3, 40_000)),
    (-2, "x" * 50_000),
    (-1, generate_text(-1, 30)),
    (-1, generate_text(-1, 30)),
    (-1, "the same id with another text"),
    (None, "a text without an id"),
    (None, None),
    (2**63 - 1, "the highest id"),
]


def table(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: dict[str, str] = DOCUMENT_COLUMNS,
) -> DataFrame:
    """Create a DataFrame from ``rows``, spread over a few partitions."""
    if not rows:
        return create_empty_df(spark, schema)
    arrow_table = pa.table([list(values) for values in zip(*rows)], names=list(schema))
    return spark.createDataFrame(arrow_table, to_ddl(schema)).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one that needs quoting."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*names, "_fields", "a.b c")}
    )


def assert_columns_preserved(rows: Sequence[dict], *names: str) -> None:
    """Assert that the columns added by ``with_conflicting_columns`` are unchanged."""
    assert {row[name] for row in rows for name in (*names, "_fields", "a.b c")} == {
        "mine"
    }


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return [row.asDict(recursive=True) for row in df.collect()]


def multisets_equal(actual, expected) -> bool:
    """Return whether two collections contain the same items with the same counts."""
    return sorted(map(repr, actual)) == sorted(map(repr, expected))
