"""Command-line interface for the predefined queries: ``python -m gustline.llm --help``."""

import argparse
from collections.abc import Sequence

from gustline.llm import queries
from gustline.toolkit import files
from gustline.toolkit.scratch import scratch_scope
from gustline.toolkit.session import get_spark_session

_QUERIES = (
    queries.page_main_text,
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.near_duplicate_classes,
    queries.personal_data_spans,
    queries.language_mix,
    queries.shuffled_shards,
    queries.packed_sequences,
)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gustline.llm", description="Store the result of a query."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.partition("\n")[0]
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of the data set"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the Parquet result"
        )
        subparser.set_defaults(query=query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Write one query's result and clean up its scratch space. Never overwrites existing output."""
    parser = _parser()
    args = parser.parse_args(argv)
    spark = get_spark_session()
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    with scratch_scope(spark):
        args.query(spark, args.data).write.parquet(args.output)
