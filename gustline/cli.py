"""Command-line interface for schedulers and ``spark-submit``: ``python -m gustline --help``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from gustline.plans.bronze import LoadRefused
from gustline.plans.corrections import merge_corrections
from gustline.plans.exploration import explore
from gustline.plans.incremental import process_new_loads
from gustline.plans.publishing import publish_tables
from gustline.plans.refresh import TASKS, run_tasks, resolve_steps
from gustline.plans.running_summary import update_daily_summary, roll_back_load
from gustline.schema import CORRECTION_COLUMNS, LOADED_READING_COLUMNS
from gustline.settings import DEFAULTS, Settings
from gustline.sources.warehouse import TableUnavailable, Warehouse
from gustline.streaming.ingest import ingest_files
from gustline.toolkit.frames import to_ddl
from gustline.toolkit.session import get_spark_session

log = logging.getLogger("gustline")

_THRESHOLD_HELP = {
    "fence_width": "interquartile ranges from a quartile to its outlier fence",
    "sigmas": "standard deviations beyond which power is an anomaly",
    "low_power_kw": "power below this counts as low",
    "train_share": "share of the facts that models are fitted on",
    "seed": "seed of the split into training and held-out facts",
}


def _refresh(
    warehouse: Warehouse, settings: Settings, args: argparse.Namespace
) -> None:
    settings = replace(settings, turbine_folders=not args.shared_files)
    tasks, fact_table = args.tasks, args.fact_table
    run_tasks(
        warehouse, tasks, args.csv, settings, args.run_id, fact_table_name=fact_table
    )


def _publish(warehouse: Warehouse, _: Settings, args: argparse.Namespace) -> None:
    log.info(
        "Published %s", ", ".join(publish_tables(warehouse, args.to, args.table_format))
    )


def _explore(
    warehouse: Warehouse, settings: Settings, args: argparse.Namespace
) -> None:
    for stage, df in explore(warehouse, args.csv, settings).items():
        print(stage)
        df.show()


def _load_readings(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    return warehouse.spark.read.load(
        args.readings, "parquet", to_ddl(LOADED_READING_COLUMNS)
    )


def _load(warehouse: Warehouse, settings: Settings, args: argparse.Namespace) -> None:
    loads = process_new_loads(warehouse, _load_readings(warehouse, args), settings)
    log.info("Processed %d new loads", len(loads))


def _summarise(
    warehouse: Warehouse, settings: Settings, args: argparse.Namespace
) -> None:
    loads = update_daily_summary(warehouse, _load_readings(warehouse, args), settings)
    log.info("Summarised %d new loads", len(loads))


def _withdraw(
    warehouse: Warehouse, settings: Settings, args: argparse.Namespace
) -> None:
    roll_back_load(warehouse, args.load_date, settings)


def _correct(
    warehouse: Warehouse, settings: Settings, args: argparse.Namespace
) -> None:
    corrections = warehouse.spark.read.load(
        args.corrections, "parquet", to_ddl(CORRECTION_COLUMNS)
    )
    merge_corrections(warehouse, corrections, settings)


def _watch(warehouse: Warehouse, _: Settings, args: argparse.Namespace) -> None:
    ingest_files(warehouse, args.landing, args.every).awaitTermination()


def _parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--warehouse", required=True, help="the folder that holds all tables"
    )
    common_parser.add_argument(
        "--database", help="also list the tables in this database of the catalog"
    )
    common_parser.add_argument(
        "--format", default="parquet", help="the tables' file format"
    )
    for name, help_text in _THRESHOLD_HELP.items():
        flag = f"--{name.replace('_', '-')}"
        default = getattr(DEFAULTS, name)
        common_parser.add_argument(
            flag, type=type(default), default=default, help=f"{help_text} ({default})"
        )

    parser = argparse.ArgumentParser(
        prog="gustline", description="Jobs for turbine telemetry."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        return subparsers.add_parser(
            name, parents=[common_parser], help=description, description=description
        )

    refresh = add_command("refresh", "rebuild tables, statistics and models in full")
    refresh.add_argument("tasks", nargs="+", help=f"any of: {', '.join(TASKS)}")
    refresh.add_argument(
        "--csv", help="the files, folder or pattern that 'bronze' loads"
    )
    refresh.add_argument(
        "--shared-files", action="store_true", help="make no folder per turbine"
    )
    refresh.add_argument(
        "--run-id", help="give the same id again to resume after a stop"
    )
    refresh.add_argument(
        "--fact-table", help="a catalog table for 'stats' and 'ml' to read"
    )
    refresh.set_defaults(job=_refresh)

    publish = add_command(
        "publish", "copy bronze, silver and gold into managed catalog tables"
    )
    publish.add_argument("--to", required=True, help="the database to copy them into")
    publish.add_argument(
        "--table-format", default="parquet", help="the format of the copies"
    )
    publish.set_defaults(job=_publish)

    exploration = add_command(
        "explore", "run all stages with light cleaning and show each"
    )
    exploration.add_argument(
        "--csv", required=True, help="the files, folder or pattern to load"
    )
    exploration.set_defaults(job=_explore)

    load = add_command("load", "carry only new loads through bronze, silver and gold")
    load.add_argument(
        "--readings", required=True, help="Parquet readings with their load_date"
    )
    load.set_defaults(job=_load)

    summarise = add_command(
        "summarise", "add new raw loads to the running daily summary"
    )
    summarise.add_argument(
        "--readings", required=True, help="Parquet readings with a load_date"
    )
    summarise.set_defaults(job=_summarise)

    withdraw = add_command(
        "withdraw", "take a faulty load back out of the running daily summary"
    )
    withdraw.add_argument(
        "load_date", type=date.fromisoformat, help="the load, as yyyy-MM-dd"
    )
    withdraw.set_defaults(job=_withdraw)

    correct = add_command(
        "correct", "merge corrections into the facts and the tables drawn from them"
    )
    correct.add_argument(
        "--corrections", required=True, help="the corrections, as Parquet"
    )
    correct.set_defaults(job=_correct)

    watch = add_command("watch", "add each new CSV file of a landing folder to bronze")
    watch.add_argument(
        "--landing", required=True, help="holds <load_date>/<source>/<file_id>.csv"
    )
    watch.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    watch.set_defaults(job=_watch)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 1 if the input is rejected or a required table is missing."""
    parser = _parser()
    args = parser.parse_args(argv)
    try:
        settings = Settings(**{name: getattr(args, name) for name in _THRESHOLD_HELP})
        if (
            args.command == "refresh"
            and "bronze" in resolve_steps(args.tasks)
            and not args.csv
        ):
            parser.error("the bronze layer needs --csv")
    except ValueError as exc:
        parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    warehouse = Warehouse(
        get_spark_session(), args.warehouse, args.database, args.format
    )
    try:
        args.job(warehouse, settings, args)
    except (LoadRefused, TableUnavailable) as exc:
        log.error("%s", exc)
        return 1
    return 0
