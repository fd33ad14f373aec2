"""Jobs that fully rebuild the warehouse or one of its layers."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.columns import alias_columns
from gustline.operators.loads import split_off_latest_load
from gustline.plans.bronze import LoadRefused
from gustline.plans.exploration import explore
from gustline.plans.gold import build_star, read_star, refresh_stats
from gustline.plans.refresh import LAYERS, TASKS, run_tasks, table_row_counts
from gustline.plans.silver import build_silver
from gustline.schema import TURBINE_DAY
from gustline.settings import DEFAULTS, SHARED_FILES, Settings
from gustline.sources.datasets import load_deliveries, register_view
from gustline.sources.landing import land
from gustline.sources.warehouse import Table, Warehouse
from gustline.tables import (
    ANOMALIES,
    DAILY_SUMMARY,
    DIM_TIME,
    DIM_TURBINE,
    FACT,
    SILVER,
)
from gustline.toolkit.frames import create_empty_df
from gustline.toolkit.joins import attach
from gustline.toolkit.scratch import materialize
from gustline.toolkit.session import run_concurrently

log = logging.getLogger(__name__)

_OVERVIEW_COUNTS = ("fact_rows", "summary_rows", "anomaly_rows")
_OVERVIEW_COLUMNS = dict.fromkeys(("turbine_id", *_OVERVIEW_COUNTS), "bigint") | {
    "avg_power_output": "double"
}


def _land_regular_feed(spark: SparkSession, data_dir: str) -> str:
    return land(load_deliveries(spark, data_dir, "reading_files"))


def _build_silver_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    build_silver(
        warehouse, settings, register_view(spark, data_dir, "turbine_readings")
    )
    return warehouse


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from the regular feed and return the fact table.

    The result is empty if the feed is rejected.
    """
    warehouse = Warehouse.temporary(spark)
    try:
        run_tasks(warehouse, ["warehouse"], _land_regular_feed(spark, data_dir))
    except LoadRefused:
        return create_empty_df(spark, FACT.columns)
    return warehouse.read(FACT)


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver table, using the raw readings as bronze."""
    return _build_silver_warehouse(spark, data_dir).read(SILVER)


def gold_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from stored silver and return each fact joined to its dimensions."""
    warehouse = _build_silver_warehouse(spark, data_dir, SHARED_FILES)
    build_star(warehouse)
    return read_star(warehouse)


def stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily summary and anomaly tables, and return the summary with anomaly counts."""
    warehouse = Warehouse.temporary(spark)
    refresh_stats(
        warehouse, fact_table_name=register_view(spark, data_dir, "turbine_facts")
    )
    counts_df = (
        warehouse.read(ANOMALIES)
        .groupBy(*TURBINE_DAY)
        .agg(F.count("*").alias("anomalies"))
    )
    return attach(warehouse.read(DAILY_SUMMARY), counts_df, TURBINE_DAY).fillna(
        {"anomalies": 0}
    )


def exploration_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration pipeline and return stored row counts and mean power per turbine.

    The result is empty if the feed is rejected.
    """
    warehouse = Warehouse.temporary(spark)
    try:
        previews = explore(warehouse, _land_regular_feed(spark, data_dir))
    except LoadRefused:
        return create_empty_df(spark, _OVERVIEW_COLUMNS)
    for stage, rows in zip(
        previews, run_concurrently(spark, *(df.collect for df in previews.values()))
    ):
        log.info("Preview of %s: %s", stage, rows)

    row_count = F.count("*")
    table_aggregates = [
        (
            FACT,
            [
                row_count.alias("fact_rows"),
                F.avg("power_output").alias("avg_power_output"),
            ],
        ),
        (DAILY_SUMMARY, [row_count.alias("summary_rows")]),
        (ANOMALIES, [row_count.alias("anomaly_rows")]),
    ]
    overview_df = warehouse.read(DIM_TURBINE)
    for table, aggregates in table_aggregates:
        per_turbine_df = warehouse.read(table).groupBy("turbine_id").agg(*aggregates)
        overview_df = overview_df.join(per_turbine_df, "turbine_id", "left")
    return overview_df.fillna(0, list(_OVERVIEW_COUNTS)).select(*_OVERVIEW_COLUMNS)


def full_refresh_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a full refresh after silver, resume it, and return each table's row count."""
    warehouse = Warehouse.temporary(spark)
    landing_dir = _land_regular_feed(spark, data_dir)
    try:
        run_tasks(warehouse, TASKS, landing_dir, run_id="refresh", stop_after="silver")
    except LoadRefused:
        return create_empty_df(spark, {"table_name": "string", "row_count": "bigint"})
    run_tasks(Warehouse(spark, warehouse.root), TASKS, landing_dir, run_id="refresh")
    return table_row_counts(warehouse)


class _FaultInjectingWarehouse(Warehouse):
    """Warehouse for recovery testing that fails after writing about half of the fact rows."""

    def _write(self, table: Table, df: DataFrame, path: str, write_scope: str) -> None:
        if table != FACT:
            return super()._write(table, df, path, write_scope)
        super()._write(table, df.filter("hash(record_sid) < 0"), path, write_scope)
        raise InterruptedError(f"The write to {path} broke off")


def failed_rebuild_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the gold layer after each of three rebuilds.

    The runs are yesterday's rebuild, today's rebuild that fails while writing facts, and a retry.
    """
    warehouse = Warehouse.temporary(spark)
    earlier_df, latest_df = split_off_latest_load(
        load_deliveries(spark, data_dir, "reading_files")
    )
    landing_dir = land(earlier_df)

    def rebuild_and_summarize(
        run_no: int, target_warehouse: Warehouse, run_id: str
    ) -> DataFrame:
        try:
            for layer in LAYERS:
                run_tasks(
                    target_warehouse, [layer], landing_dir, SHARED_FILES, run_id=run_id
                )
        except (LoadRefused, InterruptedError) as exc:
            log.error("Run %d failed: %s", run_no, exc)
        facts_df, dim_turbine_df, dim_time_df = map(
            warehouse.read_for_update, (FACT, DIM_TURBINE, DIM_TIME)
        )
        aggregates = alias_columns(
            fact_rows="count(*)", avg_power_output="avg(power_output)"
        )
        dim_counts = alias_columns(
            dim_turbine_rows=f"{dim_turbine_df.count()}L",
            dim_time_rows=f"{dim_time_df.count()}L",
        )
        per_turbine_df = facts_df.groupBy("turbine_id").agg(*aggregates)
        return materialize(
            per_turbine_df.select(F.lit(run_no).alias("run_no"), "*", *dim_counts)
        )

    run_summaries = [rebuild_and_summarize(1, warehouse, "yesterday")]
    land(latest_df, landing_dir)
    run_summaries.append(
        rebuild_and_summarize(
            2, _FaultInjectingWarehouse(spark, warehouse.root), "today"
        )
    )
    run_summaries.append(rebuild_and_summarize(3, warehouse, "today"))
    return reduce(DataFrame.union, run_summaries)
