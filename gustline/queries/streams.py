"""Queries that run each streaming job over the dataset with one stop and restart.

A job first processes the historical data, which it reads in place. It then stops, the remaining
rows are written to a watched directory, and the job resumes from its checkpoint.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.models.fleet import LINEAR
from gustline.operators.anomalies import wind_baselines
from gustline.operators.loads import in_latest_load, split_off_latest_load
from gustline.queries.ingestion import FEEDS
from gustline.queries.learning import train_and_reload_models
from gustline.schema import READING
from gustline.sources.datasets import DATASET_TABLES, load, load_deliveries, table_path
from gustline.sources.landing import land
from gustline.sources.warehouse import Warehouse
from gustline.streaming import aggregates, alerts, ingest, presence
from gustline.streaming.runner import read_parquet_stream
from gustline.toolkit.scratch import materialize, create_scratch_dir

_StreamingJob = Callable[[Warehouse, DataFrame], StreamingQuery]


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    job: _StreamingJob,
    table_name: str = "turbine_readings",
    after_restart_filter: Callable[[DataFrame], Column] = in_latest_load,
) -> Warehouse:
    source_df = load(spark, data_dir, table_name)
    schema = DATASET_TABLES[table_name]
    is_after_restart = after_restart_filter(source_df)
    warehouse = Warehouse.temporary(spark)
    landing_dir = create_scratch_dir(spark)
    history_df = read_parquet_stream(
        spark, table_path(data_dir, table_name), schema
    ).filter(~is_after_restart)
    stream_df = history_df.unionByName(read_parquet_stream(spark, landing_dir, schema))

    job(warehouse, stream_df).awaitTermination()
    source_df.filter(is_after_restart).write.parquet(landing_dir, mode="append")
    job(warehouse, stream_df).awaitTermination()
    return warehouse


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each file in a watched directory into bronze exactly once, skipping rejected files."""
    warehouse = Warehouse.temporary(spark)
    landing_dir = create_scratch_dir(spark)
    all_deliveries_df = load_deliveries(spark, data_dir, *FEEDS)
    batch_size = max(all_deliveries_df.count() // 2, 1)
    for deliveries_df in split_off_latest_load(all_deliveries_df):
        land(deliveries_df, landing_dir)
        ingest.ingest_files(
            warehouse, landing_dir, files_per_batch=batch_size
        ).awaitTermination()
    return warehouse.read_for_update(ingest.LIVE_BRONZE).drop("batch_id")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running failure counts of the five quality checks for each load."""
    return (
        _run_streaming_job(spark, data_dir, ingest.monitor_quality)
        .read(ingest.LIVE_QUALITY)
        .drop("batch_id")
    )


def stream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming readings into silver using means and outlier bounds from the stored facts."""
    rules = ingest.derive_cleaning_rules(load(spark, data_dir, "turbine_facts"))
    warehouse = _run_streaming_job(
        spark, data_dir, partial(ingest.clean_readings, rules=rules)
    )
    return warehouse.read(ingest.LIVE_SILVER).select(*READING)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily summary. A hash sample of each day's facts arrives after the restart."""
    is_late = F.hash("record_sid") >= 2**31 * 7 // 8
    warehouse = _run_streaming_job(
        spark, data_dir, aggregates.summarise_days, "turbine_facts", lambda _: is_late
    )
    return warehouse.read(aggregates.LIVE_DAILY_SUMMARY).drop("batch_id")


def stream_daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each day's anomalies once, after allowing two days for late-arriving readings."""
    warehouse = _run_streaming_job(spark, data_dir, alerts.judge_days)
    alerts.finalize_open_days(warehouse)
    return warehouse.read(alerts.DAILY_ANOMALIES)


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on readings that deviate from the turbine's historical baseline for similar wind."""
    baselines_df = materialize(wind_baselines(load(spark, data_dir, "turbine_facts")))
    warehouse = _run_streaming_job(
        spark, data_dir, partial(alerts.raise_alerts, baselines=baselines_df)
    )
    return warehouse.read(alerts.ALERTS).drop("date_key")


def stream_sliding_location_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each wind farm's power over three-hour event-time windows that slide hourly."""
    job = partial(
        aggregates.track_farm_power, register=load(spark, data_dir, "turbine_register")
    )
    return (
        _run_streaming_job(spark, data_dir, job)
        .read(aggregates.FARM_POWER)
        .drop("date_key", "batch_id")
    )


def stream_turbine_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's latest reading and whether it has stopped reporting."""
    return presence.get_turbine_status(
        _run_streaming_job(spark, data_dir, presence.track_latest_readings)
    )


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each turbine's readings into periods of continuous reporting."""
    return presence.get_reporting_sessions(
        _run_streaming_job(spark, data_dir, presence.track_sessions)
    )


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual power with the saved linear model's predictions per turbine and day."""
    model = train_and_reload_models(spark, data_dir, [LINEAR]).get(LINEAR)
    warehouse = _run_streaming_job(
        spark, data_dir, partial(aggregates.track_model, power_model=model)
    )
    return warehouse.read(aggregates.MODEL_TRACKING).drop("batch_id")
