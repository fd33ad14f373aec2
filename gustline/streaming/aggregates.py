"""Streaming aggregations. Late rows are always included, so there is no watermark.

No state store is used. Each micro-batch is reduced to partial aggregates, whose size per key does
not depend on how many readings a turbine sends. These are then merged into the affected date
partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.functions.clock import date_key
from gustline.functions.columns import alias_columns, all_not_null
from gustline.functions.measures import in_range
from gustline.models.fleet import Model, predict_power
from gustline.models.metrics import RMSE
from gustline.operators.dating import replace_date_with_key, with_date, with_valid_time
from gustline.operators.register import with_turbine_attribute
from gustline.operators.summaries import (
    pooled_stddev,
    pooled_means,
    pooled_power_stats,
    power_summary,
)
from gustline.schema import MEASURES, TURBINE_DAY
from gustline.settings import DEFAULTS, Settings
from gustline.sources.warehouse import KEY_DAY, Table, Warehouse
from gustline.streaming.runner import BATCH_COLUMN, aggregate_incrementally
from gustline.tables import POWER_RANGE_COLUMNS, TURBINE_DAY_COLUMNS

LIVE_DAILY_SUMMARY = Table(
    "live_daily_summary",
    TURBINE_DAY_COLUMNS
    | {"readings": "bigint"}
    | POWER_RANGE_COLUMNS
    | {"stddev_power_output": "double"}
    | BATCH_COLUMN,
    (KEY_DAY,),
)
FARM_POWER = Table(
    "live_farm_power",
    {
        "location": "string",
        "window_start": "timestamp_ntz",
        "readings": "bigint",
        "avg_power_output": "double",
        "max_power_output": "double",
        "date_key": "string",
    }
    | BATCH_COLUMN,
    (KEY_DAY,),
)
MODEL_TRACKING = Table(
    "live_model_tracking",
    TURBINE_DAY_COLUMNS
    | {"readings": "bigint"}
    | dict.fromkeys(("avg_power_output", "avg_predicted_power", "rmse"), "double")
    | BATCH_COLUMN,
    (KEY_DAY,),
)


def summarise_days(
    warehouse: Warehouse, facts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the power summary per turbine and day as facts are appended."""

    def merge_partials(partials: DataFrame) -> DataFrame:
        return partials.groupBy(*TURBINE_DAY).agg(
            *pooled_power_stats(), pooled_stddev()
        )

    return aggregate_incrementally(
        warehouse, LIVE_DAILY_SUMMARY, facts, power_summary, merge_partials, every
    )


def track_farm_power(
    warehouse: Warehouse,
    readings: DataFrame,
    register: DataFrame,
    every: str | None = None,
    settings: Settings = DEFAULTS,
    length: str = "3 hours",
    slide: str = "1 hour",
) -> StreamingQuery:
    """Aggregate each wind farm's power over sliding event-time windows."""

    def merge_partials(partials: DataFrame) -> DataFrame:
        totals = alias_columns(
            readings="sum(readings)", max_power_output="max(max_power_output)"
        )
        farm_windows = partials.groupBy("location", "window_start", "date_key")
        return farm_windows.agg(*totals, *pooled_means("avg_power_output"))

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        valid_df = with_valid_time(
            batch.filter(in_range("power_output", ranges=settings.ranges))
        )
        windowed = valid_df.withColumn(
            "window_start", F.window("time", length, slide)["start"]
        )
        per_turbine = power_summary(windowed, ["turbine_id", "window_start"])
        enriched = with_turbine_attribute(per_turbine, register, "location")
        return merge_partials(enriched.withColumn("date_key", date_key("window_start")))

    return aggregate_incrementally(
        warehouse, FARM_POWER, readings, aggregate_batch, merge_partials, every
    )


def track_model(
    warehouse: Warehouse,
    readings: DataFrame,
    power_model: Model | None,
    every: str | None = None,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Track actual power, predicted power and RMSE per turbine and day."""

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        valid_df = with_date(batch.filter(in_range(*MEASURES, ranges=settings.ranges)))
        metrics = alias_columns(
            readings="count(*)",
            avg_power_output="avg(power_output)",
            avg_predicted_power="avg(predicted_power)",
            rmse=RMSE,
        )
        scored = predict_power(
            power_model, valid_df.filter(all_not_null("turbine_id", "date"))
        )
        return replace_date_with_key(scored.groupBy("turbine_id", "date").agg(*metrics))

    def merge_partials(partials: DataFrame) -> DataFrame:
        rmse = "sqrt(sum(rmse * rmse * readings) / sum(readings))"
        return partials.groupBy(*TURBINE_DAY).agg(
            *alias_columns(readings="sum(readings)", rmse=rmse),
            *pooled_means("avg_power_output", "avg_predicted_power"),
        )

    return aggregate_incrementally(
        warehouse, MODEL_TRACKING, readings, aggregate_batch, merge_partials, every
    )
