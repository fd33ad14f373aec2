"""Incremental load helpers: identify new readings and profile late-arriving data."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import is_in_dates
from gustline.functions.columns import alias_columns, all_not_null
from gustline.operators.dating import with_date
from gustline.schema import READING
from gustline.toolkit.frames import collect_distinct_dates
from gustline.toolkit.joins import attach, find_existing_keys
from gustline.toolkit.scratch import materialize
from gustline.toolkit.skew import aggregate_high_cardinality

TURBINE_DATE = ("turbine_id", "date")


def latest_load_date(rows: DataFrame) -> date | None:
    """Return the maximum ``load_date``, or ``None`` if there are no rows."""
    return rows.agg(F.max("load_date")).first()[0]


def in_latest_load(rows: DataFrame) -> Column:
    """Return a predicate matching the latest ``load_date``, which is computed eagerly."""
    return F.col("load_date") == F.lit(latest_load_date(rows) or date.max)


def split_off_latest_load(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rows into (earlier loads, latest load)."""
    is_latest = in_latest_load(rows)
    return rows.filter(~is_latest), rows.filter(is_latest)


def first_arrivals(readings: DataFrame) -> DataFrame:
    """Return each distinct reading with its earliest ``load_date``."""
    min_load_date = alias_columns(load_date="min(load_date)")
    return aggregate_high_cardinality(
        readings, READING, lambda rows: rows.groupBy(*READING).agg(*min_load_date)
    )


def affected_turbine_days(readings: DataFrame) -> DataFrame:
    """Return the distinct (turbine, date) pairs, materialized so Spark knows the result's size."""
    return materialize(with_date(readings).select(*TURBINE_DATE).distinct())


def filter_to_turbine_days(history: DataFrame, turbine_days: DataFrame) -> DataFrame:
    """Filter history, stored with a ``date`` column, to the given ``affected_turbine_days``.

    Other dates are pruned at scan time, and other turbines are filtered out before any shuffle.
    """
    pruned_history = history.filter(
        is_in_dates("date", collect_distinct_dates(turbine_days, "date"))
    )
    return attach(pruned_history, turbine_days, TURBINE_DATE, "left_semi")


def flag_known_readings(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``known``, true if an identical reading already exists in the history.

    ``incoming`` must be materialized and deduplicated, and ``history`` must have a ``date`` column.
    Duplicates share a turbine and day, so only history for those turbine-days is compared in full.
    """
    candidates = filter_to_turbine_days(history, affected_turbine_days(incoming))
    duplicates = (
        find_existing_keys(candidates, incoming, READING)
        .distinct()
        .selectExpr("*", "true as known")
    )
    return attach(incoming, duplicates, READING).fillna({"known": False})


def lateness_profile(readings: DataFrame) -> DataFrame:
    """Compute the distribution of arrival lag, in days from a reading's date to its first load."""
    turbine_lags = (
        with_date(first_arrivals(readings.filter(all_not_null("turbine_id"))))
        .filter(all_not_null("date"))
        .groupBy(
            "turbine_id", "date", *alias_columns(lag_days="datediff(load_date, date)")
        )
        .count()
    )
    lag_counts = turbine_lags.groupBy("lag_days").agg(
        *alias_columns(
            readings="sum(count)",
            turbines="count(distinct turbine_id)",
            turbine_days="count(*)",
        )
    )
    # Unpartitioned windows are safe: the date range bounds the number of lags at any data volume.
    return lag_counts.selectExpr(
        "*",
        "sum(readings) over (order by lag_days) / sum(readings) over () as arrived_share",
    )
