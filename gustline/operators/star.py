"""The gold star schema: a fact table with time and turbine dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import date_key, day_from_key
from gustline.functions.columns import alias_columns
from gustline.functions.text import coalesce_or_unknown
from gustline.operators.dating import with_date, with_date_key
from gustline.operators.imputation import deduplicate_readings
from gustline.schema import ATTRIBUTES, FACT_COLUMNS, MEASURES, UNKNOWN
from gustline.toolkit.ordering import next_value, with_row_number, with_window_scans

PREVIEW_ROWS = 20

_LOWEST_SID, _HIGHEST_SID = -(2**63), 2**63 - 1


def fact_table(silver: DataFrame) -> DataFrame:
    """Build one fact per silver row, with any extra input columns after the fact columns.

    The surrogate key ``record_sid`` is generated without a shuffle. It is unique, but has large
    gaps and depends on the file layout. Pass a persisted table so that retried tasks assign the
    same keys.
    """
    extra_cols = [
        column for column in silver.columns if column not in (*FACT_COLUMNS, "date")
    ]
    keyed = silver.withColumn("record_sid", F.monotonically_increasing_id())
    return with_date_key(keyed).select(*FACT_COLUMNS, *extra_cols)


def next_available_sid(facts: DataFrame) -> int:
    """Return the maximum key plus one, or the start of the largest gap if that risks overflow."""
    max_sid = facts.agg(F.max("record_sid")).first()[0] or 0
    if max_sid <= _HIGHEST_SID // 2:
        return max_sid + 1
    lower_sentinel = facts.sparkSession.range(_LOWEST_SID, _LOWEST_SID + 1)
    used_sids = facts.select("record_sid").union(lower_sentinel).distinct()
    adjacent_sids = with_window_scans(
        used_sids, [], ["record_sid"], {"next_sid": next_value("record_sid")}
    )
    gap_sql = f"double(ifnull(next_sid, {_HIGHEST_SID})) - record_sid"
    return adjacent_sids.selectExpr(f"max_by(record_sid, {gap_sql})").first()[0] + 1


def with_stable_keys(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and assign deterministic keys from 1, ordered by their fields."""
    order_cols = ["turbine_id", "timestamp", *MEASURES]
    return with_row_number(deduplicate_readings(readings), order_cols, "record_sid")


def time_dimension(df: DataFrame) -> DataFrame:
    """Build one row per date in the facts or readings, plus an all-null row if any lack a date."""
    if "date_key" in df.columns:
        df = df.select("date_key").distinct().withColumn("date", day_from_key())
    date_parts = alias_columns(
        date_key=date_key(),
        date="date",
        year="year(date)",
        month="month(date)",
        day="dayofmonth(date)",
        day_of_week="dayofweek(date)",
        quarter="quarter(date)",
    )
    return with_date(df).select("date").distinct().select(*date_parts)


def turbine_dimension(df: DataFrame, register: DataFrame | None = None) -> DataFrame:
    """Build one row per observed turbine, with register attributes defaulting to ``unknown``."""
    turbines = df.select("turbine_id").distinct()
    if register is None:
        return turbines.withColumns(dict.fromkeys(ATTRIBUTES, F.lit(UNKNOWN)))
    return turbines.join(register, "turbine_id", "left").select(
        "turbine_id", *(coalesce_or_unknown(name).alias(name) for name in ATTRIBUTES)
    )


def preview(df: DataFrame, *order_cols: str, size: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``size`` rows by ``order_cols``, or arbitrary rows if no order is given."""
    return (df.orderBy(*order_cols) if order_cols else df).limit(size)


def integrity_findings(facts: DataFrame, register: DataFrame) -> DataFrame:
    """Report date key errors, repeated timestamps and asset register mismatches per turbine."""
    per_turbine = (
        with_date(facts)
        .withColumn("true_key", date_key())
        .groupBy("turbine_id")
        .agg(
            *alias_columns(
                facts="count(*)",
                null_keys="count_if(date_key is null)",
                wrong_keys="count_if(date_key is not null and date_key is distinct from true_key)",
                timestamps="count(distinct timestamp)",
            )
        )
    )
    findings = alias_columns(
        unlisted="if(listed, null, facts)",
        no_facts="if(facts is null, 0L, null)",
        null_date_key="nullifzero(null_keys)",
        wrong_date_key="nullifzero(wrong_keys)",
        repeated_timestamp="nullifzero(facts - timestamps)",
    )
    return (
        per_turbine.join(
            register.selectExpr("turbine_id", "true as listed"), "turbine_id", "full"
        )
        .select("turbine_id", *findings)
        .unpivot("turbine_id", None, "finding", "fact_rows")
        .filter("fact_rows is not null")
    )
