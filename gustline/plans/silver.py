"""Build the silver table and update it with one of two strategies.

Imputation means and IQR bounds are computed over the full history, so a new load can change which
existing readings qualify for silver. An update must either freeze those rules and leave stored rows
unchanged, or rebuild the table and record the changes for downstream layers.
"""

from dataclasses import astuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import is_in_dates
from gustline.operators.cleaning import (
    CleaningResult,
    CleaningRules,
    clean,
    clean_deduplicated,
)
from gustline.operators.dating import with_date
from gustline.operators.loads import first_arrivals, flag_known_readings
from gustline.operators.outliers import IqrBounds, within
from gustline.operators.quality import count_copies, expand_copies
from gustline.plans.bronze import validate
from gustline.schema import (
    DATED_READING_COLUMNS,
    LOADED_READING_COLUMNS,
    MEASURES,
    READING,
    READING_COLUMNS,
)
from gustline.settings import DEFAULTS, Settings
from gustline.sources.csv_files import read_csv
from gustline.sources.warehouse import Table, Warehouse
from gustline.tables import BRONZE, SILVER, with_partition_layout
from gustline.toolkit.frames import collect_distinct_dates, create_small_df
from gustline.toolkit.scratch import materialize, scratch_scope
from gustline.toolkit.session import run_concurrently
from gustline.toolkit.skew import aggregate_high_cardinality

SEEN_READINGS = Table(
    "silver_frozen_seen", DATED_READING_COLUMNS, ("load_date",), ("date", "turbine_id")
)
FROZEN_SILVER = Table("silver_frozen_rules", LOADED_READING_COLUMNS, ("load_date",))
MERGE_OUTCOMES = Table(
    "silver_merge_outcomes",
    LOADED_READING_COLUMNS | {"outcome": "string"},
    ("load_date",),
)
REBUILDS = Table("silver_rebuilds", {"load_date": "date", "rebuild_no": "int"})
SILVER_CHANGES = Table(
    "silver_changes",
    READING_COLUMNS
    | {"change": "string", "from_history": "boolean", "load_date": "date"},
    ("load_date",),
)

_FROZEN_RULES_NAME = "frozen"


def build_silver(
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    bronze_table_name: str | None = None,
) -> None:
    """Clean the bronze readings and overwrite the silver table.

    Args:
        bronze_table_name: Spark catalog table or view to read instead of the warehouse's bronze.
    """
    spark = warehouse.spark
    bronze = (
        spark.table(bronze_table_name) if bronze_table_name else warehouse.read(BRONZE)
    )
    with scratch_scope(spark):
        warehouse.replace(
            with_partition_layout(SILVER, settings), clean(bronze, settings).survivors
        )


def build_bronze_and_silver(
    warehouse: Warehouse, csv_path: str, settings: Settings = DEFAULTS
) -> CleaningResult:
    """Combine ``build_bronze`` and ``build_silver`` so that they share one deduplication pass.

    The files are parsed once. The returned result is backed by the caller's scratch space.
    """
    reading_counts = materialize(
        count_copies(read_csv(warehouse.spark, csv_path), from_text=True)
    )
    validate(reading_counts, settings)

    def write_bronze() -> None:
        warehouse.replace(
            with_partition_layout(BRONZE, settings), expand_copies(reading_counts)
        )

    def write_silver() -> CleaningResult:
        result = clean_deduplicated(reading_counts.drop("copies"), settings)
        warehouse.replace(with_partition_layout(SILVER, settings), result.survivors)
        return result

    return run_concurrently(warehouse.spark, write_silver, write_bronze)[0]


def _rule_tables(name: str) -> tuple[Table, Table]:
    means_schema = {"turbine_id": "bigint"} | {
        f"mean_{measure}": "double" for measure in MEASURES
    }
    bounds_schema = dict.fromkeys(("q1", "q3", "lower_fence", "upper_fence"), "double")
    return (
        Table(f"rules_{name}_means", means_schema),
        Table(f"rules_{name}_fences", {"measure": "string"} | bounds_schema),
    )


def save_rules(warehouse: Warehouse, name: str, rules: CleaningRules) -> None:
    """Store turbine means and fences under a name."""
    means_table, bounds_table = _rule_tables(name)
    rows = [astuple(bounds) for bounds in rules.fences]
    warehouse.replace(means_table, rules.means)
    warehouse.replace(
        bounds_table, create_small_df(warehouse.spark, bounds_table.columns, rows)
    )


def load_rules(warehouse: Warehouse, name: str) -> CleaningRules:
    """Load the cleaning rules saved under ``name``."""
    means, bounds = (warehouse.read(table) for table in _rule_tables(name))
    return CleaningRules(means, [IqrBounds(*row) for row in bounds.collect()])


def freeze_history(
    warehouse: Warehouse, history: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Write the cleaned history, partitioned by earliest load date, and freeze its rules."""
    warehouse.replace(SEEN_READINGS, with_date(first_arrivals(history)))
    with scratch_scope(warehouse.spark):
        result = clean_deduplicated(
            warehouse.read(SEEN_READINGS).drop("date"), settings
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(FROZEN_SILVER, result.survivors),
            lambda: save_rules(warehouse, _FROZEN_RULES_NAME, result.rules),
        )


def merge_with_frozen_rules(warehouse: Warehouse, loads: DataFrame) -> None:
    """Merge new readings that pass the frozen rules and record the outcome of every reading.

    Loads must be complete. Each has its own partition, so the merge is idempotent and leaves
    earlier rows unchanged. Resent readings are detected by checking the stored readings of the
    affected turbine-days.
    """
    outcome_sql = (
        "case when known then 'known' when passes then 'merged' else 'rejected' end"
    )
    rules = load_rules(warehouse, _FROZEN_RULES_NAME)
    with scratch_scope(warehouse.spark):
        incoming = materialize(with_date(first_arrivals(loads)))
        in_current_loads = is_in_dates(
            "load_date", collect_distinct_dates(incoming, "load_date")
        )
        history = warehouse.read_for_update(SEEN_READINGS).filter(~in_current_loads)
        incoming = materialize(flag_known_readings(incoming, history))
        outcomes = rules.judge(incoming).selectExpr("*", f"{outcome_sql} as outcome")
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace_partitions(
                FROZEN_SILVER, outcomes.filter("outcome = 'merged'")
            ),
            lambda: warehouse.replace_partitions(MERGE_OUTCOMES, outcomes),
            lambda: warehouse.replace_partitions(
                SEEN_READINGS, incoming.filter("not known")
            ),
        )


def rebuild_silver(
    warehouse: Warehouse,
    readings: DataFrame,
    settings: Settings = DEFAULTS,
    record_changes: bool = True,
) -> None:
    """Rebuild silver from all loads if any load is unprocessed, including late-arriving ones.

    Args:
        record_changes: Record the added and removed readings under the latest new load date.
    """
    rebuild_no_by_load = dict(warehouse.read_for_update(REBUILDS).collect())
    new_load_dates = sorted(
        collect_distinct_dates(readings, "load_date") - rebuild_no_by_load.keys()
    )
    if not new_load_dates:
        return

    last_rebuild_no = max(rebuild_no_by_load.values(), default=0)
    from_history = F.bool_or(is_in_dates("load_date", rebuild_no_by_load)).alias(
        "from_history"
    )
    with scratch_scope(warehouse.spark):
        deduplicated = materialize(
            aggregate_high_cardinality(
                readings, READING, lambda df: df.groupBy(*READING).agg(from_history)
            )
        )
        result = clean_deduplicated(
            deduplicated.withColumn("unfilled", F.struct(*MEASURES)), settings
        )
        write_tasks = [
            lambda: warehouse.replace(
                with_partition_layout(SILVER, settings), result.survivors
            ),
            lambda: save_rules(
                warehouse, f"rebuild_{last_rebuild_no + 1}", result.rules
            ),
        ]
        if record_changes:
            changes = _changes_since(warehouse, last_rebuild_no, result)
            change_log = changes.withColumn("load_date", F.lit(new_load_dates[-1]))
            write_tasks.append(
                lambda: warehouse.replace_partitions(SILVER_CHANGES, change_log)
            )
        run_concurrently(warehouse.spark, *write_tasks)
    warehouse.record(
        REBUILDS, [(load_date, last_rebuild_no + 1) for load_date in new_load_dates]
    )


def _changes_since(
    warehouse: Warehouse, rebuild_no: int, result: CleaningResult
) -> DataFrame:
    """Return the readings added to or removed from silver since the given rebuild.

    Each reading is evaluated against both rebuilds' rules to avoid joining old and new silver.
    """
    raw_measures = {measure: F.col(f"unfilled.{measure}") for measure in MEASURES}
    df = result.filled.withColumn("in_new", within(result.rules.fences)).withColumns(
        raw_measures
    )
    if rebuild_no:
        df = (
            load_rules(warehouse, f"rebuild_{rebuild_no}")
            .judge(df)
            .withColumns(raw_measures)
        )
    else:
        df = df.selectExpr("*", "false as passes")
    return df.filter("in_new != (from_history and passes)").selectExpr(
        "*", "if(in_new, 'added', 'removed') as change"
    )
