"""Check every query that can be expressed in SQL against its reference SQL run in DuckDB."""

import pyarrow.compute as pc
import pytest

from gustline.queries import (
    anomalies,
    anomalies_sql,
    cleaning,
    cleaning_sql,
    dimensions,
    dimensions_sql,
    learning,
    learning_sql,
    production,
    production_sql,
    quality,
    quality_sql,
    rebuilds,
    rebuilds_sql,
    streams,
    streams_sql,
    updates,
    updates_sql,
)
from tests.compare import assert_same_rows, run_sql

FLEETS = ["awkward", "sample", "empty"]

SQL = {
    rebuilds.silver_build: rebuilds_sql.SILVER_BUILD,
    rebuilds.stats_refresh: rebuilds_sql.STATS_REFRESH,
    rebuilds.exploration_run: rebuilds_sql.EXPLORATION_RUN,
    rebuilds.full_refresh_with_restart: rebuilds_sql.FULL_REFRESH_WITH_RESTART,
    rebuilds.failed_rebuild_recovery: rebuilds_sql.FAILED_REBUILD_RECOVERY,
    updates.silver_merge_frozen_stats: updates_sql.SILVER_MERGE_FROZEN_STATS,
    updates.silver_rebuild_changes: updates_sql.SILVER_REBUILD_CHANGES,
    updates.daily_summary_merge: updates_sql.DAILY_SUMMARY_MERGE,
    updates.load_withdrawal: updates_sql.LOAD_WITHDRAWAL,
    updates.anomaly_refresh: updates_sql.ANOMALY_REFRESH,
    updates.warehouse_daily_cycle: updates_sql.WAREHOUSE_DAILY_CYCLE,
    quality.quality_report: quality_sql.QUALITY_REPORT,
    quality.flagged_readings: quality_sql.FLAGGED_READINGS,
    quality.repeated_readings: quality_sql.REPEATED_READINGS,
    quality.turbine_quality_scorecard: quality_sql.TURBINE_QUALITY_SCORECARD,
    quality.late_arrival_profile: quality_sql.LATE_ARRIVAL_PROFILE,
    quality.reporting_gaps: quality_sql.REPORTING_GAPS,
    quality.stuck_sensor_runs: quality_sql.STUCK_SENSOR_RUNS,
    quality.star_integrity_audit: quality_sql.STAR_INTEGRITY_AUDIT,
    cleaning.dedupe_rows: cleaning_sql.DEDUPE_ROWS,
    cleaning.impute_turbine_mean: cleaning_sql.IMPUTE_TURBINE_MEAN,
    cleaning.impute_invalid_as_missing: cleaning_sql.IMPUTE_INVALID_AS_MISSING,
    cleaning.iqr_fences: cleaning_sql.IQR_FENCES,
    cleaning.iqr_filter_power_only: cleaning_sql.IQR_FILTER_POWER_ONLY,
    cleaning.turbine_iqr_outliers: cleaning_sql.TURBINE_IQR_OUTLIERS,
    cleaning.cleaning_funnel: cleaning_sql.CLEANING_FUNNEL,
    cleaning.hourly_resample: cleaning_sql.HOURLY_RESAMPLE,
    dimensions.time_dimension: dimensions_sql.TIME_DIMENSION,
    dimensions.turbine_dimension: dimensions_sql.TURBINE_DIMENSION,
    dimensions.stable_record_keys: dimensions_sql.STABLE_RECORD_KEYS,
    dimensions.fact_preview: dimensions_sql.FACT_PREVIEW,
    dimensions.turbine_dimension_upsert: dimensions_sql.TURBINE_DIMENSION_UPSERT,
    dimensions.turbine_dimension_history: dimensions_sql.TURBINE_DIMENSION_HISTORY,
    dimensions.facts_with_register_as_of: dimensions_sql.FACTS_WITH_REGISTER_AS_OF,
    production.daily_summary: production_sql.DAILY_SUMMARY,
    production.calendar_rollup: production_sql.CALENDAR_ROLLUP,
    production.daily_energy: production_sql.DAILY_ENERGY,
    production.wind_rose: production_sql.WIND_ROSE,
    production.power_curve: production_sql.POWER_CURVE,
    production.power_curve_until_stable: production_sql.POWER_CURVE_UNTIL_STABLE,
    production.turbine_performance_ratio: production_sql.TURBINE_PERFORMANCE_RATIO,
    production.low_power_episodes: production_sql.LOW_POWER_EPISODES,
    production.downtime_losses: production_sql.DOWNTIME_LOSSES,
    production.power_ramps: production_sql.POWER_RAMPS,
    production.turbine_reliability: production_sql.TURBINE_RELIABILITY,
    production.wind_vane_offsets: production_sql.WIND_VANE_OFFSETS,
    anomalies.facts_with_daily_stats: anomalies_sql.FACTS_WITH_DAILY_STATS,
    anomalies.sigma_anomalies: anomalies_sql.SIGMA_ANOMALIES,
    anomalies.raw_to_anomalies: anomalies_sql.RAW_TO_ANOMALIES,
    anomalies.sigma_clipping: anomalies_sql.SIGMA_CLIPPING,
    anomalies.trailing_day_anomalies: anomalies_sql.TRAILING_DAY_ANOMALIES,
    anomalies.peer_turbine_anomalies: anomalies_sql.PEER_TURBINE_ANOMALIES,
    anomalies.anomaly_ranking: anomalies_sql.ANOMALY_RANKING,
    anomalies.anomaly_confirmation: anomalies_sql.ANOMALY_CONFIRMATION,
    learning.training_examples: learning_sql.TRAINING_EXAMPLES,
    learning.power_predictions: learning_sql.POWER_PREDICTIONS,
    learning.regression_metrics: learning_sql.REGRESSION_METRICS,
    learning.per_turbine_regression: learning_sql.PER_TURBINE_REGRESSION,
    learning.regression_backtest: learning_sql.REGRESSION_BACKTEST,
    learning.feature_drift: learning_sql.FEATURE_DRIFT,
    streams.stream_file_ingest: streams_sql.STREAM_FILE_INGEST,
    streams.stream_quality_monitor: streams_sql.STREAM_QUALITY_MONITOR,
    streams.stream_silver_clean: streams_sql.STREAM_SILVER_CLEAN,
    streams.stream_daily_summary: streams_sql.STREAM_DAILY_SUMMARY,
    streams.stream_daily_anomalies: streams_sql.STREAM_DAILY_ANOMALIES,
    streams.stream_anomaly_alerts: streams_sql.STREAM_ANOMALY_ALERTS,
    streams.stream_sliding_location_power: streams_sql.STREAM_SLIDING_LOCATION_POWER,
    streams.stream_turbine_status: streams_sql.STREAM_TURBINE_STATUS,
    streams.stream_reporting_sessions: streams_sql.STREAM_REPORTING_SESSIONS,
    streams.stream_model_scoring: streams_sql.STREAM_MODEL_SCORING,
}
SQL_WITHOUT_KEYS = {
    rebuilds.warehouse_build: rebuilds_sql.WAREHOUSE_BUILD_WITHOUT_KEYS,
    rebuilds.gold_star_build: rebuilds_sql.GOLD_STAR_BUILD_WITHOUT_KEYS,
    updates.warehouse_incremental_run: updates_sql.WAREHOUSE_INCREMENTAL_RUN_WITHOUT_KEYS,
    updates.fact_upsert: updates_sql.FACT_UPSERT_WITHOUT_KEYS,
}
SKEW_AWARE_QUERIES = [
    quality.reporting_gaps,
    quality.stuck_sensor_runs,
    cleaning.turbine_iqr_outliers,
    production.daily_energy,
    production.power_curve,
    production.power_curve_until_stable,
    production.low_power_episodes,
    production.downtime_losses,
    production.turbine_reliability,
    anomalies.anomaly_confirmation,
    anomalies.sigma_clipping,
    anomalies.trailing_day_anomalies,
    learning.feature_drift,
]


@pytest.mark.parametrize("fleet", FLEETS)
@pytest.mark.parametrize("query", SQL)
def test_result_equals_sql(result, query, data_dir):
    assert_same_rows(result, run_sql(SQL[query], data_dir))


@pytest.mark.parametrize("fleet", FLEETS)
@pytest.mark.parametrize("query", SQL_WITHOUT_KEYS)
def test_facts_equal_sql_and_have_unique_keys(result, query, data_dir):
    assert_same_rows(
        result.drop_columns("record_sid"), run_sql(SQL_WITHOUT_KEYS[query], data_dir)
    )
    assert pc.count_distinct(result["record_sid"]).as_py() == result.num_rows
    if "old_sid" in result.column_names:
        assert not pc.any(pc.not_equal(result["record_sid"], result["old_sid"])).as_py()


@pytest.mark.parametrize("query", SKEW_AWARE_QUERIES)
def test_result_equals_sql_when_hot_key_is_split(slicing_spark, awkward, query):
    assert_same_rows(query(slicing_spark, awkward), run_sql(SQL[query], awkward))
