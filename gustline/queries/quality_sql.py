"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``quality``."""

from gustline.queries.common_sql import (
    ALL_IN_RANGE,
    CHECK_COUNTS,
    CRITICAL_NULL,
    DATE_KEY,
    DAY,
    FIRST_ARRIVALS,
    HAS_NAN,
    OUT_OF_RANGE,
    READING,
    TIME,
)

QUALITY_REPORT = f"""
SELECT unnest(['duplicates', 'critical_nulls', 'bad_dates', 'out_of_range', 'nan_values'])
        AS check_name,
    unnest(['warning', 'fatal', 'warning', 'warning', 'warning']) AS severity,
    unnest([duplicate_rows, critical_null_rows, bad_date_rows, out_of_range_rows, nan_rows])
        AS failing_rows,
    total_rows
FROM (SELECT count(*) AS total_rows, {CHECK_COUNTS} FROM turbine_readings)
"""

FLAGGED_READINGS = f"""
SELECT *, {CRITICAL_NULL} AS critical_null, {DAY} IS NULL AS bad_date,
    {OUT_OF_RANGE} AS out_of_range, {HAS_NAN} AS has_nan
FROM turbine_readings WHERE critical_null OR bad_date OR out_of_range OR has_nan
"""

REPEATED_READINGS = """
SELECT turbine_id, timestamp, count(*) AS row_count,
    count(DISTINCT (wind_speed, wind_direction, power_output)) AS versions,
    min(load_date) AS first_load, max(load_date) AS last_load,
    min(power_output) FILTER (isfinite(power_output)) AS min_power_output,
    max(power_output) FILTER (isfinite(power_output)) AS max_power_output
FROM turbine_readings WHERE turbine_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY turbine_id, timestamp HAVING count(*) > 1
"""

TURBINE_QUALITY_SCORECARD = f"""
SELECT turbine_id, row_count, duplicate_rows, critical_null_rows, missing_wind_rows,
    bad_date_rows, out_of_range_rows, nan_rows, sound / row_count AS sound_share
FROM (
    SELECT turbine_id, count(*) AS row_count, {CHECK_COUNTS},
        count(*) FILTER (wind_speed IS NULL OR wind_direction IS NULL) AS missing_wind_rows,
        count(DISTINCT ({READING}))
            FILTER (turbine_id IS NOT NULL AND {DAY} IS NOT NULL AND {ALL_IN_RANGE}) AS sound
    FROM turbine_readings GROUP BY turbine_id)
"""

LATE_ARRIVAL_PROFILE = f"""
WITH dated AS (SELECT turbine_id, load_date, {DAY} AS reading_day FROM {FIRST_ARRIVALS}),
lags AS (
    SELECT (load_date - reading_day)::INTEGER AS lag_days, count(*) AS readings,
        count(DISTINCT turbine_id) AS turbines,
        count(DISTINCT (turbine_id, reading_day)) AS turbine_days
    FROM dated WHERE turbine_id IS NOT NULL AND reading_day IS NOT NULL GROUP BY 1)
SELECT *, sum(readings) OVER (ORDER BY lag_days) / sum(readings) OVER () AS arrived_share FROM lags
"""

REPORTING_GAPS = f"""
WITH times AS (SELECT DISTINCT turbine_id, {TIME} AS gap_start FROM turbine_readings),
steps AS (
    SELECT *, lead(gap_start) OVER (PARTITION BY turbine_id ORDER BY gap_start) AS gap_end,
        epoch_us(gap_end) - epoch_us(gap_start) AS step
    FROM times WHERE turbine_id IS NOT NULL AND gap_start IS NOT NULL QUALIFY gap_end IS NOT NULL),
usual AS (
    SELECT turbine_id, list_sort(list(step))[ceil(count(*) / 2)::BIGINT] AS usual_step
    FROM steps GROUP BY turbine_id)
SELECT turbine_id, gap_start, gap_end, step / 1e6 AS gap_seconds, usual_step / 1e6 AS usual_seconds
FROM steps JOIN usual USING (turbine_id) WHERE step > 3 * usual_step
"""

STUCK_SENSOR_RUNS = f"""
WITH points AS (SELECT DISTINCT turbine_id, {TIME} AS instant, wind_speed FROM turbine_readings),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY turbine_id ORDER BY instant, wind_speed)
        - row_number() OVER (PARTITION BY turbine_id, wind_speed ORDER BY instant) AS run
    FROM points WHERE turbine_id IS NOT NULL AND instant IS NOT NULL AND isfinite(wind_speed))
SELECT turbine_id, min(instant) AS run_start, max(instant) AS run_end, wind_speed,
    count(*) AS readings
FROM numbered GROUP BY turbine_id, wind_speed, run
HAVING readings >= 6 AND run_end >= run_start + INTERVAL 1 HOUR
"""

STAR_INTEGRITY_AUDIT = f"""
SELECT turbine_id, 'unlisted' AS finding, count(*) AS fact_rows
FROM turbine_facts ANTI JOIN turbine_register USING (turbine_id) GROUP BY turbine_id
UNION ALL
SELECT turbine_id, 'no_facts', 0 FROM turbine_register ANTI JOIN turbine_facts USING (turbine_id)
UNION ALL
SELECT turbine_id, 'null_date_key', count(*)
FROM turbine_facts WHERE date_key IS NULL GROUP BY turbine_id
UNION ALL
SELECT turbine_id, 'wrong_date_key', count(*) FROM turbine_facts
WHERE date_key IS NOT NULL AND date_key IS DISTINCT FROM {DATE_KEY} GROUP BY turbine_id
UNION ALL
SELECT turbine_id, 'repeated_timestamp', count(*) - count(DISTINCT timestamp) AS surplus
FROM turbine_facts GROUP BY turbine_id HAVING surplus > 0
"""
