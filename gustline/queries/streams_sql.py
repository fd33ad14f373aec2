"""DuckDB SQL for the final tables of the queries in ``streams``."""

from gustline.queries.common_sql import (
    ALL_IN_RANGE,
    CHECK_COUNTS,
    CRITICAL_NULL,
    CSV_RECORDS_CTE,
    DATE_KEY,
    DAY,
    DISTINCT_READINGS,
    FIRST_ARRIVALS,
    FLEET_FIT,
    IS_ANOMALY,
    LOCATION,
    POWER_IN_RANGE,
    POWER_STDDEV,
    PREDICTED_POWER,
    READING,
    RMSE,
    TIME,
    anomalies_query,
    quartiles_query,
)
from gustline.queries.production_sql import DAILY_SUMMARY

STREAM_FILE_INGEST = f"""
WITH {CSV_RECORDS_CTE}
SELECT source, file_id, load_date, {READING} FROM records
QUALIFY NOT bool_or({CRITICAL_NULL}) OVER (PARTITION BY source, file_id)
"""

STREAM_QUALITY_MONITOR = f"""
SELECT load_date, count(*) AS row_count, {CHECK_COUNTS}, critical_null_rows > 0 AS fatal
FROM turbine_readings GROUP BY load_date
"""

STREAM_SILVER_CLEAN = f"""
WITH means AS (
    SELECT turbine_id, avg(wind_speed) AS speed, avg(wind_direction) AS direction
    FROM turbine_facts GROUP BY turbine_id),
filled AS (
    SELECT timestamp, turbine_id, coalesce(wind_speed, speed) AS wind_speed,
        coalesce(wind_direction, direction) AS wind_direction, power_output
    FROM {DISTINCT_READINGS} LEFT JOIN means USING (turbine_id) WHERE NOT {CRITICAL_NULL})
SELECT filled.*
FROM filled, ({quartiles_query("turbine_facts", "wind_speed")}) a,
    ({quartiles_query("turbine_facts", "wind_direction")}) b,
    ({quartiles_query("turbine_facts", "power_output")}) c
WHERE wind_speed BETWEEN a.lower_fence AND a.upper_fence
    AND wind_direction BETWEEN b.lower_fence AND b.upper_fence
    AND power_output BETWEEN c.lower_fence AND c.upper_fence
"""

STREAM_DAILY_SUMMARY = DAILY_SUMMARY

STREAM_DAILY_ANOMALIES = f"""
WITH on_time AS (
    SELECT *, {DATE_KEY} AS date_key FROM {FIRST_ARRIVALS}
    WHERE {POWER_IN_RANGE} AND load_date - {DAY} <= 2)
SELECT turbine_id, date_key, timestamp, power_output, mean_power_output, stddev_power_output
FROM ({anomalies_query("on_time")})
"""

STREAM_ANOMALY_ALERTS = f"""
WITH baselines AS (
    SELECT turbine_id, floor(wind_speed) AS speed_bin, avg(power_output) AS mean_power_output,
        {POWER_STDDEV}
    FROM turbine_facts GROUP BY 1, 2 HAVING count(*) >= 6)
SELECT {READING}, mean_power_output, stddev_power_output
FROM (SELECT *, floor(wind_speed) AS speed_bin FROM {DISTINCT_READINGS})
JOIN baselines USING (turbine_id, speed_bin)
WHERE isfinite(power_output) AND {IS_ANOMALY}
"""

STREAM_SLIDING_LOCATION_POWER = f"""
WITH used AS (
    SELECT {LOCATION} AS farm, date_trunc('hour', {TIME}) AS hour_start, power_output
    FROM turbine_readings LEFT JOIN turbine_register USING (turbine_id)
    WHERE turbine_id IS NOT NULL AND {POWER_IN_RANGE} AND hour_start IS NOT NULL)
SELECT farm AS location, hour_start - to_hours(back) AS window_start, count(*) AS readings,
    avg(power_output) AS avg_power_output, max(power_output) AS max_power_output
FROM used, range(3) steps(back) GROUP BY 1, 2
"""

STREAM_TURBINE_STATUS = f"""
WITH timed AS (SELECT *, {TIME} AS instant FROM turbine_readings)
SELECT turbine_id, instant AS last_time, power_output AS last_power_output,
    load_date AS last_load_date, count(*) OVER (PARTITION BY turbine_id) AS readings,
    instant + INTERVAL 6 HOUR < max(instant) OVER () AS silent
FROM timed WHERE turbine_id IS NOT NULL AND instant IS NOT NULL AND isfinite(power_output)
QUALIFY row_number() OVER (
    PARTITION BY turbine_id ORDER BY instant DESC, load_date DESC, power_output DESC) = 1
"""

STREAM_REPORTING_SESSIONS = f"""
WITH timed AS (SELECT turbine_id, {TIME} AS instant FROM turbine_readings),
marked AS (
    SELECT *, coalesce(instant >= lag(instant) OVER turbine + INTERVAL 150 MINUTE, true) AS opens
    FROM timed WHERE turbine_id IS NOT NULL AND instant IS NOT NULL
    WINDOW turbine AS (PARTITION BY turbine_id ORDER BY instant)),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY turbine_id ORDER BY instant) AS session
    FROM marked)
SELECT turbine_id, min(instant) AS session_start, max(instant) AS session_end, count(*) AS readings
FROM numbered GROUP BY turbine_id, session
"""

STREAM_MODEL_SCORING = f"""
SELECT turbine_id, {DATE_KEY} AS date_key, count(*) AS readings,
    avg(power_output) AS avg_power_output, avg({PREDICTED_POWER}) AS avg_predicted_power,
    {RMSE} AS rmse
FROM turbine_readings, {FLEET_FIT} WHERE turbine_id IS NOT NULL AND {ALL_IN_RANGE}
GROUP BY 1, 2 HAVING date_key IS NOT NULL
"""
