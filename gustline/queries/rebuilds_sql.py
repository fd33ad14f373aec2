"""DuckDB SQL equivalents of the queries in ``rebuilds``.

Surrogate keys are arbitrary unique numbers, so the SQL for fact tables omits them.
"""

from gustline.queries.common_sql import (
    CRITICAL_NULL,
    CSV_RECORDS_CTE,
    DATE_KEY,
    DAY,
    POWER_RANGE,
    READING,
    SILVER_CTE,
    anomalies_query,
    cleaning_cte,
)

_VALIDATED_BRONZE_CTE = f"""{CSV_RECORDS_CTE},
feed AS (SELECT {READING} FROM records WHERE source = 'reading_files'),
gate AS (SELECT count(*) = 0 AS accepted FROM feed WHERE {CRITICAL_NULL}),
bronze AS (SELECT feed.* FROM feed, gate WHERE accepted)"""
_DISTINCT_BRONZE = "(SELECT DISTINCT * FROM bronze)"
_FACT_CTE = f"""
fact AS (
    SELECT turbine_id, wind_speed, wind_direction, power_output, timestamp, {DATE_KEY} AS date_key
    FROM silver)"""

WAREHOUSE_BUILD_WITHOUT_KEYS = f"""
WITH {_VALIDATED_BRONZE_CTE}, {cleaning_cte("silver", _DISTINCT_BRONZE)}, {_FACT_CTE} SELECT * FROM fact
"""

SILVER_BUILD = f"WITH {SILVER_CTE} SELECT {READING} FROM silver"

GOLD_STAR_BUILD_WITHOUT_KEYS = f"""
WITH {SILVER_CTE}, {_FACT_CTE}
SELECT *, {DAY} AS date, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
    day(date)::INTEGER AS day, (dayofweek(date) + 1)::INTEGER AS day_of_week,
    quarter(date)::INTEGER AS quarter,
    'unknown' AS location, 'unknown' AS manufacturer, 'unknown' AS capacity
FROM fact
"""

STATS_REFRESH = f"""
SELECT turbine_id, date_key, {POWER_RANGE},
    count(*) FILTER (record_sid IN (SELECT record_sid FROM ({anomalies_query("turbine_facts")})))
        AS anomalies
FROM turbine_facts GROUP BY turbine_id, date_key
"""

EXPLORATION_RUN = f"""
WITH {_VALIDATED_BRONZE_CTE}, {cleaning_cte("silver", _DISTINCT_BRONZE, ("power_output",))},
{_FACT_CTE},
anomalies AS ({anomalies_query("fact")})
SELECT t.turbine_id, count(f.turbine_id) AS fact_rows,
    count(DISTINCT coalesce(date_key, '')) FILTER (f.turbine_id IS NOT NULL) AS summary_rows,
    (SELECT count(*) FROM anomalies a WHERE a.turbine_id = t.turbine_id) AS anomaly_rows,
    avg(power_output) AS avg_power_output
FROM (SELECT DISTINCT turbine_id FROM bronze) t LEFT JOIN fact f ON f.turbine_id = t.turbine_id
GROUP BY t.turbine_id
"""

FULL_REFRESH_WITH_RESTART = f"""
WITH {_VALIDATED_BRONZE_CTE}, {cleaning_cte("silver", _DISTINCT_BRONZE)}, {_FACT_CTE},
sizes AS (
    SELECT 'bronze' AS table_name, count(*) AS row_count FROM bronze
    UNION ALL SELECT 'silver', count(*) FROM silver
    UNION ALL SELECT 'fact', count(*) FROM fact
    UNION ALL SELECT 'dim_time', count(*) FROM (SELECT DISTINCT date_key FROM fact)
    UNION ALL SELECT 'dim_turbine', count(DISTINCT turbine_id) FROM fact
    UNION ALL SELECT 'daily_summary', count(*) FROM (SELECT DISTINCT turbine_id, date_key FROM fact)
    UNION ALL SELECT 'anomalies', count(*) FROM ({anomalies_query("fact")}))
SELECT sizes.* FROM sizes, gate WHERE accepted
"""

FAILED_REBUILD_RECOVERY = f"""
WITH {CSV_RECORDS_CTE},
today AS (SELECT * FROM records WHERE source = 'reading_files'),
yesterday AS (SELECT * FROM today WHERE load_date < (SELECT max(load_date) FROM reading_files)),
{cleaning_cte("earlier", f"(SELECT DISTINCT {READING} FROM yesterday)")},
{cleaning_cte("later", f"(SELECT DISTINCT {READING} FROM today)")},
gates AS (
    SELECT NOT EXISTS (FROM yesterday WHERE {CRITICAL_NULL}) AS first_accepted,
        NOT EXISTS (FROM today WHERE {CRITICAL_NULL}) AS retry_accepted),
stored AS (
    SELECT run_no, {READING} FROM earlier, gates, (VALUES (1), (2), (3)) runs (run_no)
    WHERE first_accepted AND (run_no < 3 OR NOT retry_accepted)
    UNION ALL SELECT 3, {READING} FROM later, gates WHERE retry_accepted),
sizes AS (
    SELECT run_no, count(DISTINCT turbine_id) AS dim_turbine_rows,
        count(DISTINCT coalesce({DATE_KEY}, '')) AS dim_time_rows
    FROM stored GROUP BY run_no)
SELECT run_no, turbine_id, count(*) AS fact_rows, avg(power_output) AS avg_power_output,
    dim_turbine_rows, dim_time_rows
FROM stored JOIN sizes USING (run_no) GROUP BY ALL
"""
