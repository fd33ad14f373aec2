"""DuckDB SQL that is equivalent to the queries in ``updates``.

New surrogate keys are arbitrary unique numbers, so the SQL for fact tables omits them.
"""

from gustline.queries.common_sql import (
    ALL_IN_RANGE,
    CRITICAL_NULL,
    DATE_KEY,
    FIRST_ARRIVALS,
    LATEST_LOAD,
    POWER_IN_RANGE,
    POWER_RANGE,
    READING,
    anomalies_query,
    cleaning_cte,
)

_HISTORY = f"(SELECT * FROM {FIRST_ARRIVALS} WHERE load_date < {LATEST_LOAD})"
_VALID_ARRIVALS = f"(SELECT * FROM {FIRST_ARRIVALS} WHERE NOT {CRITICAL_NULL})"


def _corrected_cte(fact_table: str) -> str:
    return f"""
winners AS (
    SELECT * FROM reading_corrections
    WHERE turbine_id IS NOT NULL AND timestamp IS NOT NULL AND {ALL_IN_RANGE}
    QUALIFY row_number() OVER (
        PARTITION BY turbine_id, timestamp ORDER BY load_date DESC, correction_id DESC) = 1),
corrected AS (
    SELECT record_sid AS old_sid, turbine_id, coalesce(w.wind_speed, f.wind_speed) AS wind_speed,
        coalesce(w.wind_direction, f.wind_direction) AS wind_direction,
        coalesce(w.power_output, f.power_output) AS power_output, timestamp,
        CASE WHEN record_sid IS NULL THEN {DATE_KEY} ELSE f.date_key END AS date_key,
        CASE WHEN record_sid IS NULL THEN 'inserted'
            WHEN correction_id IS NULL THEN 'kept' ELSE 'updated' END AS action
    FROM {fact_table} f FULL JOIN winners w USING (turbine_id, timestamp))"""


_CORRECTED_FACTS_CTE = _corrected_cte("turbine_facts")

WAREHOUSE_INCREMENTAL_RUN_WITHOUT_KEYS = f"""
WITH {cleaning_cte("silver", _VALID_ARRIVALS, per_load=True)}
SELECT turbine_id, wind_speed, wind_direction, power_output, timestamp, {DATE_KEY} AS date_key,
    load_date
FROM silver
"""

SILVER_MERGE_FROZEN_STATS = f"""
WITH {cleaning_cte("frozen", _HISTORY)},
means AS (
    SELECT turbine_id AS id, avg(wind_speed) AS speed, avg(wind_direction) AS direction,
        avg(power_output) AS power
    FROM {_HISTORY} GROUP BY turbine_id),
latest AS (
    SELECT {READING}, min(load_date) < max(load_date) AS known
    FROM turbine_readings GROUP BY {READING} HAVING max(load_date) = {LATEST_LOAD}),
filled AS (
    SELECT timestamp, turbine_id, coalesce(wind_speed, speed) AS wind_speed,
        coalesce(wind_direction, direction) AS wind_direction,
        coalesce(power_output, power) AS power_output, known
    FROM latest LEFT JOIN means ON turbine_id IS NOT DISTINCT FROM id)
SELECT {READING},
    CASE WHEN known THEN 'known'
        WHEN wind_speed BETWEEN a.lower_fence AND a.upper_fence
            AND wind_direction BETWEEN b.lower_fence AND b.upper_fence
            AND power_output BETWEEN c.lower_fence AND c.upper_fence THEN 'merged'
        ELSE 'rejected' END AS outcome
FROM filled, frozen_fence_1 a, frozen_fence_2 b, frozen_fence_3 c
"""

SILVER_REBUILD_CHANGES = f"""
WITH {cleaning_cte("earlier", _HISTORY)}, {cleaning_cte("rebuilt", FIRST_ARRIVALS)},
survivals AS (
    SELECT timestamp, turbine_id, unfilled.*, load_date, 'removed' AS side FROM earlier
    UNION ALL SELECT timestamp, turbine_id, unfilled.*, load_date, 'added' FROM rebuilt)
SELECT {READING}, min(side) AS change, min(load_date) < {LATEST_LOAD} AS from_history
FROM survivals GROUP BY {READING} HAVING count(*) = 1
"""

DAILY_SUMMARY_MERGE = f"""
SELECT turbine_id, {DATE_KEY} AS date_key, count(*) AS readings, {POWER_RANGE},
    CASE {LATEST_LOAD} WHEN min(load_date) THEN 'inserted' WHEN max(load_date) THEN 'updated'
        ELSE 'unchanged' END AS status
FROM {FIRST_ARRIVALS} WHERE turbine_id IS NOT NULL AND {POWER_IN_RANGE} GROUP BY 1, 2
"""

FACT_UPSERT_WITHOUT_KEYS = f"WITH {_CORRECTED_FACTS_CTE} SELECT * FROM corrected"

ANOMALY_REFRESH = f"""
WITH {_CORRECTED_FACTS_CTE},
earlier AS (SELECT record_sid AS old_sid FROM ({anomalies_query("turbine_facts")})),
later AS ({anomalies_query("corrected")})
SELECT old_sid, turbine_id, timestamp, date_key, power_output, 'raised' AS change
FROM later ANTI JOIN earlier USING (old_sid)
UNION ALL
SELECT old_sid, turbine_id, timestamp, date_key, power_output, 'withdrawn'
FROM corrected SEMI JOIN earlier USING (old_sid) ANTI JOIN later USING (old_sid)
"""

WAREHOUSE_DAILY_CYCLE = f"""
WITH {cleaning_cte("silver", _VALID_ARRIVALS, per_load=True)},
loaded AS (
    SELECT record_sid, {READING}, date_key FROM turbine_facts
    UNION ALL SELECT 0, {READING}, {DATE_KEY} FROM silver),
{_corrected_cte("loaded")},
flagged AS (SELECT turbine_id AS id, date_key AS day FROM ({anomalies_query("corrected")}))
SELECT turbine_id, date_key, count(*) AS readings, {POWER_RANGE},
    (SELECT count(*) FROM flagged WHERE id = turbine_id AND day = date_key) AS anomalies
FROM corrected GROUP BY turbine_id, date_key
"""

LOAD_WITHDRAWAL = f"""
WITH worst AS (
    SELECT load_date AS withdrawn FROM turbine_readings GROUP BY 1
    ORDER BY count(*) FILTER ({CRITICAL_NULL}) DESC, 1 LIMIT 1),
judged AS (
    SELECT turbine_id, {DATE_KEY} AS date_key,
        if(bool_or(load_date <> withdrawn), any_value(power_output), NULL) AS power_left
    FROM turbine_readings, worst WHERE turbine_id IS NOT NULL AND {POWER_IN_RANGE}
    GROUP BY {READING})
SELECT turbine_id, date_key, count(*) - count(power_output) AS removed_readings,
    count(power_output) AS readings, {POWER_RANGE},
    CASE 0 WHEN readings THEN 'deleted' WHEN removed_readings THEN 'unchanged' ELSE 'updated' END
        AS status
FROM (SELECT turbine_id, date_key, power_left AS power_output FROM judged) GROUP BY 1, 2
"""
