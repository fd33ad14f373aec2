"""DuckDB reference SQL for the queries in ``anomalies``."""

from gustline.queries.common_sql import (
    NORMALIZED_EVENTS,
    DATE_KEY,
    IS_ANOMALY,
    LOCATION,
    POWER_STDDEV,
    SILVER_CTE,
    TIME,
    anomalies_query,
)

FACTS_WITH_DAILY_STATS = f"""
SELECT record_sid, turbine_id, date_key, power_output, day_readings, mean_power_output,
    stddev_power_output
FROM turbine_facts JOIN (
    SELECT turbine_id, date_key, count(*) AS day_readings, avg(power_output) AS mean_power_output,
        {POWER_STDDEV}
    FROM turbine_facts GROUP BY turbine_id, date_key) USING (turbine_id, date_key)
"""

SIGMA_ANOMALIES = f"""
SELECT turbine_id, date_key, power_output, mean_power_output, stddev_power_output
FROM ({anomalies_query("turbine_facts")})
"""

RAW_TO_ANOMALIES = f"""
WITH {SILVER_CTE}, facts AS (SELECT *, {DATE_KEY} AS date_key FROM silver)
SELECT turbine_id, date_key, timestamp, power_output, mean_power_output, stddev_power_output
FROM ({anomalies_query("facts")})
"""

_CLIPPING_PASSES = range(1, 6)
_CLIPPING_CTE = ",".join(f"""
    removed_{n} AS MATERIALIZED (SELECT {n} AS round_no, * FROM ({anomalies_query(f"left_{n - 1}")})),
    left_{n} AS MATERIALIZED (SELECT * FROM left_{n - 1} ANTI JOIN removed_{n} USING (record_sid))
    """ for n in _CLIPPING_PASSES)
SIGMA_CLIPPING = f"""
WITH left_0 AS (SELECT * FROM turbine_facts), {_CLIPPING_CTE}
SELECT record_sid, turbine_id, date_key, power_output, round_no, mean_power_output,
    stddev_power_output
FROM ({" UNION ALL ".join(f"SELECT * FROM removed_{n}" for n in _CLIPPING_PASSES)})
"""

TRAILING_DAY_ANOMALIES = f"""
WITH timed AS (SELECT *, {TIME} AS instant FROM turbine_facts),
judged AS (
    SELECT record_sid, turbine_id, power_output, count(*) OVER past AS baseline_rows,
        avg(power_output) OVER past AS mean_power_output,
        stddev_samp(power_output) OVER past AS stddev_power_output,
        min(power_output) OVER past < max(power_output) OVER past AS varies
    FROM timed WHERE instant IS NOT NULL
    WINDOW past AS (
        PARTITION BY turbine_id ORDER BY instant
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT * EXCLUDE (varies) FROM judged WHERE baseline_rows >= 6 AND varies AND {IS_ANOMALY}
"""

PEER_TURBINE_ANOMALIES = f"""
WITH daily AS (
    SELECT turbine_id, date_key, {LOCATION} AS farm,
        CASE WHEN min(power_output) = max(power_output) THEN min(power_output)
            ELSE avg(power_output) END AS mean_power
    FROM turbine_facts JOIN turbine_register USING (turbine_id) GROUP BY 1, 2, 3)
SELECT own.turbine_id, date_key, farm AS location, own.mean_power AS avg_power_output,
    count(*) AS peers, avg(peer.mean_power) AS peer_mean,
    stddev_samp(peer.mean_power) AS peer_stddev
FROM daily own JOIN daily peer USING (farm, date_key)
WHERE farm <> 'unknown' AND peer.turbine_id <> own.turbine_id
GROUP BY 1, 2, 3, 4
HAVING peers >= 4 AND min(peer.mean_power) < max(peer.mean_power)
    AND abs(own.mean_power - peer_mean) > 2 * peer_stddev
"""

ANOMALY_RANKING = f"""
WITH found AS (
    SELECT turbine_id, count(*) AS anomalies,
        count(*) FILTER (power_output < mean_power_output) AS low_anomalies
    FROM ({anomalies_query("turbine_facts")}) GROUP BY turbine_id),
dated AS (SELECT turbine_id, count(date_key) AS readings FROM turbine_facts GROUP BY turbine_id),
rates AS (
    SELECT {LOCATION} AS farm, turbine_id, readings, anomalies, low_anomalies,
        anomalies / readings AS anomaly_rate
    FROM found JOIN dated USING (turbine_id) LEFT JOIN turbine_register USING (turbine_id))
SELECT farm AS location,
    (row_number() OVER (PARTITION BY farm ORDER BY anomaly_rate DESC, turbine_id))::INTEGER
        AS place,
    * EXCLUDE (farm)
FROM rates QUALIFY place <= 3
"""

ANOMALY_CONFIRMATION = f"""
WITH timed AS (
    SELECT record_sid, turbine_id, {TIME} AS instant,
        record_sid IN (SELECT record_sid FROM ({anomalies_query("turbine_facts")})) AS odd
    FROM turbine_facts WHERE instant IS NOT NULL),
matches AS (
    SELECT record_sid, odd, event_id, cause,
        (epoch_us(instant) - epoch_us(started_at)) / 1e6 AS delay
    FROM timed LEFT JOIN {NORMALIZED_EVENTS} e ON e.turbine_id = timed.turbine_id
        AND instant >= started_at AND instant < coalesce(ended_at, 'infinity')),
by_event AS (SELECT cause, min(delay) FILTER (odd) AS delay FROM matches GROUP BY cause, event_id)
SELECT cause, count(DISTINCT record_sid) AS readings,
    count(DISTINCT record_sid) FILTER (odd) AS anomalies,
    anomalies / (SELECT nullif(count(*), 0) FROM timed WHERE odd) AS anomaly_share,
    count(DISTINCT event_id) AS events, count(DISTINCT event_id) FILTER (odd) AS detected_events,
    (SELECT avg(delay) FROM by_event WHERE by_event.cause = matches.cause) AS avg_delay_seconds
FROM matches GROUP BY cause
"""
