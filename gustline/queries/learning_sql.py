"""DuckDB SQL equivalents of the queries in ``learning`` that have a closed-form solution."""

from gustline.queries.common_sql import (
    FLEET_FIT,
    IS_TRAINING_ROW,
    MAE,
    PREDICTED_POWER,
    RMSE,
    TRAINING_FACTS,
    least_squares_query,
)

_SUBSET = f"CASE WHEN {IS_TRAINING_ROW} THEN 'train' ELSE 'test' END AS subset"

TRAINING_EXAMPLES = f"""
SELECT record_sid, [wind_speed, wind_direction] AS features, power_output,
    (power_output < 100)::INTEGER AS label, {_SUBSET}
FROM turbine_facts
"""

POWER_PREDICTIONS = f"""
SELECT record_sid, wind_speed, wind_direction, power_output, {PREDICTED_POWER} AS prediction
FROM turbine_facts, {FLEET_FIT} WHERE NOT {IS_TRAINING_ROW}
"""

REGRESSION_METRICS = f"""
SELECT {_SUBSET}, count(*) AS readings, {RMSE} AS rmse, {MAE} AS mae,
    CASE WHEN min(power_output) < max(power_output)
        THEN 1 - rmse * rmse / var_pop(power_output) END AS r2
FROM turbine_facts, {FLEET_FIT} GROUP BY 1
"""

PER_TURBINE_REGRESSION = f"""
WITH fits AS (
    SELECT turbine_id, intercept, speed_coef, direction_coef
    FROM ({least_squares_query(TRAINING_FACTS, "turbine_id,")})
    WHERE train_rows >= 10 AND ss > 0 AND dd > 0 AND sd * sd / (ss * dd) <= 0.999999)
SELECT turbine_id, count(*) FILTER ({IS_TRAINING_ROW}) AS train_rows,
    count(*) FILTER (NOT {IS_TRAINING_ROW}) AS test_rows, intercept, speed_coef, direction_coef,
    sqrt(avg(pow({PREDICTED_POWER} - power_output, 2)) FILTER (NOT {IS_TRAINING_ROW})) AS test_rmse
FROM turbine_facts LEFT JOIN fits USING (turbine_id)
GROUP BY turbine_id, intercept, speed_coef, direction_coef
"""

REGRESSION_BACKTEST = f"""
WITH pasts AS (
    SELECT test_day, wind_speed, wind_direction, power_output
    FROM (SELECT DISTINCT date_key AS test_day FROM turbine_facts)
    JOIN turbine_facts ON date_key < test_day)
SELECT date_key, train_rows, count(*) AS test_rows, {RMSE} AS rmse, {MAE} AS mae
FROM turbine_facts JOIN ({least_squares_query("pasts", "test_day,")}) ON date_key = test_day
WHERE train_rows >= 100 GROUP BY date_key, train_rows
"""

FEATURE_DRIFT = """
WITH measured AS (
    SELECT load_date, unnest(['wind_speed', 'wind_direction', 'power_output']) AS measure,
        unnest([wind_speed, wind_direction, power_output]) AS x, unnest([100, 360, 5000]) AS top
    FROM (SELECT * FROM turbine_readings UNION ALL BY NAME SELECT * FROM turbine_facts)),
counted AS (
    SELECT load_date, measure, x, count(*) AS n FROM measured WHERE x BETWEEN 0 AND top
    GROUP BY ALL),
both_sides AS (
    SELECT load_date, measure, x, n AS own, 0 AS base FROM counted WHERE load_date IS NOT NULL
    UNION ALL
    SELECT loads.load_date, measure, x, 0, n
    FROM counted, (SELECT DISTINCT load_date FROM turbine_readings) loads
    WHERE counted.load_date IS NULL),
shares AS (
    SELECT load_date, measure, own,
        sum(own) OVER upto / nullif(sum(own) OVER whole, 0)
            - sum(base) OVER upto / nullif(sum(base) OVER whole, 0) AS gap
    FROM both_sides
    WINDOW whole AS (PARTITION BY load_date, measure),
        upto AS (PARTITION BY load_date, measure ORDER BY x))
SELECT load_date, measure, sum(own)::BIGINT AS readings, max(abs(gap)) AS distance
FROM shares GROUP BY load_date, measure HAVING readings > 0
"""
