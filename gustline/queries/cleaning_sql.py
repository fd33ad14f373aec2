"""DuckDB reference SQL for the exact (non-approximate) queries in ``cleaning``."""

from gustline.queries.common_sql import (
    DISTINCT_READINGS,
    POWER_IN_RANGE,
    READING,
    SILVER_CTE,
    TIME,
    cleaning_cte,
    quartiles_query,
)

DEDUPE_ROWS = f"SELECT * FROM {DISTINCT_READINGS}"

IMPUTE_TURBINE_MEAN = f"""
WITH {SILVER_CTE}
SELECT {READING},
    (unfilled.wind_speed IS NULL AND wind_speed IS NOT NULL)::INTEGER
    + (unfilled.wind_direction IS NULL AND wind_direction IS NOT NULL)::INTEGER
    + (unfilled.power_output IS NULL AND power_output IS NOT NULL)::INTEGER AS filled_measures
FROM silver_0
"""

IMPUTE_INVALID_AS_MISSING = f"""
WITH masked AS (
    SELECT timestamp, turbine_id,
        CASE WHEN wind_speed BETWEEN 0 AND 100 THEN wind_speed END AS speed,
        CASE WHEN wind_direction BETWEEN 0 AND 360 THEN wind_direction END AS direction,
        CASE WHEN {POWER_IN_RANGE} THEN power_output END AS power
    FROM {DISTINCT_READINGS}),
means AS (
    SELECT turbine_id, avg(speed) AS mean_speed, avg(power) AS mean_power,
        avg(sin(radians(direction))) AS east, avg(cos(radians(direction))) AS north
    FROM masked GROUP BY turbine_id)
SELECT timestamp, turbine_id, coalesce(speed, mean_speed) AS wind_speed,
    coalesce(direction, CASE WHEN sqrt(east * east + north * north) >= 1e-9
        THEN (degrees(atan2(east, north)) + 360) % 360 END) AS wind_direction,
    coalesce(power, mean_power) AS power_output,
    (speed IS NULL)::INTEGER + (direction IS NULL)::INTEGER + (power IS NULL)::INTEGER
        AS invalid_measures
FROM masked JOIN means USING (turbine_id)
"""

IQR_FENCES = f"WITH {SILVER_CTE}" + "UNION ALL".join(
    f"""
    SELECT {round_no} AS round_no, '{measure}' AS measure,
        (SELECT count(*) FROM silver_{round_no - 1}) AS rows_in, q1, q3, lower_fence, upper_fence,
        (SELECT count(*) FROM silver_{round_no}) AS rows_kept
    FROM silver_fence_{round_no}
    """
    for round_no, measure in enumerate(
        ("wind_speed", "wind_direction", "power_output"), start=1
    )
)

IQR_FILTER_POWER_ONLY = f"""
WITH {cleaning_cte("kept", DISTINCT_READINGS, ("power_output",))} SELECT {READING} FROM kept
"""

TURBINE_IQR_OUTLIERS = f"""
WITH used AS (
    SELECT * FROM {DISTINCT_READINGS} WHERE turbine_id IS NOT NULL AND isfinite(power_output)),
own AS ({quartiles_query("used", "power_output", "turbine_id,")}),
fleet AS ({quartiles_query("used", "power_output")})
SELECT turbine_id, timestamp, power_output, own.lower_fence, own.upper_fence,
    power_output NOT BETWEEN own.lower_fence AND own.upper_fence AS turbine_outlier,
    power_output NOT BETWEEN fleet.lower_fence AND fleet.upper_fence AS fleet_outlier
FROM used JOIN own USING (turbine_id), fleet WHERE turbine_outlier OR fleet_outlier
"""

CLEANING_FUNNEL = f"""
WITH {SILVER_CTE},
stages AS (
    SELECT turbine_id, 'bronze' AS stage FROM turbine_readings
    UNION ALL SELECT turbine_id, 'gap' FROM {DISTINCT_READINGS}
        WHERE wind_speed IS NULL OR wind_direction IS NULL OR power_output IS NULL
    UNION ALL SELECT turbine_id, 'distinct' FROM silver_0
    UNION ALL SELECT turbine_id, 'speed' FROM silver_1
    UNION ALL SELECT turbine_id, 'direction' FROM silver_2
    UNION ALL SELECT turbine_id, 'power' FROM silver_3)
SELECT turbine_id, count(*) FILTER (stage = 'bronze') AS bronze_rows,
    bronze_rows - count(*) FILTER (stage = 'distinct') AS duplicate_rows,
    count(*) FILTER (stage = 'gap') AS gap_rows,
    count(*) FILTER (stage = 'distinct') - count(*) FILTER (stage = 'speed') AS dropped_speed,
    count(*) FILTER (stage = 'speed') - count(*) FILTER (stage = 'direction') AS dropped_direction,
    count(*) FILTER (stage = 'direction') - count(*) FILTER (stage = 'power') AS dropped_power,
    count(*) FILTER (stage = 'power') AS silver_rows
FROM stages GROUP BY turbine_id
"""

HOURLY_RESAMPLE = f"""
WITH hourly AS (
    SELECT turbine_id, date_trunc('hour', {TIME}) AS hour_start, count(*) AS readings,
        avg(power_output) AS mean_power
    FROM {DISTINCT_READINGS} WHERE turbine_id IS NOT NULL AND {POWER_IN_RANGE}
    GROUP BY 1, 2 HAVING hour_start IS NOT NULL),
paired AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER turbine) AS distance,
        lead(mean_power) OVER turbine AS next_power
    FROM hourly WINDOW turbine AS (PARTITION BY turbine_id ORDER BY hour_start))
SELECT turbine_id, hour_start, readings, mean_power AS power_output FROM hourly
UNION ALL
SELECT turbine_id, hour_start + to_hours(ahead), 0,
    mean_power + (next_power - mean_power) * ahead / distance
FROM paired, range(1, 7) steps(ahead) WHERE ahead < distance AND distance <= 7
"""
