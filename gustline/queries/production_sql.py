"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``production``."""

from gustline.queries.common_sql import (
    ALL_IN_RANGE,
    CAPACITY_KW,
    NORMALIZED_EVENTS,
    DISTINCT_READINGS,
    HOURLY_MEANS,
    LOCATION,
    POWER_RANGE,
    POWER_STDDEV,
    SPEED_BIN,
    TIME,
)

DAILY_SUMMARY = f"""
SELECT turbine_id, date_key, count(*) AS readings, {POWER_RANGE}, {POWER_STDDEV}
FROM turbine_facts GROUP BY turbine_id, date_key
"""

CALENDAR_ROLLUP = rf"""
WITH dated AS (
    SELECT turbine_id, power_output, try_strptime(date_key, '%Y%m%d') AS date,
        coalesce(nullif(lower(trim(manufacturer, ' ')), ''), 'unknown') AS maker,
        year(date)::INTEGER AS year, quarter(date)::INTEGER AS quarter,
        month(date)::INTEGER AS month
    FROM turbine_facts LEFT JOIN turbine_register USING (turbine_id)
    WHERE regexp_full_match(date_key, '\d{{8}}') AND date IS NOT NULL)
SELECT maker AS manufacturer,
    CASE grouping(year, quarter, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
    year, quarter, month, count(*) AS readings, count(DISTINCT turbine_id) AS turbines,
    {POWER_RANGE}
FROM dated GROUP BY maker, ROLLUP (year, quarter, month)
"""

_HELD_CTE = f"""
timed AS (SELECT *, {TIME} AS instant FROM turbine_facts),
instants AS (
    SELECT turbine_id, instant, arg_max(power_output, record_sid) AS power,
        arg_max({SPEED_BIN}, record_sid) AS speed_bin
    FROM timed WHERE instant IS NOT NULL GROUP BY turbine_id, instant),
held AS (
    SELECT turbine_id, instant::DATE AS date, power, speed_bin,
        (epoch_us(least(lead(instant) OVER (PARTITION BY turbine_id ORDER BY instant),
            instant + INTERVAL 1 HOUR, instant::DATE + INTERVAL 1 DAY)) - epoch_us(instant))
            / 3.6e9 AS held_hours
    FROM instants)"""

DAILY_ENERGY = f"""
WITH {_HELD_CTE},
totals AS (
    SELECT turbine_id, date, sum(held_hours) AS covered_hours, sum(power * held_hours) AS energy_kwh
    FROM held GROUP BY turbine_id, date)
SELECT totals.*, nullif({CAPACITY_KW}, 0) AS capacity_kw,
    energy_kwh / (capacity_kw * covered_hours) AS capacity_factor
FROM totals LEFT JOIN turbine_register USING (turbine_id)
"""

WIND_ROSE = f"""
WITH used AS (
    SELECT {LOCATION} AS farm, floor((wind_direction + 15) / 30)::INTEGER % 12 AS sector,
        wind_speed, power_output
    FROM {DISTINCT_READINGS} LEFT JOIN turbine_register USING (turbine_id)
    WHERE turbine_id IS NOT NULL AND {ALL_IN_RANGE})
SELECT farm AS location, sector, count(*) AS readings,
    count(*) / sum(count(*)) OVER (PARTITION BY farm) AS share,
    avg(wind_speed) AS avg_wind_speed, avg(power_output) AS avg_power_output
FROM used GROUP BY farm, sector
"""

POWER_CURVE = f"""
SELECT turbine_id, {SPEED_BIN} AS speed_bin, count(*) AS readings,
    avg(power_output) AS avg_power_output,
    list_sort(list(power_output))[ceil(count(*) / 2)::BIGINT] AS median_power_output,
    {POWER_STDDEV}
FROM turbine_facts GROUP BY 1, 2
"""

POWER_CURVE_UNTIL_STABLE = f"""
WITH RECURSIVE trimmed AS (
    SELECT turbine_id, {SPEED_BIN} AS speed_bin, count(*) AS readings, 0 AS passes,
        list_sort(list(power_output)) AS powers
    FROM turbine_facts GROUP BY 1, 2
    UNION ALL
    SELECT turbine_id, speed_bin, readings, passes + 1, inside
    FROM (
        SELECT *, powers[ceil(len(powers) / 4)::BIGINT] AS q1,
            powers[ceil(3 * len(powers) / 4)::BIGINT] AS q3,
            [p FOR p IN powers IF p BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)] AS inside
        FROM trimmed)
    WHERE len(inside) < len(powers))
SELECT turbine_id, speed_bin, readings, len(powers) AS kept, passes,
    list_min(powers) AS min_power_output, list_max(powers) AS max_power_output,
    list_avg(powers) AS avg_power_output
FROM trimmed QUALIFY passes = max(passes) OVER (PARTITION BY turbine_id, speed_bin)
"""

TURBINE_PERFORMANCE_RATIO = f"""
WITH typed AS (
    SELECT turbine_id, {SPEED_BIN} AS speed_bin, power_output,
        nullif(lower(trim(manufacturer, ' ')), '') AS maker, round({CAPACITY_KW}) AS rated_kw
    FROM turbine_facts JOIN turbine_register USING (turbine_id)),
expected AS (
    SELECT own.turbine_id, speed_bin, avg(other.power_output) AS expected_power
    FROM (SELECT DISTINCT turbine_id, speed_bin, maker, rated_kw FROM typed) own
    JOIN typed other USING (speed_bin, maker, rated_kw)
    WHERE other.turbine_id <> own.turbine_id GROUP BY own.turbine_id, speed_bin)
SELECT turbine_id, count(*) AS readings, avg(power_output) AS avg_power_output,
    avg(expected_power) AS avg_expected_power,
    CASE WHEN avg_expected_power > 0 THEN avg_power_output / avg_expected_power END
        AS performance_ratio
FROM typed JOIN expected USING (turbine_id, speed_bin) GROUP BY turbine_id
"""

LOW_POWER_EPISODES = f"""
WITH timed AS (SELECT *, {TIME} AS instant, power_output < 100 AS low FROM turbine_facts),
marked AS (
    SELECT *, NOT coalesce(low AND lag(low) OVER turbine
        AND instant <= lag(instant) OVER turbine + INTERVAL 2 HOUR, false) AS opens
    FROM timed WHERE instant IS NOT NULL
    WINDOW turbine AS (PARTITION BY turbine_id ORDER BY instant, record_sid)),
numbered AS (
    SELECT *, sum(opens::INTEGER)
        OVER (PARTITION BY turbine_id ORDER BY instant, record_sid) AS episode
    FROM marked)
SELECT min(record_sid) FILTER (opens) AS first_sid, turbine_id, min(instant) AS episode_start,
    max(instant) AS episode_end, count(*) AS readings, avg(wind_speed) AS avg_wind_speed,
    max(wind_speed) AS max_wind_speed
FROM numbered WHERE low GROUP BY turbine_id, episode HAVING count(*) >= 3
"""

DOWNTIME_LOSSES = f"""
WITH {_HELD_CTE},
typed AS (
    SELECT turbine_id, {SPEED_BIN} AS speed_bin,
        if(power_output > 0, power_output, NULL) AS running,
        nullif(lower(trim(manufacturer, ' ')), '') || '/' || round({CAPACITY_KW}) AS make
    FROM turbine_facts LEFT JOIN turbine_register USING (turbine_id)),
usable AS (
    SELECT DISTINCT turbine_id, speed_bin,
        CASE WHEN count(running) OVER own >= 3 THEN avg(running) OVER own
            WHEN make IS NOT NULL AND count(running) OVER alike >= 3 THEN avg(running) OVER alike
            ELSE avg(running) OVER (PARTITION BY speed_bin) END AS usual
    FROM typed WINDOW own AS (PARTITION BY turbine_id, speed_bin),
        alike AS (PARTITION BY make, speed_bin)
    QUALIFY usual >= 100)
SELECT turbine_id, date, coalesce(sum(held_hours) FILTER (usual > 0), 0) AS windy_hours,
    coalesce(sum(held_hours) FILTER (usual > 0 AND power <= 0), 0) AS down_hours,
    coalesce(sum(held_hours * usual) FILTER (power <= 0), 0) AS lost_kwh,
    1 - down_hours / nullif(windy_hours, 0) AS availability
FROM held LEFT JOIN usable USING (turbine_id, speed_bin) GROUP BY turbine_id, date
"""

WIND_VANE_OFFSETS = f"""
WITH daily AS (
    SELECT turbine_id, {LOCATION} AS farm, date_key, avg(sin(radians(wind_direction))) AS x,
        avg(cos(radians(wind_direction))) AS y
    FROM turbine_facts JOIN turbine_register USING (turbine_id) GROUP BY 1, 2, 3),
compared AS (
    SELECT own.turbine_id, farm, atan2(own.x, own.y) - atan2(avg(peer.x), avg(peer.y)) AS turn,
        sqrt((own.x ** 2 + own.y ** 2) * (avg(peer.x) ** 2 + avg(peer.y) ** 2)) AS weight
    FROM daily own JOIN daily peer USING (farm, date_key)
    WHERE farm <> 'unknown' AND peer.turbine_id <> own.turbine_id
    GROUP BY own.turbine_id, farm, date_key, own.x, own.y HAVING count(*) >= 2)
SELECT turbine_id, farm AS location, count(*) AS days,
    degrees(atan2(sum(weight * sin(turn)), sum(weight * cos(turn)))) AS offset_degrees,
    sqrt(sum(weight * sin(turn)) ** 2 + sum(weight * cos(turn)) ** 2) / sum(weight) AS steadiness
FROM compared GROUP BY turbine_id, farm
"""

POWER_RAMPS = f"""
WITH ramps AS (
    SELECT {LOCATION} AS farm, later.hour_start, count(*) AS turbines,
        sum(earlier.power_output) AS power_before, sum(later.power_output) AS power_after,
        round(power_after - power_before, 6) AS ramp_kw,
        if(ramp_kw > 0, 'rise', 'fall') AS direction
    FROM {HOURLY_MEANS} later JOIN {HOURLY_MEANS} earlier USING (turbine_id)
    JOIN turbine_register USING (turbine_id)
    WHERE earlier.hour_start + INTERVAL 1 HOUR = later.hour_start GROUP BY 1, 2)
SELECT farm AS location, direction,
    row_number() OVER (PARTITION BY farm, direction ORDER BY abs(ramp_kw) DESC, hour_start)::INTEGER
        AS place,
    hour_start, turbines, power_before, power_after, ramp_kw
FROM ramps WHERE farm <> 'unknown' AND ramp_kw <> 0 QUALIFY place <= 10
"""

TURBINE_RELIABILITY = f"""
WITH faults AS (SELECT * FROM {NORMALIZED_EVENTS} WHERE cause = 'fault'),
beginnings AS (
    SELECT DISTINCT turbine_id, started_at AS began FROM faults own WHERE NOT EXISTS (
        FROM faults other WHERE other.turbine_id = own.turbine_id
            AND other.started_at < own.started_at
            AND coalesce(other.ended_at >= own.started_at, true))),
outages AS (
    SELECT faults.turbine_id, began, count(*) AS alarms,
        if(count(ended_at) = count(*), max(ended_at), NULL) AS ended,
        first(alarm_code ORDER BY started_at, event_id) AS first_alarm
    FROM faults ASOF JOIN beginnings
        ON faults.turbine_id = beginnings.turbine_id AND started_at >= began
    GROUP BY 1, 2),
compared AS (
    SELECT *, lead(began) OVER (PARTITION BY turbine_id ORDER BY began) AS next_began,
        count(first_alarm) OVER (PARTITION BY turbine_id, first_alarm) AS frequency
    FROM outages)
SELECT turbine_id, sum(alarms)::BIGINT AS alarms, count(*) AS outages,
    bool_or(ended IS NULL) AS still_open,
    avg(epoch_us(ended) - epoch_us(began)) / 3.6e9 AS mean_repair_hours,
    avg(epoch_us(next_began) - epoch_us(ended)) / 3.6e9 AS mean_hours_between,
    first(first_alarm ORDER BY frequency DESC, first_alarm) AS main_alarm_code
FROM compared GROUP BY turbine_id
"""
