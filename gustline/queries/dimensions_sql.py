"""DuckDB reference SQL for the queries in ``dimensions``."""

from gustline.queries.common_sql import DAY, DISTINCT_READINGS, TIME


def _format_per_attribute(template: str) -> str:
    return ", ".join(
        template.format(a=name) for name in ("location", "manufacturer", "capacity")
    )


_NORMALIZED_ATTRIBUTES = _format_per_attribute("nullif(trim({a}, ' '), '') AS {a}")
_REGISTER_AND_EDITS_CTE = f"""
listed AS (SELECT turbine_id, {_NORMALIZED_ATTRIBUTES} FROM turbine_register),
edits AS (
    SELECT DISTINCT change_id, turbine_id, changed_at, {_NORMALIZED_ATTRIBUTES}
    FROM register_changes WHERE turbine_id IS NOT NULL AND changed_at IS NOT NULL)"""
_LATEST_VALUES = _format_per_attribute(
    """coalesce(arg_max(e.{a}, (e.changed_at, e.change_id)) FILTER (e.{a} IS NOT NULL),
        any_value(l.{a}), 'unknown') AS {a}"""
)

TIME_DIMENSION = f"""
SELECT strftime(date, '%Y%m%d') AS date_key, date, year(date)::INTEGER AS year,
    month(date)::INTEGER AS month, day(date)::INTEGER AS day,
    (dayofweek(date) + 1)::INTEGER AS day_of_week, quarter(date)::INTEGER AS quarter
FROM (SELECT DISTINCT {DAY} AS date FROM turbine_readings)
"""

TURBINE_DIMENSION = f"""
WITH {_REGISTER_AND_EDITS_CTE}
SELECT turbine_id, {_format_per_attribute("coalesce({a}, 'unknown') AS {a}")}
FROM (SELECT DISTINCT turbine_id FROM turbine_readings WHERE turbine_id IS NOT NULL)
LEFT JOIN listed USING (turbine_id)
"""

STABLE_RECORD_KEYS = f"""
SELECT row_number() OVER (
        ORDER BY turbine_id NULLS FIRST, timestamp NULLS FIRST, wind_speed NULLS FIRST,
            wind_direction NULLS FIRST, power_output NULLS FIRST) AS record_sid, *
FROM {DISTINCT_READINGS}
"""

FACT_PREVIEW = "SELECT * FROM turbine_facts ORDER BY record_sid LIMIT 20"

TURBINE_DIMENSION_UPSERT = f"""
WITH {_REGISTER_AND_EDITS_CTE}
SELECT turbine_id, {_LATEST_VALUES}, count(change_id) AS changes,
    max(changed_at) AS last_changed_at
FROM listed l FULL JOIN edits e USING (turbine_id) GROUP BY turbine_id
"""

TURBINE_DIMENSION_HISTORY = f"""
WITH {_REGISTER_AND_EDITS_CTE},
instants AS (
    SELECT turbine_id, changed_at AS valid_from FROM edits
    UNION SELECT turbine_id, NULL FROM listed),
states AS (
    SELECT i.turbine_id, valid_from, {_LATEST_VALUES}
    FROM instants i LEFT JOIN listed l ON l.turbine_id = i.turbine_id
    LEFT JOIN edits e ON e.turbine_id = i.turbine_id AND e.changed_at <= valid_from
    GROUP BY i.turbine_id, valid_from),
starts AS (
    SELECT * FROM states
    QUALIFY [location, manufacturer, capacity] IS DISTINCT FROM
        lag([location, manufacturer, capacity])
            OVER (PARTITION BY turbine_id ORDER BY valid_from NULLS FIRST))
SELECT turbine_id, (row_number() OVER turbine)::INTEGER AS version, location, manufacturer,
    capacity, valid_from, lead(valid_from) OVER turbine AS valid_to
FROM starts WINDOW turbine AS (PARTITION BY turbine_id ORDER BY valid_from NULLS FIRST)
"""

FACTS_WITH_REGISTER_AS_OF = f"""
WITH {_REGISTER_AND_EDITS_CTE}, timed AS (SELECT *, {TIME} AS instant FROM turbine_facts)
SELECT record_sid, f.turbine_id, power_output, {_LATEST_VALUES}
FROM timed f LEFT JOIN listed l ON l.turbine_id = f.turbine_id
LEFT JOIN edits e ON e.turbine_id = f.turbine_id AND e.changed_at <= f.instant
GROUP BY record_sid, f.turbine_id, power_output
"""
