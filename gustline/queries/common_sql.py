"""DuckDB SQL fragments shared by the reference queries.

The SQL favors simplicity, using full-table windows and all-pairs joins. It is a reference
implementation for tests on small datasets and is not meant to run at scale. Constants ending in
``_CTE`` hold one or more common table expressions to be placed after ``WITH``.
"""

READING = "timestamp, turbine_id, wind_speed, wind_direction, power_output"

_DATE_PATTERN = r"'^[[:space:]]*(\d{4})-?(\d\d?)?-?(\d\d?)?'"
DAY = rf"""(CASE
    WHEN regexp_matches(
        timestamp, '^[[:space:]]*\d{{4}}(-\d\d?-\d\d?[ T]|(-\d\d?){{0,2}}[[:space:]]*$)'
    ) THEN try_cast(
        nullif(regexp_extract(timestamp, {_DATE_PATTERN}, 1), '0000')
        || '-' || coalesce(nullif(regexp_extract(timestamp, {_DATE_PATTERN}, 2), ''), '1')
        || '-' || coalesce(nullif(regexp_extract(timestamp, {_DATE_PATTERN}, 3), ''), '1')
        AS DATE)
    END)"""
DATE_KEY = f"strftime({DAY}, '%Y%m%d')"
TIME = rf"""(CASE WHEN {DAY} IS NOT NULL THEN try_cast(regexp_extract(
    timestamp,
    '^[[:space:]]*(\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?)'
    || '(Z|[+-]\d\d:\d\d)?[[:space:]]*$', 1) AS TIMESTAMP) END)"""

CRITICAL_NULL = "(timestamp IS NULL OR turbine_id IS NULL OR power_output IS NULL)"
POWER_IN_RANGE = "power_output BETWEEN 0 AND 5000"
ALL_IN_RANGE = f"(wind_speed BETWEEN 0 AND 100 AND wind_direction BETWEEN 0 AND 360 AND {POWER_IN_RANGE})"
OUT_OF_RANGE = f"coalesce(NOT {ALL_IN_RANGE}, false)"
HAS_NAN = (
    "coalesce(isnan(wind_speed) OR isnan(wind_direction) OR isnan(power_output), false)"
)
CHECK_COUNTS = f"""
    count(*) - count(DISTINCT ({READING})) AS duplicate_rows,
    count(*) FILTER ({CRITICAL_NULL}) AS critical_null_rows,
    count(*) FILTER ({DAY} IS NULL) AS bad_date_rows,
    count(*) FILTER ({OUT_OF_RANGE}) AS out_of_range_rows,
    count(*) FILTER ({HAS_NAN}) AS nan_rows"""

SPEED_BIN = "floor(wind_speed * 2) / 2"
LOCATION = "coalesce(nullif(lower(trim(location, ' ')), ''), 'unknown')"
_CAPACITY = r"lower(replace(capacity, ' ', '')), '^(\d+(?:\.\d+)?)(kw|mw)$'"
CAPACITY_KW = f"""(try_cast(regexp_extract({_CAPACITY}, 1) AS DOUBLE)
    * CASE regexp_extract({_CAPACITY}, 2) WHEN 'mw' THEN 1000 ELSE 1 END)"""
POWER_RANGE = """min(power_output) AS min_power_output, max(power_output) AS max_power_output,
    avg(power_output) AS avg_power_output"""
POWER_STDDEV = """CASE WHEN count(*) > 1 AND min(power_output) = max(power_output) THEN 0
    ELSE stddev_samp(power_output) END AS stddev_power_output"""
IS_ANOMALY = """(stddev_power_output > 0
    AND (power_output > mean_power_output + 2 * stddev_power_output
        OR power_output < mean_power_output - 2 * stddev_power_output))"""
IS_TRAINING_ROW = "md5('42:' || record_sid) < 'cccd'"
LATEST_LOAD = "(SELECT max(load_date) FROM turbine_readings)"

DISTINCT_READINGS = f"(SELECT DISTINCT {READING} FROM turbine_readings)"
FIRST_ARRIVALS = f"(SELECT {READING}, min(load_date) AS load_date FROM turbine_readings GROUP BY ALL)"
HOURLY_MEANS = f"""(
    SELECT turbine_id, date_trunc('hour', {TIME}) AS hour_start, avg(power_output) AS power_output
    FROM turbine_facts WHERE hour_start IS NOT NULL GROUP BY 1, 2)"""
NORMALIZED_EVENTS = """(
    SELECT DISTINCT * REPLACE (coalesce(nullif(lower(trim(cause, ' ')), ''), 'unknown') AS cause)
    FROM status_events
    WHERE turbine_id IS NOT NULL AND started_at < coalesce(ended_at, 'infinity'))"""

_FIELD_PATTERN = '("[^"]*"|[^,]*)'
_RECORD_PATTERN = "^" + _FIELD_PATTERN + f"(?:,{_FIELD_PATTERN})?" * 4
_NUMBER_PATTERN = (
    r"[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)[[:space:]]*|-?Inf"
)


def _parse_measure_sql(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '{_NUMBER_PATTERN}') THEN trim({field})::DOUBLE END"


CSV_RECORDS_CTE = rf"""
deliveries AS (
    SELECT 'reading_files' AS source, * FROM reading_files
    UNION ALL SELECT 'logger_dumps', * FROM logger_dumps),
all_lines AS (
    SELECT source, file_id, file_name, load_date, generate_subscripts(parts, 1) AS line_no,
        regexp_replace(unnest(parts), '\r$', '') AS raw_line
    FROM (SELECT *, string_split(content, chr(10)) AS parts FROM deliveries)),
text_lines AS (
    SELECT *, row_number() OVER (PARTITION BY source, file_id ORDER BY line_no) = 1 AS is_header
    FROM all_lines WHERE regexp_matches(raw_line, '[^[:space:]]')),
split_lines AS (
    SELECT *, regexp_extract(raw_line, '{_RECORD_PATTERN}', ['a', 'b', 'c', 'd', 'e']) AS f
    FROM text_lines WHERE NOT is_header),
records AS (
    SELECT source, file_id, file_name, load_date, line_no, raw_line,
        nullif(trim(f.a, '"'), '') AS timestamp,
        CASE WHEN regexp_full_match(trim(f.b, '"'), '[+-]?\d+')
            THEN try_cast(trim(f.b, '"') AS BIGINT) END AS turbine_id,
        {_parse_measure_sql('''trim(f.c, '"')''')} AS wind_speed,
        {_parse_measure_sql('''trim(f.d, '"')''')} AS wind_direction,
        {_parse_measure_sql('''trim(f.e, '"')''')} AS power_output
    FROM split_lines)"""


def quartiles_query(source: str, measure: str, group_by: str = "") -> str:
    """Build a query for the quartiles and IQR bounds of a measure.

    ``group_by`` must be empty or end with a comma.
    """
    return f"""
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (
        SELECT {group_by} sorted[ceil(len(sorted) / 4)::BIGINT] AS q1,
            sorted[ceil(3 * len(sorted) / 4)::BIGINT] AS q3
        FROM (
            SELECT {group_by} list_sort(list({measure})) AS sorted
            FROM {source} WHERE NOT isnan({measure}) GROUP BY ALL))"""


def cleaning_cte(
    name: str,
    source: str,
    measures: tuple[str, ...] = ("wind_speed", "wind_direction", "power_output"),
    per_load: bool = False,
) -> str:
    """Build CTEs that clean deduplicated readings. The final CTE, ``name``, holds the result.

    ``name_0`` holds the imputed rows, with their original measures in ``unfilled``.
    ``name_fence_N`` holds the IQR bounds of round N, and ``name_N`` the rows within those bounds.
    """
    group_by = "load_date," if per_load else ""
    load_join_condition = "AND r.load_date = f.load_date" if per_load else ""
    ctes = [f"""{name}_0 AS (
        SELECT * REPLACE (
            coalesce(wind_speed, avg(wind_speed) OVER turbine) AS wind_speed,
            coalesce(wind_direction, avg(wind_direction) OVER turbine) AS wind_direction,
            coalesce(power_output, avg(power_output) OVER turbine) AS power_output),
            struct_pack(wind_speed, wind_direction, power_output) AS unfilled
        FROM {source} WINDOW turbine AS (PARTITION BY {group_by} turbine_id))"""]
    for round_no, measure in enumerate(measures, start=1):
        previous_cte = f"{name}_{round_no - 1}"
        ctes.append(
            f"{name}_fence_{round_no} AS ({quartiles_query(previous_cte, measure, group_by)})"
        )
        ctes.append(f"""{name}_{round_no} AS (
            SELECT r.* FROM {previous_cte} r JOIN {name}_fence_{round_no} f
            ON r.{measure} BETWEEN lower_fence AND upper_fence {load_join_condition}
            WHERE NOT isnan(lower_fence) AND NOT isnan(upper_fence))""")
    return ",\n".join([*ctes, f"{name} AS (SELECT * FROM {name}_{len(measures)})"])


def anomalies_query(facts: str) -> str:
    """Build a query for facts that fail the daily two-sigma test, with their daily statistics."""
    return f"""
    SELECT * FROM {facts} JOIN (
        SELECT turbine_id, date_key, avg(power_output) AS mean_power_output, {POWER_STDDEV}
        FROM {facts} GROUP BY turbine_id, date_key) USING (turbine_id, date_key)
    WHERE {IS_ANOMALY}"""


def least_squares_query(source: str, group_by: str = "") -> str:
    """Build a query for the linear regression of power on wind speed and direction.

    ``group_by`` must be empty or end with a comma.
    """
    return f"""
    SELECT *, (sp * dd - dp * sd) / (ss * dd - sd * sd) AS speed_coef,
        (dp * ss - sp * sd) / (ss * dd - sd * sd) AS direction_coef,
        mean_power - speed_coef * mean_speed - direction_coef * mean_direction AS intercept
    FROM (
        SELECT {group_by} count(*) AS train_rows, avg(wind_speed) AS mean_speed,
            avg(wind_direction) AS mean_direction, avg(power_output) AS mean_power,
            var_pop(wind_speed) AS ss, var_pop(wind_direction) AS dd,
            covar_pop(wind_speed, wind_direction) AS sd, covar_pop(wind_speed, power_output) AS sp,
            covar_pop(wind_direction, power_output) AS dp
        FROM {source} GROUP BY ALL)"""


SILVER_CTE = cleaning_cte("silver", DISTINCT_READINGS)
TRAINING_FACTS = f"(SELECT * FROM turbine_facts WHERE {IS_TRAINING_ROW})"
FLEET_FIT = f"({least_squares_query(TRAINING_FACTS)})"
PREDICTED_POWER = (
    "(intercept + speed_coef * wind_speed + direction_coef * wind_direction)"
)
RMSE = f"sqrt(avg(pow({PREDICTED_POWER} - power_output, 2)))"
MAE = f"avg(abs({PREDICTED_POWER} - power_output))"
