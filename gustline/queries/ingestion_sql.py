"""DuckDB reference SQL for the queries in ``ingestion``."""

from gustline.queries.common_sql import (
    CHECK_COUNTS,
    CRITICAL_NULL,
    CSV_RECORDS_CTE,
    DAY,
    READING,
)

CSV_SCAN = f"WITH {CSV_RECORDS_CTE} SELECT source, file_id, {READING} FROM records"

CSV_QUARANTINE = f"""
WITH {CSV_RECORDS_CTE}
SELECT file_id, line_no, file_name, raw_line,
    concat_ws(',', CASE WHEN timestamp IS NULL THEN 'timestamp' END,
        CASE WHEN turbine_id IS NULL THEN 'turbine_id' END,
        CASE WHEN power_output IS NULL THEN 'power_output' END) AS null_fields
FROM records WHERE source = 'logger_dumps' AND {CRITICAL_NULL}
"""

FILE_DELIVERY_AUDIT = f"""
WITH {CSV_RECORDS_CTE},
headers AS (
    SELECT source, file_id, string_split('{READING}', ', ') AS expected,
        string_split(lower(translate(raw_line, chr(65279) || ' "', '')), ',') AS names
    FROM text_lines WHERE is_header),
extents AS (
    SELECT source, file_id, count(*) AS records, count(DISTINCT turbine_id) AS turbines,
        min({DAY}) AS first_day, max({DAY}) AS last_day
    FROM records GROUP BY source, file_id)
SELECT source, file_id,
    CASE WHEN names IS NULL THEN 'empty' WHEN names = expected THEN 'expected'
        WHEN list_sort(names) = list_sort(expected) THEN 'reordered' ELSE 'other'
    END AS header_status,
    coalesce(e.records, 0) AS records, coalesce(turbines, 0) AS turbines, first_day, last_day,
    CASE WHEN e.records > 0
        THEN nullif(min(file_id) OVER (PARTITION BY source, content), file_id) END AS copy_of
FROM deliveries
LEFT JOIN headers USING (source, file_id) LEFT JOIN extents e USING (source, file_id)
"""

BRONZE_LOAD_GATE = f"""
WITH {CSV_RECORDS_CTE},
runs AS (
    SELECT 1 AS run_no, count(*) AS records, {CHECK_COUNTS}
    FROM records WHERE source = 'reading_files'
    UNION ALL SELECT 2, count(*), {CHECK_COUNTS} FROM records WHERE source = 'logger_dumps')
SELECT *, critical_null_rows = 0 AS accepted,
    coalesce(last_value(CASE WHEN critical_null_rows = 0 THEN records END IGNORE NULLS)
        OVER (ORDER BY run_no), 0) AS bronze_rows
FROM runs
"""

BRONZE_INCREMENTAL_LOAD = f"""
WITH {CSV_RECORDS_CTE},
loads AS (SELECT load_date, count(*) AS files FROM deliveries GROUP BY load_date),
counted AS (
    SELECT load_date, files, count(line_no) AS records,
        count(line_no) FILTER ({CRITICAL_NULL}) AS critical_null_rows
    FROM loads LEFT JOIN records USING (load_date) GROUP BY load_date, files)
SELECT *, critical_null_rows = 0 AS accepted,
    CASE WHEN load_date = max(load_date) OVER () THEN 2 ELSE 1 END AS handled_in_run,
    CASE WHEN critical_null_rows = 0 THEN records ELSE 0 END AS stored_rows
FROM counted
"""
