"""Shared fragments of the reference SQL for the built-in queries.

Each `queries` module defines its expected results as `*_SQL` constants, written in DuckDB's dialect against
a dataset's tables. They favor clarity over scalability; the tests validate the Spark jobs against them.
"""

import string

_WHITESPACE_PATTERN = r"[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]"


def trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def blank(expr: str) -> str:
    return f"coalesce({trim(expr)} = '', true)"


def plain(expr: str) -> str:
    """Build an expression that trims whitespace and lowercases ASCII letters."""
    return f"translate({trim(expr)}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


KEY = "device_id, event_timestamp, metric_name"
READING = f"{KEY}, metric_value, logical_date"
TRIMMED_ID = trim("device_id")
BLANK_KEY = (
    f"({blank('device_id')} OR event_timestamp IS NULL OR {blank('metric_name')})"
)
STATS = "avg(metric_value) AS avg_value, max(metric_value) AS max_value, min(metric_value) AS min_value"

# Typed device export rows with a non-empty device ID.
NORMALIZED_EXPORTS = """(
    SELECT device_id, nullif(device_type, '') AS device_type, nullif(location, '') AS location,
           nullif(owner_id, '') AS owner_id, coalesce(lower(active) = 'true', false) AS active, logical_date, row_id
    FROM device_snapshots WHERE device_id <> '')"""


def orphan(master_table: str = "device_master") -> str:
    return f"(EXISTS (FROM {master_table}) AND NOT coalesce({TRIMMED_ID} IN (SELECT device_id FROM {master_table}), false))"


def with_verdict(
    raw_table: str = "bronze_readings", master_table: str = "device_master"
) -> str:
    """Build a subquery that adds each raw row's validation result as `verdict`."""
    return f"""(
        SELECT *, CASE WHEN 20 * count_if({BLANK_KEY}) OVER day > count(*) OVER day THEN 'date_failed'
                       WHEN {BLANK_KEY} THEN 'blank_key'
                       WHEN {orphan(master_table)} THEN 'orphan'
                       ELSE 'valid' END AS verdict
        FROM {raw_table} WINDOW day AS (PARTITION BY logical_date))"""


def valid(
    raw_table: str = "bronze_readings", master_table: str = "device_master"
) -> str:
    return f"(FROM {with_verdict(raw_table, master_table)} WHERE verdict = 'valid')"


def latest_per_key(relation: str, key: str) -> str:
    """Build a subquery that keeps the latest row per key, by delivery order."""
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY logical_date DESC, row_id DESC) = 1)"


def deduplicate_per_date(relation: str) -> str:
    return latest_per_key(relation, f"{KEY}, logical_date")


def upsert(stored: str, changes: str, key: str, columns: str) -> str:
    """Build a query that returns `stored` with the latest change per key upserted."""
    return f"""
        SELECT {columns} FROM {latest_per_key(changes, key)}
        UNION ALL SELECT {columns} FROM {stored} ANTI JOIN {changes} USING ({key})"""


def daily_metrics(
    readings_table: str = "silver_readings", master_table: str = "device_master"
) -> str:
    return f"""
        SELECT device_id, metric_name, r.logical_date AS report_date, {STATS}, count(*) AS reading_count,
               device_type, location
        FROM {readings_table} r LEFT JOIN {master_table} m USING (device_id)
        GROUP BY ALL"""


def dated_lines(lines_table: str = "landing_lines") -> str:
    """Build a subquery that selects the archived lines of all files in dated folders."""
    return rf"""(
        SELECT *, try_cast(regexp_extract(object_key, '^telemetry/(\d{{4}}-\d\d-\d\d)/', 1) AS DATE) AS logical_date
        FROM {lines_table} WHERE logical_date IS NOT NULL)"""


def input_lines(lines_table: str = "landing_lines") -> str:
    """Build a subquery that splits each line of the input CSV files into `fields`."""
    return f"""(
        SELECT *, [CASE WHEN text LIKE '"%"' THEN replace(text[2:-2], '""', '"') ELSE text END
                   FOR text IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
        FROM {dated_lines(lines_table)} WHERE object_key LIKE '%.csv')"""


def field(name: str) -> str:
    return f"nullif(fields[list_position(header, {name})], '')"


def records(lines_table: str = "landing_lines") -> str:
    """Build a subquery that parses input files into typed records. `bad_time` and `bad_value` flag malformed fields."""
    time_expr = trim("time_text")
    value_expr = trim("value_text")
    return rf"""(
        SELECT *, {field("'device_id'")} AS device_id, {field("'metric_name'")} AS metric_name,
               {field("'event_timestamp'")} AS time_text, {field("'metric_value'")} AS value_text,
               CASE WHEN {time_expr} SIMILAR TO '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){{2}}(\.\d{{1,6}})?'
                    THEN try_cast({time_expr} AS TIMESTAMP) END AS event_timestamp,
               CASE WHEN {value_expr} SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
                    THEN try_cast({value_expr} AS DECIMAL(28, 10)) END AS metric_value,
               event_timestamp IS NULL AND NOT {blank("time_text")} AS bad_time,
               metric_value IS NULL AND NOT {blank("value_text")} AS bad_value
        FROM (
            SELECT *, first(fields) OVER (PARTITION BY object_key ORDER BY line_no) AS header,
                   row_number() OVER (ORDER BY object_key, line_no) AS row_id
            FROM {input_lines(lines_table)})
        WHERE line_no > 1 AND line_text <> '')"""
