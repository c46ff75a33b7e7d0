"""DuckDB SQL reference implementations of the queries in ``files``."""

from loadloom.functions.text import MISSING_TOKENS
from loadloom.queries.shared_sql import (
    PARSED_SHEET,
    HISTORY,
    parse_any_iso_time,
    parse_day_first_time,
    parse_decimal,
    parse_iso_time,
    strip_thousands_separators,
)

_LINES_CTE = """
lines AS (
    SELECT *, row_number() OVER f AS place, if(contains(first_value(line_text) OVER f, ';'), ';', ',') AS separator
    FROM load_csv_lines WHERE line_text <> '' WINDOW f AS (PARTITION BY file_name ORDER BY line_no))"""

_FILES_CTE = f"""{_LINES_CTE},
split AS (
    SELECT *, list_transform(
        regexp_extract_all(
            if(place = 1, ltrim(line_text, chr(65279)), line_text) || separator,
            '("(?:[^"]|"")*"|[^' || separator || ']*)' || separator, 1),
        lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) AS fields
    FROM lines),
headers AS (
    SELECT file_name, separator, fields AS names, list_has_all(fields, ['DateUTC', 'CountryCode', 'Value']) AS usable
    FROM split WHERE place = 1),
data AS (
    SELECT h.*, line_no, len(fields) > len(names) AS surplus,
           list_transform(fields, lambda f: if(f IN {("", *MISSING_TOKENS)}, NULL, f)) AS cells
    FROM split JOIN headers h USING (file_name) WHERE place > 1)"""


def build_parsed_lines_cte(comma_time_expr: str) -> str:
    """Build the CTEs ending in ``parsed``, which holds the typed data lines.

    ``comma_time_expr`` is the SQL expression that parses the timestamp string ``t`` in comma-separated files.
    """
    return f"""{_FILES_CTE},
picked AS (
    SELECT *, cells[list_position(names, 'DateUTC')] AS t, cells[list_position(names, 'Value')] AS n,
           cells[list_position(names, 'CountryCode')] AS country_code,
           cells[list_position(names, 'Note')] AS source_note
    FROM data),
parsed AS (
    SELECT *, if(separator = ',', {comma_time_expr}, {parse_day_first_time("t")}) AS date_utc,
           if(separator = ',', {parse_decimal("n")}, {parse_decimal(strip_thousands_separators("n"))}) AS load_value,
           usable AND NOT surplus AND (t IS NULL) = (date_utc IS NULL) AND (n IS NULL) = (load_value IS NULL) AS ok
    FROM picked)"""


_PARSED_CTE = build_parsed_lines_cte(parse_iso_time("t"))

_ACCEPTED_ROWS = f"""
WITH {_PARSED_CTE} SELECT file_name, line_no, date_utc, country_code, load_value, source_note FROM parsed WHERE ok"""

SCAN_CSV_COMMA = f"{_ACCEPTED_ROWS} AND separator = ','"

SCAN_CSV_SEMICOLON = f"{_ACCEPTED_ROWS} AND separator = ';'"

INGEST_DELIVERED_FILES = f"""
WITH {_PARSED_CTE}
SELECT file_name, h.separator, h.usable, count(*) FILTER (ok) AS accepted, count(*) FILTER (NOT ok) AS rejected,
       min(date_utc) FILTER (ok) AS first_time, max(date_utc) FILTER (ok) AS last_time
FROM headers h LEFT JOIN parsed USING (file_name) GROUP BY ALL"""

INFER_COLUMN_TYPES = f"""
WITH {_FILES_CTE},
declared AS (SELECT file_name, unnest(range(len(names)))::INT AS column_no, unnest(names) AS column_name FROM headers),
found AS (
    SELECT d.*, line_no, cells[column_no + 1] AS cell
    FROM declared d LEFT JOIN (SELECT * FROM data WHERE NOT surplus) USING (file_name))
SELECT file_name, column_no, column_name,
       CASE WHEN count(line_no) = 0 THEN 'string'
            WHEN count(TRY_CAST(cell AS BIGINT)) FILTER (regexp_full_match(cell, ' *[+-]?[0-9]+ *')) = count(*)
                THEN 'bigint'
            WHEN count({parse_decimal("cell")}) = count(cell) THEN 'double' ELSE 'string' END AS inferred_type,
       count(line_no) - count(cell) AS null_count
FROM found GROUP BY file_name, column_no, column_name"""

SOURCE_ROW_INDEX = f"""
WITH {_LINES_CTE}
SELECT file_name, line_no, line_text, place - 2 AS file_index,
       row_number() OVER (ORDER BY file_name, line_no) - 1 AS original_index
FROM lines WHERE place > 1"""

SINK_CSV_COMMA = SINK_CSV_SEMICOLON = f"SELECT * FROM {HISTORY}"

NORMALIZE_SHEET = f"SELECT row_id, country_code, date_utc, load_value, bad_time, bad_value FROM {PARSED_SHEET}"

TIMESTAMPS_INFERRED = (
    f"SELECT row_id, {parse_any_iso_time('r.date_utc')} AS date_utc FROM load_raw r"
)

TIMESTAMPS_DAY_FIRST = f"SELECT row_id, date_utc, bad_time FROM {PARSED_SHEET}"

REPAIR_NUMBERS = f"SELECT row_id, load_value, bad_value FROM {PARSED_SHEET}"
