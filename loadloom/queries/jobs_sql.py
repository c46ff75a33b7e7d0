"""DuckDB SQL equivalents of the queries in ``jobs``."""

from loadloom.queries.files_sql import build_parsed_lines_cte
from loadloom.queries.shared_sql import (
    LATEST_REVISIONS,
    FEED,
    HISTORY,
    KEYED_HISTORY,
    SHEET,
    parse_any_iso_time,
    select_complete_features,
    parse_decimal,
    non_finite_to_null,
    latest,
    measured,
    nan_to_null,
    repaired,
)

CLEAN_LOAD = f"""
SELECT row_id, date_utc, country_code, fixed AS load_value, coverage_pct, source_note, received_at,
       year(date_utc)::INT AS year
FROM {repaired(FEED)}"""

AUDIT_LOAD = f"""
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY row_id) - 1 AS original_index, country_code, date_utc,
           {nan_to_null("load_value")} AS original_value, fixed AS new_interpolated_value
    FROM {repaired(HISTORY, 0.95)})
WHERE original_value IS DISTINCT FROM new_interpolated_value"""

LOAD_FEATURES = select_complete_features(SHEET)

RAW_TO_FEATURES = select_complete_features(f"({CLEAN_LOAD})")

CLEAN_THEN_AUDIT = f"""
SELECT * FROM (
    SELECT row_number() OVER (
               ORDER BY year NULLS LAST, country_code NULLS LAST, date_utc NULLS LAST, row_id) - 1 AS original_index,
           country_code, date_utc, load_value AS original_value, fixed AS new_interpolated_value
    FROM {repaired(f"({CLEAN_LOAD})", 0.95)})
WHERE abs(original_value - new_interpolated_value) > 1e-9
   OR (original_value IS NULL) <> (new_interpolated_value IS NULL)"""

RUN_ALL_STAGES = f"""
WITH n AS (SELECT (SELECT count(*) FROM load_raw) AS delivered, (SELECT count(*) FROM {FEED}) AS cleaned)
SELECT 'clean' AS stage, delivered AS rows_in, delivered - cleaned AS rows_rejected, cleaned AS rows_out FROM n
UNION ALL SELECT 'audit', cleaned, 0, (SELECT count(*) FROM ({CLEAN_THEN_AUDIT})) FROM n
UNION ALL SELECT 'features', cleaned, 0, (SELECT count(*) FROM ({RAW_TO_FEATURES})) FROM n"""

CONVERT_TO_SHEET = f"""
SELECT row_id, strftime(h.date_utc, '%d.%m.%Y %H:%M') AS date_text, date_trunc('minute', h.date_utc) AS date_utc,
       country_code, {non_finite_to_null("load_value")} AS load_value
FROM {HISTORY} h"""

PUBLISH_BY_YEAR = f"""
SELECT year(date_utc)::INT AS year, country_code, count(*) AS row_count,
       count({measured("load_value")}) AS valid_count, min(date_utc) AS first_time, max(date_utc) AS last_time
FROM {KEYED_HISTORY} GROUP BY ALL"""

MERGE_REVISIONS = f"""
SELECT country_code, date_utc,
       {nan_to_null("if(revision_id IS NULL, h.load_value, d.load_value)")} AS load_value, revision_id
FROM {latest(KEYED_HISTORY)} h FULL JOIN {LATEST_REVISIONS} d USING (country_code, date_utc)
WHERE withdrawn IS NOT TRUE"""

INCREMENTAL_CLEAN = f"""
SELECT row_id, country_code, date_utc, fixed AS load_value, spike AS was_spike FROM {repaired(FEED)}"""

_MERGED_READINGS = f"(SELECT 0 AS row_id, country_code, date_utc, {non_finite_to_null('load_value')} AS load_value FROM ({MERGE_REVISIONS}))"
INCREMENTAL_FEATURES = (
    f"SELECT * EXCLUDE (row_id) FROM ({select_complete_features(_MERGED_READINGS)})"
)

_ZONED_TIME = rf"CASE WHEN regexp_matches(t, '[ T][\d:.]+(Z|[+-]\d\d:\d\d)?$') THEN {parse_any_iso_time('t')} END"
_DELIVERED_READINGS = """(
    SELECT {'file': file_name, 'line': line_no} AS row_id, file_name, line_no, date_utc, country_code, load_value
    FROM parsed WHERE ok)"""

CLEAN_DELIVERED_FILES = f"""
WITH {build_parsed_lines_cte(_ZONED_TIME)},
headings AS (SELECT DISTINCT unnest(names) AS heading FROM headers),
further AS (
    SELECT file_name, line_no, heading, cells[list_position(names, heading)] AS cell
    FROM parsed, headings WHERE ok AND heading NOT IN ('DateUTC', 'CountryCode', 'Value')),
types AS (
    SELECT heading,
           CASE WHEN count(TRY_CAST(cell AS BIGINT)) FILTER (regexp_full_match(cell, ' *[+-]?[0-9]+ *')) = count(*)
                    THEN 'bigint'
                WHEN count({parse_decimal("cell")}) = count(cell) THEN 'double' ELSE 'string' END AS kind
    FROM further GROUP BY heading),
described AS (
    SELECT file_name, line_no, string_agg(heading || ':' || kind, ',' ORDER BY heading) AS listed,
           max({parse_decimal("cell")}) FILTER (heading = 'Coverage' AND kind <> 'string') AS coverage,
           max(cell) FILTER (heading = 'Note' AND kind = 'string') AS source_note
    FROM further JOIN types USING (heading) WHERE cell IS NOT NULL GROUP BY ALL)
SELECT file_name, line_no, date_utc, country_code, fixed AS load_value, year(date_utc)::INT AS year,
       coalesce(listed, '') AS other_columns, coverage, source_note
FROM {repaired(_DELIVERED_READINGS)} LEFT JOIN described USING (file_name, line_no)"""
