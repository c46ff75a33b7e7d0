"""DuckDB SQL equivalents of the final results of the queries in ``streams``."""

from loadloom.queries.shared_sql import (
    LATEST_REVISIONS,
    KEYED_FEED,
    KEYED_HISTORY,
    select_complete_features,
    exceeds_spike_threshold,
    non_finite_to_null,
    latest,
    nan_to_null,
    repaired,
    with_measured_values,
)

_ARRIVALS_WITH_LATENESS = f"""(
    SELECT *, max(date_utc) OVER w AS newest_time, date_diff('second', date_utc, newest_time) AS seconds_behind
    FROM {KEYED_FEED}
    WINDOW w AS (PARTITION BY country_code ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""
_VALID_READINGS = (
    f"(SELECT * FROM {with_measured_values(KEYED_FEED)} WHERE v IS NOT NULL)"
)

STREAM_INGEST_READINGS = f"""
SELECT country_code, date_utc, max(row_id) AS row_id, last({nan_to_null("load_value")} ORDER BY row_id) AS load_value,
       count(*) AS deliveries
FROM {KEYED_FEED} GROUP BY country_code, date_utc"""

STREAM_CLEAN_LOAD = f"""
SELECT row_id, country_code, date_utc, fixed AS load_value, spike OR v IS NULL AS was_replaced
FROM {repaired(f"(SELECT * FROM {_ARRIVALS_WITH_LATENESS} WHERE coalesce(seconds_behind, 0) <= 72 * 3600)")}"""

STREAM_LATE_ROWS = f"""
SELECT row_id, country_code, date_utc, newest_time, seconds_behind FROM {_ARRIVALS_WITH_LATENESS} WHERE seconds_behind > 72 * 3600"""

STREAM_FAULT_ALERTS = f"""
WITH medians AS (
    SELECT country_code, row_id, if(count(*) OVER w = 5, median(v) OVER w, NULL) AS baseline
    FROM {_VALID_READINGS} WINDOW w AS (PARTITION BY country_code ORDER BY row_id ROWS 4 PRECEDING))
SELECT r.row_id, r.country_code, date_utc, if(v IS NULL, 'dropout', 'spike') AS alert_type, v AS load_value, baseline
FROM {with_measured_values(KEYED_FEED)} r ASOF LEFT JOIN medians m ON r.country_code = m.country_code AND r.row_id > m.row_id
WHERE v IS NULL OR {exceeds_spike_threshold("baseline", "0.6")}"""

STREAM_LOAD_FEATURES = select_complete_features(
    f"(SELECT row_id, country_code, date_utc, {non_finite_to_null('load_value')} AS load_value FROM {KEYED_HISTORY})"
)

STREAM_DAILY_TOTALS = f"""
SELECT country_code, date_utc::DATE AS load_date, count(*) AS row_count, count(*) - count(v) AS missing_count,
       avg(v) AS mean_load, min(v) AS min_load, max(v) AS max_load
FROM {with_measured_values(KEYED_FEED)} GROUP BY ALL"""

STREAM_FEED_SILENCES = f"""
SELECT country_code, date_utc AS last_seen,
       lead(date_utc) OVER (PARTITION BY country_code ORDER BY date_utc) AS resumed_at,
       date_diff('second', last_seen, coalesce(resumed_at, max(date_utc) OVER ())) AS silent_seconds
FROM (SELECT DISTINCT country_code, date_utc FROM {_VALID_READINGS}) QUALIFY silent_seconds > 3 * 3600"""

STREAM_FORECAST_ERRORS = f"""
WITH r AS {latest(_VALID_READINGS)}
SELECT a.country_code, a.date_utc::DATE AS load_date, count(*) AS pairs, avg(abs(a.v - f.v)) AS mae,
       max(abs(a.v - f.v)) AS max_error
FROM r a JOIN r f ON f.country_code = a.country_code AND f.date_utc = a.date_utc - INTERVAL 24 HOUR GROUP BY ALL"""

STREAM_APPLY_REVISIONS = f"""
SELECT country_code, date_utc, revision_id, issued_at, {nan_to_null("load_value")} AS load_value, revisions
FROM {LATEST_REVISIONS} WHERE NOT withdrawn"""
