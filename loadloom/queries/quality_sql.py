"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``quality``."""

from loadloom.queries.shared_sql import (
    PARSED_SHEET,
    LATEST_REVISIONS,
    FEED,
    HOURLY,
    KEYED_FEED,
    KEYED_HISTORY,
    REVISION_MESSAGES,
    SERIES_WINDOW,
    SHEET,
    exceeds_spike_threshold,
    with_features,
    non_finite_to_null,
    parse_iso_time,
    latest,
    centred_median,
    nan_to_null,
    repaired,
    with_spike_flags,
    with_measured_values,
)

VALIDATE_RAW_ROWS = f"""
SELECT row_id, 'no_time' AS reason FROM load_raw WHERE coalesce(date_utc, '') = ''
UNION ALL SELECT row_id, 'bad_time' FROM load_raw WHERE date_utc <> '' AND {parse_iso_time("date_utc")} IS NULL
UNION ALL SELECT row_id, 'no_code' FROM load_raw WHERE coalesce(country_code, '') = ''
UNION ALL SELECT row_id, 'no_value' FROM load_raw WHERE {non_finite_to_null("load_value")} IS NULL
UNION ALL SELECT row_id, 'zero_value' FROM load_raw WHERE load_value = 0
UNION ALL SELECT row_id, 'repeated_key' FROM {KEYED_FEED}
          QUALIFY row_id > min(row_id) OVER (PARTITION BY country_code, date_utc)"""

FEATURE_DROP_REASONS = f"""
WITH fates AS (
    SELECT country_code, 'rejected' AS fate FROM {PARSED_SHEET} WHERE bad_time OR bad_value
    UNION ALL
    SELECT country_code,
           CASE WHEN row_number() OVER ({SERIES_WINDOW}) <= 24 THEN 'warm_up'
                WHEN date_utc IS NULL OR load_value IS NULL OR coverage_pct IS NULL OR source_note IS NULL
                    THEN 'own_null'
                WHEN load_lag_1h IS NULL OR load_lag_24h IS NULL THEN 'lag_null' ELSE 'kept' END
    FROM {with_features(SHEET)})
SELECT country_code, count(*) AS row_count, count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate = 'warm_up') AS warm_up, count(*) FILTER (fate = 'own_null') AS own_null,
       count(*) FILTER (fate = 'lag_null') AS lag_null, count(*) FILTER (fate = 'kept') AS kept
FROM fates WHERE country_code IS NOT NULL GROUP BY ALL"""

REPAIR_PROVENANCE = f"""
SELECT row_id, country_code, date_utc,
       CASE WHEN spike THEN 'spike' WHEN load_value = 0 THEN 'zero' ELSE 'empty' END AS cause,
       count(*) OVER (PARTITION BY country_code, a.x) AS gap_rows, a.id AS before_row_id, b.id AS after_row_id,
       ['none', 'edge', 'linear'][1 + (a IS NOT NULL)::INT + (b IS NOT NULL)::INT] AS method, fixed AS repaired_value
FROM {repaired(FEED)} WHERE country_code IS NOT NULL AND (spike OR v IS NULL)"""

REPAIR_SUMMARY = f"""
SELECT country_code, year(date_utc)::INT AS year, count(*) AS row_count,
       count(*) - count({non_finite_to_null("load_value")}) AS empty_count, count(*) FILTER (load_value = 0) AS zero_count,
       count(*) FILTER (spike) AS spike_count, count(*) FILTER (spike OR v IS NULL) / count(*) AS replaced_share
FROM {with_spike_flags(FEED)} WHERE country_code IS NOT NULL AND date_utc IS NOT NULL GROUP BY ALL"""

THRESHOLD_SWEEP = f"""
WITH medians AS (
    SELECT country_code, v, {centred_median(2)} AS m5, {centred_median(4)} AS m9, {centred_median(12)} AS m25
    FROM {with_measured_values(FEED)} WHERE country_code IS NOT NULL),
trials AS (
    SELECT *, CASE window_rows WHEN 5 THEN m5 WHEN 9 THEN m9 ELSE m25 END AS m
    FROM (SELECT unnest([5, 9, 25]) AS window_rows, threshold_pct FROM unnest([30, 60, 95]) t(threshold_pct))
    LEFT JOIN medians ON true)
SELECT window_rows, threshold_pct, count(v) AS tested,
       count(*) FILTER ({exceeds_spike_threshold("m", "threshold_pct / 100")}) AS spike_count,
       count(DISTINCT country_code) FILTER ({exceeds_spike_threshold("m", "threshold_pct / 100")}) AS series_count
FROM trials GROUP BY window_rows, threshold_pct"""

SURVIVING_BURSTS = f"""
SELECT row_id, country_code, date_utc, load_value, narrow_median, wide_median
FROM (SELECT *, {centred_median(2)} AS narrow_median, {centred_median(12)} AS wide_median FROM {with_measured_values(FEED)})
WHERE {exceeds_spike_threshold("wide_median", "0.6")} AND NOT {exceeds_spike_threshold("narrow_median", "0.6")}"""

OUTAGE_RUNS = f"""
SELECT arg_min(row_id, x) AS first_row_id, country_code, min(date_utc) AS start_time, max(date_utc) AS end_time,
       count(*) AS row_count, count(*) FILTER (load_value = 0) AS zero_count,
       CASE WHEN count(*) = max(n) THEN 'whole' WHEN min(x) = 1 THEN 'leading'
            WHEN max(x) = max(n) THEN 'trailing' ELSE 'interior' END AS place
FROM (SELECT *, count(v) OVER ({SERIES_WINDOW}) AS run, count(*) OVER (PARTITION BY country_code) AS n
      FROM {with_measured_values(KEYED_FEED)})
WHERE v IS NULL GROUP BY country_code, run"""

MISSING_HOURS = f"""
SELECT country_code, previous + INTERVAL 1 HOUR AS gap_start, h - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', previous, h) - 1 AS absent_hours
FROM (SELECT *, lag(h) OVER (PARTITION BY country_code ORDER BY h) AS previous
      FROM (SELECT DISTINCT country_code, date_trunc('hour', date_utc) AS h FROM {KEYED_FEED}))
WHERE absent_hours > 0"""

STUCK_METER_RUNS = f"""
SELECT country_code, min(date_utc) AS start_time, max(date_utc) AS end_time, count(*) AS row_count, v AS load_value
FROM (SELECT *, x - row_number() OVER (PARTITION BY country_code, v ORDER BY x) AS run
      FROM {with_measured_values(latest(KEYED_FEED))} WHERE v IS NOT NULL)
GROUP BY country_code, v, run HAVING count(*) >= 6"""

MONTHLY_COMPLETENESS = f"""
WITH r AS (SELECT *, date_trunc('month', date_utc)::DATE AS month_start FROM {with_measured_values(KEYED_FEED)}),
steps AS (
    SELECT *, date_diff('second', lag(date_utc) OVER m, date_utc) AS step
    FROM (SELECT DISTINCT country_code, month_start, date_utc FROM r)
    WINDOW m AS (PARTITION BY country_code, month_start ORDER BY date_utc)),
usual AS (
    SELECT country_code, month_start, step AS usual_step_seconds FROM steps WHERE step IS NOT NULL
    GROUP BY country_code, month_start, step
    QUALIFY row_number() OVER (PARTITION BY country_code, month_start ORDER BY count(*) DESC, step) = 1),
months AS (
    SELECT country_code, month_start, count(*) AS row_count,
           count(*) FILTER (date_utc <> date_trunc('hour', date_utc)) AS off_hour_rows,
           count(DISTINCT date_trunc('hour', date_utc)) FILTER (v IS NOT NULL) AS valid_hours,
           valid_hours / (24 * day(last_day(month_start))) AS completeness
    FROM r GROUP BY country_code, month_start)
SELECT * FROM months LEFT JOIN usual USING (country_code, month_start)"""

DUPLICATE_TIMESTAMPS = f"""
SELECT country_code, date_utc, count(*) AS copies, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       count(DISTINCT v) AS distinct_values, min(v) AS min_value, max(v) AS max_value,
       count(DISTINCT v) > 1 AS conflicting
FROM {with_measured_values(KEYED_FEED)} GROUP BY ALL HAVING count(*) > 1"""

LAG_MISALIGNMENT = f"""
SELECT country_code, count(*) AS checked, count(*) FILTER (age_1 <> 1) AS wrong_1h,
       count(*) FILTER (age_24 <> 24) AS wrong_24h, min(age_24) AS min_age_hours, max(age_24) AS max_age_hours
FROM (SELECT country_code, date_diff('microsecond', lag(date_utc, 1) OVER w, date_utc) / 3.6e9 AS age_1,
             date_diff('microsecond', lag(date_utc, 24) OVER w, date_utc) / 3.6e9 AS age_24
      FROM {KEYED_HISTORY} WINDOW w AS ({SERIES_WINDOW}))
WHERE age_24 IS NOT NULL GROUP BY ALL"""

_CLIP_CTES = ",".join(
    f"""
    clip_{iteration} AS MATERIALIZED (
        SELECT country_code, hour, is_weekend, v, total, clips + (bool_or(outlying) OVER g)::INT AS clips
        FROM (SELECT *, min(v) OVER g < max(v) OVER g
                        AND abs(v - avg(v) OVER g) > 3 * (1 + 1e-12) * stddev_pop(v) OVER g AS outlying
              FROM clip_{iteration - 1} WINDOW g AS (PARTITION BY country_code, hour, is_weekend))
        WINDOW g AS (PARTITION BY country_code, hour, is_weekend) QUALIFY NOT outlying)"""
    for iteration in range(1, 21)
)
SIGMA_CLIPPED_BASELINE = f"""
WITH clip_0 AS (
    SELECT *, count(*) OVER (PARTITION BY country_code, hour, is_weekend) AS total, 0 AS clips
    FROM (SELECT country_code, hour(date_utc)::INT AS hour, (isodow(date_utc) > 5)::INT AS is_weekend, v
          FROM {with_measured_values(KEYED_FEED)} WHERE v IS NOT NULL)), {_CLIP_CTES}
SELECT country_code, hour, is_weekend, max(clips) AS rounds, count(*) AS kept, max(total) - count(*) AS removed,
       avg(v) AS mean_load, stddev_pop(v) AS stddev_load
FROM clip_20 GROUP BY ALL"""

REVISION_HISTORY = f"""
WITH versions AS (
    SELECT country_code, date_utc, 0 AS version, NULL::BIGINT AS revision_id, load_value, false AS withdrawn,
           NULL::TIMESTAMP AS valid_from
    FROM {latest(KEYED_HISTORY)} SEMI JOIN {REVISION_MESSAGES} USING (country_code, date_utc)
    UNION ALL
    SELECT country_code, date_utc,
           row_number() OVER (PARTITION BY country_code, date_utc ORDER BY issued_at NULLS FIRST, revision_id)::INT,
           revision_id, if(withdrawn, NULL, load_value), withdrawn, issued_at
    FROM {REVISION_MESSAGES})
SELECT * REPLACE ({nan_to_null("load_value")} AS load_value), lead(valid_from) OVER k AS valid_to,
       lead(version) OVER k IS NULL AS is_current
FROM versions WINDOW k AS (PARTITION BY country_code, date_utc ORDER BY version)"""

REVISION_IMPACT = f"""
WITH effects AS (
    SELECT country_code, date_trunc('month', date_utc)::DATE AS month_start,
           {non_finite_to_null("h.load_value")} AS was, {non_finite_to_null("d.load_value")} AS becomes,
           CASE WHEN withdrawn THEN if(row_id IS NULL, 'unchanged', 'deleted') WHEN row_id IS NULL THEN 'inserted'
                WHEN was IS DISTINCT FROM becomes THEN 'updated' ELSE 'unchanged' END AS effect
    FROM {LATEST_REVISIONS} d LEFT JOIN {latest(KEYED_HISTORY)} h USING (country_code, date_utc))
SELECT country_code, month_start, count(*) FILTER (effect = 'inserted') AS inserted,
       count(*) FILTER (effect = 'updated') AS updated, count(*) FILTER (effect = 'deleted') AS deleted,
       count(*) FILTER (effect = 'unchanged') AS unchanged,
       coalesce(sum(abs(becomes - was)) FILTER (effect = 'updated'), 0) AS absolute_change
FROM effects GROUP BY ALL"""

_INJECTED_FAULTS = f"""(
    SELECT 0 AS row_id, country_code, hour_start AS date_utc, y AS truth,
           ((hour_start::DATE - DATE '1970-01-01') % 330 + 330) % 330 AS d,
           hour(hour_start) BETWEEN d % 22 AND d % 22 + d % 3 AS is_hit,
           if(is_hit, [0, 25, 150, 200, 1000][d % 5 + 1], 100) AS factor_pct,
           if(is_hit, d % 3 + 1, 0)::INT AS run_hours, y * (factor_pct / 100) AS load_value
    FROM {HOURLY})"""

PLANTED_FAULT_BACKTEST = f"""
SELECT factor_pct, run_hours, count(*) AS hours, count(*) FILTER (v IS NULL OR spike) AS replaced,
       avg(abs(load_value - truth)) AS mae_before, avg(abs(fixed - truth)) AS mae_after
FROM {repaired(_INJECTED_FAULTS)} GROUP BY ALL"""
