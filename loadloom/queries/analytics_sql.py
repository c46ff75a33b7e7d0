"""DuckDB SQL reference implementations of the exact queries in ``analytics``."""

from loadloom.queries.shared_sql import (
    HOURLY,
    KEYED_FEED,
    VALID_MEASUREMENTS,
    latest,
    with_spike_flags,
)

_HOURLY_RANGE_WINDOW = "PARTITION BY country_code ORDER BY hour_start RANGE BETWEEN"

SERIES_PROFILE = f"""
SELECT country_code, count(*) AS readings, min(date_utc) AS first_time, max(date_utc) AS last_time,
       avg(load_value) AS mean_load, stddev_samp(load_value) AS stddev_load, min(load_value) AS min_load,
       quantile_cont(load_value, 0.25) AS q25, median(load_value) AS median_load,
       quantile_cont(load_value, 0.75) AS q75, max(load_value) AS max_load
FROM {VALID_MEASUREMENTS} GROUP BY ALL"""

ANNUAL_PEAK_DAYS = f"""
WITH peaks AS (
    SELECT * FROM {VALID_MEASUREMENTS}
    QUALIFY row_number() OVER (
        PARTITION BY country_code, date_utc::DATE ORDER BY load_value DESC, date_utc, row_id) = 1)
SELECT country_code, year(date_utc)::INT AS year,
       row_number() OVER (PARTITION BY country_code, year(date_utc) ORDER BY load_value DESC, date_utc)::INT
       AS peak_rank, row_id, date_utc, load_value
FROM peaks QUALIFY peak_rank <= 10"""

PLOT_DOWNSAMPLE = f"""
WITH bucketed AS (
    SELECT row_id, country_code, (500 * (s - min(s) OVER c) // (max(s) OVER c - min(s) OVER c + 1))::INT AS bucket,
           date_utc, load_value
    FROM (SELECT *, floor(epoch(date_utc))::BIGINT AS s FROM {VALID_MEASUREMENTS}) WINDOW c AS (PARTITION BY country_code))
SELECT * FROM bucketed WINDOW b AS (PARTITION BY country_code, bucket)
QUALIFY 1 IN (row_number() OVER (b ORDER BY date_utc, row_id),
              row_number() OVER (b ORDER BY date_utc DESC, row_id DESC),
              row_number() OVER (b ORDER BY load_value, date_utc, row_id),
              row_number() OVER (b ORDER BY load_value DESC, date_utc, row_id))"""

DAILY_LOAD_SUMMARY = f"""
SELECT country_code, hour_start::DATE AS load_date, count(*)::INT AS hours, sum(y) AS energy_mwh, min(y) AS base_load,
       max(y) AS peak_load, (min(hour(hour_start)) FILTER (top - y <= 1e-9 * abs(top)))::INT AS peak_hour,
       if(max(y) > 0, avg(y) / max(y), NULL) AS load_factor
FROM (SELECT *, max(y) OVER (PARTITION BY country_code, hour_start::DATE) AS top FROM {HOURLY}) GROUP BY ALL"""

WEEKLY_LOAD_PROFILE = f"""
SELECT country_code, (isodow(hour_start) - 1)::INT AS day_of_week, hour(hour_start)::INT AS hour, count(*) AS hours,
       avg(y) AS mean_load, median(y) AS median_load, avg(y) / nullif(max(level), 0) AS relative_load
FROM (SELECT *, avg(abs(y)) OVER (PARTITION BY country_code) AS level FROM {HOURLY}) GROUP BY ALL"""

MONTHLY_YEAR_OVER_YEAR = f"""
WITH months AS (
    SELECT country_code, year(hour_start)::INT AS year, month(hour_start)::INT AS month, count(*) AS hours,
           sum(y) AS energy_mwh, avg(y) AS mean_load
    FROM {HOURLY} GROUP BY ALL)
SELECT m.*, p.mean_load AS prior_mean_load, if(p.mean_load > 0, m.mean_load / p.mean_load, NULL) AS growth_factor
FROM months m LEFT JOIN months p ON (p.country_code, p.year + 1, p.month) = (m.country_code, m.year, m.month)"""

LOAD_DURATION_CURVE = f"""
SELECT country_code, year, pct::INT AS duration_pct, len(loads) AS hours,
       loads[greatest(1, (len(loads) * pct + 99) // 100)] AS load_value
FROM (SELECT *, unnest(range(0, 101, 5)) AS pct FROM (
    SELECT country_code, year(hour_start)::INT AS year, list(y ORDER BY y DESC) AS loads FROM {HOURLY} GROUP BY ALL))"""

HOURLY_RAMPS = f"""
SELECT h.country_code, date_trunc('month', h.hour_start)::DATE AS month_start, count(*) AS ramps,
       max(h.y - p.y) AS max_ramp, min(h.y - p.y) AS min_ramp, avg(abs(h.y - p.y)) AS mean_abs_ramp
FROM {HOURLY} h JOIN {HOURLY} p ON p.country_code = h.country_code AND p.hour_start = h.hour_start - INTERVAL 1 HOUR
GROUP BY ALL"""

CLOCK_TRUE_FEATURES = f"""
SELECT country_code, hour_start, y AS load_value,
       max(y) OVER ({_HOURLY_RANGE_WINDOW} INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING) AS lag_1h,
       max(y) OVER ({_HOURLY_RANGE_WINDOW} INTERVAL 24 HOUR PRECEDING AND INTERVAL 24 HOUR PRECEDING) AS lag_24h,
       max(y) OVER ({_HOURLY_RANGE_WINDOW} INTERVAL 168 HOUR PRECEDING AND INTERVAL 168 HOUR PRECEDING) AS lag_168h,
       avg(y) OVER d AS mean_24h, min(y) OVER d AS min_24h, max(y) OVER d AS max_24h,
       (count(y) OVER d)::INT AS hours_24h,
       avg(y) OVER ({_HOURLY_RANGE_WINDOW} INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING) AS mean_168h
FROM {HOURLY} WINDOW d AS ({_HOURLY_RANGE_WINDOW} INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)"""

AUTOCORRELATION = f"""
SELECT h.country_code, lag_hours::INT AS lag_hours, count(*) AS pairs,
       if(min(h.y) < max(h.y) AND min(p.y) < max(p.y), corr(h.y, p.y), NULL) AS correlation
FROM (SELECT *, unnest(range(1, 25) || [48, 168]) AS lag_hours FROM {HOURLY}) h
JOIN {HOURLY} p ON p.country_code = h.country_code AND p.hour_start = h.hour_start - to_hours(lag_hours)
GROUP BY ALL HAVING count(*) >= 48"""

SEASONAL_DECOMPOSITION = f"""
WITH trends AS (
    SELECT *, avg(y) OVER w AS trend FROM {HOURLY}
    WINDOW w AS ({_HOURLY_RANGE_WINDOW} INTERVAL 84 HOUR PRECEDING AND INTERVAL 84 HOUR FOLLOWING)
    QUALIFY count(*) OVER w >= 127 AND trend > 0)
SELECT country_code, hour_start, y AS load_value, trend,
       avg(y / trend) OVER (PARTITION BY country_code, isodow(hour_start), hour(hour_start)) AS seasonal,
       y / nullif(trend * seasonal, 0) AS remainder
FROM trends"""

HOURLY_GRID = f"""
WITH known AS (
    SELECT country_code, date_trunc('hour', date_utc) AS hour_start, avg(v) AS load_value, count(*) AS readings
    FROM {with_spike_flags(KEYED_FEED)} WHERE v IS NOT NULL AND NOT spike GROUP BY ALL),
gaps AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER w) AS apart, lead(load_value) OVER w AS next_load
    FROM known WINDOW w AS (PARTITION BY country_code ORDER BY hour_start))
SELECT * FROM known
UNION ALL
SELECT country_code, hour_start + to_hours(step), load_value + (next_load - load_value) * step / apart, 0
FROM (SELECT *, unnest(range(1, apart)) AS step FROM gaps WHERE apart <= 169)"""

_GAP_HOURS = f"""(
    SELECT country_code, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM {HOURLY} GROUP BY country_code
    EXCEPT SELECT country_code, hour_start FROM {HOURLY})"""

SEASONAL_GAP_FILL = f"""
SELECT g.country_code, g.hour_start, count(*)::INT AS donors, avg(y) AS estimate
FROM (SELECT *, unnest([-336, -168, 168, 336]) AS shift FROM {_GAP_HOURS}) g
JOIN {HOURLY} h ON h.country_code = g.country_code AND h.hour_start = g.hour_start + to_hours(shift)
GROUP BY ALL"""

IMPUTATION_BACKTEST = f"""
WITH h AS {HOURLY},
hidden AS (SELECT *, hour(hour_start) % gap_hours AS place FROM (SELECT *, unnest([1, 3, 6, 24]) AS gap_hours FROM h))
SELECT t.country_code, gap_hours, count(*) AS tested,
       avg(abs(a.y + (b.y - a.y) * (place + 1) / (gap_hours + 1) - t.y)) AS mae_linear,
       avg(abs(a.y - t.y)) AS mae_carry, avg(abs(w.y - t.y)) AS mae_weekly
FROM hidden t
JOIN h a ON a.country_code = t.country_code AND a.hour_start = t.hour_start - to_hours(place + 1)
JOIN h b ON b.country_code = t.country_code AND b.hour_start = t.hour_start + to_hours(gap_hours - place)
JOIN h w ON w.country_code = t.country_code AND w.hour_start = t.hour_start - INTERVAL 168 HOUR
GROUP BY ALL"""

_AREAS = """(
    SELECT country_code, calendar_code, if(time_zone IN (SELECT name FROM pg_timezone_names()), time_zone, NULL) AS zone
    FROM grid_areas)"""
_LOCAL_TIME = "timezone(coalesce(zone, 'UTC'), timezone('UTC', date_utc))"
_HOLIDAYS = "(SELECT DISTINCT calendar_code, holiday_date AS local_date, true AS is_listed FROM holiday_dates)"

LOCAL_CALENDAR_FEATURES = f"""
SELECT row_id, country_code, local_time, hour(local_time)::INT AS local_hour,
       (isodow(local_time) - 1)::INT AS day_of_week, month(local_time)::INT AS month,
       (isodow(local_time) > 5)::INT AS is_weekend, (is_listed IS TRUE)::INT AS is_holiday
FROM (SELECT *, {_LOCAL_TIME} AS local_time, local_time::DATE AS local_date
      FROM load_history LEFT JOIN {_AREAS} USING (country_code) WHERE date_utc IS NOT NULL)
LEFT JOIN {_HOLIDAYS} USING (calendar_code, local_date)"""

HOLIDAY_EFFECT = f"""
WITH days AS (
    SELECT * FROM (
        SELECT country_code, calendar_code, {_LOCAL_TIME}::DATE AS local_date, avg(load_value) AS y
        FROM {VALID_MEASUREMENTS} JOIN {_AREAS} USING (country_code) GROUP BY ALL)
    LEFT JOIN {_HOLIDAYS} USING (calendar_code, local_date))
SELECT h.country_code, h.local_date AS holiday_date, h.y AS holiday_load, count(*)::INT AS comparison_days,
       avg(d.y) AS usual_load, if(usual_load > 0, h.y / usual_load, NULL) AS load_ratio
FROM days h JOIN days d ON d.country_code = h.country_code AND abs(d.local_date - h.local_date) IN (7, 14)
WHERE h.is_listed AND d.is_listed IS NULL GROUP BY h.country_code, h.local_date, h.y"""

_REGIONAL_HOURLY = f"""(
    SELECT h.*, region_id, year(hour_start)::INT AS year
    FROM {HOURLY} h JOIN grid_areas USING (country_code) WHERE region_id IS NOT NULL)"""

REGION_COINCIDENT_PEAKS = f"""
WITH totals AS (
    SELECT *, max(y) OVER (PARTITION BY region_id, year) AS top
    FROM (SELECT region_id, year, hour_start, sum(y) AS y FROM {_REGIONAL_HOURLY} GROUP BY ALL)),
own AS (
    SELECT region_id, year, count(*) AS areas, sum(y) AS sum_of_peaks
    FROM (SELECT region_id, year, country_code, max(y) AS y FROM {_REGIONAL_HOURLY} GROUP BY ALL) GROUP BY ALL)
SELECT region_id, year, areas, sum(y) AS energy_mwh, min(hour_start) FILTER (top - y <= 1e-9 * abs(top)) AS peak_hour,
       top AS peak_load, sum_of_peaks, if(sum_of_peaks > 0, top / sum_of_peaks, NULL) AS coincidence
FROM totals JOIN own USING (region_id, year) GROUP BY ALL"""

_NEIGHBOUR_PAIR_STATS = f"""(
    SELECT a.country_code AS code_a, b.country_code AS code_b, region_id, count(*) AS shared_hours,
           if(min(a.y) < max(a.y) AND min(b.y) < max(b.y), corr(a.y, b.y), NULL) AS correlation,
           regr_slope(a.y, b.y) AS slope, regr_intercept(a.y, b.y) AS intercept
    FROM {_REGIONAL_HOURLY} a JOIN {_REGIONAL_HOURLY} b USING (region_id, hour_start)
    WHERE a.country_code <> b.country_code GROUP BY ALL HAVING count(*) >= 168)"""

SERIES_CORRELATION = f"SELECT * EXCLUDE (slope, intercept) FROM {_NEIGHBOUR_PAIR_STATS} WHERE code_a < code_b"

NEIGHBOUR_REGRESSION_FILL = f"""
SELECT g.country_code, g.hour_start, code_b AS donor_code, intercept + slope * y AS estimate
FROM {_GAP_HOURS} g JOIN {_NEIGHBOUR_PAIR_STATS} n ON code_a = g.country_code AND correlation >= 0.5
JOIN {HOURLY} d ON d.country_code = code_b AND d.hour_start = g.hour_start
QUALIFY row_number() OVER (
    PARTITION BY g.country_code, g.hour_start ORDER BY round(correlation, 12) DESC, code_b) = 1"""

SIMILAR_AREA_GROUPS = f"""
WITH RECURSIVE profiles AS (
    SELECT * FROM (
        SELECT country_code, isodow(hour_start) * 24 + hour(hour_start) AS slot, avg(y) AS y FROM {HOURLY} GROUP BY ALL)
    WINDOW c AS (PARTITION BY country_code)
    QUALIFY count(*) OVER c = 168 AND max(y) OVER c - min(y) OVER c > 1e-12 * abs(max(y) OVER c)),
links AS (
    SELECT a.country_code AS one, b.country_code AS other FROM profiles a JOIN profiles b USING (slot)
    GROUP BY ALL HAVING corr(a.y, b.y) >= 0.95),
reached AS (SELECT one, other FROM links UNION SELECT r.one, l.other FROM reached r JOIN links l ON l.one = r.other)
SELECT one AS country_code, min(other) AS group_code, count(*) AS group_size FROM reached GROUP BY ALL"""

POINT_IN_TIME_FEATURES = f"""
WITH counted AS (SELECT * FROM {KEYED_FEED} WHERE isfinite(load_value) AND load_value <> 0),
hours AS (
    SELECT country_code, date_trunc('hour', date_utc) AS hour_start, avg(load_value) AS actual
    FROM {latest("counted")} GROUP BY ALL),
last_day AS (
    SELECT country_code, hour_start, date_utc, arg_max(load_value, row_id) AS v
    FROM (SELECT *, date_trunc('hour', date_utc) + to_hours(unnest(range(1, 25))) AS hour_start FROM counted)
    WHERE received_at < hour_start GROUP BY ALL),
recent AS (
    SELECT country_code, hour_start, count(*) AS known, avg(v) AS mean_24h,
           max(v) FILTER (date_utc = hour_start - INTERVAL 24 HOURS) AS lag_24h
    FROM last_day GROUP BY ALL),
newest AS (
    SELECT DISTINCT country_code, greatest(date_utc, received_at) AS known_at,
           max({{'t': date_utc, 'id': row_id, 'v': load_value}}) OVER (
               PARTITION BY country_code ORDER BY greatest(date_utc, received_at)) AS reading
    FROM counted WHERE received_at IS NOT NULL)
SELECT h.country_code, hour_start, actual, reading.t AS last_time, reading.v AS last_value, lag_24h,
       coalesce(known, 0) AS known_24h, mean_24h
FROM (SELECT * FROM hours LEFT JOIN recent USING (country_code, hour_start)) h
ASOF LEFT JOIN newest n ON h.country_code = n.country_code AND h.hour_start > n.known_at"""
