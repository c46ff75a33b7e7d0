"""DuckDB SQL expressions and subqueries shared by multiple queries."""

SERIES_WINDOW = "PARTITION BY country_code ORDER BY date_utc NULLS LAST, row_id"
DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
CALENDAR_COLS = """hour(date_utc)::INT AS hour, (isodow(date_utc) - 1)::INT AS day_of_week,
    month(date_utc)::INT AS month, coalesce(isodow(date_utc) > 5, false)::INT AS is_weekend"""


def parse_iso_time(text: str) -> str:
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return (
        f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text} THEN {parsed} END"
    )


def parse_any_iso_time(text: str) -> str:
    pattern = (
        r"'^(\d{4}-\d\d-\d\d)(?:[ T]([01]\d|2[0-3])(?::(\d\d)(?::(\d\d(?:\.\d+)?))?)?"
        r"(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?)?$'"
    )
    date, *time_parts = (
        f"coalesce(nullif(regexp_extract({text}, {pattern}, {group}), ''), '00')"
        for group in (1, 2, 3, 4, 6, 7)
    )
    local_time = f"TRY_CAST({date} || ' ' || concat_ws(':', {', '.join(time_parts[:3])}) AS TIMESTAMP)"
    offset_sign = f"if(regexp_extract({text}, {pattern}, 5) = '-', -1, 1)"
    return f"({local_time} - to_minutes({offset_sign} * (60 * {time_parts[3]}::INT + {time_parts[4]}::INT)))"


def parse_day_first_time(text: str) -> str:
    pattern = r"'[0-9][0-9]?\.[0-9][0-9]?\.[0-9]{4} [0-9][0-9]?:[0-9][0-9]?'"
    return f"CASE WHEN regexp_full_match({text}, {pattern}) THEN try_strptime({text}, '%d.%m.%Y %H:%M') END"


def parse_decimal(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, {DECIMAL_PATTERN}) THEN TRY_CAST({text} AS DOUBLE) END"


def strip_thousands_separators(text: str) -> str:
    return rf"regexp_replace({text}, '(\.[^.]*$)|\.', '\1', 'g')"


def measured(value: str) -> str:
    return f"CASE WHEN isfinite({value}) AND {value} <> 0 THEN {value} END"


def nan_to_null(value: str) -> str:
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def non_finite_to_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def centred_median(reach: int) -> str:
    """Return the rolling median of ``v`` over ``reach`` rows on each side, as the mean of the middle values."""
    window_spec = (
        f"{SERIES_WINDOW} ROWS BETWEEN {reach} PRECEDING AND {reach} FOLLOWING"
    )
    sorted_values = f"list_sort(list(v) FILTER (v IS NOT NULL) OVER ({window_spec}))"
    median = f"list_transform([{sorted_values}], lambda s: (s[(len(s) + 1) // 2] + s[len(s) // 2 + 1]) / 2)[1]"
    return f"CASE WHEN country_code IS NOT NULL THEN {median} END"


def exceeds_spike_threshold(median: str, threshold: str) -> str:
    exceeds_threshold = (
        f"{median} = 0 OR abs((v - {median}) / {median}) > ({threshold})::DOUBLE"
    )
    return f"coalesce(v IS NOT NULL AND ({exceeds_threshold}), false)"


FEED = f"""(
    SELECT row_id, {parse_iso_time("r.date_utc")} AS date_utc, nullif(country_code, '') AS country_code, load_value,
           coverage_pct, nullif(source_note, '') AS source_note, received_at
    FROM load_raw r WHERE coalesce(r.date_utc, '') = '' OR {parse_iso_time("r.date_utc")} IS NOT NULL)"""
KEYED_FEED = (
    f"(SELECT * FROM {FEED} WHERE country_code IS NOT NULL AND date_utc IS NOT NULL)"
)

HISTORY = "(SELECT row_id, date_utc, nullif(country_code, '') AS country_code, load_value FROM load_history)"
KEYED_HISTORY = (
    f"(SELECT * FROM {HISTORY} WHERE country_code IS NOT NULL AND date_utc IS NOT NULL)"
)
VALID_MEASUREMENTS = (
    f"(SELECT * FROM {KEYED_HISTORY} WHERE isfinite(load_value) AND load_value <> 0)"
)
HOURLY = f"""(
    SELECT country_code, date_trunc('hour', date_utc) AS hour_start, avg(load_value) AS y
    FROM {VALID_MEASUREMENTS} GROUP BY ALL)"""

PARSED_SHEET = f"""(
    SELECT row_id, t AS date_utc, nullif(country_code, '') AS country_code, n AS load_value,
           coverage_pct, nullif(source_note, '') AS source_note,
           coalesce(s.date_utc, '') <> '' AND t IS NULL AS bad_time,
           coalesce(s.load_value, '') <> '' AND lower(trim(s.load_value, ' ')) <> 'nan' AND n IS NULL AS bad_value
    FROM (SELECT *, {parse_day_first_time("date_utc")} AS t, {parse_decimal(strip_thousands_separators("load_value"))} AS n
          FROM load_sheet) s)"""
SHEET = f"(SELECT * EXCLUDE (bad_time, bad_value) FROM {PARSED_SHEET} WHERE NOT bad_time AND NOT bad_value)"

REVISION_MESSAGES = """(
    SELECT DISTINCT country_code, date_utc, revision_id, issued_at, load_value, coalesce(withdrawn, false) AS withdrawn
    FROM load_revisions WHERE country_code <> '' AND date_utc IS NOT NULL)"""
LATEST_REVISIONS = f"""(
    SELECT *, count(*) OVER (PARTITION BY country_code, date_utc) AS revisions FROM {REVISION_MESSAGES}
    QUALIFY row_number() OVER (
        PARTITION BY country_code, date_utc ORDER BY issued_at DESC NULLS LAST, revision_id DESC) = 1)"""


def latest(readings: str) -> str:
    """Deduplicate by country code and timestamp, keeping the row with the highest ``row_id``."""
    dedup_window = "PARTITION BY country_code, date_utc ORDER BY row_id DESC"
    return f"(SELECT * FROM {readings} QUALIFY row_number() OVER ({dedup_window}) = 1)"


def with_measured_values(readings: str) -> str:
    """Add the measured value ``v`` (null if zero or non-finite) and the row number ``x`` within the series."""
    return f"(SELECT *, {measured('load_value')} AS v, row_number() OVER ({SERIES_WINDOW}) AS x FROM {readings})"


def with_spike_flags(readings: str, threshold: float = 0.60) -> str:
    """Add the ``with_measured_values`` columns, the rolling median ``m`` and the ``spike`` flag."""
    with_medians = (
        f"(SELECT *, {centred_median(2)} AS m FROM {with_measured_values(readings)})"
    )
    return f"(SELECT *, {exceeds_spike_threshold('m', str(threshold))} AS spike FROM {with_medians})"


def with_fill_anchors(readings: str, is_valid: str) -> str:
    """Add the nearest valid rows at or before (``a``) and at or after (``b``), and their linear interpolation ``line``."""
    anchor = f"CASE WHEN country_code IS NOT NULL AND {is_valid} THEN {{'x': x, 'y': v, 'id': row_id}} END"
    return f"""(
    SELECT *, CASE WHEN a.x = x THEN v ELSE (b.y - a.y) / (b.x - a.x) * (x - a.x) + a.y END AS line FROM (
        SELECT *, last_value({anchor} IGNORE NULLS) OVER ({SERIES_WINDOW} ROWS UNBOUNDED PRECEDING) AS a,
               first_value({anchor} IGNORE NULLS) OVER ({SERIES_WINDOW} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b
        FROM {readings}))"""


def repaired(readings: str, threshold: float = 0.60) -> str:
    """Add the ``with_spike_flags`` and ``with_fill_anchors`` columns and the repaired value ``fixed``."""
    with_anchors = with_fill_anchors(
        with_spike_flags(readings, threshold), "v IS NOT NULL AND NOT spike"
    )
    return f"(SELECT *, coalesce(line, a.y, b.y) AS fixed FROM {with_anchors})"


def with_features(readings: str) -> str:
    """Add the calendar, lag and rolling-mean columns."""
    value = "CASE WHEN country_code IS NOT NULL THEN load_value END"
    return f"""(
    SELECT *, {CALENDAR_COLS}, lag({value}, 1) OVER w AS load_lag_1h, lag({value}, 24) OVER w AS load_lag_24h,
           avg({value}) OVER (w ROWS 23 PRECEDING) AS rolling_mean_24h
    FROM {readings} WINDOW w AS ({SERIES_WINDOW}))"""


def select_complete_features(readings: str) -> str:
    return f"SELECT * FROM {with_features(readings)} WHERE COLUMNS(*) IS NOT NULL"
