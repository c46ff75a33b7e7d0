"""DuckDB SQL equivalents of the queries in ``steps``."""

from loadloom.queries.jobs_sql import AUDIT_LOAD, CLEAN_LOAD
from loadloom.queries.shared_sql import (
    CALENDAR_COLS,
    FEED,
    HISTORY,
    KEYED_FEED,
    SHEET,
    with_fill_anchors,
    with_features,
    nan_to_null,
    repaired,
    with_spike_flags,
    with_measured_values,
)

_READING_COLS = "row_id, country_code, date_utc"
_DEVIATION = "(v - m) / nullif(m, 0) AS deviation"
_FEED_WITH_ANCHORS = with_fill_anchors(with_measured_values(FEED), "v IS NOT NULL")
_COMPARISON_COLS = f"{_READING_COLS}, {nan_to_null('load_value')} AS original_value, fixed AS new_interpolated_value"
_IS_CHANGED = f"{nan_to_null('load_value')} IS DISTINCT FROM fixed"
_HISTORY_WITH_CALENDAR = f"(SELECT *, {CALENDAR_COLS} FROM {HISTORY})"
_SORT_QUERY_PREFIX = f"SELECT {_READING_COLS}, load_value FROM {HISTORY} ORDER BY"

ZERO_TO_NULL = (
    f"SELECT {_READING_COLS}, v AS load_value FROM {with_measured_values(FEED)}"
)

ROLLING_MEDIAN = f"SELECT {_READING_COLS}, v AS load_value, m AS median_value, {_DEVIATION} FROM {with_spike_flags(FEED)}"

RELATIVE_DEVIATION = (
    f"SELECT {_READING_COLS}, {_DEVIATION} FROM {with_spike_flags(FEED)}"
)

FLAG_ANOMALIES = f"SELECT {_READING_COLS}, v AS load_value, spike AS is_spike FROM {with_spike_flags(FEED)}"

FILTER_ANOMALIES = f"{ROLLING_MEDIAN} WHERE spike"

MASK_ANOMALIES = f"SELECT {_READING_COLS}, if(spike, NULL, v) AS load_value FROM {with_spike_flags(FEED)}"

INTERPOLATE_LINEAR = f"SELECT {_READING_COLS}, coalesce(line, a.y) AS filled_value, v IS NULL AS was_missing FROM {_FEED_WITH_ANCHORS}"

BACKWARD_FILL = f"SELECT {_READING_COLS}, b.y AS filled_value, b.id AS source_row_id FROM {_FEED_WITH_ANCHORS}"

FORWARD_FILL = f"SELECT {_READING_COLS}, a.y AS filled_value, a.id AS source_row_id FROM {_FEED_WITH_ANCHORS}"

SNAPSHOT_VALUE = f"SELECT {_COMPARISON_COLS} FROM {repaired(FEED)}"

DROP_COLUMNS = f"SELECT * EXCLUDE (year) FROM ({CLEAN_LOAD})"

_REPAIR_PASS_CTES = ",".join(f"""
    pass_{iteration} AS MATERIALIZED (
        SELECT {_READING_COLS}, fixed AS load_value,
               coalesce(first_spike_pass, if(spike, {iteration}, NULL)) AS first_spike_pass
        FROM {repaired(f"pass_{iteration - 1}")})""" for iteration in range(1, 11))
REPAIR_UNTIL_STABLE = f"""
WITH pass_0 AS (SELECT {_READING_COLS}, load_value, NULL::INT AS first_spike_pass FROM {KEYED_FEED}), {_REPAIR_PASS_CTES}
SELECT * FROM pass_10"""

CHANGED_ROWS = (
    f"SELECT {_COMPARISON_COLS} FROM {repaired(FEED, 0.95)} WHERE {_IS_CHANGED}"
)

CHANGE_REPORT = AUDIT_LOAD

FIRST_CHANGES = f"""
SELECT row_number() OVER (ORDER BY country_code NULLS LAST, date_utc NULLS LAST, row_id)::INT AS change_no, *
FROM ({CHANGED_ROWS}) QUALIFY change_no <= 100"""

AUDIT_COUNTS = f"""
SELECT count(*) AS row_count, count(*) FILTER (spike) AS anomaly_count, count(*) FILTER ({_IS_CHANGED}) AS change_count
FROM {repaired(FEED, 0.95)}"""

COUNT_ANOMALIES = (
    f"SELECT count(*) AS anomaly_count FROM {with_spike_flags(FEED)} WHERE spike"
)

COUNT_CHANGES = f"SELECT count(*) AS change_count FROM ({AUDIT_LOAD})"

LAG_1 = f"SELECT {_READING_COLS}, load_value, load_lag_1h FROM {with_features(SHEET)}"

LAG_24 = f"SELECT {_READING_COLS}, load_value, load_lag_24h FROM {with_features(SHEET)}"

ROLLING_MEAN = (
    f"SELECT {_READING_COLS}, load_value, rolling_mean_24h FROM {with_features(SHEET)}"
)

DROP_INCOMPLETE = f"SELECT * FROM {SHEET} WHERE COLUMNS(*) IS NOT NULL"

YEAR = f"SELECT {_READING_COLS}, year(date_utc)::INT AS year FROM {HISTORY}"

MONTH = f"SELECT {_READING_COLS}, month FROM {_HISTORY_WITH_CALENDAR}"

HOUR = f"SELECT {_READING_COLS}, hour FROM {_HISTORY_WITH_CALENDAR}"

DAY_OF_WEEK = f"SELECT {_READING_COLS}, day_of_week FROM {_HISTORY_WITH_CALENDAR}"

IS_WEEKEND = f"SELECT {_READING_COLS}, is_weekend FROM {_HISTORY_WITH_CALENDAR}"

SORT_TIME = f"{_SORT_QUERY_PREFIX} date_utc, row_id"

SORT_TIME_KEY = f"{_SORT_QUERY_PREFIX} date_utc, country_code, row_id"

SORT_KEY_TIME = f"{_SORT_QUERY_PREFIX} country_code, date_utc, row_id"

SORT_YEAR_KEY_TIME = (
    f"{_SORT_QUERY_PREFIX} year(date_utc), country_code, date_utc, row_id"
)
