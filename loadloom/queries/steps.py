"""Individual cleaning, audit and feature engineering steps, exposed as queries for inspection in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from loadloom.functions.values import measured
from loadloom.operators import audit, features, fill, ordering, stable_repair
from loadloom.operators.positions import add_global_row_index
from loadloom.operators.readings import (
    blanks_to_null,
    parse_feed_readings,
    get_keyed_feed_rows,
    get_valid_sheet_readings,
)
from loadloom.operators.repair import add_repair_diff, repair_readings
from loadloom.operators.spikes import CLEANING_RULE, mask_spikes, score_spikes
from loadloom.series import CODE_COL, ROW_ID_COL, TIME_COL, VALUE_COL
from loadloom.sources import tables

_READING_COLS = (ROW_ID_COL, CODE_COL, TIME_COL)
_CHANGE_COLS = ("original_value", "new_interpolated_value")


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_feed_readings(tables.feed(spark, data_dir)).select(
        *_READING_COLS, VALUE_COL
    )


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return blanks_to_null(tables.history(spark, data_dir)).select(
        *_READING_COLS, VALUE_COL
    )


def _read_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_sheet_readings(tables.sheet(spark, data_dir))


def zero_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace zeros (sensor failures) and non-finite values in the feed with null."""
    return _read_feed(spark, data_dir).withColumn(VALUE_COL, measured(col(VALUE_COL)))


def rolling_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed reading with its centred five-row median and its deviation from that median."""
    return score_spikes(_read_feed(spark, data_dir)).drop("is_spike")


def relative_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed reading's signed deviation from its rolling median, as a fraction of that median."""
    return score_spikes(_read_feed(spark, data_dir)).select(*_READING_COLS, "deviation")


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the feed readings that the cleaning rule classifies as spikes."""
    return score_spikes(_read_feed(spark, data_dir)).select(
        *_READING_COLS, VALUE_COL, "is_spike"
    )


def filter_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the spikes in the feed, with their rolling median and deviation."""
    return score_spikes(_read_feed(spark, data_dir)).filter("is_spike").drop("is_spike")


def mask_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set spikes and missing values in the feed to null in preparation for gap filling."""
    return mask_spikes(_read_feed(spark, data_dir))


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in the feed by linear interpolation over row position, without spike detection."""
    was_missing = measured(col(VALUE_COL)).isNull().alias("was_missing")
    return fill.interpolate(_read_feed(spark, data_dir)).select(
        *_READING_COLS, "filled_value", was_missing
    )


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in the feed from the next valid reading and record the source row ID."""
    return fill.fill_backward(_read_feed(spark, data_dir)).drop(VALUE_COL)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in the feed from the previous valid reading and record the source row ID."""
    return fill.fill_forward(_read_feed(spark, data_dir)).drop(VALUE_COL)


def snapshot_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and cleaned value of each feed reading."""
    return add_repair_diff(_read_feed(spark, data_dir), CLEANING_RULE).select(
        *_READING_COLS, *_CHANGE_COLS
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired feed with only its input columns, dropping all intermediate columns."""
    return repair_readings(parse_feed_readings(tables.feed(spark, data_dir)))


def repair_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the feed iteratively until no spikes remain, recording the pass that first detected each one."""
    return stable_repair.repair_until_stable(
        get_keyed_feed_rows(tables.feed(spark, data_dir)).select(
            *_READING_COLS, VALUE_COL
        )
    )


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed readings whose value the audit repair would change."""
    return audit.changed(add_repair_diff(_read_feed(spark, data_dir))).select(
        *_READING_COLS, *_CHANGE_COLS
    )


def change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit report directly from the history table, with rows indexed in ``row_id`` order."""
    indexed_df = add_global_row_index(
        _read_history(spark, data_dir), [ROW_ID_COL], "original_index"
    )
    return audit.changed(add_repair_diff(indexed_df)).select(
        "original_index", CODE_COL, TIME_COL, *_CHANGE_COLS
    )


def first_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 feed values that the audit repair would change, by country code and timestamp."""
    return audit.preview(changed_rows(spark, data_dir))


def audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's rows, extreme spikes and values that the audit repair would change."""
    return add_repair_diff(_read_feed(spark, data_dir)).agg(
        *audit.audit_count_aggregates()
    )


def count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the spikes that the cleaning rule detects in the feed."""
    return score_spikes(_read_feed(spark, data_dir)).agg(
        count_if("is_spike").alias("anomaly_count")
    )


def count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history values that the audit repair would change."""
    return (
        add_repair_diff(_read_history(spark, data_dir))
        .agg(*audit.audit_count_aggregates())
        .select("change_count")
    )


def lag_1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spreadsheet reading with its one-row lag within the series."""
    return features.add_history_features(_read_sheet(spark, data_dir)).select(
        *_READING_COLS, VALUE_COL, "load_lag_1h"
    )


def lag_24(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spreadsheet reading with its 24-row lag within the series."""
    return features.add_history_features(_read_sheet(spark, data_dir)).select(
        *_READING_COLS, VALUE_COL, "load_lag_24h"
    )


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spreadsheet reading with the rolling mean of the current and 23 preceding rows."""
    return features.add_history_features(_read_sheet(spark, data_dir)).select(
        *_READING_COLS, VALUE_COL, "rolling_mean_24h"
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop spreadsheet readings that have a missing value in any column."""
    return features.drop_incomplete(_read_sheet(spark, data_dir))


def year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the calendar year of each history reading."""
    return _read_history(spark, data_dir).select(
        *_READING_COLS, F.year(TIME_COL).alias("year")
    )


def month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month (1 to 12) of each history reading."""
    return features.add_calendar_features(_read_history(spark, data_dir)).select(
        *_READING_COLS, "month"
    )


def hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the UTC hour (0 to 23) of each history reading."""
    return features.add_calendar_features(_read_history(spark, data_dir)).select(
        *_READING_COLS, "hour"
    )


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the day of week (Monday = 0, Sunday = 6) of each history reading."""
    return features.add_calendar_features(_read_history(spark, data_dir)).select(
        *_READING_COLS, "day_of_week"
    )


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each history reading with 1 for Saturday or Sunday, otherwise 0."""
    return features.add_calendar_features(_read_history(spark, data_dir)).select(
        *_READING_COLS, "is_weekend"
    )


def sort_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the history by timestamp, breaking ties by arrival order."""
    return ordering.sort_by_time(_read_history(spark, data_dir))


def sort_time_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the history by timestamp, then country code."""
    return ordering.sort_by_time_series(_read_history(spark, data_dir))


def sort_key_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the history by country code, then timestamp."""
    return ordering.sort_by_series_time(_read_history(spark, data_dir))


def sort_year_key_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the history by year, then country code, then timestamp."""
    return ordering.sort_by_year_series_time(_read_history(spark, data_dir))
