"""Parse and validate raw text rows into typed readings."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from loadloom.functions.text import (
    blank_to_null,
    day_first_time,
    iso_time,
    sheet_number,
)
from loadloom.functions.values import is_measured, nan_to_null
from loadloom.series import (
    CODE_COL,
    TIME_COL,
    VALUE_COL,
    add_columns_without_inlining,
    named,
)

Converter = Callable[[Column], Column]


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: blank_to_null(named(name)) for name in string_cols})


def parse_text_columns(
    df: DataFrame, parse_time: Converter, parse_number: Converter
) -> DataFrame:
    """Parse the time and value columns, flagging parse failures in ``bad_time`` and ``bad_value``."""
    parsed_df = add_columns_without_inlining(
        df,
        {"_time": parse_time(col(TIME_COL)), "_number": parse_number(col(VALUE_COL))},
    )
    return parsed_df.withColumns(
        {
            TIME_COL: col("_time"),
            VALUE_COL: nan_to_null(col("_number")),
            "bad_time": isnotnull(TIME_COL) & isnull("_time"),
            "bad_value": isnotnull(VALUE_COL) & isnull("_number"),
        }
    ).drop("_time", "_number")


def parse_sheet(sheet_df: DataFrame) -> DataFrame:
    """Apply ``parse_text_columns`` to spreadsheet rows, which use day-first timestamps and multi-dot numbers."""
    return parse_text_columns(blanks_to_null(sheet_df), day_first_time, sheet_number)


def get_valid_sheet_readings(sheet_df: DataFrame) -> DataFrame:
    """Return the parsed spreadsheet rows whose timestamp and value are each null or parseable."""
    return (
        parse_sheet(sheet_df)
        .filter(~col("bad_time") & ~col("bad_value"))
        .drop("bad_time", "bad_value")
    )


def has_invalid_time() -> Column:
    """Return a predicate for feed rows whose timestamp is non-empty but cannot be parsed."""
    return (
        isnotnull(TIME_COL) & (col(TIME_COL) != "") & iso_time(col(TIME_COL)).isNull()
    )


def parse_feed_readings(feed_df: DataFrame) -> DataFrame:
    """Parse the feed's timestamps, keeping rows whose timestamp is valid or missing."""
    parsed_df = add_columns_without_inlining(
        feed_df, {"_time": iso_time(col(TIME_COL))}
    )
    valid_df = parsed_df.filter(
        isnotnull("_time") | blank_to_null(col(TIME_COL)).isNull()
    )
    return blanks_to_null(valid_df.withColumn(TIME_COL, col("_time")).drop("_time"))


def has_key() -> Column:
    """Return a predicate for parsed rows that have both a code and a timestamp."""
    return isnotnull(CODE_COL) & (col(CODE_COL) != "") & isnotnull(TIME_COL)


def filter_keyed_readings(readings_df: DataFrame) -> DataFrame:
    """Return the parsed rows that have both a code and a timestamp."""
    return readings_df.filter(has_key())


def get_keyed_feed_rows(feed_df: DataFrame) -> DataFrame:
    """Return the feed rows that have a code and a valid timestamp, with the timestamp parsed."""
    return parse_feed_readings(feed_df.filter(col(CODE_COL) != "")).filter(
        isnotnull(TIME_COL)
    )


def get_unkeyed_feed_rows(feed_df: DataFrame) -> DataFrame:
    """Return the raw rows that ``get_keyed_feed_rows`` rejects, with a ``reason`` column added."""
    reason = (
        when(blank_to_null(col(TIME_COL)).isNull(), "no_time")
        .when(iso_time(col(TIME_COL)).isNull(), "bad_time")
        .when(blank_to_null(col(CODE_COL)).isNull(), "no_code")
    )
    return feed_df.withColumn("reason", reason).filter(isnotnull("reason"))


def measurements(readings_df: DataFrame) -> DataFrame:
    """Return the parsed rows that have a code, a timestamp and a finite non-zero value."""
    return filter_keyed_readings(readings_df).filter(is_measured(col(VALUE_COL)))
