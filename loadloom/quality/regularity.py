"""Checks that each series has one reading per hour, as every row-based window assumes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    dayofmonth,
    expr,
    isnotnull,
    last_day,
    max_by,
    struct,
    when,
)

from loadloom.functions import clock
from loadloom.functions.values import measured
from loadloom.operators.blocks import Blocks
from loadloom.operators.features import DEFAULT_HISTORY_CONFIG, History
from loadloom.series import (
    CODE_COL,
    READINGS_SPEC,
    ROW_ID_COL,
    TIME_COL,
    VALUE_COL,
    all_not_null,
)

ROW_OUTCOMES = ("rejected", "warm_up", "own_null", "lag_null", "kept")


def monthly_completeness(readings: DataFrame) -> DataFrame:
    """Compute the fraction of hours with a measurement and the most common sampling interval per series and month."""
    daily_df = _count_intraday_intervals(readings).withColumn(
        "month_start", clock.month_start(date_from_unix_date("day"))
    )
    prior_days_window = (
        Window.partitionBy(CODE_COL, "month_start")
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    cross_day_interval = col("last_second") - F.max("last_second").over(
        prior_days_window
    )
    sum_aggs = [
        F.sum(name).alias(name)
        for name in ("row_count", "off_hour_rows", "valid_hours")
    ]
    intervals = daily_df.withColumn(
        "step", coalesce("step", cross_day_interval)
    ).groupBy(CODE_COL, "month_start", "step")
    intervals = intervals.agg(F.sum("times").alias("times"), *sum_aggs)
    hours_in_month = dayofmonth(last_day("month_start")) * clock.DAY_HOURS
    return intervals.groupBy(CODE_COL, "month_start").agg(
        *sum_aggs,
        (F.sum("valid_hours") / hours_in_month).alias("completeness"),
        max_by("step", struct(isnotnull("step"), "times", -col("step"))).alias(
            "usual_step_seconds"
        ),
    )


def _count_intraday_intervals(readings: DataFrame) -> DataFrame:
    """Count readings per series, day and ``step``: seconds since the previous distinct timestamp, null for a day's first.

    Timestamps are deduplicated before the window, so each partition holds at most one row per second of the day.
    """
    timestamps_df = readings.groupBy(
        CODE_COL, clock.epoch_second(col(TIME_COL)).alias("second")
    ).agg(count("*").alias("rows"), count(measured(col(VALUE_COL))).alias("measured"))
    hour = clock.floor_div(col("second"), 3600)
    timestamps_df = timestamps_df.withColumns(
        {
            "day": clock.floor_div(hour, clock.DAY_HOURS),
            "valid_hour": when(col("measured") > 0, hour),
        }
    )
    day_window = Window.partitionBy(CODE_COL, "day").orderBy("second")
    previous_valid_hour = expr("lag(valid_hour) IGNORE NULLS").over(day_window)
    timestamps_df = timestamps_df.withColumns(
        {
            "step": col("second") - F.lag("second").over(day_window),
            "opens_hour": isnotnull("valid_hour")
            & ~col("valid_hour").eqNullSafe(previous_valid_hour),
        }
    )
    return timestamps_df.groupBy(CODE_COL, "day", "step").agg(
        count("*").alias("times"),
        F.max("second").alias("last_second"),
        F.sum("rows").alias("row_count"),
        F.sum(when(col("second") % 3600 != 0, col("rows")).otherwise(0)).alias(
            "off_hour_rows"
        ),
        count_if("opens_hour").alias("valid_hours"),
    )


def find_duplicate_timestamps(readings: DataFrame) -> DataFrame:
    """Return the duplicate timestamps in each series, flagging those with conflicting measurements."""
    per_value_df = readings.groupBy(
        CODE_COL, TIME_COL, measured(col(VALUE_COL)).alias("value")
    ).agg(
        count("*").alias("rows"),
        F.min(ROW_ID_COL).alias("first"),
        F.max(ROW_ID_COL).alias("last"),
    )
    per_timestamp_df = per_value_df.groupBy(CODE_COL, TIME_COL).agg(
        F.sum("rows").alias("copies"),
        F.min("first").alias("first_row_id"),
        F.max("last").alias("last_row_id"),
        count("value").alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return per_timestamp_df.filter(col("copies") > 1).withColumn(
        "conflicting", col("distinct_values") > 1
    )


def lag_misalignment(readings: DataFrame) -> DataFrame:
    """Count, per series, how often the rows at lags 1 and 24 are not exactly 1 and 24 hours older."""
    blocks = Blocks.of(
        readings, READINGS_SPEC.keys, READINGS_SPEC.order, before=clock.DAY_HOURS
    )
    lag_age_cols = {
        f"age_{lag}": clock.seconds_between(
            F.lag(TIME_COL, lag).over(blocks.window), col(TIME_COL)
        ).cast("double")
        / 3600
        for lag in (1, clock.DAY_HOURS)
    }
    lagged_df = blocks.with_frames(readings, lag_age_cols).filter(isnotnull("age_24"))
    return lagged_df.groupBy(CODE_COL).agg(
        count("*").alias("checked"),
        count_if(col("age_1") != 1).alias("wrong_1h"),
        count_if(col("age_24") != clock.DAY_HOURS).alias("wrong_24h"),
        F.min("age_24").alias("min_age_hours"),
        F.max("age_24").alias("max_age_hours"),
    )


def feature_drop_reasons(
    parsed_df: DataFrame, history: History = DEFAULT_HISTORY_CONFIG
) -> DataFrame:
    """Count, per series, the rows that the feature job keeps and the rows it drops for each reason.

    Expects the output of ``readings.parse_text_columns``. Each row is counted under the first reason that applies.
    """
    data_columns = [
        name for name in parsed_df.columns if name not in ("bad_time", "bad_value")
    ]
    # Rejected rows get their own window partition, which excludes them from the other rows' lags.
    df = parsed_df.filter(isnotnull(CODE_COL)).withColumn(
        "is_rejected", col("bad_time") | col("bad_value")
    )
    blocks = Blocks.of(
        df, [CODE_COL, "is_rejected"], READINGS_SPEC.order, before=max(history.lags)
    )
    lag_cols = {
        name: F.lag(VALUE_COL, lag).over(blocks.window)
        for name, lag in history.lag_columns.items()
    }
    is_warm_up = F.lag(ROW_ID_COL, max(history.lags)).over(blocks.window).isNull()
    df = blocks.with_frames(df, {**lag_cols, "is_early": is_warm_up})
    outcome = (
        when(col("is_rejected"), "rejected")
        .when(col("is_early"), "warm_up")
        .when(~all_not_null(data_columns), "own_null")
        .when(~all_not_null(list(lag_cols)), "lag_null")
        .otherwise("kept")
    )
    outcome_counts = [
        count_if(col("fate") == name).alias(name) for name in ROW_OUTCOMES
    ]
    return (
        df.withColumn("fate", outcome)
        .groupBy(CODE_COL)
        .agg(count("*").alias("row_count"), *outcome_counts)
    )
