"""Detect runs of faulty readings. All functions take typed readings that have a code and a timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lag,
    lead,
    min_by,
    struct,
    when,
)

from loadloom.functions import clock
from loadloom.functions.values import measured
from loadloom.operators.blocks import (
    NEXT_ANCHOR_COL,
    PREV_ANCHOR_COL,
    POSITION_COL,
    Blocks,
)
from loadloom.operators.hourly import HOUR, find_hourly_gaps
from loadloom.operators.revisions import latest_readings
from loadloom.series import CODE_COL, READINGS_SPEC, ROW_ID_COL, TIME_COL, VALUE_COL
from loadloom.session import materialize

MIN_STUCK_ROWS = 6


def find_outages(readings: DataFrame) -> DataFrame:
    """Return runs of consecutive zero or missing readings, labelled by their location in the series."""
    is_valid = measured(col(VALUE_COL)).isNotNull()
    invalid_df = (
        Blocks.of(readings, READINGS_SPEC.keys, READINGS_SPEC.order)
        .with_anchors(readings, is_valid)
        .filter(~is_valid)
    )
    bounds = [
        col(PREV_ANCHOR_COL)["position"].alias("previous"),
        col(NEXT_ANCHOR_COL)["position"].alias("next"),
    ]
    runs_df = invalid_df.groupBy(CODE_COL, *bounds).agg(
        min_by(ROW_ID_COL, POSITION_COL).alias("first_row_id"),
        F.min(TIME_COL).alias("start_time"),
        F.max(TIME_COL).alias("end_time"),
        count("*").alias("row_count"),
        count_if(col(VALUE_COL) == 0).alias("zero_count"),
    )
    is_leading = isnull("previous")
    is_trailing = isnull("next")
    location = (
        when(is_leading & is_trailing, "whole")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
        .otherwise("interior")
    )
    return runs_df.select(
        "first_row_id",
        CODE_COL,
        "start_time",
        "end_time",
        "row_count",
        "zero_count",
        location.alias("place"),
    )


def missing_hours(readings: DataFrame) -> DataFrame:
    """Return the ranges of consecutive hours in which a series has no rows."""
    gaps_df = find_hourly_gaps(
        readings.select(CODE_COL, clock.hour_number(col(TIME_COL)).alias(HOUR))
    )
    first_hour = col("first_hour")
    last_hour = col("last_hour")
    return gaps_df.select(
        CODE_COL,
        clock.hour_start(first_hour).alias("gap_start"),
        clock.hour_start(last_hour).alias("gap_end"),
        (last_hour - first_hour + 1).cast("long").alias("absent_hours"),
    )


def find_stuck_meters(readings: DataFrame, min_rows: int = MIN_STUCK_ROWS) -> DataFrame:
    """Return runs of at least ``min_rows`` equal measurements, keeping the latest delivery per timestamp."""
    df = materialize(
        latest_readings(readings).select(
            CODE_COL, TIME_COL, measured(col(VALUE_COL)).alias(VALUE_COL)
        )
    )
    blocks = Blocks.of(df, [CODE_COL], [TIME_COL], before=1, after=1)
    value = col(VALUE_COL)
    boundary_flags = {
        "starts": ~value.eqNullSafe(lag(value).over(blocks.window)),
        "ends": ~value.eqNullSafe(lead(value).over(blocks.window)),
    }
    df = blocks.with_anchors(
        blocks.with_frames(df, boundary_flags), col("starts"), time=col(TIME_COL)
    )
    current_row = struct(
        col(POSITION_COL).alias("position"), col(TIME_COL).alias("time")
    )
    run_start = when(col("starts"), current_row).otherwise(col(PREV_ANCHOR_COL))
    runs_df = df.filter(col("ends") & value.isNotNull()).select(
        CODE_COL,
        run_start["time"].alias("start_time"),
        col(TIME_COL).alias("end_time"),
        (col(POSITION_COL) - run_start["position"] + 1).alias("row_count"),
        VALUE_COL,
    )
    return runs_df.filter(col("row_count") >= min_rows)
