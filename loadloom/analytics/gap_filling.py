"""Imputation of missing hourly loads, using time offsets rather than row positions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lag,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from loadloom.functions import clock
from loadloom.functions.clock import DAY_HOURS, WEEK_HOURS
from loadloom.functions.values import interpolate_linear
from loadloom.operators.hourly import (
    HOUR,
    LOAD,
    hour_start,
    hourly_range_window,
    hourly_window,
    load_at_offset,
    add_hourly_window_columns,
)
from loadloom.operators.spikes import CLEANING_RULE, SpikeRule, mask_spikes
from loadloom.series import CODE_COL, TIME_COL, VALUE_COL

DONOR_OFFSETS = (-2 * WEEK_HOURS, -WEEK_HOURS, WEEK_HOURS, 2 * WEEK_HOURS)
BACKTEST_GAPS = (1, 3, 6, DAY_HOURS)


def hourly_grid(
    readings: DataFrame, rule: SpikeRule = CLEANING_RULE, max_gap: int = WEEK_HOURS
) -> DataFrame:
    """Resample valid readings to hourly means and linearly interpolate gaps of up to ``max_gap`` hours."""
    valid_readings = mask_spikes(readings, rule).filter(isnotnull(VALUE_COL))
    hourly = valid_readings.groupBy(
        CODE_COL, clock.hour_number(col(TIME_COL)).alias(HOUR)
    ).agg(avg(VALUE_COL).alias(LOAD), count("*").alias("readings"))
    lag_cols = {
        "from_hour": lag(HOUR).over(hourly_window()),
        "from_load": lag(LOAD).over(hourly_window()),
    }
    df = add_hourly_window_columns(
        hourly, lag_cols, before=max_gap + 1
    ).withColumnRenamed(HOUR, "to_hour")
    start, end = col("from_hour"), col("to_hour")
    first_hour = when(end - start - 1 <= max_gap, start + 1).otherwise(end)
    df = df.withColumn(HOUR, explode(sequence(first_hour, end)))
    is_measured = col(HOUR) == end
    interpolated = interpolate_linear(
        col(HOUR), start, col("from_load"), end, col(LOAD)
    )
    return df.select(
        CODE_COL,
        hour_start(),
        when(is_measured, col(LOAD)).otherwise(interpolated).alias(VALUE_COL),
        when(is_measured, col("readings")).otherwise(0).alias("readings"),
    )


def fill_from_other_weeks(
    hourly: DataFrame, offsets: Sequence[int] = DONOR_OFFSETS
) -> DataFrame:
    """Impute each missing hour as the mean of the series' loads at ``offsets`` hours from it.

    Each observed load is exploded to the missing hours it can fill, so long gaps are never enumerated.
    """
    max_offset = max(map(abs, offsets))
    gap_hours = array(
        *[
            when(load_at_offset(-offset).isNull(), col(HOUR) - offset)
            for offset in offsets
        ]
    )
    donor_loads = add_hourly_window_columns(
        hourly, {"gaps": gap_hours}, max_offset, max_offset
    ).select(CODE_COL, explode("gaps").alias(HOUR), LOAD)
    estimates = donor_loads.filter(isnotnull(HOUR)).groupBy(CODE_COL, HOUR)
    estimates = estimates.agg(
        count("*").cast("int").alias("donors"), avg(LOAD).alias("estimate")
    )
    series_bounds = hourly.groupBy(CODE_COL).agg(
        F.min(HOUR).alias("first"), F.max(HOUR).alias("last")
    )
    in_bounds = estimates.join(series_bounds, CODE_COL).filter(
        col(HOUR).between(col("first"), col("last"))
    )
    return in_bounds.select(CODE_COL, hour_start(), "donors", "estimate")


def backtest_fills(
    hourly: DataFrame, gap_lengths: Sequence[int] = BACKTEST_GAPS
) -> DataFrame:
    """Compute the MAE of linear, forward and previous-week fills on held-out blocks, per series and gap length."""

    def position_in_block(length: int | Column) -> Column:
        return pmod(HOUR, lit(length))

    def boundary_loads(length: int) -> Column:
        before = F.max(when(position_in_block(length) == length - 1, col(LOAD))).over(
            hourly_range_window(-length, -1)
        )
        after = F.max(when(position_in_block(length) == 0, col(LOAD))).over(
            hourly_range_window(1, length)
        )
        return struct(
            lit(length).alias("gap_hours"), before.alias("before"), after.alias("after")
        )

    window_cols = {
        "week_ago": load_at_offset(-WEEK_HOURS),
        "blocks": array(*map(boundary_loads, gap_lengths)),
    }
    df = add_hourly_window_columns(
        hourly, window_cols, max(WEEK_HOURS, *gap_lengths), max(gap_lengths)
    ).filter(isnotnull("week_ago"))
    holdout = df.select(CODE_COL, HOUR, LOAD, "week_ago", inline("blocks")).na.drop(
        subset=["before", "after"]
    )
    length = col("gap_hours")
    fills = {
        "mae_linear": interpolate_linear(
            position_in_block(length), lit(-1), col("before"), length, col("after")
        ),
        "mae_carry": col("before"),
        "mae_weekly": col("week_ago"),
    }
    mae_cols = [
        avg(F.abs(fill - col(LOAD))).alias(name) for name, fill in fills.items()
    ]
    return holdout.groupBy(CODE_COL, "gap_hours").agg(
        count("*").alias("tested"), *mae_cols
    )
