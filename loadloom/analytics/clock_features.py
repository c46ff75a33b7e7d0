"""Temporal features of hourly loads. Offsets are time-based, so missing hours do not misalign them."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, pmod, try_divide

from loadloom.analytics.moments import (
    MOMENTS,
    MOMENTS_SCHEMA,
    CHUNK_HOURS,
    split_into_chunks,
    merge_moments,
    compute_paired_moments,
)
from loadloom.functions.clock import DAY_HOURS, WEEK_HOURS
from loadloom.operators.hourly import (
    HOUR,
    LOAD,
    hour_start,
    hourly_range_window,
    load_at_offset,
    add_hourly_window_columns,
)
from loadloom.series import CODE_COL, VALUE_COL

CORRELATION_LAGS = (*range(1, DAY_HOURS + 1), 2 * DAY_HOURS, WEEK_HOURS)
MIN_PAIRS = 48
# 75% coverage of the 169-hour centred window.
MIN_TREND_HOURS = 127


def add_lag_features(hourly: DataFrame) -> DataFrame:
    """Add lags and rolling statistics, excluding the current hour to prevent target leakage."""
    day_window = hourly_range_window(-DAY_HOURS, -1)
    week_window = hourly_range_window(-WEEK_HOURS, -1)
    features = {
        **{f"lag_{lag}h": load_at_offset(-lag) for lag in (1, DAY_HOURS, WEEK_HOURS)},
        "mean_24h": avg(LOAD).over(day_window),
        "min_24h": F.min(LOAD).over(day_window),
        "max_24h": F.max(LOAD).over(day_window),
        "hours_24h": count(LOAD).over(day_window).cast("int"),
        "mean_168h": avg(LOAD).over(week_window),
    }
    df = add_hourly_window_columns(hourly, features, before=WEEK_HOURS)
    return df.select(CODE_COL, hour_start(), col(LOAD).alias(VALUE_COL), *features)


def autocorrelation(
    hourly: DataFrame,
    lags: Sequence[int] = CORRELATION_LAGS,
    min_pairs: int = MIN_PAIRS,
) -> DataFrame:
    """Compute the Pearson autocorrelation of each series at each lag, given in hours."""
    chunks = split_into_chunks(hourly, lead_in=max(lags))
    moments = chunks.mapInPandas(
        partial(_compute_lag_moments, lags=lags),
        f"{CODE_COL} string, lag_hours int, {MOMENTS_SCHEMA}",
    )
    merged = merge_moments(moments, [CODE_COL, "lag_hours"]).where(
        col("hours") >= min_pairs
    )
    return merged.select(
        CODE_COL, "lag_hours", col("hours").alias("pairs"), "correlation"
    )


def decompose_load(hourly: DataFrame, min_hours: int = MIN_TREND_HOURS) -> DataFrame:
    """Decompose load multiplicatively into trend (centred weekly mean), hour-of-week seasonality and remainder."""
    half_width = WEEK_HOURS // 2
    trend_window = hourly_range_window(-half_width, half_width)
    df = add_hourly_window_columns(
        hourly,
        {
            "trend": avg(LOAD).over(trend_window),
            "known": count(LOAD).over(trend_window),
        },
        half_width,
        half_width,
    )
    load, trend = col(LOAD), col("trend")
    hour_of_week_window = Window.partitionBy(CODE_COL, pmod(HOUR, lit(WEEK_HOURS)))
    df = df.where((col("known") >= min_hours) & (trend > 0))
    df = df.withColumn("seasonal", avg(load / trend).over(hour_of_week_window))
    remainder = try_divide(load, trend * col("seasonal")).alias("remainder")
    return df.select(
        CODE_COL, hour_start(), load.alias(VALUE_COL), "trend", "seasonal", remainder
    )


def _compute_lag_moments(
    batches: Iterator[pd.DataFrame], lags: Sequence[int]
) -> Iterator[pd.DataFrame]:
    """Yield partial moments per chunk and lag, over the pairs whose later load falls in the chunk."""
    lags = np.array(lags)
    for batch in batches:
        results = []
        for code, slots, loads in zip(batch[CODE_COL], batch["slot"], batch[LOAD]):
            # Lead-in hours have negative slots, which index into the padding at the end of the array.
            loads_by_slot = np.full(CHUNK_HOURS + lags.max(), np.nan)
            loads_by_slot[slots] = loads
            lag_indices, moments = compute_paired_moments(
                loads[slots >= 0], loads_by_slot[slots[slots >= 0] - lags[:, None]]
            )
            results.append(
                (
                    np.full(len(lag_indices), code, dtype=object),
                    lags[lag_indices],
                    *moments,
                )
            )
        yield pd.DataFrame(
            dict(
                zip(
                    (CODE_COL, "lag_hours", *MOMENTS),
                    map(np.concatenate, zip(*results)),
                )
            )
        )
