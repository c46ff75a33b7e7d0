"""Level shift detection by binary segmentation of each series' daily means."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    get,
    inline,
    pandas_udf,
    size,
    sort_array,
    struct,
)

from loadloom.functions.clock import DAY_HOURS
from loadloom.functions.values import FLOAT_TOLERANCE
from loadloom.operators.hourly import LOAD, load_date
from loadloom.series import CODE_COL

MIN_DAYS = 14
MIN_GAIN = 0.20


def detect_level_segments(
    hourly: DataFrame, min_days: int = MIN_DAYS, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Split each series into segments of at least ``min_days`` complete days with a stable level.

    A segment is split where its sum of squared deviations falls most, if the relative gain exceeds ``min_gain``.
    Loads are aggregated to daily means first, so the UDF receives at most 366 values per series and year.
    """

    @pandas_udf("array<struct<start: int, days: bigint, mean_level: double>>")
    def segment_levels(levels: pd.Series) -> pd.Series:
        return levels.map(
            lambda series: list(_binary_segmentation(series, min_days, min_gain))
        )

    daily = hourly.groupBy(CODE_COL, load_date().alias("date")).agg(
        avg(LOAD).alias("level"), count("*").alias("hours")
    )
    sorted_history = sort_array(collect_list(struct("date", "level"))).alias("history")
    histories = (
        daily.where(col("hours") == DAY_HOURS).groupBy(CODE_COL).agg(sorted_history)
    )
    segments = histories.where(size("history") >= 2 * min_days).select(
        CODE_COL, "history", inline(segment_levels("history.level"))
    )
    return segments.select(
        CODE_COL,
        get("history", "start")["date"].alias("first_date"),
        get("history", col("start") + col("days").cast("int") - 1)["date"].alias(
            "last_date"
        ),
        "days",
        "mean_level",
    )


def _binary_segmentation(
    levels: np.ndarray, min_days: int, min_gain: float
) -> Iterator[dict]:
    stack = [(0, len(levels))]
    while stack:
        start, end = stack.pop()
        split = _find_best_split(levels[start:end], min_days, min_gain)
        if split is None:
            yield {
                "start": start,
                "days": end - start,
                "mean_level": levels[start:end].mean(),
            }
        else:
            stack += [(start, start + split), (start + split, end)]


def _find_best_split(levels: np.ndarray, min_days: int, min_gain: float) -> int | None:
    """Return the number of days before the best split, or None if no split qualifies."""
    num_days = len(levels)
    if num_days < 2 * min_days or np.ptp(levels) <= FLOAT_TOLERANCE * abs(levels[0]):
        return None
    centred = levels - levels.mean()
    splits = np.arange(min_days, num_days - min_days + 1)
    gains = (
        np.cumsum(centred)[splits - 1] ** 2 * num_days / (splits * (num_days - splits))
    )
    best_index = np.argmax(gains >= gains.max() * (1 - FLOAT_TOLERANCE))
    return (
        int(splits[best_index])
        if gains[best_index] > min_gain * (centred @ centred)
        else None
    )
