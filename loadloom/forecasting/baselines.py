"""Baseline forecasts that require no training and serve as benchmarks for the trained models."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    explode,
    get,
    inline,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from loadloom.functions.clock import DAY_HOURS, WEEK_HOURS, floor_div
from loadloom.operators.hourly import (
    HOUR,
    LOAD,
    hour_of_week,
    hour_start,
    add_hourly_lags,
)
from loadloom.series import CODE_COL

NAIVE_LAGS = (1, DAY_HOURS, WEEK_HOURS)
MIN_HISTORY_HOURS = 2 * WEEK_HOURS
LEVEL_GAIN = 0.02
OFFSET_GAIN = 0.3

_STATES_PER_BATCH = 1_024


def backtest_naive(hourly: DataFrame, lags: Sequence[int] = NAIVE_LAGS) -> DataFrame:
    """Compute MAE, RMSE and WAPE of the naive (persistence) forecast per series and lag.

    All lags are evaluated on the same hours.
    """
    lagged_df = add_hourly_lags(hourly, *lags).na.drop(
        subset=[f"lag_{lag}h" for lag in lags]
    )
    abs_errors = {lag: F.abs(col(f"lag_{lag}h") - col(LOAD)) for lag in lags}
    metrics = [
        struct(
            lit(lag).alias("lag_hours"),
            F.count("*").alias("tested"),
            avg(error).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            try_divide(F.sum(error), F.sum(F.abs(LOAD))).alias("wape"),
        )
        for lag, error in abs_errors.items()
    ]
    return (
        lagged_df.groupBy(CODE_COL)
        .agg(array(*metrics).alias("scores"))
        .select(CODE_COL, inline("scores"))
    )


def expand_forecast_horizon(series_df: DataFrame, count: int = DAY_HOURS) -> DataFrame:
    """Explode each row into the ``count`` hours after its ``last_hour``, adding ``horizon`` and ``HOUR``."""
    horizon_df = series_df.withColumn("horizon", explode(sequence(lit(1), lit(count))))
    return horizon_df.withColumn(HOUR, col("last_hour") + col("horizon"))


def forecast_exponential_smoothing(
    hourly: DataFrame,
    level_gain: float = LEVEL_GAIN,
    offset_gain: float = OFFSET_GAIN,
    min_hours: int = MIN_HISTORY_HOURS,
) -> DataFrame:
    """Forecast each series' next 24 hours by exponential smoothing of a level and 168 hour-of-week offsets.

    Each week depends on the previous one, so a single task processes a series in order, one row per week.
    Rows are streamed rather than collected: the task's state is only the 169 values of the current series.
    """
    smooth_fn = partial(
        _smooth_batches,
        level_gain=level_gain,
        offset_gain=offset_gain,
        min_hours=min_hours,
    )
    weekly = hourly.repartition(CODE_COL).groupBy(
        CODE_COL, floor_div(col(HOUR), WEEK_HOURS).alias("week")
    )
    weekly = weekly.agg(sort_array(collect_list(struct(HOUR, LOAD))).alias("hours"))
    sorted_df = weekly.sortWithinPartitions(CODE_COL, "week").select(
        CODE_COL, f"hours.{HOUR}", f"hours.{LOAD}"
    )
    states_df = sorted_df.mapInArrow(
        smooth_fn,
        f"{CODE_COL} string, last_hour int, level double, offsets array<double>",
    )
    forecast = col("level") + get("offsets", hour_of_week())
    return expand_forecast_horizon(states_df).select(
        CODE_COL, "horizon", hour_start(), forecast.alias("forecast")
    )


def _smooth_batches(
    batches: Iterator[pa.RecordBatch],
    level_gain: float,
    offset_gain: float,
    min_hours: int,
) -> Iterator[pa.RecordBatch]:
    """Yield batches with the final smoothing state of each series that has at least ``min_hours`` loads.

    A week uses each offset at most once, so its levels can be computed as one convolution of the
    seasonally adjusted loads.
    """
    decay = (1 - level_gain) ** np.arange(WEEK_HOURS + 1)

    def iter_final_states() -> Iterator[tuple]:
        for code, weeks in groupby(
            (week for batch in batches for week in zip(*batch.columns)), itemgetter(0)
        ):
            offsets = np.zeros(WEEK_HOURS)
            level = None
            num_hours = 0
            for _, hours, loads in weeks:
                hours = hours.values.to_numpy()
                loads = loads.values.to_numpy()
                adjusted_loads = loads - offsets[hours % WEEK_HOURS]
                levels = np.convolve(
                    np.append(
                        level if num_hours else loads[0], level_gain * adjusted_loads
                    ),
                    decay,
                )
                offsets[hours % WEEK_HOURS] += offset_gain * (
                    adjusted_loads - levels[: len(loads)]
                )
                level = levels[len(loads)]
                num_hours = num_hours + len(loads)
            if num_hours >= min_hours:
                yield code.as_py(), hours[-1], level, offsets

    states = iter_final_states()
    while chunk := list(islice(states, _STATES_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*chunk)],
            [CODE_COL, "last_hour", "level", "offsets"],
        )
