"""Day-ahead training examples, normalized so that series of any magnitude can share a model.

A forecast starts from ``typical``, the median of several naive forecasts, which is robust to a single
faulty load. Models learn a correction to it in units of ``scale``, the series' recent week-over-week
variation. Normalized deviations are clipped, so spikes distort neither training nor prediction, while
the normal variation of a volatile series is preserved.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    cos,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    nullif,
    sin,
    sort_array,
    when,
    zeroifnull,
)

from loadloom.functions.clock import DAY_HOURS
from loadloom.functions.values import median_of_sorted
from loadloom.operators.hourly import (
    HOUR,
    LOAD,
    LookbackWindow,
    hour_of_day,
    load_date,
    add_lookback_columns,
)
from loadloom.operators.positions import add_cumulative_offsets
from loadloom.series import add_columns_without_inlining
from loadloom.session import materialize_with_metrics

LAGS = (24, 48, 168, 192, 336, 360, 504)
# Input feature columns by group. Load-based features use only data that is at least 24 hours old.
FEATURE_GROUPS = {
    "calendar": ("hour", "day_of_week"),
    "lag": tuple(f"lag_{lag}h" for lag in LAGS),
    "rolling": ("last_day_mean", "week_ago_day_mean"),
}

# Deviations beyond this many units of `scale` are treated as outliers and clipped.
_OUTLIER_THRESHOLD = 8
# Lower bound on volatility, as a fraction of the series' load magnitude.
_MIN_VOLATILITY = 0.002
# Days with a distinct day-over-day load pattern: Monday, Saturday and Sunday.
_TRANSITION_WEEKDAYS = (0, 5, 6)


def with_features(hourly: DataFrame) -> DataFrame:
    """Add all ``FEATURE_GROUPS`` columns and ``volatility``. The input may include hours to forecast, with a null load."""
    df = add_lookback_columns(
        hourly,
        [*FEATURE_GROUPS["lag"], *FEATURE_GROUPS["rolling"], "volatility"],
        _compute_load_features,
        max(LAGS),
    )
    return df.withColumns(
        {"hour": hour_of_day(), "day_of_week": F.weekday(load_date())}
    )


def _compute_load_features(
    past: LookbackWindow, loads: np.ma.MaskedArray
) -> list[np.ma.MaskedArray]:
    """Compute the lags, the two rolling means and the volatility."""
    lags = {lag: past.mean(loads, lag, lag) for lag in LAGS}
    # The symmetric relative change is at most 2, so a spike has little effect on the average.
    prior_loads = np.ma.where(lags[168].mask, lags[24], lags[168])
    magnitude = (np.abs(loads.data) + np.abs(prior_loads.data)) / 2
    relative_change = np.ma.array(
        np.abs(loads.data - prior_loads.data) / magnitude,
        mask=loads.mask | prior_loads.mask | (magnitude == 0),
    )
    return [
        *lags.values(),
        past.mean(loads, 47, 24),
        past.mean(loads, 215, 192),
        past.mean(relative_change, 95, 24),
    ]


def is_valid_example() -> Column:
    """Return whether the load and its 24-hour and 168-hour lags are all non-null."""
    return isnotnull(LOAD) & isnotnull("lag_24h") & isnotnull("lag_168h")


def build_examples_and_cutoffs(
    hourly: DataFrame, *percents: int
) -> tuple[DataFrame, list[int]]:
    """Return all valid examples and a cutoff hour for each percentage.

    A cutoff is the earliest hour with at least that percentage of the examples at or before it.
    """
    examples, metrics = materialize_with_metrics(
        with_features(hourly).filter(is_valid_example()), total=count("*")
    )
    hourly_counts_df = add_cumulative_offsets(
        examples.groupBy(HOUR).agg(count("*").alias("examples")), [HOUR], "examples"
    )
    cumulative_count = col("offset") + col("examples")
    cutoffs = [
        F.min(when(100 * cumulative_count >= percent * metrics["total"], col(HOUR)))
        for percent in percents
    ]
    return examples, list(hourly_counts_df.agg(*map(zeroifnull, cutoffs)).first())


def encode(df: DataFrame) -> DataFrame:
    """Derive ``typical``, ``scale``, ``features`` and ``label`` from the ``FEATURE_GROUPS`` columns. Any input may be null."""
    lag = {hours: col(f"lag_{hours}h") for hours in LAGS}
    # The same hour one and two weeks ago, adjusted by yesterday's change over the same period.
    adjusted_lags = [lag[168] + lag[24] - lag[192], lag[336] + lag[24] - lag[360]]
    naive_forecasts = [lag[24], lag[168], lag[336], lag[504], *adjusted_lags]
    df = df.withColumns(
        {
            "_guesses": _sort_non_null(naive_forecasts),
            "_sizes": _sort_non_null([F.abs(load) for load in lag.values()]),
        }
    )
    magnitude = coalesce(nullif(median_of_sorted(col("_sizes")), lit(0.0)), lit(1.0))
    scale = magnitude * greatest("volatility", lit(_MIN_VOLATILITY))
    df = df.withColumns({"typical": median_of_sorted(col("_guesses")), "scale": scale})

    def scale_and_clip(difference: Column) -> Column:
        limit = lit(_OUTLIER_THRESHOLD)
        return least(greatest(zeroifnull(difference / col("scale")), -limit), limit)

    typical = col("typical")
    weekday = col("day_of_week")
    differences = [
        estimate - typical
        for estimate in (
            *naive_forecasts,
            lag[48],
            *map(col, FEATURE_GROUPS["rolling"]),
        )
    ]
    differences.append(col("last_day_mean") - col("week_ago_day_mean"))
    deviations = {
        f"_deviation_{index}": scale_and_clip(difference)
        for index, difference in enumerate(differences)
    }
    day_indicators = {
        f"_is_day_{day}": when(weekday == day, 1.0).otherwise(0.0)
        for day in _TRANSITION_WEEKDAYS
    }
    angle = col("hour") * (2 * math.pi / DAY_HOURS)
    base_features = {
        **deviations,
        **day_indicators,
        "_sine": zeroifnull(sin(angle)),
        "_cosine": zeroifnull(cos(angle)),
    }
    df = add_columns_without_inlining(
        df, {**base_features, "label": scale_and_clip(col(LOAD) - typical)}
    )
    features = array(
        *base_features,
        *[
            col(day) * col(deviation)
            for day in day_indicators
            for deviation in deviations
        ],
    )
    return df.withColumn("features", array_to_vector(features)).drop(
        "_guesses", "_sizes", *base_features
    )


def decode(correction: Column) -> Column:
    """Convert a predicted ``label`` back to a load."""
    return col("typical") + col("scale") * correction


def _sort_non_null(values: Sequence[Column]) -> Column:
    """Return an array of the non-null values in ascending order."""
    return sort_array(
        array_remove(
            array(*[coalesce(value, lit(math.inf)) for value in values]), math.inf
        )
    )
