"""Baseline load ranges estimated by iterative sigma clipping."""

from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    greatest,
    hour,
    least,
    lit,
    pandas_udf,
    stddev_pop,
)

from loadloom.functions.clock import is_weekend
from loadloom.functions.values import FLOAT_TOLERANCE
from loadloom.operators.lookup import LookupTable
from loadloom.operators.readings import measurements
from loadloom.series import CODE_COL, ROW_ID_COL, TIME_COL, VALUE_COL
from loadloom.session import BLOCK_ROWS, materialize

CLIP_SIGMAS = 3.0
MAX_CLIP_ITERATIONS = 20

_GROUP_KEYS = [CODE_COL, "hour", "is_weekend"]
_CLIP_RESULT_SCHEMA = (
    "rounds int, kept bigint, removed bigint, mean_load double, stddev_load double"
)


def compute_clipped_baseline(
    readings: DataFrame,
    sigmas: float = CLIP_SIGMAS,
    max_iterations: int = MAX_CLIP_ITERATIONS,
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation per series, hour of day and day type.

    Groups that fit in a block run all iterations within a single task. Larger groups stay
    distributed and require one aggregation per iteration.
    """
    # A value exactly on the threshold must be retained regardless of floating-point rounding.
    threshold = sigmas * (1 + FLOAT_TOLERANCE)
    time = col(TIME_COL)
    df = measurements(readings).select(
        CODE_COL,
        hour(time).alias("hour"),
        is_weekend(time).alias("is_weekend"),
        ROW_ID_COL,
        VALUE_COL,
    )
    group_sizes = df.groupBy(*_GROUP_KEYS).agg(count("*").alias("total"))
    large_groups = LookupTable(
        group_sizes.where(col("total") > BLOCK_ROWS.of(df)), _GROUP_KEYS
    )
    if not large_groups.size:
        return _clip_in_memory(df, threshold, max_iterations)
    large_group_stats = _clip_by_aggregation(
        large_groups.join(df, "left_semi"),
        large_groups.table,
        threshold,
        max_iterations,
    )
    return _clip_in_memory(
        large_groups.join(df, "left_anti"), threshold, max_iterations
    ).unionByName(large_group_stats)


def _clip_in_memory(df: DataFrame, threshold: float, max_iterations: int) -> DataFrame:
    @pandas_udf(_CLIP_RESULT_SCHEMA)
    def clip(groups: pd.Series) -> pd.DataFrame:
        return _clip_arrays(list(groups), threshold, max_iterations)

    return (
        df.groupBy(*_GROUP_KEYS)
        .agg(clip(collect_list(VALUE_COL)).alias("clipped"))
        .select(*_GROUP_KEYS, "clipped.*")
    )


def _clip_arrays(
    groups: list[np.ndarray], threshold: float, max_iterations: int
) -> pd.DataFrame:
    """Apply vectorized sigma clipping to a batch of groups."""
    group_sizes = np.array([len(group) for group in groups])
    values = np.concatenate(groups)
    group_ids = np.repeat(np.arange(len(groups)), group_sizes)
    sum_by_group = partial(np.bincount, minlength=len(groups))
    iterations = np.zeros(len(groups), dtype=np.int32)
    while True:
        counts = sum_by_group(group_ids)
        mean = sum_by_group(group_ids, values) / counts
        mean += sum_by_group(group_ids, values - mean[group_ids]) / counts
        deviations = np.abs(values - mean[group_ids])
        stddev = np.sqrt(sum_by_group(group_ids, deviations * deviations) / counts)
        is_outlier = (deviations > threshold * stddev[group_ids]) & (
            iterations[group_ids] < max_iterations
        )
        if not is_outlier.any():
            columns = {
                "rounds": iterations,
                "kept": counts,
                "removed": group_sizes - counts,
            }
            return pd.DataFrame({**columns, "mean_load": mean, "stddev_load": stddev})
        iterations += sum_by_group(group_ids[is_outlier]) > 0
        values = values[~is_outlier]
        group_ids = group_ids[~is_outlier]


def _clip_by_aggregation(
    df: DataFrame, group_sizes: DataFrame, threshold: float, max_iterations: int
) -> DataFrame:
    """Sigma-clip with one aggregation per iteration. Retained values form an interval, so only its bounds are tracked."""
    df = materialize(df)
    bounds = LookupTable(
        group_sizes.withColumns({"low": lit(-np.inf), "high": lit(np.inf)}), _GROUP_KEYS
    )
    mean = col("mean_load")
    max_deviation = threshold * col("stddev_load")
    finished_dfs = []
    while bounds.size:
        remaining_df = bounds.join(df).where(
            col(VALUE_COL).between(col("low"), col("high"))
        )
        stats_df = remaining_df.groupBy(*_GROUP_KEYS, "total").agg(
            lit(len(finished_dfs)).alias("rounds"),
            count("*").alias("kept"),
            (col("total") - count("*")).alias("removed"),
            avg(VALUE_COL).alias("mean_load"),
            stddev_pop(VALUE_COL).alias("stddev_load"),
            F.min(VALUE_COL).alias("low"),
            F.max(VALUE_COL).alias("high"),
        )
        stats_df = materialize(stats_df)
        low = col("low")
        high = col("high")
        should_continue = (
            (low < high)
            & ((low < mean - max_deviation) | (high > mean + max_deviation))
            & (col("rounds") < max_iterations)
        )
        finished_dfs.append(
            stats_df.where(~should_continue).drop("total", "low", "high")
        )
        next_bounds = [
            greatest(low, mean - max_deviation).alias("low"),
            least(high, mean + max_deviation).alias("high"),
        ]
        bounds = LookupTable(
            stats_df.where(should_continue).select(*_GROUP_KEYS, "total", *next_bounds),
            _GROUP_KEYS,
        )
    return reduce(lambda left, right: left.unionByName(right), finished_dfs)
