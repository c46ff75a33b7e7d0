"""Correlation from partial moments, computed per chunk of paired loads in NumPy and merged in Spark.

Sums are always mean-centred to preserve precision when the variation is small relative to the mean.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    first,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from loadloom.functions.clock import floor_div
from loadloom.functions.values import is_flat
from loadloom.operators.hourly import HOUR, LOAD
from loadloom.series import CODE_COL

CHUNK_HOURS = 4_096

# Statistics of paired loads a and b: count, centred sums of products, means, minima and maxima.
MOMENTS = (
    "hours",
    "ab",
    "mean_a",
    "aa",
    "min_a",
    "max_a",
    "mean_b",
    "bb",
    "min_b",
    "max_b",
)
MOMENTS_SCHEMA = ", ".join(f"{name} double" for name in MOMENTS)


def split_into_chunks(
    hourly: DataFrame, keys: Sequence[str] = (), lead_in: int = 0
) -> DataFrame:
    """Return one row per series and time chunk (``piece``), with arrays ``slot`` (hour offset) and ``LOAD``.

    Each chunk also includes the preceding ``lead_in`` hours, with negative slots.
    """
    hour = col(HOUR)
    chunk_ids = sequence(
        floor_div(hour, CHUNK_HOURS), floor_div(hour + lead_in, CHUNK_HOURS)
    )
    point = struct((hour - col("piece") * CHUNK_HOURS).alias("slot"), LOAD)
    grouped = hourly.withColumn("piece", explode(chunk_ids)).groupBy(
        *keys, "piece", CODE_COL
    )
    return grouped.agg(collect_list(point).alias("points")).select(
        *keys, "piece", CODE_COL, "points.slot", "points.load"
    )


def compute_paired_moments(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Compute ``MOMENTS`` between the vector ``a`` and each row of ``b``, skipping that row's NaNs.

    Returns the indices of the rows with at least one pair, and one array per moment for those rows.
    """
    row_indices = np.flatnonzero(~np.isnan(b).all(axis=1))
    mask = ~np.isnan(b[row_indices])
    (centred_a, stats_a), (centred_b, stats_b) = (
        _center_and_summarise(side, mask)
        for side in np.broadcast_arrays(a, b[row_indices])
    )
    return row_indices, [
        mask.sum(axis=1),
        (centred_a * centred_b).sum(axis=1),
        *stats_a,
        *stats_b,
    ]


def merge_moments(partial_moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate per key into ``hours``, means, aa, ab, bb and Pearson ``correlation`` (null if a side is constant)."""
    key_window = Window.partitionBy(*keys)
    hours = col("hours")
    means = {
        side: F.sum(hours * col(f"mean_{side}")).over(key_window)
        / F.sum(hours).over(key_window)
        for side in "ab"
    }

    def merge_comoment(x: str, y: str) -> Column:
        between_chunks = (
            hours * (col(f"mean_{x}") - col(x)) * (col(f"mean_{y}") - col(y))
        )
        return F.sum(col(x + y) + between_chunks).alias(x + y)

    either_flat = is_flat(F.min("min_a"), F.max("max_a")) | is_flat(
        F.min("min_b"), F.max("max_b")
    )
    totals = partial_moments.withColumns(means).groupBy(*keys)
    totals = totals.agg(
        F.sum(hours).cast("long").alias("hours"),
        *[first(side).alias(f"mean_{side}") for side in "ab"],
        *[merge_comoment(x, y) for x, y in ("aa", "ab", "bb")],
        either_flat.alias("is_flat"),
    )
    correlation = when(~col("is_flat"), try_divide("ab", sqrt("aa") * sqrt("bb")))
    return totals.withColumn("correlation", correlation).drop("is_flat")


def _center_and_summarise(
    loads: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, tuple]:
    """Centre each row's loads where ``mask`` is true; return them with their mean, sum of squares, min and max."""
    mean = loads.mean(axis=1, where=mask)
    centred = np.where(mask, loads - mean[:, None], 0.0)
    min_max = loads.min(axis=1, where=mask, initial=np.inf), loads.max(
        axis=1, where=mask, initial=-np.inf
    )
    return centred, (mean, (centred * centred).sum(axis=1), *min_max)
