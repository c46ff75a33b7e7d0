"""Coincident peaks, correlation and imputation across neighbours (areas in the same region)."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    row_number,
    sequence,
    size,
    struct,
    try_divide,
    when,
    year,
    zeroifnull,
)

from loadloom.analytics.moments import (
    MOMENTS,
    MOMENTS_SCHEMA,
    CHUNK_HOURS,
    split_into_chunks,
    merge_moments,
    compute_paired_moments,
)
from loadloom.functions import clock
from loadloom.functions.values import ratio_to_positive, reaches_peak
from loadloom.operators.hourly import (
    HOUR,
    LOAD,
    find_hourly_gaps,
    hour_start,
    load_date,
)
from loadloom.operators.tiles import compare_in_tiles
from loadloom.series import CODE_COL
from loadloom.session import TILE_ROWS, materialize

REGION = "region_id"
MIN_SHARED_HOURS = clock.WEEK_HOURS
MIN_DONOR_CORRELATION = 0.5

# One series chunk takes as much space in a tile as this many regular vectors.
_VECTORS_PER_TILE = 32
# Donors are tried in batches in rank order; the rank cutoff grows by this factor with each batch.
_DONOR_BATCH_GROWTH = 16


def compute_coincident_peaks(hourly: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute energy, coincident peak and coincidence factor (peak / sum of area peaks) per region and year."""
    loads = _with_region(hourly, areas).withColumn("year", year(load_date()))
    area_peaks = (
        loads.groupBy(REGION, "year", CODE_COL)
        .agg(F.max(LOAD).alias("peak"))
        .groupBy(REGION, "year")
    )
    area_peaks = area_peaks.agg(
        count("*").alias("areas"), F.sum("peak").alias("sum_of_peaks")
    )
    totals = loads.groupBy(REGION, "year", HOUR).agg(F.sum(LOAD).alias(LOAD))
    totals = totals.withColumn(
        "peak", F.max(LOAD).over(Window.partitionBy(REGION, "year"))
    )
    peak_hour = clock.hour_start(
        F.min(when(reaches_peak(col(LOAD), col("peak")), col(HOUR)))
    )
    region_peaks = totals.groupBy(REGION, "year").agg(
        F.sum(LOAD).alias("energy_mwh"),
        peak_hour.alias("peak_hour"),
        F.max(LOAD).alias("peak_load"),
    )
    coincidence = ratio_to_positive(col("peak_load"), col("sum_of_peaks")).alias(
        "coincidence"
    )
    return region_peaks.join(area_peaks, [REGION, "year"]).select(
        REGION,
        "year",
        "areas",
        "energy_mwh",
        "peak_hour",
        "peak_load",
        "sum_of_peaks",
        coincidence,
    )


def correlate_neighbours(
    hourly: DataFrame, areas: DataFrame, min_hours: int = MIN_SHARED_HOURS
) -> DataFrame:
    """Compute the Pearson correlation of each pair of series in a region that overlap by at least ``min_hours``."""
    moments = _compute_pair_moments(_with_region(hourly, areas), min_hours)
    return moments.select(
        "code_a", "code_b", REGION, col("hours").alias("shared_hours"), "correlation"
    )


def fill_from_neighbours(
    hourly: DataFrame,
    areas: DataFrame,
    min_hours: int = MIN_SHARED_HOURS,
    min_correlation: float = MIN_DONOR_CORRELATION,
) -> DataFrame:
    """Impute each missing hour by regression on the most correlated neighbour with a load for that hour.

    Each batch of donors is only joined to the hours that higher-ranked donors could not fill.
    """
    loads = materialize(_with_region(hourly, areas))
    donors = materialize(
        _rank_donors(
            _compute_pair_moments(loads, min_hours).where(
                col("correlation") >= min_correlation
            )
        )
    )
    donor_loads = loads.select(col(CODE_COL).alias("donor_code"), HOUR, LOAD)
    estimate = col("own_mean") + col("slope") * (col(LOAD) - col("donor_mean"))

    def fill_from_batch(gaps: DataFrame, after_rank: int, last_rank: int) -> DataFrame:
        donor_batch = donors.where(col("rank").between(after_rank + 1, last_rank))
        candidates = gaps.join(donor_batch, CODE_COL).join(
            donor_loads, ["donor_code", HOUR]
        )
        best_candidate = F.min(struct("rank", "donor_code", estimate.alias("estimate")))
        return candidates.groupBy(CODE_COL, HOUR).agg(best_candidate.alias("best"))

    gaps = _find_gap_hours(loads, donors.select(CODE_COL, REGION).distinct())
    rank_cutoff = _DONOR_BATCH_GROWTH
    max_rank = donors.agg(zeroifnull(F.max("rank"))).first()[0]
    filled = fill_from_batch(gaps, 0, rank_cutoff)
    while rank_cutoff < max_rank:
        filled = materialize(filled)
        filled = filled.unionByName(
            fill_from_batch(
                gaps.join(filled, [CODE_COL, HOUR], "left_anti"),
                rank_cutoff,
                rank_cutoff * _DONOR_BATCH_GROWTH,
            )
        )
        rank_cutoff *= _DONOR_BATCH_GROWTH
    return filled.select(CODE_COL, hour_start(), "best.donor_code", "best.estimate")


def _with_region(hourly: DataFrame, areas: DataFrame) -> DataFrame:
    return hourly.join(
        areas.where(isnotnull(REGION)).select(CODE_COL, REGION), CODE_COL
    )


def _find_gap_hours(loads: DataFrame, series: DataFrame) -> DataFrame:
    """Return the missing hours of the given series, excluding weeks with no data for the whole region."""

    def week_index(hour_col: str) -> Column:
        return clock.floor_div(col(hour_col), clock.WEEK_HOURS)

    weeks = explode(sequence(week_index("first_hour"), week_index("last_hour")))
    gaps = find_hourly_gaps(loads).join(series, CODE_COL).withColumn("week", weeks)
    gaps = gaps.join(
        loads.select(REGION, week_index(HOUR).alias("week")).distinct(),
        [REGION, "week"],
    )
    week_start = col("week") * clock.WEEK_HOURS
    hours = sequence(
        greatest("first_hour", week_start),
        least("last_hour", week_start + clock.WEEK_HOURS - 1),
    )
    return gaps.select(CODE_COL, explode(hours).alias(HOUR))


def _rank_donors(pairs: DataFrame) -> DataFrame:
    """Fit a regression line in both directions for each pair and rank each series' donors by correlation."""

    def regression_params(target: str, donor: str) -> Column:
        return struct(
            col(f"code_{target}").alias(CODE_COL),
            col(f"code_{donor}").alias("donor_code"),
            col(f"mean_{target}").alias("own_mean"),
            col(f"mean_{donor}").alias("donor_mean"),
            try_divide("ab", donor + donor).alias("slope"),
        )

    # Round so that equally correlated donors tie regardless of floating-point summation order.
    rank_window = Window.partitionBy(CODE_COL).orderBy(
        F.round("correlation", 12).desc(), "donor_code"
    )
    donors = pairs.select(
        REGION,
        "correlation",
        inline(array(regression_params("a", "b"), regression_params("b", "a"))),
    )
    return donors.withColumn("rank", row_number().over(rank_window))


def _compute_pair_moments(loads: DataFrame, min_hours: int) -> DataFrame:
    """Compute merged moments for each pair of series in a region that overlap by at least ``min_hours``.

    To avoid an hourly self-join, series too short to qualify are filtered out and the rest are
    compared as arrays, only in the time chunks that both cover.
    """
    chunks = split_into_chunks(loads, [REGION]).withColumn(
        "length", F.sum(size(LOAD)).over(Window.partitionBy(CODE_COL))
    )
    chunks = materialize(chunks.where(col("length") >= min_hours).drop("length"))
    schema = f"{REGION} bigint, code_a string, code_b string, {MOMENTS_SCHEMA}"
    tile_rows = max(1, TILE_ROWS.of(loads) // _VECTORS_PER_TILE)
    partial_moments = compare_in_tiles(
        chunks, chunks, [REGION, "piece"], tile_rows, _compute_tile_moments, schema
    )
    return merge_moments(partial_moments, [REGION, "code_a", "code_b"]).where(
        col("hours") >= min_hours
    )


def _compute_tile_moments(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Compute moments over the overlapping hours of each left series and each right series with a greater code."""
    right_loads = np.full((len(right), CHUNK_HOURS), np.nan)
    for row, slots, loads in zip(right_loads, right["slot"], right[LOAD]):
        row[slots] = loads
    right_codes = right[CODE_COL].to_numpy()
    results = []
    for code, slots, loads in zip(left[CODE_COL], left["slot"], left[LOAD]):
        candidate_indices = np.flatnonzero(right_codes > code)
        paired_indices, moments = compute_paired_moments(
            loads, right_loads[np.ix_(candidate_indices, slots)]
        )
        results.append(
            (
                np.full(len(paired_indices), code, dtype=object),
                right_codes[candidate_indices[paired_indices]],
                *moments,
            )
        )
    columns = dict(
        zip(("code_a", "code_b", *MOMENTS), map(np.concatenate, zip(*results)))
    )
    return pd.DataFrame({REGION: left[REGION].iloc[0], **columns})
