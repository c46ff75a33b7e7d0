"""Output sort orders for readings (nulls last, with tiebreakers) and top-N selection per group."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    from_json,
    get,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    year,
)
from pyspark.sql.types import ArrayType

from loadloom.series import READINGS_SPEC, SeriesSpec, asc_nulls_last_keys

_MIN_ROWS_PER_RANGE = 10_000
_SAMPLES_PER_RANGE, _MAX_SAMPLES = 200, 2_000_000
_KEY, _RANGE = "_range_key", "_range"


def sort_by_time(df: DataFrame, series: SeriesSpec = READINGS_SPEC) -> DataFrame:
    """Sort by time, breaking ties by arrival order."""
    return df.orderBy(*asc_nulls_last_keys(*series.order, *series.keys))


def sort_by_time_series(df: DataFrame, series: SeriesSpec = READINGS_SPEC) -> DataFrame:
    """Sort by time, then by series."""
    return df.orderBy(
        *asc_nulls_last_keys(series.time, *series.keys, *series.order[1:])
    )


def sort_by_series_time(df: DataFrame, series: SeriesSpec = READINGS_SPEC) -> DataFrame:
    """Sort by series, then by time."""
    return df.orderBy(*asc_nulls_last_keys(*series.keys, *series.order))


def sort_by_year_series_time(
    df: DataFrame, series: SeriesSpec = READINGS_SPEC
) -> DataFrame:
    """Sort by calendar year, then by series and time."""
    return df.orderBy(
        year(series.time).asc_nulls_last(),
        *asc_nulls_last_keys(*series.keys, *series.order),
    )


def sort_single_pass(
    df: DataFrame, order: Sequence[Column], reference_df: DataFrame, row_count: int
) -> DataFrame:
    """Sort a DataFrame that is expensive to compute, ascending with nulls last.

    ``orderBy`` would evaluate it twice, first to sample the range partition bounds. Here the bounds are
    sampled from ``reference_df``, which has ``row_count`` rows and a similar sort key distribution.
    """
    num_ranges = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(row_count / _MIN_ROWS_PER_RANGE),
    )
    sort_cols = [column.asc_nulls_last() for column in order]
    if num_ranges <= 1:
        return df.repartition(1).sortWithinPartitions(*sort_cols)
    key_fields = [field for column in order for field in (column.isNull(), column)]
    range_key = struct(
        *[field.alias(f"part_{index}") for index, field in enumerate(key_fields)]
    )
    sample = reference_df.select(range_key.alias("key")).sample(
        min(_SAMPLES_PER_RANGE * num_ranges, _MAX_SAMPLES) / row_count, seed=0
    )
    bounds = _compute_range_bounds(sample, num_ranges)
    bounds_schema = ArrayType(sample.schema["key"].dataType)

    # Binary search with one projection per step, which unlike a lambda stays in whole-stage codegen.
    df = df.withColumns({_KEY: range_key, _RANGE: lit(0)})
    for bit in reversed(range((num_ranges - 1).bit_length())):
        midpoints = from_json(
            lit(f"[{','.join(bounds[(1 << bit) - 1 :: 2 << bit])}]"), bounds_schema
        )
        in_upper_half = when(get(midpoints, _RANGE) <= col(_KEY), 1).otherwise(0)
        df = df.withColumn(_RANGE, 2 * col(_RANGE) + in_upper_half)
    return (
        df.drop(_KEY)
        .repartitionById(num_ranges, col(_RANGE))
        .drop(_RANGE)
        .sortWithinPartitions(*sort_cols)
    )


def _compute_range_bounds(sample: DataFrame, num_ranges: int) -> list[str]:
    """Return the ``key`` values that split a sample evenly, as JSON so that any number of them fit in one literal."""
    quantiles = transform(
        sequence(lit(1), lit(num_ranges - 1)), lambda index: index / num_ranges
    )
    bounds = transform(
        quantiles,
        lambda quantile: to_json(get("keys", (quantile * size("keys")).cast("int"))),
    )
    return (
        sample.agg(sort_array(collect_list("key")).alias("keys"))
        .select(array_compact(bounds))
        .first()[0]
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark also applies the limit in each task before the shuffle, so skewed groups shuffle few rows.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(col(rank_col) <= count)
