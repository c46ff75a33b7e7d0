"""Hourly load aggregation and time-based windows over the result.

Hourly averaging uses partial aggregation, so a series that reports every second is reduced before
the shuffle. Afterwards, each series has at most one row per hour of the period it covers.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    bit_or,
    bitwise_not,
    call_function,
    col,
    explode,
    getbit,
    inline,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    transform,
)

from loadloom.functions import clock
from loadloom.operators.readings import measurements
from loadloom.series import CODE_COL, TIME_COL, VALUE_COL

HOUR = "hour_number"
LOAD = "load"

# Time-based windows are partitioned by series and one-year bucket.
_BUCKET_HOURS = 8_760
# Number of hours covered by one presence bitmask.
_MASK_HOURS = 62


@dataclass(frozen=True)
class LookbackWindow:
    """Lookback aggregations over a batch of hourly rows.

    ``places`` holds each row's index on a dense hourly axis, padded so that no lookback crosses into another series.
    """

    places: np.ndarray

    def mean(
        self, values: np.ma.MaskedArray, max_lag: int, min_lag: int
    ) -> np.ma.MaskedArray:
        """Return each row's mean of the values from ``max_lag`` to ``min_lag`` hours earlier; masked if there are none."""
        dense_values = np.zeros(self.places[-1] + 1)
        is_valid = np.zeros(self.places[-1] + 1, bool)
        dense_values[self.places], is_valid[self.places] = (
            values.filled(0),
            ~values.mask,
        )
        total = np.zeros(len(values))
        count = np.zeros(len(values), np.int32)
        for lag in range(max_lag, min_lag - 1, -1):
            lag_indices = self.places - lag
            total += dense_values.take(lag_indices)
            count += is_valid.take(lag_indices)
        return np.ma.array(total / count, mask=count == 0)


def aggregate_hourly_loads(readings: DataFrame) -> DataFrame:
    """Return the mean measured value per series and clock hour, as (code, ``HOUR``, ``LOAD``)."""
    hour = clock.hour_number(col(TIME_COL)).alias(HOUR)
    return (
        measurements(readings).groupBy(CODE_COL, hour).agg(avg(VALUE_COL).alias(LOAD))
    )


def hour_start() -> Column:
    """Return the ``hour_start`` column of an hourly table."""
    return clock.hour_start(col(HOUR)).alias("hour_start")


def load_date() -> Column:
    """Return the UTC date of an hourly row."""
    return clock.date_of_hour(col(HOUR))


def hour_of_day() -> Column:
    """Return the UTC hour of the day (0 to 23) of an hourly row."""
    return pmod(HOUR, lit(clock.DAY_HOURS))


def hour_of_week() -> Column:
    """Return the hour of the week (0 to 167) of an hourly row."""
    return pmod(HOUR, lit(clock.WEEK_HOURS))


def hourly_window() -> WindowSpec:
    """Return the window spec for columns passed to ``add_hourly_window_columns``."""
    return Window.partitionBy(CODE_COL, "_stretch").orderBy(HOUR)


def hourly_range_window(start: int, end: int) -> WindowSpec:
    """Return a range frame from ``start`` to ``end`` hours relative to the current row."""
    return hourly_window().rangeBetween(start, end)


def load_at_offset(offset: int) -> Column:
    """Return the series' load exactly ``offset`` hours later, or earlier if negative; null if it is missing."""
    return F.max(LOAD).over(hourly_range_window(offset, offset))


def add_hourly_window_columns(
    hourly_df: DataFrame,
    columns: Mapping[str, Column],
    before: int,
    after: int = 0,
    then: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns whose frames extend at most ``before`` hours back and ``after`` hours ahead.

    The columns in ``then`` may reference them, as long as the combined frames stay within those limits.
    Rows near the boundary of a one-year bucket are replicated to the adjacent bucket to complete its frames.
    """
    bucketed_df = _explode_to_buckets(hourly_df, before, after)
    return _drop_overlap_rows(
        bucketed_df.withColumns(dict(columns)).withColumns(dict(then or {}))
    )


def add_lookback_columns(
    hourly_df: DataFrame,
    names: Sequence[str],
    compute: Callable[[LookbackWindow, np.ma.MaskedArray], Sequence],
    before: int,
) -> DataFrame:
    """Add the columns that ``compute`` returns for each batch of loads, looking at most ``before`` hours back.

    This is much faster than ``add_hourly_window_columns`` for many or wide frames.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookback_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*lookback_batches, batch]).combine_chunks()
            lookback_batches = table[-before:].to_batches()
            series_ids = (
                table[CODE_COL].combine_chunks().dictionary_encode("encode").indices
            )
            is_same_group = (np.diff(series_ids) == 0) & (
                np.diff(table["_stretch"]) == 0
            )
            hour_deltas = np.where(
                is_same_group, np.diff(table[HOUR]).clip(max=before + 1), before + 1
            )
            loads = np.ma.array(
                table[LOAD].to_numpy(), float, mask=table[LOAD].is_null().to_numpy()
            )
            with np.errstate(all="ignore"):
                columns = compute(
                    LookbackWindow(np.append(before, hour_deltas).cumsum()), loads
                )
            for name, column in zip(names, columns):
                table = table.append_column(
                    name, pa.array(column.data, mask=column.mask)
                )
            yield from table[len(table) - len(batch) :].to_batches()

    bucketed_df = _explode_to_buckets(hourly_df, before, 0)
    sorted_df = bucketed_df.repartition(CODE_COL, "_stretch").sortWithinPartitions(
        CODE_COL, "_stretch", HOUR
    )
    schema = sorted_df.withColumns(
        {name: lit(None).cast("double") for name in names}
    ).schema
    return _drop_overlap_rows(sorted_df.mapInArrow(process_batches, schema))


def _stretch(offset: int) -> Column:
    return clock.floor_div(col(HOUR) + offset, _BUCKET_HOURS)


def _explode_to_buckets(hourly_df: DataFrame, before: int, after: int) -> DataFrame:
    return hourly_df.withColumn(
        "_stretch", explode(sequence(_stretch(-after), _stretch(before)))
    )


def _drop_overlap_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("_stretch") == _stretch(0)).drop("_stretch")


def add_hourly_lags(hourly_df: DataFrame, *lags: int) -> DataFrame:
    """Add ``lag_<n>h``, the load exactly n hours earlier, for each of ``lags``."""
    return add_hourly_window_columns(
        hourly_df,
        {f"lag_{lag}h": load_at_offset(-lag) for lag in lags},
        before=max(lags),
    )


def find_hourly_gaps(df: DataFrame) -> DataFrame:
    """Return the ranges of missing hours between the first and last observed hour of each series.

    Takes (code, ``HOUR``) rows, which may contain duplicates, and returns (code, ``first_hour``, ``last_hour``).
    Observed hours are aggregated into bitmasks before the shuffle, and only the endpoints of runs are unpacked.
    """
    hour_bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(HOUR, lit(_MASK_HOURS))
    )
    base_hour = (clock.floor_div(col(HOUR), _MASK_HOURS) * _MASK_HOURS).alias("base")
    masks = df.groupBy(CODE_COL, base_hour).agg(bit_or(hour_bit).alias("present"))

    def find_run_endpoints(neighbour_mask: Column) -> Column:
        endpoint_mask = col("present").bitwiseAND(bitwise_not(neighbour_mask))
        bit_indices = F.filter(
            sequence(lit(0), lit(_MASK_HOURS - 1)),
            lambda index: getbit(endpoint_mask, index) == 1,
        )
        return transform(bit_indices, lambda index: index + col("base"))

    starts = find_run_endpoints(shiftleft("present", 1)).alias("start")
    stops = find_run_endpoints(shiftright("present", 1)).alias("stop")
    observed_runs = masks.select(CODE_COL, starts, stops).select(
        CODE_COL, inline(arrays_zip("start", "stop"))
    )
    previous_stop = F.lag("stop").over(Window.partitionBy(CODE_COL).orderBy("start"))
    gaps = observed_runs.select(
        CODE_COL,
        (previous_stop + 1).alias("first_hour"),
        (col("start") - 1).alias("last_hour"),
    )
    return gaps.filter(col("first_hour") <= col("last_hour"))
