"""Daily and weekly load profiles as z-score vectors, comparable across series of any level and scale."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    lit,
    pmod,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    transform,
    zip_with,
)

from loadloom.functions.clock import DAY_HOURS, WEEK_HOURS
from loadloom.functions.values import is_flat
from loadloom.operators.hourly import HOUR, LOAD, load_date
from loadloom.series import CODE_COL

SHAPE = "shape"


def compute_daily_shapes(hourly: DataFrame) -> DataFrame:
    """Return the standardised ``SHAPE`` per series and ``load_date``, skipping incomplete or constant days."""
    return _standardise_shapes(
        hourly.withColumn("load_date", load_date()), [CODE_COL, "load_date"], DAY_HOURS
    )


def compute_weekly_shapes(hourly: DataFrame) -> DataFrame:
    """Return the standardised ``SHAPE`` of each series' mean week, if it has all 168 hours and is not constant."""
    hour_of_week_means = hourly.groupBy(
        CODE_COL, pmod(HOUR, lit(WEEK_HOURS)).alias(HOUR)
    ).agg(avg(LOAD).alias(LOAD))
    return _standardise_shapes(hour_of_week_means, [CODE_COL], WEEK_HOURS)


def distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two array columns."""
    squared_diffs = zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _standardise_shapes(loads: DataFrame, keys: list[str], length: int) -> DataFrame:
    profiles = loads.groupBy(*keys).agg(
        sort_array(collect_list(struct(HOUR, LOAD)))[LOAD].alias("loads"),
        avg(LOAD).alias("mean"),
        stddev_pop(LOAD).alias("spread"),
    )
    valid_profiles = profiles.filter(
        (size("loads") == length) & ~is_flat(array_min("loads"), array_max("loads"))
    )
    return valid_profiles.select(
        *keys,
        transform("loads", lambda load: (load - col("mean")) / col("spread")).alias(
            SHAPE
        )
    )
