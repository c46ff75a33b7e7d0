"""Anomaly scoring of readings against each series' seasonal baseline.

The expected value is the level of nearby days of the same type (weekday or weekend) plus the series'
median offset at that hour. A series too short for its own hourly profile falls back to a profile pooled
across all series. Every step uses medians, so outliers do not distort the baseline.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    hour,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    median,
    percentile_approx,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from loadloom.functions import clock
from loadloom.functions.values import measured, median_of_sorted
from loadloom.operators.hourly import HOUR, LOAD, aggregate_hourly_loads
from loadloom.operators.lookup import LookupTable, lookup_join
from loadloom.series import CODE_COL, ROW_ID_COL, TIME_COL, VALUE_COL
from loadloom.session import COMPACT_PARQUET_OPTIONS, materialize, stage

SCORE_THRESHOLD = 6.0
# Below MIN_DAYS a series uses the pooled profile. Below MIN_HOURS it has no level either, as the median is not robust.
MIN_DAYS, MIN_HOURS = 7, 3

# Number of days of the same type, on each side, used to estimate a day's level.
_LEVEL_DAYS = 2
# Number of daily levels packed into one row for the join with the readings.
_PERIOD_DAYS = 128
# Converts a median absolute deviation (MAD) to a standard deviation, assuming Gaussian noise.
_MAD_TO_SIGMA = 1.4826
# Lower bound on the spread, as a fraction of the series' typical absolute load.
_MIN_SPREAD = 0.005
# Minimum outlier count and outlier rate for a value to be a sentinel, among readings scored on their own series' profile.
_PLACEHOLDER_COUNT, _PLACEHOLDER_SHARE = 3, 0.8

_DAY_KEYS = [CODE_COL, "day"]
_HOUR_TYPE_KEYS = ["hour", "is_weekend"]
_PROFILE_KEYS = [CODE_COL, *_HOUR_TYPE_KEYS]


def score_readings(
    readings: DataFrame, threshold: float = SCORE_THRESHOLD, min_days: int = MIN_DAYS
) -> DataFrame:
    """Compute each reading's ``score``, a robust z-score relative to its ``expected`` value.

    ``is_anomaly`` flags absolute scores above ``threshold``. ``basis`` names the profile used: the series' ``own``
    or, with fewer than ``min_days`` days, the ``pooled`` one. Two other bases are always anomalies: ``missing``
    (zero, null or non-finite) and ``placeholder`` (a sentinel value that is an outlier almost everywhere it occurs).
    All four columns are null if there is no basis for evaluating a reading.
    """
    hourly_df = materialize(aggregate_hourly_loads(readings)).withColumns(
        _calendar_columns(clock.hour_start(col(HOUR)))
    )
    daily_df = stage(
        _compute_daily_levels(hourly_df, min_days), "days", **COMPACT_PARQUET_OPTIONS
    )
    offsets_df = _add_daily_levels(hourly_df, daily_df).withColumn(
        "offset", (col(LOAD) - col("level")) / col("size")
    )
    df = readings.select(ROW_ID_COL, CODE_COL, TIME_COL, VALUE_COL).withColumns(
        _calendar_columns(col(TIME_COL))
    )
    df = _join_levels_and_profiles(
        df, daily_df, _compute_hourly_profiles(offsets_df.filter("is_long"))
    )
    df = df.join(
        broadcast(_compute_pooled_profiles(offsets_df)), _HOUR_TYPE_KEYS, "left"
    )
    expected = col("level") + col("size") * coalesce("usual", "pooled_usual")
    score = (measured(col(VALUE_COL)) - expected) / (
        col("size") * coalesce("spread", "pooled_spread")
    )
    scored_df = materialize(
        df.select(
            ROW_ID_COL,
            CODE_COL,
            TIME_COL,
            VALUE_COL,
            expected.alias("expected"),
            score.alias("score"),
            "is_long",
        )
    )

    basis = (
        when(measured(col(VALUE_COL)).isNull(), "missing")
        .when(col("is_placeholder"), "placeholder")
        .when(isnotnull("score"), when(col("is_long"), "own").otherwise("pooled"))
    )
    classified_df = lookup_join(
        scored_df, _find_sentinel_values(scored_df, threshold), [VALUE_COL], "left"
    ).withColumn("basis", basis)
    is_anomaly = col("basis").isin("missing", "placeholder") | (
        F.abs("score") > threshold
    )
    return classified_df.select(
        ROW_ID_COL,
        CODE_COL,
        TIME_COL,
        VALUE_COL,
        "expected",
        "score",
        is_anomaly.alias("is_anomaly"),
        "basis",
    )


def _calendar_columns(time: Column) -> dict[str, Column]:
    return {
        "day": clock.epoch_day(time),
        "hour": hour(time),
        "is_weekend": clock.is_weekend(time),
    }


def _add_daily_levels(hourly_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Add daily levels to the hourly loads. If the join would shuffle, explode the daily arrays instead."""
    levels = LookupTable(
        daily_df.select(*_DAY_KEYS, "is_long", "level", "size"), _DAY_KEYS
    )
    if levels.is_small:
        return levels.join(hourly_df)
    return daily_df.select(
        *levels.table.columns, "is_weekend", inline(arrays_zip("hour", LOAD))
    )


def _join_levels_and_profiles(
    df: DataFrame, daily_df: DataFrame, profiles_df: DataFrame
) -> DataFrame:
    """Add each row's daily level and hourly profile. Both are packed into maps so the rows are joined only once."""
    period = clock.floor_div(col("day"), _PERIOD_DAYS)
    slot = col("hour") * 2 + col("is_weekend").cast("int")

    def collect_map(key: Column, *fields: str) -> Column:
        return map_from_entries(collect_list(struct(key, struct(*fields))))

    periods_df = daily_df.groupBy(CODE_COL, period.alias("period")).agg(
        collect_map(col("day"), "is_long", "level", "size").alias("days")
    )
    periods_df = periods_df.join(
        profiles_df.groupBy(CODE_COL).agg(
            collect_map(slot, "usual", "spread").alias("slots")
        ),
        CODE_COL,
        "left",
    )
    joined_df = lookup_join(
        df.withColumn("period", period), periods_df, [CODE_COL, "period"], "left"
    )
    enriched_df = joined_df.withColumns(
        {
            "of_day": try_element_at("days", "day"),
            "of_slot": try_element_at("slots", slot),
        }
    )
    return enriched_df.select(*df.columns, "of_day.*", "of_slot.*")


def _compute_daily_levels(hourly_df: DataFrame, min_days: int) -> DataFrame:
    """Compute the rolling median load (``level``) and absolute load (``size``) per day; short series use all their hours.

    Each day retains its hours and loads as arrays, which avoids joining them back later.
    """
    measures = {
        "level": sort_array(LOAD),
        "size": sort_array(transform(LOAD, lambda load: F.abs(load))),
    }
    series_window = Window.partitionBy(CODE_COL)
    daily_df = hourly_df.groupBy(*_DAY_KEYS, "is_weekend").agg(
        *[collect_list(name).alias(name) for name in ("hour", LOAD)]
    )
    daily_df = daily_df.withColumn(
        "is_long", count("*").over(series_window) >= min_days
    ).withColumns(measures)
    rolling_window = (
        Window.partitionBy(CODE_COL, "is_weekend")
        .orderBy("day")
        .rowsBetween(-_LEVEL_DAYS, _LEVEL_DAYS)
    )

    def collect_sorted_samples(name: str) -> Column:
        daily_medians = collect_list(median_of_sorted(col(name))).over(rolling_window)
        hourly_values = flatten(
            collect_list(when(~col("is_long"), col(name))).over(series_window)
        )
        return sort_array(when(col("is_long"), daily_medians).otherwise(hourly_values))

    daily_df = daily_df.withColumns(
        {name: collect_sorted_samples(name) for name in measures}
    ).filter(f"is_long OR size(level) >= {MIN_HOURS}")
    daily_df = daily_df.withColumns(
        {name: median_of_sorted(col(name)) for name in measures}
    )
    return daily_df.select(
        *_DAY_KEYS, *_HOUR_TYPE_KEYS, LOAD, "is_long", *measures
    ).filter(col("size") > 0)


def _compute_pooled_profiles(offsets_df: DataFrame) -> DataFrame:
    """Compute the median offset across series for each of the 48 (hour, day type) slots, and one global spread.

    The spread includes intraday variation, since a few hours cannot locate a series' level within the daily cycle.
    """
    median_abs_offset = (
        offsets_df.filter("offset != 0")
        .agg(percentile_approx(F.abs("offset"), 0.5))
        .scalar()
    )
    median_offset = zeroifnull(
        percentile_approx(when(col("is_long"), col("offset")), 0.5)
    )
    profiles_df = offsets_df.groupBy(*_HOUR_TYPE_KEYS).agg(
        median_offset.alias("pooled_usual")
    )
    return profiles_df.withColumn(
        "pooled_spread", greatest(_MAD_TO_SIGMA * median_abs_offset, lit(_MIN_SPREAD))
    )


def _find_sentinel_values(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Flag values that are almost always outliers, such as -9999. Totals are counted only for recurring outliers."""
    own_profile_df = scored_df.filter("is_long AND score IS NOT NULL")
    is_outlier = F.abs("score") > threshold
    candidates_df = (
        own_profile_df.filter(is_outlier)
        .groupBy(VALUE_COL)
        .count()
        .filter(col("count") >= _PLACEHOLDER_COUNT)
    )
    occurrences = lookup_join(own_profile_df, candidates_df, [VALUE_COL]).groupBy(
        VALUE_COL
    )
    return occurrences.agg(
        (F.max("count") >= _PLACEHOLDER_SHARE * count("*")).alias("is_placeholder")
    )


def _compute_hourly_profiles(offsets_df: DataFrame) -> DataFrame:
    """Compute the median offset (``usual``) and its ``spread`` per series, hour and day type, as fractions of ``size``."""
    sorted_offsets = sort_array(collect_list("offset"))
    profiles_df = (
        offsets_df.groupBy(*_PROFILE_KEYS)
        .agg(sorted_offsets.alias("offsets"))
        .withColumn("usual", median_of_sorted(col("offsets")))
        .withColumn(
            "misses",
            sort_array(
                transform("offsets", lambda offset: F.abs(offset - col("usual")))
            ),
        )
        .select(*_PROFILE_KEYS, "usual", median_of_sorted(col("misses")).alias("miss"))
    )
    # One hour's MAD is unreliable with only a few days of data, so floor it at the series' median MAD.
    mad = greatest("miss", median("miss").over(Window.partitionBy(CODE_COL)))
    return profiles_df.select(
        *_PROFILE_KEYS,
        "usual",
        greatest(_MAD_TO_SIGMA * mad, lit(_MIN_SPREAD)).alias("spread"),
    )
