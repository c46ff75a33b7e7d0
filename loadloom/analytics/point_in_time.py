"""Point-in-time features as of the start of each hour, so late-arriving data cannot leak into backtests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from loadloom.functions import clock
from loadloom.functions.clock import DAY_HOURS
from loadloom.operators.blocks import Blocks
from loadloom.operators.hourly import HOUR, hour_start
from loadloom.operators.readings import measurements
from loadloom.series import CODE_COL, ROW_ID_COL, TIME_COL, VALUE_COL
from loadloom.session import COMPACT_PARQUET_OPTIONS, stage

# Each task processes at least this many hours of a series, plus a one-day lookback.
_TIME_BUCKET_HOURS = 14 * DAY_HOURS


def build_point_in_time_features(
    readings: DataFrame, received_col: str = "received_at"
) -> DataFrame:
    """Return each hour's final mean load (``actual``), with features built only from rows received before it.

    The features are ``last_time`` and ``last_value`` of the latest reading, ``lag_24h``, and the count and mean
    of the last 24 hours' readings. For rows with the same code and timestamp, the highest id received so far is used.
    Rows with a null ``received_col`` never contribute to features.
    """
    hourly = stage(
        _aggregate_hourly_features(
            _build_reading_versions(measurements(readings), received_col)
        ),
        "known-hours",
        **COMPACT_PARQUET_OPTIONS
    )
    hourly = Blocks.of(hourly, [CODE_COL], [HOUR, "stretch"]).with_earlier_max(
        hourly, "earlier", col("newest")
    )
    latest_reading = greatest("earlier", "newest")
    latest_cols = [
        latest_reading[TIME_COL].alias("last_time"),
        latest_reading[VALUE_COL].alias("last_value"),
    ]
    features = hourly.select(
        CODE_COL,
        hour_start(),
        "actual",
        *latest_cols,
        "lag_24h",
        "known_24h",
        "mean_24h"
    )
    return features.filter(isnotnull("actual"))


def _stretch(hour: Column) -> Column:
    return clock.floor_div(hour, _TIME_BUCKET_HOURS)


def _build_reading_versions(readings: DataFrame, received_col: str) -> DataFrame:
    """Return each version of a reading with its validity interval, [``first_hour``, ``until_hour``).

    Rows are partitioned by series and time bucket (``stretch``). Each bucket's last day is replicated to the next.
    """
    first_hour = when(
        isnotnull(received_col), clock.hour_number(greatest(TIME_COL, received_col)) + 1
    ).alias("first_hour")
    event_hour = clock.hour_number(col(TIME_COL))
    buckets = explode(
        sequence(_stretch(event_hour), _stretch(event_hour + DAY_HOURS))
    ).alias("stretch")
    versions = readings.select(
        CODE_COL, TIME_COL, ROW_ID_COL, VALUE_COL, first_hour, buckets
    ).repartition(CODE_COL, "stretch")
    version_window = Window.partitionBy(CODE_COL, "stretch", TIME_COL).orderBy(
        desc(ROW_ID_COL)
    )
    newer_versions_window = version_window.rowsBetween(Window.unboundedPreceding, -1)
    return versions.withColumns(
        {
            "own_hour": event_hour,
            "until_hour": coalesce(
                F.min("first_hour").over(newer_versions_window), lit(2**31 - 1)
            ),
            "is_final": count("*").over(newer_versions_window) == 0,
        }
    )


def _aggregate_hourly_features(versions: DataFrame) -> DataFrame:
    """Compute each hour's ``actual``, trailing 24-hour features and ``newest`` version that became available in it.

    A version falls in the lookback window of at most 24 hours. These are in the same partition, so no shuffle
    is needed. If it only becomes available after its time bucket, that hour gets an extra row in the earlier bucket.
    """
    hour, event_hour, first_hour, value = map(
        col, (HOUR, "own_hour", "first_hour", VALUE_COL)
    )
    last_hour = greatest(
        first_hour, least(col("until_hour") - 1, event_hour + DAY_HOURS)
    )
    valid_hours = when(
        first_hour < col("until_hour"), sequence(first_hour, last_hour)
    ).otherwise(array())
    flags = {
        "is_copy": _stretch(event_hour) != col("stretch"),
        "is_on_hour": col(TIME_COL) == clock.hour_start(event_hour),
    }
    events = versions.withColumns(flags).withColumn(
        HOUR, explode(concat(array(event_hour), valid_hours))
    )
    events = events.filter(
        (_stretch(hour) == col("stretch")) | ((hour == first_hour) & ~col("is_copy"))
    )
    recent_value = when((hour - event_hour).between(1, DAY_HOURS), value)
    new_reading_time = when(hour == first_hour, col(TIME_COL))
    hourly = events.groupBy(CODE_COL, "stretch", HOUR).agg(
        avg(when((hour == event_hour) & col("is_final"), value)).alias("actual"),
        F.max(when((hour == event_hour + DAY_HOURS) & col("is_on_hour"), value)).alias(
            "lag_24h"
        ),
        count(recent_value).alias("known_24h"),
        avg(recent_value).alias("mean_24h"),
        F.max(new_reading_time).alias(TIME_COL),
        max_by(value, new_reading_time).alias(VALUE_COL),
    )
    # HOUR breaks ties between versions of a reading: the one that became available later takes precedence.
    hourly = hourly.withColumn(
        "newest", when(isnotnull(TIME_COL), struct(TIME_COL, HOUR, VALUE_COL))
    ).drop(TIME_COL, VALUE_COL)
    return hourly.filter("actual IS NOT NULL OR newest IS NOT NULL")
