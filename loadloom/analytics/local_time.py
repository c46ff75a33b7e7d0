"""Load analysis by local time and holiday calendar, which demand follows more closely than UTC."""

import zoneinfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    convert_timezone,
    count,
    isnotnull,
    lit,
    split,
    unix_date,
    weekday,
    when,
)

from loadloom.functions.clock import calendar_columns
from loadloom.functions.values import ratio_to_positive
from loadloom.operators.lookup import lookup_join
from loadloom.operators.readings import measurements
from loadloom.series import CODE_COL, ROW_ID_COL, TIME_COL, VALUE_COL

COMPARISON_WEEKS = 2
# Entries in the tz database that are not real time zones.
_EXCLUDED_ZONES = {"Factory", "localtime", "posixrules"}
# IANA zones that Java only recognises under a different name.
_ZONE_ALIASES = {"ROC": "Asia/Taipei"}


def add_local_calendar_features(
    readings: DataFrame, areas: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return local-time calendar features and a holiday flag for each reading with a timestamp."""
    df = _with_local_time(readings.filter(isnotnull(TIME_COL)), areas, "left")
    df = _with_holiday_flag(
        df.withColumn("local_date", col("local_time").cast("date")), holidays
    )
    calendar_cols = [
        column.alias(name)
        for name, column in calendar_columns(col("local_time")).items()
    ]
    features = df.select(
        ROW_ID_COL,
        CODE_COL,
        "local_time",
        *calendar_cols,
        col("is_holiday").cast("int")
    )
    return features.withColumnRenamed("hour", "local_hour")


def holiday_effect(
    readings: DataFrame,
    areas: DataFrame,
    holidays: DataFrame,
    weeks: int = COMPARISON_WEEKS,
) -> DataFrame:
    """Compare each holiday's mean load with non-holidays on the same weekday within ``weeks`` weeks."""
    df = _with_local_time(
        measurements(readings), areas.filter(isnotnull("calendar_code")), "inner"
    )
    daily = df.groupBy(
        CODE_COL, "calendar_code", col("local_time").cast("date").alias("local_date")
    )
    daily = _with_holiday_flag(daily.agg(avg(VALUE_COL).alias("load")), holidays)
    weekday_window = Window.partitionBy(CODE_COL, weekday("local_date")).orderBy(
        unix_date("local_date")
    )
    baseline_window = weekday_window.rangeBetween(-7 * weeks, 7 * weeks)
    non_holiday_load = when(~col("is_holiday"), col("load"))
    with_baseline = daily.withColumns(
        {
            "comparison_days": count(non_holiday_load)
            .over(baseline_window)
            .cast("int"),
            "usual_load": avg(non_holiday_load).over(baseline_window),
        }
    )
    return with_baseline.filter(
        col("is_holiday") & (col("comparison_days") > 0)
    ).select(
        CODE_COL,
        col("local_date").alias("holiday_date"),
        col("load").alias("holiday_load"),
        "comparison_days",
        "usual_load",
        ratio_to_positive(col("load"), col("usual_load")).alias("load_ratio"),
    )


def _iana_zone_or_null(zone: Column) -> Column:
    """Return the zone if it is an IANA name, else null. Spark would also accept offsets and fail on other values."""
    valid_zones = split(
        lit(" ".join(sorted(zoneinfo.available_timezones() - _EXCLUDED_ZONES))), " "
    )
    return when(array_contains(valid_zones, zone), zone)


def _with_local_time(readings: DataFrame, areas: DataFrame, how: str) -> DataFrame:
    zones = areas.select(
        CODE_COL, "calendar_code", _iana_zone_or_null(col("time_zone")).alias("zone")
    )
    df = lookup_join(
        readings, zones.replace(_ZONE_ALIASES, subset=["zone"]), [CODE_COL], how
    )
    return df.withColumn(
        "local_time",
        convert_timezone(lit("UTC"), coalesce("zone", lit("UTC")), TIME_COL),
    )


def _with_holiday_flag(df: DataFrame, holidays: DataFrame) -> DataFrame:
    holiday_dates = holidays.select(
        "calendar_code",
        col("holiday_date").alias("local_date"),
        lit(True).alias("is_holiday"),
    )
    return lookup_join(
        df, holiday_dates.distinct(), ["calendar_code", "local_date"], "left"
    ).fillna(False, "is_holiday")
