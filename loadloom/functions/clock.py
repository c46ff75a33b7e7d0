"""Calendar arithmetic on timestamps without a time zone.

Hours, days and weeks are integer offsets from the Unix epoch, which makes them cheap to shuffle and
lets window frames be defined by time range.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    hour,
    minute,
    month,
    second,
    timestamp_add,
    trunc,
    unix_date,
    weekday,
    when,
)

DAY_HOURS = 24
WEEK_HOURS = 168


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer division, rounding towards negative infinity."""
    return floor(dividend / divisor).cast("int")


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours."""
    return expr(f"INTERVAL {count} HOURS")


def epoch_day(timestamp: Column) -> Column:
    return unix_date(timestamp.cast("date"))


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(timestamp.cast("date"), "week")


def month_start(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month")


def hour_number(timestamp: Column) -> Column:
    return epoch_day(timestamp) * DAY_HOURS + hour(timestamp)


def epoch_second(timestamp: Column) -> Column:
    """Return whole seconds since the Unix epoch."""
    return (
        hour_number(timestamp).cast("long") * 3600
        + minute(timestamp) * 60
        + second(timestamp)
    )


def hour_start(epoch_hour: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return timestamp_add(
        "HOUR", epoch_hour, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def date_of_hour(epoch_hour: Column) -> Column:
    """Return the date of an epoch hour."""
    return date_from_unix_date(floor_div(epoch_hour, DAY_HOURS))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact duration between two timestamps, in decimal seconds."""
    return (end - start).cast("decimal(18,6)")


def is_weekend(timestamp: Column) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return when(weekday(timestamp) >= 5, 1).otherwise(0)


def calendar_columns(timestamp: Column) -> dict[str, Column]:
    """Return a timestamp's calendar features, keyed by column name. Monday is day 0."""
    return {
        "hour": hour(timestamp),
        "day_of_week": weekday(timestamp),
        "month": month(timestamp),
        "is_weekend": is_weekend(timestamp),
    }
