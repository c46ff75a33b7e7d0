"""Parsing and formatting of timestamps, numbers and CSV fields. Unparseable strings yield null."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    make_dt_interval,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    when,
)

# Placeholders that export tools write for missing values.
MISSING_TOKENS = ("NA", "N/A", "#N/A", "NULL", "null", "None", "nan", "NaN")
INFERRED_TYPES = ("bigint", "double", "string")

_ISO_LAYOUT = "yyyy-MM-dd HH:mm:ss"
_TIME_OF_DAY_PATTERN = r"\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?"
_ISO_TIMESTAMP_PATTERN = rf"\A(?!0000)(\d{{4}}-\d\d-\d\d)(?:[ T]({_TIME_OF_DAY_PATTERN})(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?)?\z"
_DAY_FIRST_PATTERN = r"\A(\d\d?)\.(\d\d?)\.(?!0000)(\d{4}) (\d\d?:\d\d?)\z"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def blank_to_null(text: Column, null_tokens: Sequence[str] = ()) -> Column:
    """Replace empty strings and ``null_tokens`` with null. Other values are not trimmed."""
    return when(~text.isin("", *null_tokens), text)


def iso_time(text: Column) -> Column:
    """Parse a valid timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``.

    The cast validates the digits and the date. Checking the separators and both ends of the string rejects
    the other formats that the cast accepts, at a fraction of the cost of a regular expression.
    """
    raw_bytes = text.cast("binary")
    matches_format = (
        (length(raw_bytes) == len(_ISO_LAYOUT))
        & (text >= "0001")
        & substring(raw_bytes, -1, 1).between(b"0", b"9")
    )
    for position, char in enumerate(_ISO_LAYOUT, start=1):
        if not char.isalpha():
            matches_format &= substring(raw_bytes, position, 1) == char.encode()
    return when(matches_format, text.try_cast("timestamp_ntz"))


def any_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp of any precision, converting offsets to UTC. Day and month are never inferred."""
    local_time = regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1 $2").try_cast(
        "timestamp_ntz"
    )
    offset_hours, offset_minutes = (
        regexp_replace(text, _ISO_TIMESTAMP_PATTERN, rf"$3\0${group}").try_cast("int")
        for group in (4, 5)
    )
    utc_time = local_time - make_dt_interval(hours=offset_hours, mins=offset_minutes)
    return coalesce(iso_time(text), when(text.rlike(_ISO_TIMESTAMP_PATTERN), utc_time))


def zoned_iso_time(text: Column) -> Column:
    """Parse like ``any_iso_time``, but require the hour and accept only offsets of the form ``Z`` or ``+01:00``."""
    return when(
        text.rlike(rf"[ T]{_TIME_OF_DAY_PATTERN}(?:Z|[+-]\d\d:\d\d)?\z"),
        any_iso_time(text),
    )


def day_first_time(text: Column) -> Column:
    """Parse a valid timestamp formatted as ``dd.MM.yyyy HH:mm``, with optional zero padding."""
    reordered = regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1 $4")
    return when(text.rlike(_DAY_FIRST_PATTERN), reordered.try_cast("timestamp_ntz"))


def format_day_first(timestamp: Column) -> Column:
    """Format a timestamp as ``dd.MM.yyyy HH:mm``. Unlike ``date_format``, this is unaffected by DST transitions."""
    return regexp_replace(
        timestamp.cast("string"),
        r"\A(\d{4})-(\d\d)-(\d\d) (\d\d:\d\d).*",
        "$3.$2.$1 $4",
    )


def _number(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A *+(?:{pattern}) *+\z"), text.try_cast("double"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number, allowing an exponent and surrounding spaces."""
    return _number(text, _DECIMAL_PATTERN)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, allowing a sign and surrounding spaces."""
    return when(text.rlike(r"\A *+[+-]?\d++ *+\z"), text.try_cast("bigint"))


def infer_narrowest_type(text: Column) -> Column:
    """Return the index of the first of ``INFERRED_TYPES`` that can hold the value. Only double and string are nullable."""
    type_index = (
        when(parse_decimal(text).isNull(), 2)
        .when(parse_integer(text).isNull(), 1)
        .otherwise(0)
    )
    return when(text.isNull(), 1).otherwise(type_index)


def float_number(text: Column) -> Column:
    """Parse a floating-point literal: a decimal, ``NaN`` or an infinity."""
    return _number(text, rf"{_DECIMAL_PATTERN}|(?i:nan|[+-]?inf(?:inity)?)")


def remove_thousands_separators(text: Column) -> Column:
    """Remove every dot except the last, which is the decimal point in spreadsheet exports."""
    return regexp_replace(text, r"\.(?=[^.]*+\.)", "")


def sheet_number(text: Column) -> Column:
    """Parse a number exported from a spreadsheet: ``1.234.567`` is 1234.567, and ``nan`` is NaN."""
    return _number(remove_thousands_separators(text), rf"{_DECIMAL_PATTERN}|(?i:nan)")


def split_csv_fields(line: Column, separator: str) -> Column:
    """Split a CSV line into fields, keeping quotes. Unlike ``from_csv``, this needs no schema and preserves the field count."""
    escaped_sep = re.escape(separator)
    field_pattern = rf'("[^"]*+(?:""[^"]*+)*+"|[^{escaped_sep}]*+){escaped_sep}'
    quoted_fields = regexp_extract_all(
        concat(line, lit(separator)), lit(field_pattern), 1
    )
    return when(line.contains('"'), quoted_fields).otherwise(split(line, escaped_sep))


def has_unclosed_quote(line: Column, separator: str) -> Column:
    """Return whether a line ends inside a quoted field, meaning the record continues on the next line."""
    escaped_sep = re.escape(separator)
    open_quote_pattern = r'"[^"]*+(?:""[^"]*+)*+'
    return line.contains('"') & line.rlike(
        rf'\A(?:(?:{open_quote_pattern}"|(?!"))[^{escaped_sep}]*+{escaped_sep})*+{open_quote_pattern}\z'
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)
