"""Test text parsing and formatting. The malformed timestamps and numbers are synthetic."""

import csv
import io
import random
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import transform

from loadloom.functions import text
from loadloom.session import create_local_df


def apply_converter(spark, converter, inputs):
    df = create_local_df(spark, [(value,) for value in inputs], "item string")
    return dict(df.select("item", converter(F.col("item"))).collect())


def parse_strict_iso(value):
    try:
        parsed = datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return parsed if str(parsed) == value else None


def test_iso_time_matches_python_on_single_character_edits(spark):
    edits = {
        valid_timestamp[:index] + character + valid_timestamp[index + num_removed :]
        for valid_timestamp in (
            "2019-03-31 02:30:59",
            "2020-02-29 23:00:00",
            "0001-01-01 00:00:00",
        )
        for index in range(len(valid_timestamp) + 1)
        for character in ["", *"01234569-+:.TZx \t\n٣"]
        for num_removed in (0, 1)
    }
    assert apply_converter(spark, text.iso_time, edits) == {
        value: parse_strict_iso(value) for value in edits
    }


def test_any_iso_time_accepts_variable_precision_and_rejects_invalid_input(spark):
    expected = {
        "2019-02-01": datetime(2019, 2, 1),
        "2019-02-01T03:04": datetime(2019, 2, 1, 3, 4),
        "2019-02-01 03:04:05.25": datetime(2019, 2, 1, 3, 4, 5, 250_000),
        "01.02.2019 03:00": None,
        "2019-01-01T02": datetime(2019, 1, 1, 2),
        "2019-03-31T02:30:00Z": datetime(2019, 3, 31, 2, 30),
        "2019-02-01 03:04:05+02:00": datetime(2019, 2, 1, 1, 4, 5),
        "2018-12-31T23:45-00:30": datetime(2019, 1, 1, 0, 15),
        "2019-01-01T02+0530": datetime(2018, 12, 31, 20, 30),
        "2019-01-01T02-08": datetime(2019, 1, 1, 10),
        **dict.fromkeys(
            [
                "2019-01-01T24Z",
                "2019-01-01T02+24:00",
                "2019-01-01Z",
                "2019-01-01T02 CET",
                "2019-01-01T",
            ]
        ),
        "2019": None,
    }
    assert apply_converter(spark, text.any_iso_time, expected) == expected


def test_day_first_time(spark):
    expected = {
        "01.02.2019 03:00": datetime(2019, 2, 1, 3),
        "1.2.2019 3:00": datetime(2019, 2, 1, 3),
        "31.03.2019 02:30": datetime(2019, 3, 31, 2, 30),
        **dict.fromkeys(
            [
                "31.02.2019 00:00",
                "1.2.2019 24:00",
                "1.2.19 3:00",
                "1.2.2019 3:00:00",
                "2019-02-01 03:00",
            ]
        ),
    }
    assert apply_converter(spark, text.day_first_time, expected) == expected


def test_format_day_first_is_unaffected_by_dst(spark):
    formatted = apply_converter(
        spark,
        lambda col: text.format_day_first(text.iso_time(col)),
        ["2019-03-31 02:30:59"],
    )
    assert formatted == {"2019-03-31 02:30:59": "31.03.2019 02:30"}


def test_sheet_number_treats_last_dot_as_decimal_separator(spark):
    expected = {
        "1.234.567": 1234.567,
        "12.345.678.9": 12345678.9,
        "-1.234.5": -1234.5,
        "1..5": 1.5,
        "1.234": 1.234,
        " 1234 ": 1234.0,
        "1.2345E+03": 1234.5,
        **dict.fromkeys(["1.234,56", "12d", "inf", "0x1p3", "-", ".", "1 234", "\t1"]),
    }
    assert apply_converter(spark, text.sheet_number, expected) == expected


def test_csv_field_parsing_round_trips_csv_writer_output(spark):
    rng, expected = random.Random(0), {}
    for quoting in [csv.QUOTE_MINIMAL, csv.QUOTE_ALL] * 100:
        fields = [
            "".join(rng.choices('a ,;"\\', k=rng.choice([0, 1, 2, 5, 20_000])))
            for _ in range(3)
        ]
        line = io.StringIO()
        csv.writer(line, delimiter=";", quoting=quoting, lineterminator="").writerow(
            fields
        )
        expected[line.getvalue()] = fields
    assert (
        apply_converter(
            spark,
            lambda col: transform(text.split_csv_fields(col, ";"), text.unquote),
            expected,
        )
        == expected
    )
