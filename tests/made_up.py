"""Synthetic readings for the tests, including deliberately malformed text."""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loadloom.session import create_local_df
from loadloom.sources import tables

START = datetime(2019, 1, 4)
NAN, INF = math.nan, math.inf

SCHEMAS = {
    "load_raw": tables.FEED_SCHEMA,
    "load_history": tables.HISTORY_SCHEMA,
    "load_sheet": tables.SHEET_SCHEMA,
    "load_csv_lines": tables.LINES_SCHEMA,
    "load_revisions": tables.REVISIONS_SCHEMA,
    "grid_areas": tables.AREAS_SCHEMA,
    "holiday_dates": tables.HOLIDAYS_SCHEMA,
}
_ARROW_TYPES = {
    "bigint": "int64",
    "int": "int32",
    "timestamp_ntz": "timestamp[us]",
    "date": "date32",
}

_EDGE_CASE_CODES = [
    None,
    "",
    " A",
    "a",
    "A\u00a0",
    "NA",
    'Q"1;2,3',
    "two\nlines",
    "\uff21",
    "\U0001f50c",
]
_EDGE_CASE_NOTES = [
    None,
    "",
    " padded ",
    "a,b;c",
    'say "hi"',
    "back\\slash",
    "None",
    "line\r\nbreak",
    "μ" * 3000,
]
_INVALID_ISO_TIMES = [
    None,
    "",
    "NA",
    "2019-02-30 01:00:00",
    "2019-03-01 24:00:00",
    "2019-03-01 1",
    "2019-3-1 01:00:00",
    "2019-03-01T01:00:00",
    " 2019-03-01 01:00:00",
    "2019-03-01 01:00:0Z",
    "2019-03-01 01:00:00\n",
]
_INVALID_DAY_FIRST_TIMES = [
    None,
    "",
    "31.02.2019 00:00",
    "1.13.2019 3:00",
    "1.2.19 3:00",
    "2019-02-01 03:00:00",
    "1.2.2019 3:00 ",
]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "nan",
    "NAN",
    "NA",
    "inf",
    "1.234,56",
    "12d",
    "1..5",
    " 7.5 ",
    "1.2E+03",
    "-.5",
    "5.",
    ".",
]


def hours_after(count: float, start: datetime = START) -> datetime:
    return start + timedelta(hours=count)


def readings(
    spark: SparkSession,
    values_by_code: Mapping[str | None, Sequence],
    start: datetime = START,
) -> DataFrame:
    """Build a typed DataFrame of hourly readings for each code, with row IDs assigned in input order."""
    rows = [
        (hours_after(n, start), code, value)
        for code, values in values_by_code.items()
        for n, value in enumerate(values)
    ]
    return create_local_df(
        spark,
        [(row_id, *row) for row_id, row in enumerate(rows)],
        tables.HISTORY_SCHEMA,
    )


def column(df: DataFrame, name: str, order_by: str = "row_id") -> list:
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def synthetic_load(
    time: datetime, level: float = 1000.0, peak_hour: float = 14.0
) -> float:
    """Return the value of a smooth load curve with a daily peak and lower demand at weekends."""
    daily_factor = 1 + 0.2 * math.cos(
        (time.hour + time.minute / 60 - peak_hour) / 24 * 2 * math.pi
    )
    return level * daily_factor * (0.85 if time.weekday() >= 5 else 1.0)


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables as Parquet and return their directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        fields = dict(field.split() for field in schema.split(", "))
        arrow_schema = pa.schema(
            {
                column: pa.type_for_alias(_ARROW_TYPES.get(dtype, dtype))
                for column, dtype in fields.items()
            }
        )
        rows = [dict(zip(fields, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def odd_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate small, randomly ordered tables covering the faults and edge cases that real data may have."""
    rng = random.Random(seed)

    def maybe_edge_case(
        edge_cases: Sequence, default: object, probability: float = 0.02
    ) -> object:
        return rng.choice(edge_cases) if rng.random() < probability else default

    def generate_passthrough_values() -> tuple:
        return maybe_edge_case([None], 100), maybe_edge_case(
            _EDGE_CASE_NOTES, "metered", 0.05
        )

    def format_sheet_number(value: float | None) -> str | None:
        return None if value is None else f"{value:,.3f}".replace(",", ".")

    rows = _generate_faulty_readings(rng)
    history = [
        (n, maybe_edge_case([None, t + timedelta(microseconds=250)], t, 0.005), code, v)
        for n, t, code, v in rows
    ]
    rows_by_table = {
        "load_history": history,
        "load_raw": [
            (
                n,
                maybe_edge_case(_INVALID_ISO_TIMES, str(t)),
                code,
                v,
                *generate_passthrough_values(),
                maybe_edge_case([None], t + timedelta(seconds=0.5)),
            )
            for n, t, code, v in rows
        ],
        "load_sheet": [
            (
                n,
                maybe_edge_case(_INVALID_DAY_FIRST_TIMES, f"{t:%d.%m.%Y %H:%M}"),
                code,
                maybe_edge_case(_EDGE_CASE_NUMBERS, format_sheet_number(v)),
                *rest,
            )
            for (n, t, code, v), rest in (
                (row, generate_passthrough_values()) for row in rows
            )
        ],
        "load_csv_lines": _generate_delivery_lines(rng),
        "load_revisions": _generate_revisions(rng, history),
        "grid_areas": [
            ("A", "Aland", 1, "Europe/Berlin", "north"),
            ("B", None, 1, "+02:00", "north"),
            ("C", "Aland", 1, "Mars/Olympus", None),
            ("flat", None, 1, None, "south"),
            ("dense", None, None, "Asia/Kolkata", "south"),
            ("old", None, 2, "America/New_York", "south"),
        ],
        "holiday_dates": [
            ("north", date(2019, 3, 25), "Twice Day"),
            ("north", date(2019, 3, 25), "Twice Day"),
            ("north", date(2019, 4, 1), None),
            ("south", date(2019, 3, 20), "Sun Day"),
            (None, date(2019, 3, 26), "Nobody's Day"),
            ("south", None, "No Day"),
        ],
    }
    return {
        name: rng.sample(table, len(table)) for name, table in rows_by_table.items()
    }


def _generate_faulty_readings(rng: random.Random) -> list[tuple]:
    """Generate (id, time, code, value) rows in arrival order, including late-arriving and duplicate rows."""
    spring = datetime(2019, 3, 15)
    new_year = datetime(2018, 12, 30)
    timestamps_by_code = {
        "A": [hours_after(n, spring) for n in range(560) if not 200 <= n < 206],
        "B": [hours_after(n, spring) for n in range(100, 540) if n % 97],
        "C": [
            hours_after(n, spring)
            for n in range(640)
            if not 100 <= n < 268 and not 400 <= n < 569
        ],
        "flat": [hours_after(n, spring) for n in range(200)],
        "dense": [hours_after(n / 8, datetime(2019, 3, 31)) for n in range(150)],
        "copies": [spring] * 120,
        "old": [hours_after(n, datetime(1969, 12, 30)) for n in range(90)],
        "signs": [hours_after(n, new_year) for n in range(70)],
        "zeros": [hours_after(n, new_year) for n in range(50)],
        **{
            code: [hours_after(n, spring) for n in range(rng.choice([1, 2, 30]))]
            for code in _EDGE_CASE_CODES
        },
    }
    rows = []
    for code, timestamps in timestamps_by_code.items():
        values = [
            round(synthetic_load(time) * rng.uniform(0.97, 1.03), 2)
            for time in timestamps
        ]
        for start in rng.sample(range(len(values)), len(values) // 25):
            length = rng.choice(
                [1, 1, 1, 2, 3, 7] + [45] * (code in ("dense", "copies", "old"))
            )
            fault_value = rng.choice(
                [0.0, -0.0, None, NAN, INF, -INF, 1987.5, 310.0, 1000.0]
            )
            values[start : start + length] = [fault_value] * length
        overrides = {
            "flat": [0.1],
            "zeros": [0.0, None],
            "signs": [-5.0, 5.0, 5.0, -9999.0, 40.0, 0.0],
        }.get(code)
        rows += [
            (time, code, rng.choice(overrides) if overrides else value)
            for time, value in zip(timestamps, values)
        ]
    rows += [
        (time, code, rng.choice([value, 999.0]))
        for time, code, value in rng.sample(rows, 60)
        if code != "flat"
    ]
    rows.sort(
        key=lambda row: hours_after(
            rng.choices([0, 30, 72, 150], [90, 4, 3, 3])[0], row[0]
        )
    )
    return [(n * n * 1_000_003 - 5_000, *row) for n, row in enumerate(rows)]


def _generate_revisions(rng: random.Random, history: Sequence[tuple]) -> list[tuple]:
    keys = [(code, time) for _, time, code, _ in rng.sample(history, 40)]
    keys += [
        ("A", hours_after(202, datetime(2019, 3, 15))),
        ("new", START),
        (None, START),
        ("", START),
        ("A", None),
    ]
    keys += [("B", datetime(2019, 3, 25))] * 15
    revisions = [
        (
            i * 3,
            *rng.choice(keys),
            rng.choice([None, NAN, INF, 0.0, 0.1, 1234.5, 999.0]),
            rng.choice([None, False, False, True]),
            rng.choice([None, START, START, hours_after(rng.randrange(99))]),
            rng.choice(_EDGE_CASE_NOTES),
        )
        for i in range(150)
    ]
    return revisions + rng.sample(revisions, 20)


def _generate_delivery_lines(rng: random.Random) -> list[tuple]:
    valid_lines = [f"{hours_after(n)},A,{100 + n}" for n in range(60)]
    lines_by_file = {
        "plain.csv": ["DateUTC,CountryCode,Value", *valid_lines],
        "odd name+%20[1].csv": [
            "",
            '\ufeffNote,"Value",CountryCode,DateUTC',
            '"a, ""b""", 12.5 , A ,2019-03-31 02:30:00',
            "",
            " ",
            '"",1e3,NA,',
            "x,inf,A,",
            "x,1,A,2019-02-30 00:00:00",
            "x,1,A,,",
            "Note,Value,CountryCode,DateUTC",
            "x;y,1.2.3,A,",
            "short",
            'back\\,"NaN",None,"2019-01-01 00:00:00"',
        ],
        "2019/sheet:1.csv": [
            "CountryCode;Value;DateUTC;Spare",
            "A;1.234.567;1.2.2019 3:00;",
            '"B;C";1..5;31.03.2019 02:30',
            "A;1,5;01.02.2019 03:00;",
            "A;NAN;01.02.2019 03:00;",
            "A;#N/A;2019-02-01 03:00:00;",
            ";;;",
            ";;;;",
        ],
        "zoned.csv": [
            "DateUTC,Coverage,CountryCode,Value",
            "2019-01-04T03:00+02:00,98,A,0",
            "2019-01-04T02Z,,A,900",
            "2019-01-03 23:30:00.25-05:30, 99.5 ,A,",
            "2019-01-04,1,A,5",
            "2019-01-04T02+0100,1,A,5",
        ],
        "_header_only": ["DateUTC;CountryCode;Value"],
        "007": [
            "DateUTC,countrycode,Value,Big,,Value",
            "2019-01-01 00:00:00,A, +7 ,9223372036854775808,x,1",
        ],
        "blank.csv": ["", ""],
        "\U0001f50c.csv": ["DateUTC,CountryCode,Value", "1,2,3,4"],
        "\uff21.csv": ["Value,DateUTC,CountryCode", "0"],
        "": ["Value,DateUTC,CountryCode", "-3"],
    }
    return [
        (file_name, line_number, line)
        for file_name, lines in lines_by_file.items()
        for line_number, line in zip(
            sorted(rng.sample(range(-50, 500), len(lines))), lines
        )
    ]
