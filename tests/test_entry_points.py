"""CLI commands must not lose data with default options. All files are synthetic; some are deliberately malformed."""

import csv
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadloom import cli
from loadloom.streaming.tables import LatestReadings
from tests.made_up import hours_after


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command, resolving arguments prefixed with ``@`` as paths under ``tmp_path``."""
    return lambda command: cli.main(
        [str(tmp_path / arg[1:]) if arg[0] == "@" else arg for arg in command.split()]
    )


def write(path: Path, *rows: str | tuple) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(
            row.split(",") if isinstance(row, str) else row for row in rows
        )


def records(output_dir: Path, delimiter: str = ",") -> list[dict]:
    parts = (
        part.read_text().splitlines(keepends=True)
        for part in sorted(output_dir.glob("part-*"))
    )
    return [row for part in parts for row in csv.DictReader(part, delimiter=delimiter)]


def columns(output_dir: Path, *names: str) -> list[tuple]:
    return sorted(zip(*pq.read_table(output_dir).select(names).to_pydict().values()))


def test_edge_case_codes_and_notes_are_preserved_from_cleaning_to_features(
    run, tmp_path
):
    codes = ["DE", "NA", "two\nlines"]
    for i, code in enumerate(codes):
        rows = [(hours_after(hour), code, 100 + hour, "None") for hour in range(30)]
        write(tmp_path / "raw" / f"{i}.csv", "DateUTC,CountryCode,Value,Note", *rows)
    for command in (
        "clean @raw @cleaned @bad",
        "to-sheet @cleaned @sheet @bad",
        "features @sheet @features @bad",
    ):
        run(command)
        assert records(tmp_path / "bad") == []
    actual = [
        (row["CountryCode"], row["Note"]) for row in records(tmp_path / "features", ";")
    ]
    assert actual == [(code, "None") for code in codes] * 6


def test_timezone_parsing_is_opt_in_and_rejections_are_logged(run, tmp_path, caplog):
    write(
        tmp_path / "raw.csv",
        "DateUTC,CountryCode,Value",
        "2019-01-01T00:00:00Z,A,5",
        "2019-01-01T03+02:00,A,6",
    )
    run("clean @raw.csv @cleaned @bad")
    assert [
        record.levelname for record in caplog.records if "All 2 rows" in record.message
    ] == ["ERROR"]
    run("clean @raw.csv @cleaned @bad --times any-iso")
    assert [row["DateUTC"] for row in records(tmp_path / "cleaned")] == [
        "2019-01-01 00:00:00",
        "2019-01-01 01:00:00",
    ]


def test_type_inference_for_extra_columns_is_opt_in(run, tmp_path):
    rows = [
        (hours_after(0), "A", 5, "007", "1", "1"),
        (hours_after(1), "A", 5, "+8", "", "x"),
    ]
    write(tmp_path / "raw.csv", "DateUTC,CountryCode,Value,Whole,Gappy,Mixed", *rows)
    for option, expected in (
        ("", ["007", "1", "1"]),
        ("--infer-types", ["7", "1.0", "1"]),
    ):
        run(f"clean @raw.csv @cleaned @bad {option}")
        assert list(records(tmp_path / "cleaned")[0].values())[3:6] == expected


def test_same_file_name_in_different_directories_is_ingested_separately(run, tmp_path):
    write(
        tmp_path / "inbox" / "a" / "load.csv",
        "DateUTC,CountryCode,Value",
        (hours_after(0), "A", 1),
    )
    write(
        tmp_path / "inbox" / "b c" / "load.csv",
        "Value,CountryCode,DateUTC",
        (2, "B", hours_after(0)),
    )
    run("ingest @inbox @store")
    write(
        tmp_path / "inbox" / "load.csv",
        "Value,CountryCode,DateUTC",
        (3, "C", hours_after(0)),
    )
    run("ingest @inbox @store --output @result")
    values_by_file = dict(columns(tmp_path / "result", "file_name", "load_value"))
    assert values_by_file == {"a/load.csv": 1, "b c/load.csv": 2, "load.csv": 3}


def test_malformed_stream_lines_are_quarantined_without_overwriting_valid_rows(
    spark, run, tmp_path
):
    header = "row_id,DateUTC,CountryCode,Value"
    time = hours_after(0)
    write(
        tmp_path / "inbox" / "1.csv",
        header,
        (1, time, "A", 5),
        (2, time, "A", "8 MW"),
        ("x", time, "B", 6),
    )
    write(
        tmp_path / "inbox" / "2.csv",
        header,
        (4, time, "A", 7, "surplus"),
        (5, time, "two\nlines", 9),
    )
    write(tmp_path / "inbox" / "3.csv", "row_id,DateUTC,CountryCode", (6, time, "A"))
    run("stream latest-readings @inbox @job --output @result")
    assert columns(tmp_path / "result", "country_code", "load_value") == [
        ("A", 5),
        ("two\nlines", 9),
    ]
    assert sorted(
        LatestReadings(spark, str(tmp_path / "job"))
        .malformed.read()
        .drop("file_name")
        .collect()
    ) == [
        (f"2,{time},A,8 MW", "bad_load_value"),
        (f"4,{time},A,7,surplus", "surplus_fields"),
        (f"6,{time},A", "unusable_file"),
        (f"x,{time},B,6", "bad_row_id"),
    ]


def test_stream_reads_required_and_extra_columns_in_bounded_batches(run, tmp_path):
    first_batch = (hours_after(0), "A", 10), (hours_after(1), "A", 0)
    write(tmp_path / "inbox" / "1.csv", "DateUTC,CountryCode,Value", *first_batch)
    write(
        tmp_path / "inbox" / "2.csv",
        "Value,Meter,CountryCode,DateUTC",
        (12, "m.1", "A", hours_after(2)),
    )
    run("stream clean @inbox @job --batch-bytes 1 --finish --output @result")
    assert columns(tmp_path / "result", "load_value", "Meter") == [
        (10, None),
        (11, None),
        (12, "m.1"),
    ]
    assert len(list((tmp_path / "job" / "checkpoint" / "commits").glob("[0-9]"))) == 2


def test_parquet_delivery_schemas_are_merged(run, tmp_path):
    first = {
        "DateUTC": [hours_after(0), hours_after(1)],
        "CountryCode": ["A", "A"],
        "Value": [10, 0],
        "a.b": [1, 2],
    }
    second = {
        "date_utc": [str(hours_after(2))],
        "country_code": ["A"],
        "load_value": [12.0],
        "tags": [["x"]],
    }
    for name, delivery in (("first", first), ("second", second)):
        pq.write_table(pa.table(delivery), tmp_path / name)
    for args in ("@first @store", "@second @store", "@first @store --output @result"):
        run(f"clean-delivery {args}")
    actual = columns(tmp_path / "result", "load_value", "a.b", "tags")
    assert actual == [(10, 1, None), (11, 2, None), (12, None, ["x"])]


def test_clean_inbox_supports_single_file_and_streaming_modes(run, tmp_path, caplog):
    inbox = tmp_path / "inbox"
    write(
        inbox / "a.csv",
        "DateUTC,CountryCode,Value,Id",
        "2019-01-01T00Z,A,10,1",
        "2019-01-01T01Z,A,0,2",
    )
    run("clean-inbox @inbox/a.csv @store --output @early")
    assert columns(tmp_path / "early", "load_value", "Id") == [(10, "1"), (10, "2")]
    write(
        inbox / "b.csv",
        "Id,Year,DateUTC,CountryCode,Value",
        "3,7,2019-01-01 03:00+01:00,A,12",
    )
    write(inbox / "c.csv", "DateUTC,CountryCode,Value", "soon,A,1")
    run("clean-inbox @inbox @store --stream --infer-types --output @late")
    assert columns(tmp_path / "late", "load_value", "Id", "Year_") == [
        (10, 1, None),
        (11, 2, None),
        (12, 3, 7.0),
    ]
    assert [
        str(pq.read_table(tmp_path / "late")[name].type) for name in ("Id", "Year_")
    ] == ["int64", "double"]
    assert "Every line was rejected in 1 file(s), such as 'c.csv'" in caplog.text
