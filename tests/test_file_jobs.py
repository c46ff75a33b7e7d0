"""Tests for the CSV jobs and their CLI, using synthetic files with some deliberately corrupt records."""

from pathlib import Path

import pytest

from loadloom import cli
from loadloom.operators.features import History
from loadloom.operators.spikes import SpikeRule
from loadloom.plans import publishing, stages
from loadloom.plans.auditing import audit_files
from loadloom.plans.cleaning import CleaningReport, clean_files
from loadloom.plans.feature_files import FeatureReport, build_feature_files
from loadloom.quality.validation import validate_and_split_feed
from loadloom.sources import tables
from tests.made_up import hours_after, readings

RAW_CSV = '''\
Cov.ratio,Value,CountryCode,DateUTC
" a, ""b""",100,DE,2019-12-31 23:00:00
x,90,DE,2019-12-31 22:00:00
x,NA,DE,2020-01-01 00:00:00
x,900,DE,2020-01-01 01:00:00
x,130,DE,2020-01-01 01:00:00
x,140,DE,2020-01-01 02:00:00
x,7,AT,2020-01-01 00:00:00
x,0,AT
x,8,AT,2020-02-30 00:00:00
x,8 MW,AT,2020-01-01 01:00:00
x,8,AT,2020-01-01 02:00:00,surplus
'''


def read_output_lines(output_dir: Path) -> list[str]:
    """Return the header and data lines of a CSV output directory, in write order."""
    parts = [
        part.read_text().splitlines() for part in sorted(output_dir.glob("part-*"))
    ]
    return parts[0][:1] + [line for part in parts for line in part[1:]]


def get_part_file_mtimes(output_dir: Path) -> set:
    return {(part, part.stat().st_mtime_ns) for part in output_dir.rglob("part-*")}


@pytest.fixture
def ramp(tmp_path) -> Path:
    """Write a CSV of 30 increasing hourly readings, with a zero-value dropout in the third."""
    lines = [f"{hours_after(n)},DE,{0 if n == 2 else 100 + n}" for n in range(30)]
    path = tmp_path / "ramp.csv"
    path.write_text("\n".join(["DateUTC,CountryCode,Value", *lines]))
    return path


def test_cleaning_sorts_rows_preserves_columns_and_quarantines_bad_records(
    spark, tmp_path
):
    (tmp_path / "raw.csv").write_text(RAW_CSV, encoding="utf-8-sig")
    report = clean_files(
        spark, *(str(tmp_path / name) for name in ("raw.csv", "out", "bad"))
    )
    assert report == CleaningReport(rows=8, rejected=3, spikes=1)
    assert read_output_lines(tmp_path / "out") == [
        "Cov.ratio,Value,CountryCode,DateUTC,year",
        "x,90.0,DE,2019-12-31 22:00:00,2019",
        '" a, ""b""",100.0,DE,2019-12-31 23:00:00,2019',
        "x,7.0,AT,2020-01-01 00:00:00,2020",
        "x,110.0,DE,2020-01-01 00:00:00,2020",
        "x,120.0,DE,2020-01-01 01:00:00,2020",
        "x,130.0,DE,2020-01-01 01:00:00,2020",
        "x,140.0,DE,2020-01-01 02:00:00,2020",
        "x,7.0,AT,,",
    ]
    assert sorted(read_output_lines(tmp_path / "bad")[1:]) == [
        "x,8 MW,AT,2020-01-01 01:00:00,bad_value,",
        'x,8,AT,2020-01-01 02:00:00,malformed,"x,8,AT,2020-01-01 02:00:00,surplus"',
        "x,8,AT,2020-02-30 00:00:00,bad_time,",
    ]


def test_preserves_column_with_empty_header(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(
        ",DateUTC,CountryCode,Value\n0,2019-01-01 00:00:00,DE,5\n"
    )
    clean_files(spark, *(str(tmp_path / name) for name in ("raw.csv", "out", "bad")))
    assert read_output_lines(tmp_path / "out")[1:] == [
        "0,2019-01-01 00:00:00,DE,5.0,2019"
    ]
    assert len(read_output_lines(tmp_path / "bad")) == 1


def test_error_names_missing_column(spark, tmp_path):
    (tmp_path / "raw.csv").write_text("DateUTC,Area,Value\n")
    with pytest.raises(ValueError, match=r"lacks the column\(s\) CountryCode"):
        clean_files(
            spark, *(str(tmp_path / name) for name in ("raw.csv", "out", "bad"))
        )


def test_rejects_output_path_overlapping_input(spark, ramp, tmp_path):
    with pytest.raises(ValueError, match="must not overlap"):
        clean_files(spark, str(ramp), str(tmp_path), str(tmp_path.parent / "bad"))
    assert ramp.exists()


def test_rejects_output_directory_with_unrelated_files(spark, ramp, tmp_path):
    unrelated_file = tmp_path / "home" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep me")
    with pytest.raises(ValueError, match="notes.txt"):
        clean_files(spark, str(ramp), str(unrelated_file.parent), str(tmp_path / "bad"))
    assert unrelated_file.exists()


def test_builds_features_from_spreadsheet_csv(spark, tmp_path):
    lines = [
        f"{hours_after(n):%d.%m.%Y %H:%M};DE;1.{100 + n}.5" for n in reversed(range(26))
    ]
    (tmp_path / "sheet.csv").write_text(
        "\n".join(["DateUTC;CountryCode;Value", *lines, "1.1.2019 0:00;DE;1,5"])
    )
    report = build_feature_files(
        spark, *(str(tmp_path / name) for name in ("sheet.csv", "out", "bad"))
    )
    assert report == FeatureReport(rows=2, rejected=1)
    assert read_output_lines(tmp_path / "out") == [
        "DateUTC;CountryCode;Value;Hour;DayOfWeek;Month;IsWeekend;Load_Lag_1h;Load_Lag_24h;Rolling_Mean_24h",
        "2019-01-05 00:00:00;DE;1124.5;0;5;1;1;1123.5;1100.5;1113.0",
        "2019-01-05 01:00:00;DE;1125.5;1;5;1;1;1124.5;1101.5;1114.0",
    ]


def test_audit_reports_original_row_indexes_across_file_splits(
    spark, tmp_path, with_settings
):
    lines = [f"{hours_after(-n)},DE,{0 if n % 37 == 5 else 100}" for n in range(4_000)]
    for name, part in (
        ("part-100000-a.csv", lines[500:]),
        ("part-99999-b.csv", lines[90:500]),
        ("a.csv", lines[:90]),
    ):
        (tmp_path / name).write_text("\n".join(["DateUTC,CountryCode,Value", *part]))
    with_settings({"spark.sql.files.maxPartitionBytes": 9_000})
    report = audit_files(spark, str(tmp_path))
    dropout_indexes = list(range(5, 4_000, 37))
    assert (report.rows, report.spikes, report.changed) == (
        4_000,
        0,
        len(dropout_indexes),
    )
    assert (
        sorted(row.original_index for row in report.changes.collect())
        == dropout_indexes
    )
    assert [
        row.original_index for row in report.preview().collect()
    ] == dropout_indexes[::-1][:100]


def test_chained_cli_commands_match_raw_to_features(spark, ramp, tmp_path, capsys):
    cleaned, sheet, features, direct, quarantine = (
        str(tmp_path / name) for name in ("c", "s", "f", "d", "bad")
    )
    cli.main(["audit", str(ramp)])
    assert "30 rows, 0 unreadable, 0 spikes, 1 changes" in capsys.readouterr().out
    cli.main(["clean", str(ramp), cleaned, quarantine])
    cli.main(["to-sheet", cleaned, sheet, quarantine])
    cli.main(["features", sheet, features, quarantine, "--lags", "1", "26"])
    cli.main(["raw-to-features", str(ramp), direct, quarantine, "--lags", "1", "26"])
    assert read_output_lines(Path(features)) == read_output_lines(Path(direct))
    assert len(read_output_lines(Path(direct))) == 1 + 4


def test_pipeline_resumes_and_reruns_only_stale_stages(
    spark, ramp, tmp_path, monkeypatch
):
    run_dir = tmp_path / "run"

    def run_and_list_rewritten(**kwargs) -> list[str]:
        mtimes_before = {
            name: get_part_file_mtimes(run_dir / name)
            for name in ("cleaned", "audit", "features")
        }
        stages.run_stages(spark, str(ramp), str(run_dir), **kwargs)
        return [
            name
            for name, mtimes in mtimes_before.items()
            if get_part_file_mtimes(run_dir / name) != mtimes
        ]

    def fail_after_write(*args):
        build_feature_files(*args)
        raise InterruptedError

    assert run_and_list_rewritten() == ["cleaned", "audit", "features"]
    ledger = set(spark.read.parquet(str(run_dir / "ledger")).collect())
    assert ledger == {("clean", 30, 0, 30), ("audit", 30, 0, 0), ("features", 30, 0, 6)}
    assert run_and_list_rewritten() == []

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stages, "build_feature_files", fail_after_write)
        run_and_list_rewritten(history=History(lags=(2,)))
    assert run_and_list_rewritten() == ["features"]
    assert set(spark.read.parquet(str(run_dir / "ledger")).collect()) == ledger

    assert run_and_list_rewritten(auditing=SpikeRule(0.5)) == ["audit"]
    ramp.write_text(ramp.read_text() + "\n2019-02-01 00:00:00,DE,140")
    assert run_and_list_rewritten(auditing=SpikeRule(0.5)) == [
        "cleaned",
        "audit",
        "features",
    ]


def test_year_overwrite_preserves_other_partitions(spark, tmp_path):
    table_dir = tmp_path / "table"
    start_time = hours_after(-74)
    publishing.publish(
        readings(spark, {"A": [1, 2, 3, 4], "": [5]}, start_time),
        str(table_dir),
        str(tmp_path / "aside"),
    )
    mtimes_before = get_part_file_mtimes(table_dir / "year=2018")
    publishing.overwrite_year_partition(
        readings(spark, {"A": [9, 9, 9]}, start_time), str(table_dir), 2019
    )
    stored_df = publishing.read_published(spark, str(table_dir)).select(
        "year", "load_value"
    )
    assert sorted(stored_df.collect()) == [(2018, 1), (2018, 2), (2019, 9)]
    assert get_part_file_mtimes(table_dir / "year=2018") == mtimes_before
    assert spark.read.parquet(str(tmp_path / "aside")).count() == 1


def test_validation_writes_each_row_once_unmodified(spark, odd_tables, tmp_path):
    feed_df = tables.feed(spark, odd_tables)
    reason_counts = validate_and_split_feed(feed_df, str(tmp_path / "rows"))
    stored_df = spark.read.parquet(str(tmp_path / "rows"))
    assert (
        stored_df.count() == feed_df.count()
        and stored_df.select(feed_df.columns).exceptAll(feed_df).isEmpty()
    )
    assert reason_counts == dict(
        stored_df.selectExpr("explode(reasons)").groupBy("col").count().collect()
    )
    assert stored_df.filter("(verdict = 'passed') <> (size(reasons) = 0)").isEmpty()
