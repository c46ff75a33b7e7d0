"""Tests for the CLI commands that operate on Parquet tables, and for the query documentation."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loadloom import cli
from loadloom.queries import jobs_sql, quality_sql, shared_sql
from loadloom.queries.catalog import get_all_queries
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def run(spark, odd_tables, tmp_path):
    return lambda command: cli.main(
        [arg.format(data=odd_tables, work=tmp_path) for arg in command.split()]
    )


@pytest.mark.parametrize(
    ("command", "statement"),
    [
        ("query missing_hours {data}", quality_sql.MISSING_HOURS),
        (
            "merge {data}/load_revisions.parquet {work}/store --start-from {data}/load_history.parquet",
            jobs_sql.MERGE_REVISIONS,
        ),
        (
            "clean-delivery {data}/load_raw.parquet {work}/store",
            f"SELECT c.*, coverage_pct, source_note, received_at FROM ({jobs_sql.INCREMENTAL_CLEAN}) c "
            f"JOIN {shared_sql.FEED} USING (row_id)",
        ),
    ],
    ids=["query", "merge", "clean-delivery"],
)
def test_command_output_matches_reference_sql(
    run, odd_tables, tmp_path, command, statement
):
    run(command + " --output {work}/result")
    assert_same_rows(pq.read_table(tmp_path / "result"), run_sql(statement, odd_tables))


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("validate {data}/load_raw.parquet {work}/rows", "rows/verdict=quarantined"),
        (
            "publish {data}/load_history.parquet {work}/table {work}/aside",
            "table/year=2019",
        ),
        ("forecast {data}/load_history.parquet {work}/next", "next/forecasts"),
    ],
)
def test_commands_write_part_files_to_output_directories(
    run, tmp_path, command, written
):
    run(command)
    assert list((tmp_path / written).rglob("part-*"))


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name
        for name, query in get_all_queries().items()
        if f"| `{name}` | {query.__doc__} |" not in query_docs
    ] == []
