"""Test stored tables and the jobs that update them, including interruptions and retries. All rows are synthetic."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import col, expr, isnull
from pyspark.sql.types import StructType

from loadloom.operators.features import build_features
from loadloom.operators.repair import repair_readings
from loadloom.plans.incremental import IncrementalCleaner, RevisedFeatures
from loadloom.plans.ingestion import DeliveryStore
from loadloom.plans.revising import RevisedReadings
from loadloom.queries import jobs_sql
from loadloom.series import SeriesSpec
from loadloom.session import create_local_df
from loadloom.sources import files, stored_table, tables
from loadloom.sources.stored_table import Selection, StoredTable
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import hours_after, readings

SCHEMA = "key int, day date, value string"
MAY, JUNE = date(2019, 5, 2), date(2019, 6, 2)


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    table = StoredTable(
        spark, str(tmp_path / "table [1]"), SCHEMA, ("key",), dated_by="day"
    )
    table.upsert(
        create_local_df(spark, [(1, MAY, "a"), (2, JUNE, "b"), (3, None, "c")], SCHEMA)
    )
    table.upsert(
        create_local_df(spark, [(1, MAY, "new"), (2, JUNE, None)], SCHEMA),
        delete=isnull("value"),
    )
    return table


def read_last_commit(spark, table: StoredTable):
    return spark.read.schema(table.schema).parquet(
        f"{table.path}/commit={table.next_number() - 1:010d}-*"
    )


def test_read_returns_latest_row_per_key(table):
    assert sorted(table.read().collect()) == [(1, MAY, "new"), (3, None, "c")]
    assert table.read(before=1).count() == 3
    assert table.read(before=0).count() == 0


def test_read_with_selection_returns_only_selected_keys(spark, table):
    selection = Selection.of(
        create_local_df(spark, [(1, MAY), (2, JUNE)], "key int, on date"),
        ["key"],
        col("on"),
    )
    assert table.read(selection).collect() == [(1, MAY, "new", MAY)]


def test_replayed_and_incomplete_commits_are_ignored(spark, table, tmp_path):
    table.upsert(create_local_df(spark, [(1, MAY, "replayed")], SCHEMA), number=1)
    incomplete_dir = (
        tmp_path
        / "table [1]"
        / "commit=0000000002-0000000002-00000000"
        / "stored_month=2019-05"
    )
    incomplete_dir.mkdir(parents=True)
    (incomplete_dir / "part-00000.parquet").write_text("cut off")
    assert sorted(row.value for row in table.read().collect()) == ["c", "new"]
    table.upsert(create_local_df(spark, [(1, MAY, "retried")], SCHEMA), number=2)
    assert sorted(row.value for row in table.read().collect()) == ["c", "retried"]


def test_compaction_preserves_rows_and_limits_commits_read(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_COMMITS", 2)
    table, rng, expected = (
        StoredTable(spark, str(tmp_path), SCHEMA, ("key",)),
        random.Random(0),
        {},
    )
    for commit_number in range(12):
        previous_rows = sorted(row for row in expected.values() if row[2])
        changes = {
            key: (key, MAY, rng.choice([None, str(commit_number)]))
            for key in rng.sample(range(12), 4)
        }
        table.upsert(
            create_local_df(spark, list(changes.values()), SCHEMA),
            delete=isnull("value"),
        )
        expected |= changes
        assert sorted(table.read().collect()) == sorted(
            row for row in expected.values() if row[2]
        )
        assert len({path.split("/")[-2] for path in table.read().inputFiles()}) <= 2
    assert sorted(table.read(before=11).collect()) == previous_rows


def test_table_directory_is_listed_only_after_interrupted_write(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    list_calls = []
    original_list = files.complete_subfolders
    table.upsert(spark.range(1, numPartitions=1))
    monkeypatch.setattr(
        files,
        "complete_subfolders",
        lambda *args: list_calls.append(args) or original_list(*args),
    )
    for commit_number in range(1, 50):
        table.read(before=commit_number)
        table.upsert(spark.range(1, numPartitions=1), commit_number)
    assert (table.read().count(), table.read(before=49).count(), list_calls) == (
        50,
        49,
        [],
    )
    (tmp_path / "_manifest.json").write_text("")
    assert table.read().count() == 50 and list_calls


def test_merges_are_order_independent_and_idempotent(spark, odd_tables, tmp_path):
    store = RevisedReadings(spark, str(tmp_path))
    revisions_df = tables.revisions(spark, odd_tables)
    store.start(tables.history(spark, odd_tables))
    store.merge(revisions_df.filter("revision_id > 200"))
    store.merge(revisions_df.filter("revision_id < 250"))
    store.start(tables.history(spark, odd_tables))
    store.merge(revisions_df)
    assert read_last_commit(spark, store.table).isEmpty()
    assert_same_rows(store.read(), run_sql(jobs_sql.MERGE_REVISIONS, odd_tables))
    missing_key_df = revisions_df.filter(
        "date_utc IS NULL OR coalesce(country_code, '') = ''"
    )
    assert store.quarantine.read().count() == missing_key_df.distinct().count() > 0


def test_late_rows_correct_multi_week_gap(spark, tmp_path, stopped_at):
    rng = random.Random(1)
    values = [rng.choice([0, 0, 0, None, 100, 110, 400, 1000]) for _ in range(400)]
    readings_df = readings(spark, {"sparse": values}).withColumn(
        "date_utc", expr("date_utc + row_id * INTERVAL 4 DAYS")
    )
    feed_df = readings_df.withColumn("date_utc", col("date_utc").cast("string")).to(
        StructType.fromDDL(tables.FEED_SCHEMA)
    )
    cleaner = IncrementalCleaner(spark, str(tmp_path))
    cleaner.apply(feed_df.filter("row_id % 45 > 1"))
    with stopped_at(cleaner.index.table):
        cleaner.apply(feed_df.filter("row_id % 45 = 0"))
    cleaner.apply(feed_df.filter("row_id % 45 = 0"))
    assert read_last_commit(spark, cleaner.table).isEmpty()
    cleaner.apply(feed_df.filter("row_id % 45 = 1"))
    assert read_last_commit(spark, cleaner.table).count() < 200
    expected_df = repair_readings(readings_df, flag="was_spike").select(
        "row_id", "country_code", "date_utc", "load_value", "was_spike"
    )
    assert_same_rows(cleaner.read(), expected_df)


def test_withdrawal_rewrites_only_affected_features(spark, tmp_path):
    readings_df = readings(spark, {"A": range(1, 2_000)})
    withdrawal_df = create_local_df(
        spark,
        [(1, "A", hours_after(1_070), None, True, None, None)],
        tables.REVISIONS_SCHEMA,
    )
    store = RevisedFeatures(spark, str(tmp_path))
    store.start(readings_df)
    assert store.features.index.around(withdrawal_df, (0, 24), (24, 0)).lookup.size == 3
    store.merge(withdrawal_df)
    assert read_last_commit(spark, store.features.table).count() == 1 + 24
    store.merge(withdrawal_df)
    assert read_last_commit(spark, store.features.table).isEmpty()
    expected_df = build_features(
        readings_df.filter("row_id <> 1070"), series=SeriesSpec(tiebreak=None)
    )
    assert_same_rows(
        store.features.read(), expected_df.select(store.features.table.columns)
    )


def test_each_file_is_ingested_exactly_once(spark, tmp_path, stopped_at):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a [1].csv").write_text(
        "Value,CountryCode,DateUTC\r\n\r\n5,A,2019-01-01 00:00:00\r\nfive,A,\r\n"
    )
    store = DeliveryStore(spark, str(tmp_path / "store"))
    with stopped_at(store.ledger):
        store.ingest(str(input_dir))
    (input_dir / "b.csv").write_text(
        "DateUTC;CountryCode;Value\n2.1.2019 0:00;B;1.000.5"
    )
    store.ingest(str(input_dir), per_commit=1)
    ledger_df = store.ingest(str(input_dir)).select(
        "file_name", "separator", "accepted", "rejected"
    )
    assert sorted(ledger_df.collect()) == [
        ("a [1].csv", ",", 1, 1),
        ("b.csv", ";", 1, 0),
    ]
    loaded_df = store.readings.read().select("file_name", "line_no", "load_value")
    assert sorted(loaded_df.collect()) == [("a [1].csv", 3, 5.0), ("b.csv", 2, 1000.5)]
    assert store.rejected.read().collect() == [("a [1].csv", 4, "five,A,", "bad_value")]
