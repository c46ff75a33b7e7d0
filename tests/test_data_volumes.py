"""Tests for the jobs' shuffle volume, bytes written and temporary file cleanup."""

import pytest
from pyspark.sql.functions import col, expr, isnotnull, lit

from loadloom.operators.blocks import NEXT_ANCHOR_COL, PREV_ANCHOR_COL
from loadloom.operators.features import build_features
from loadloom.operators.repair import add_repair_columns
from loadloom.operators.revisions import latest_readings
from loadloom.plans.incremental import RevisedFeatures
from loadloom.plans.stages import run_stages
from loadloom.queries import (
    analytics,
    analytics_sql,
    jobs,
    jobs_sql,
    quality,
    steps,
    steps_sql,
    streams,
    streams_sql,
)
from loadloom.session import BLOCK_ROWS, BROADCAST_ROWS
from loadloom.sources import deliveries, files, inbox, tables
from loadloom.sources.csv_files import write_csv
from tests.comparing import assert_same_rows, run_sql
from tests.event_log import Stage, recorded_stages

ROWS = 20_000


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Directory with synthetic feed and history tables for two hourly series, including dropouts and spikes."""
    tables_dir = str(tmp_path_factory.mktemp("tables"))
    history_df = spark.range(ROWS, numPartitions=2).selectExpr(
        "id AS row_id",
        "timestampadd(HOUR, id DIV 2, TIMESTAMP_NTZ '2019-01-01') AS date_utc",
        "IF(id % 2 = 0, 'A', 'B') AS country_code",
        "(CASE WHEN id % 97 = 0 THEN 0 WHEN id % 101 = 0 THEN 900 ELSE 100 + id % 7 END)::DOUBLE AS load_value",
    )
    history_df.write.parquet(f"{tables_dir}/load_history.parquet")
    received_at = expr("date_utc + INTERVAL 3 HOURS")
    feed_df = history_df.withColumns(
        {"coverage_pct": lit(99), "source_note": lit("x"), "received_at": received_at}
    )
    feed_df.withColumn("date_utc", col("date_utc").cast("string")).write.parquet(
        f"{tables_dir}/load_raw.parquet"
    )
    return tables_dir


@pytest.fixture
def stages_of(spark, data_dir, with_settings):
    """Run a query with its series split into blocks, check it against the reference SQL, and return its Spark stages."""
    with_settings({BLOCK_ROWS.name: 2_500, "spark.sql.autoBroadcastJoinThreshold": -1})

    def run_query(query, reference_sql: str) -> list[Stage]:
        with recorded_stages(spark) as stages:
            result = query(spark, data_dir).toArrow()
        assert_same_rows(result, run_sql(reference_sql, data_dir))
        return stages

    return run_query


def bytes_written_per_row(stages: list[Stage]) -> float:
    return sum(stage.written_bytes for stage in stages) / ROWS


def shuffles_per_row(stages: list[Stage]) -> float:
    return sum(stage.shuffled for stage in stages) / ROWS


def test_run_all_stages_writes_compressed_files(stages_of):
    assert (
        bytes_written_per_row(stages_of(jobs.run_all_stages, jobs_sql.RUN_ALL_STAGES))
        < 250
    )


def test_run_stages_removes_temporary_tables(spark, data_dir, tmp_path, monkeypatch):
    write_csv(
        tables.feed(spark, data_dir).filter("row_id < 100"), str(tmp_path / "raw")
    )
    temp_dirs = []
    make_temp_dir = files.make_temporary_folder
    monkeypatch.setattr(
        files,
        "make_temporary_folder",
        lambda _, folder: temp_dirs.append(folder) or make_temp_dir(spark, folder),
    )
    run_stages(spark, str(tmp_path / "raw"), str(tmp_path / "run"))
    assert temp_dirs and not any(files.exists(spark, folder) for folder in temp_dirs)


def test_clean_then_audit_writes_compact_staging_files(stages_of):
    assert (
        bytes_written_per_row(
            stages_of(jobs.clean_then_audit, jobs_sql.CLEAN_THEN_AUDIT)
        )
        < 50
    )


def test_point_in_time_features_shuffles_feed_twice(stages_of):
    assert (
        shuffles_per_row(
            stages_of(
                analytics.point_in_time_features, analytics_sql.POINT_IN_TIME_FEATURES
            )
        )
        < 2.3
    )


def test_extra_column_headers_are_resolved_per_file_not_per_line(
    spark, tmp_path, monkeypatch, capsys
):
    (tmp_path / "a.csv").write_text(
        'Note,DateUTC,CountryCode,Value,Note,Gap\n"a,b",2019-01-01 00:00:00,A,5,c,NA'
    )
    original_stage = deliveries.stage
    monkeypatch.setattr(
        deliveries,
        "stage",
        lambda df, label, **kwargs: df.explain() or original_stage(df, label, **kwargs),
    )
    parsed = deliveries.parse_files(spark, str(tmp_path), with_cells=True)
    assert "array_position" not in capsys.readouterr().out
    assert parsed.accepted.first().cells == {"Note": "a,b"}


def test_clean_load_writes_compressed_files(stages_of):
    assert bytes_written_per_row(stages_of(jobs.clean_load, jobs_sql.CLEAN_LOAD)) < 40


def test_reading_ingested_table_shuffles_only_keys_from_latest_commit(stages_of):
    assert (
        shuffles_per_row(
            stages_of(
                streams.stream_ingest_readings, streams_sql.STREAM_INGEST_READINGS
            )
        )
        < 3.5
    )


def test_read_batch_files_casts_each_field_once(spark, tmp_path, monkeypatch, capsys):
    (tmp_path / "a.csv").write_text(
        "row_id,DateUTC,CountryCode,Value\n1,2019-01-01 00:00:00,A,5.5"
    )
    monkeypatch.setattr(inbox, "stage", lambda df, *_, **__: df)
    batch_df = inbox.read_batch_files(
        spark, [str(tmp_path)], tables.BARE_FEED_SCHEMA, 0
    )
    batch_df.explain()
    assert capsys.readouterr().out.count("as double)") == 1
    assert batch_df.collect() == [(1, "2019-01-01 00:00:00", "A", 5.5, {}, None)]


def test_raw_to_features_writes_compressed_files(stages_of):
    assert (
        bytes_written_per_row(stages_of(jobs.raw_to_features, jobs_sql.RAW_TO_FEATURES))
        < 50
    )


def test_anomaly_scoring_without_broadcast_shuffles_feed_twice(
    spark, data_dir, with_settings
):
    with_settings({BROADCAST_ROWS.name: 5, "spark.sql.autoBroadcastJoinThreshold": -1})
    with recorded_stages(spark) as stages:
        scored_rows = quality.learned_anomaly_scores(spark, data_dir).collect()
    faulty_ids = {
        row_id for row_id in range(ROWS) if row_id % 97 == 0 or row_id % 101 == 0
    }
    assert (
        len(scored_rows) == ROWS
        and {row.row_id for row in scored_rows if row.is_anomaly} == faulty_ids
    )
    assert shuffles_per_row(stages) < 2.3


def test_repair_stages_anchors_only_for_replaced_rows(spark, data_dir, stages_of):
    staged_df = spark.read.parquet(
        *add_repair_columns(tables.history(spark, data_dir)).inputFiles()
    )
    fault_count = sum(row_id % 97 == 0 or row_id % 101 == 0 for row_id in range(ROWS))
    assert (
        staged_df.filter(
            isnotnull(PREV_ANCHOR_COL) | isnotnull(NEXT_ANCHOR_COL)
        ).count()
        == fault_count
    )
    assert (
        bytes_written_per_row(
            stages_of(steps.repair_until_stable, steps_sql.REPAIR_UNTIL_STABLE)
        )
        < 20
    )


def test_features_for_new_weeks_are_written_without_diffing(stages_of):
    assert (
        shuffles_per_row(
            stages_of(streams.stream_load_features, streams_sql.STREAM_LOAD_FEATURES)
        )
        < 4.8
    )


def test_latest_readings_avoids_map_side_aggregation_and_sort(spark, data_dir, capsys):
    history_df = tables.history(spark, data_dir)
    resent_df = history_df.withColumns(
        {"row_id": col("row_id") + ROWS, "load_value": lit(1.0)}
    )
    latest_df = latest_readings(history_df.union(resent_df))
    latest_df.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan and "Sort" not in pre_shuffle_plan
    assert_same_rows(latest_df.select(resent_df.columns), resent_df)


def test_incremental_clean_identifies_new_rows_without_shuffling_them(stages_of):
    assert (
        shuffles_per_row(stages_of(jobs.incremental_clean, jobs_sql.INCREMENTAL_CLEAN))
        < 3.7
    )


def test_revisions_across_most_weeks_shuffle_only_affected_days(
    spark, data_dir, tmp_path, with_settings
):
    with_settings({BROADCAST_ROWS.name: 50, "spark.sql.autoBroadcastJoinThreshold": -1})
    history_df = tables.history(spark, data_dir)
    revisions_df = history_df.filter("row_id % 401 = 0").selectExpr(
        *[
            "row_id AS revision_id",
            "country_code",
            "date_utc",
            "load_value + 1 AS load_value",
        ],
        *[
            "row_id % 3 = 0 AS withdrawn",
            "date_utc AS issued_at",
            "'made up' AS reason_text",
        ],
    )
    store = RevisedFeatures(spark, str(tmp_path))
    # Some revisions are inserts. In the downsampled range, the 24 rows following a revision span several weeks.
    store.start(
        history_df.filter(
            "row_id % 2005 > 0 AND (row_id NOT BETWEEN 4000 AND 6000 OR row_id % 31 = 0)"
        )
    )
    with recorded_stages(spark) as merge_stages:
        store.merge(revisions_df)
    with recorded_stages(spark) as read_stages:
        refreshed_features = store.features.read().toArrow()
    rebuilt_df = build_features(
        store.read().drop("revision_id"), series=store.features.series
    )
    assert_same_rows(
        refreshed_features, rebuilt_df.select(store.features.table.columns)
    )
    assert shuffles_per_row(merge_stages) < 2 and shuffles_per_row(read_stages) < 0.5
