"""Test streaming jobs on synthetic rows, including recovery from a mid-batch interruption."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, max_by

from loadloom import cli
from loadloom.forecasting.day_ratios import DayRatios
from loadloom.operators.hourly import aggregate_hourly_loads
from loadloom.operators.readings import get_keyed_feed_rows, measurements
from loadloom.queries import streams, streams_sql
from loadloom.session import get_shared_dir, create_local_df
from loadloom.sources import files, tables
from loadloom.sources.replay import split_into_deliveries
from loadloom.streaming import arrivals
from loadloom.streaming import tables as live
from loadloom.streaming.forecasts import MODEL_DIR, LiveForecasts
from tests.comparing import assert_same_rows, run_sql
from tests.event_log import recorded_stages
from tests.made_up import column, synthetic_load, hours_after, readings

# Maps each job class to (source reader, reference SQL, getter for the last table a batch writes).
JOBS = {
    live.LatestReadings: (
        tables.feed,
        streams_sql.STREAM_INGEST_READINGS,
        lambda job: job.readings,
    ),
    live.DailyTotals: (
        tables.feed,
        streams_sql.STREAM_DAILY_TOTALS,
        lambda job: job.days,
    ),
    live.FeedSilences: (
        tables.feed,
        streams_sql.STREAM_FEED_SILENCES,
        lambda job: job.spells,
    ),
    live.ForecastErrors: (
        tables.feed,
        streams_sql.STREAM_FORECAST_ERRORS,
        lambda job: job.errors,
    ),
    live.LiveFeatures: (
        tables.history,
        streams_sql.STREAM_LOAD_FEATURES,
        lambda job: job.features.index.table,
    ),
    live.CorrectionsInForce: (
        tables.revisions,
        streams_sql.STREAM_APPLY_REVISIONS,
        lambda job: job.in_force,
    ),
    arrivals.LateRows: (
        tables.feed,
        streams_sql.STREAM_LATE_ROWS,
        lambda job: job.backlog.newest,
    ),
    arrivals.FaultAlerts: (
        tables.feed,
        streams_sql.STREAM_FAULT_ALERTS,
        lambda job: job.recent,
    ),
    arrivals.LiveCleaner: (
        tables.feed,
        streams_sql.STREAM_CLEAN_LOAD,
        lambda job: job.waiting,
    ),
}


def feed(spark, rows):
    """Build a single-series feed DataFrame from (row_id, hour, value) tuples."""
    feed_rows = [
        (row_id, str(hours_after(hour)), "A", value, None, None, None)
        for row_id, hour, value in rows
    ]
    return create_local_df(spark, feed_rows, tables.FEED_SCHEMA)


@pytest.mark.parametrize("job_type", JOBS)
def test_interrupted_and_replayed_batch_is_applied_exactly_once(
    spark, odd_tables, tmp_path, stopped_at, job_type
):
    read_source, statement, get_last_table = JOBS[job_type]
    source_df = read_source(spark, odd_tables)
    first_batch, second_batch = split_into_deliveries(
        source_df, source_df.columns[0], 2
    )
    job = job_type(spark, str(tmp_path))
    job.process(first_batch, 0)
    with stopped_at(get_last_table(job)):
        job.process(second_batch, 1)
    for _ in range(2):
        job_type(spark, str(tmp_path)).process(second_batch, 1)
    job.finish()
    assert_same_rows(job.read(), run_sql(statement, odd_tables))


def test_cleaned_rows_are_written_as_soon_as_they_are_final(spark, tmp_path):
    job = arrivals.LiveCleaner(spark, str(tmp_path), hours=3)
    job.process(feed(spark, [(n, n, 0 if 4 <= n < 9 else 100) for n in range(12)]), 0)
    assert column(job.read(), "row_id") == [0, 1, 2, 3]
    job.process(
        feed(
            spark, [(12, 1, 100), (13, 8.5, 106), *[(n, n, 100) for n in range(14, 18)]]
        ),
        1,
    )
    assert column(job.backlog.read(), "row_id") == [12]
    # Hour 10 stays buffered: its median window extends to hour 14, for which an on-time row can still arrive.
    assert column(job.read(), "row_id") == [*range(10), 13]
    assert column(job.read(), "load_value") == [
        100,
        100,
        100,
        100,
        101,
        102,
        103,
        104,
        105,
        100,
        106,
    ]
    job.finish()
    job.finish()
    assert job.read().count() == 17
    with pytest.raises(RuntimeError, match="finished"):
        job.process(feed(spark, [(18, 18, 100)]), 2)


def test_sensor_outage_has_constant_batch_cost_and_is_filled_on_recovery(
    spark, tmp_path, monkeypatch
):
    job = arrivals.LiveCleaner(spark, str(tmp_path), hours=3)
    rows_written = []
    job.process(feed(spark, [(n, n, 100 * (n < 5)) for n in range(100)]), 0)
    monkeypatch.setattr(
        files,
        "complete_subfolders",
        lambda *_: pytest.fail("A table's folder was listed."),
    )
    for batch_id in range(1, 4):
        with recorded_stages(spark) as stages:
            job.process(
                feed(
                    spark,
                    [(n, n, 0) for n in range(100 * batch_id, 100 * batch_id + 100)],
                ),
                batch_id,
            )
        rows_written.append(sum(stage.written for stage in stages))
    assert rows_written == [100 + 1] * 3
    job.process(feed(spark, [(n, n, 496) for n in range(400, 410)]), 4)
    assert column(job.read(), "load_value") == pytest.approx(
        [100] * 4 + list(range(100, 497)) + [496] * 3
    )


def test_streaming_forecasts_outperform_previous_day_baseline(spark, medium_tables):
    readings_df = measurements(get_keyed_feed_rows(tables.feed(spark, medium_tables)))
    actuals_df = readings_df.groupBy(
        "country_code", col("date_utc").alias("target_time")
    ).agg(max_by("load_value", "row_id"))
    forecasts_df = streams.stream_model_forecast(spark, medium_tables)
    assert (
        forecasts_df.select("row_id").distinct().count()
        == forecasts_df.dropna().count()
        == readings_df.count()
    )
    scored_df = forecasts_df.join(
        actuals_df.toDF("country_code", "target_time", "actual"),
        ["country_code", "target_time"],
    )
    error_exprs = [
        f"median(abs({name} / actual - 1))" for name in ("forecast", "baseline")
    ]
    forecast_error, baseline_error = scored_df.selectExpr(*error_exprs).first()
    assert forecast_error < 0.85 * baseline_error


def test_streaming_forecasts_apply_weekly_seasonality_to_unseen_series(spark, tmp_path):
    history_df = readings(
        spark, {"known": [synthetic_load(hours_after(n)) for n in range(24 * 21)]}
    )
    DayRatios.train(aggregate_hourly_loads(history_df), str(tmp_path / MODEL_DIR))
    for _ in range(2):
        job = LiveForecasts(spark, str(tmp_path))
        job.process(
            feed(
                spark,
                [(n, n, 3 * synthetic_load(hours_after(n))) for n in range(168)]
                + [(999, 0, 0)],
            ),
            0,
        )
    assert column(job.read(), "forecast") == pytest.approx(
        [3 * synthetic_load(hours_after(n + 24)) for n in range(168)]
    )


def test_stale_and_duplicate_revisions_do_not_override_latest_state(spark, tmp_path):
    def make_revisions_df(*rows):
        revision_rows = [
            (
                revision_id,
                code,
                hours_after(0),
                5.0,
                is_withdrawn,
                hours_after(hour),
                None,
            )
            for revision_id, code, is_withdrawn, hour in rows
        ]
        return create_local_df(spark, revision_rows, tables.REVISIONS_SCHEMA)

    job = live.CorrectionsInForce(spark, str(tmp_path))
    job.process(
        make_revisions_df((1, "A", True, 9), (2, "B", False, 9), (3, "", False, 9)), 0
    )
    job.process(
        make_revisions_df((4, "A", False, 8), (2, "B", False, 9), (5, "B", True, 8)), 1
    )
    assert job.read().select("country_code", "revision_id", "revisions").collect() == [
        ("B", 2, 2)
    ]
    assert column(job.quarantine.read(), "revision_id", "revision_id") == [3]


def test_stream_command_resumes_on_new_files_and_cleans_up_temp_dirs(spark, tmp_path):
    initial_temp_dirs = set(
        Path(get_shared_dir(spark).removeprefix("file:")).glob("loadloom-*")
    )
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    input_dir.mkdir()
    header = "row_id,DateUTC,CountryCode,Value,coverage_pct,source_note,received_at\n"
    csv_files = {
        "1.csv": "1,2019-01-01 00:00:00,A,5,,,\n2,soon,A,6,,,",
        "2.csv": "3,2019-01-01 00:00:00,A,7,,,",
    }
    for name, lines in csv_files.items():
        (input_dir / name).write_text(header + lines)
        cli.main(["stream", "latest-readings", str(input_dir), job_dir])
    job = live.LatestReadings(spark, job_dir)
    assert job.read().select("row_id", "load_value", "deliveries").collect() == [
        (3, 7.0, 2)
    ]
    assert job.quarantine.read().select("date_utc", "reason").collect() == [
        ("soon", "bad_time")
    ]
    assert (
        set(Path(get_shared_dir(spark).removeprefix("file:")).glob("loadloom-*"))
        == initial_temp_dirs
    )
