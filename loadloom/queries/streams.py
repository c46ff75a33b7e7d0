"""Queries that replay a table through a streaming job in arrival order and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from loadloom.forecasting.day_ratios import DayRatios
from loadloom.operators.hourly import aggregate_hourly_loads
from loadloom.series import ROW_ID_COL
from loadloom.session import create_scratch_dir
from loadloom.sources import tables
from loadloom.streaming.arrivals import FaultAlerts, LateRows, LiveCleaner
from loadloom.streaming.forecasts import MODEL_DIR, LiveForecasts
from loadloom.streaming.job import replay_table
from loadloom.streaming.tables import (
    CorrectionsInForce,
    DailyTotals,
    FeedSilences,
    ForecastErrors,
    LatestReadings,
    LiveFeatures,
)


def stream_ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed as CSV files, keeping the latest reading per country code and timestamp."""
    job = LatestReadings(spark, create_scratch_dir(spark, "latest"))
    return replay_table(job, tables.feed(spark, data_dir), ROW_ID_COL, as_csv=True)


def stream_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed's on-time rows as they arrive."""
    return replay_table(
        LiveCleaner(spark, create_scratch_dir(spark, "live-clean")),
        tables.feed(spark, data_dir),
        ROW_ID_COL,
    )


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that arrive too late for the streaming cleaner."""
    return replay_table(
        LateRows(spark, create_scratch_dir(spark, "late")),
        tables.feed(spark, data_dir),
        ROW_ID_COL,
    )


def stream_fault_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each dropout or spike in the feed as it arrives."""
    return replay_table(
        FaultAlerts(spark, create_scratch_dir(spark, "alerts")),
        tables.feed(spark, data_dir),
        ROW_ID_COL,
    )


def stream_load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute features for the history table as its readings arrive."""
    return replay_table(
        LiveFeatures(spark, create_scratch_dir(spark, "live-features")),
        tables.history(spark, data_dir),
        ROW_ID_COL,
    )


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily load statistics and missing-reading counts per series."""
    return replay_table(
        DailyTotals(spark, create_scratch_dir(spark, "totals")),
        tables.feed(spark, data_dir),
        ROW_ID_COL,
    )


def stream_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps in the feed during which a series had no valid readings."""
    return replay_table(
        FeedSilences(spark, create_scratch_dir(spark, "silences")),
        tables.feed(spark, data_dir),
        ROW_ID_COL,
    )


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily error metrics for the 24-hour seasonal naive forecast as the feed arrives."""
    return replay_table(
        ForecastErrors(spark, create_scratch_dir(spark, "errors")),
        tables.feed(spark, data_dir),
        ROW_ID_COL,
    )


def stream_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the history table and emit a day-ahead forecast for each incoming feed measurement."""
    job_dir = create_scratch_dir(spark, "live-forecasts")
    DayRatios.train(
        aggregate_hourly_loads(tables.history(spark, data_dir)),
        f"{job_dir}/{MODEL_DIR}",
    )
    return replay_table(
        LiveForecasts(spark, job_dir), tables.feed(spark, data_dir), ROW_ID_COL
    )


def stream_apply_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active corrections after applying all revision messages."""
    job = CorrectionsInForce(spark, create_scratch_dir(spark, "corrections"))
    return replay_table(job, tables.revisions(spark, data_dir), "revision_id")
