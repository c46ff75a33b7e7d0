"""Data quality reports for the feed, history, spreadsheet and revisions tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from loadloom.operators import revisions
from loadloom.operators.hourly import aggregate_hourly_loads
from loadloom.operators.readings import (
    parse_sheet,
    parse_feed_readings,
    filter_keyed_readings,
    get_keyed_feed_rows,
)
from loadloom.quality import (
    anomaly_scores,
    clipping,
    fault_backtest,
    regularity,
    repairs,
    runs,
    sketches,
    validation,
)
from loadloom.series import ROW_ID_COL
from loadloom.session import create_scratch_dir
from loadloom.sources import tables


def validate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed and return one row per rule violation of each quarantined row."""
    output_path = f"{create_scratch_dir(spark, 'validate')}/rows"
    validation.validate_and_split_feed(tables.feed(spark, data_dir), output_path)
    validated_df = spark.read.schema(
        "row_id bigint, reasons array<string>, verdict string"
    ).parquet(output_path)
    return validated_df.filter(col("verdict") == "quarantined").select(
        ROW_ID_COL, explode("reasons").alias("reason")
    )


def feature_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the spreadsheet rows that the feature job drops, by series and reason."""
    return regularity.feature_drop_reasons(parse_sheet(tables.sheet(spark, data_dir)))


def repair_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cause and repair method for each replaced feed value."""
    return repairs.get_repair_provenance(
        parse_feed_readings(tables.feed(spark, data_dir))
    )


def repair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much of the cleaned feed is imputed rather than measured, per series and year."""
    return repairs.summarize_repairs_by_year(
        parse_feed_readings(tables.feed(spark, data_dir))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed spikes flagged by each of nine combinations of median window size and threshold."""
    return repairs.sweep_thresholds(parse_feed_readings(tables.feed(spark, data_dir)))


def planted_fault_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject faults into the history and report detections, false positives and residual error by fault size and duration."""
    return fault_backtest.backtest_cleaning(
        aggregate_hourly_loads(tables.history(spark, data_dir))
    )


def surviving_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed anomalies that last too long for the five-row spike test to detect."""
    return repairs.surviving_bursts(parse_feed_readings(tables.feed(spark, data_dir)))


def outage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive zero or missing readings in the feed."""
    return runs.find_outages(get_keyed_feed_rows(tables.feed(spark, data_dir)))


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of hours for which a feed series has no rows."""
    return runs.missing_hours(get_keyed_feed_rows(tables.feed(spark, data_dir)))


def stuck_meter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more identical values in the feed."""
    return runs.find_stuck_meters(get_keyed_feed_rows(tables.feed(spark, data_dir)))


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's completeness and observed sampling interval per series and month."""
    return regularity.monthly_completeness(
        get_keyed_feed_rows(tables.feed(spark, data_dir))
    )


def duplicate_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate feed readings and flag those with conflicting values."""
    return regularity.find_duplicate_timestamps(
        get_keyed_feed_rows(tables.feed(spark, data_dir))
    )


def lag_misalignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the row-based lags that differ from their nominal time offset, per history series."""
    return regularity.lag_misalignment(
        filter_keyed_readings(tables.history(spark, data_dir))
    )


def approx_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate quantiles for each feed series."""
    return sketches.estimate_load_quantiles(tables.feed(spark, data_dir))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct series and series-hours in the feed, per month, per year and overall."""
    return sketches.estimate_feed_coverage(
        get_keyed_feed_rows(tables.feed(spark, data_dir))
    )


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed values that occur so often they are probably placeholders."""
    return sketches.find_frequent_values(tables.feed(spark, data_dir))


def sigma_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier-resistant baseline for each feed series and hour of day using sigma clipping."""
    return clipping.compute_clipped_baseline(
        get_keyed_feed_rows(tables.feed(spark, data_dir))
    )


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feed reading against the learned behaviour of its series."""
    return anomaly_scores.score_readings(
        get_keyed_feed_rows(tables.feed(spark, data_dir))
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each revised reading with its validity period (SCD Type 2)."""
    return revisions.build_version_history(
        tables.history(spark, data_dir), tables.revisions(spark, data_dir)
    )


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the impact of revisions on the history per series and month."""
    return revisions.summarize_monthly_impact(
        tables.history(spark, data_dir), tables.revisions(spark, data_dir)
    )
