"""Feature engineering jobs, and the spreadsheet-style CSV export that ``build_feature_files`` reads."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from loadloom.functions.text import format_day_first
from loadloom.functions.values import finite_or_null
from loadloom.operators.features import (
    DEFAULT_HISTORY_CONFIG,
    History,
    build_features,
    clean_and_build_features,
)
from loadloom.operators.ordering import sort_single_pass
from loadloom.operators.spikes import CLEANING_RULE, SpikeRule
from loadloom.series import CODE_COL, TIME_COL, VALUE_COL
from loadloom.session import scratch_scope
from loadloom.sources import files
from loadloom.sources.csv_files import (
    DEFAULT_CSV_FORMAT,
    COLUMN_TO_HEADER,
    SHEET_CSV_FORMAT,
    STORED_CSV_FORMAT,
    CsvFormat,
    CsvScanResult,
    scan_readings,
    write_csv,
)

log = logging.getLogger(__name__)

# Maps calendar feature column names to CSV headers.
CALENDAR_HEADERS = {
    "hour": "Hour",
    "day_of_week": "DayOfWeek",
    "month": "Month",
    "is_weekend": "IsWeekend",
}


@dataclass(frozen=True)
class FeatureReport:
    rows: int
    rejected: int


def get_feature_headers(history: History = DEFAULT_HISTORY_CONFIG) -> dict[str, str]:
    """Return the mapping from feature table column names to CSV headers."""
    lag_headers = {
        name: f"Load_Lag_{lag}h" for name, lag in history.lag_columns.items()
    }
    return {
        **COLUMN_TO_HEADER,
        **CALENDAR_HEADERS,
        **lag_headers,
        history.mean_column: f"Rolling_Mean_{history.mean_rows}h",
    }


@scratch_scope()
def build_feature_files(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    history: History = DEFAULT_HISTORY_CONFIG,
    form: CsvFormat = SHEET_CSV_FORMAT,
) -> FeatureReport:
    """Add features to the readings in ``source`` and overwrite ``target`` with the complete rows, sorted by timestamp."""
    files.require_disjoint_paths(spark, source, target, quarantine)
    scan = scan_readings(spark, source, form)
    features_df = build_features(
        _drop_existing_features(scan, history), history, scan.series
    )
    return _write(features_df, scan, history, target, quarantine, form.compression)


@scratch_scope()
def clean_into_feature_files(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    rule: SpikeRule = CLEANING_RULE,
    history: History = DEFAULT_HISTORY_CONFIG,
    form: CsvFormat = DEFAULT_CSV_FORMAT,
) -> FeatureReport:
    """Clean raw readings and add features in one run, without an intermediate file."""
    files.require_disjoint_paths(spark, source, target, quarantine)
    scan = scan_readings(spark, source, form)
    features_df = clean_and_build_features(
        _drop_existing_features(scan, history), rule, history, scan.series
    )
    return _write(features_df, scan, history, target, quarantine, form.compression)


def write_sheet(readings_df: DataFrame, target: str) -> None:
    """Overwrite ``target`` with typed readings in the spreadsheet CSV format that ``build_feature_files`` reads."""
    write_csv(
        readings_df.withColumns(
            {
                TIME_COL: format_day_first(col(TIME_COL)),
                VALUE_COL: finite_or_null(col(VALUE_COL)),
            }
        ),
        target,
        ";",
    )


def convert_to_sheet_files(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    form: CsvFormat = STORED_CSV_FORMAT,
) -> int:
    """Convert CSV readings, such as cleaned output, with ``write_sheet``. Return the number of rejected rows."""
    files.require_disjoint_paths(spark, source, target, quarantine)
    scan = scan_readings(spark, source, form)
    write_sheet(scan.readings, target)
    scan.quarantine(quarantine)
    return scan.rejected_count


def _drop_existing_features(scan: CsvScanResult, history: History) -> DataFrame:
    """Drop feature columns left in the input by a previous run so they can be recomputed."""
    return scan.readings.drop(
        *set(get_feature_headers(history).values()).intersection(scan.readings.columns)
    )


def _write(
    features_df: DataFrame,
    scan: CsvScanResult,
    history: History,
    target: str,
    quarantine: str,
    compression: str,
) -> FeatureReport:
    scan.quarantine(quarantine)
    observation = Observation()
    sort_cols = [col(name) for name in (TIME_COL, CODE_COL, scan.series.tiebreak)]
    sorted_df = sort_single_pass(
        features_df, sort_cols, scan.readings, scan.count
    ).observe(observation, count("*").alias("rows"))
    write_csv(sorted_df, target, ";", get_feature_headers(history), compression)
    report = FeatureReport(observation.get["rows"], scan.rejected_count)
    log.info("Wrote features to %s: %s", target, report)
    return report
