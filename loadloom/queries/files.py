"""Queries that read and write CSV files and parse their string fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadloom.functions.text import any_iso_time
from loadloom.operators.readings import parse_sheet
from loadloom.plans.ingestion import DeliveryStore, scan_deliveries
from loadloom.series import CODE_COL, ROW_ID_COL, TIME_COL, VALUE_COL
from loadloom.session import create_scratch_dir
from loadloom.sources import deliveries, tables
from loadloom.sources.csv_files import CsvFormat, read_csv
from loadloom.sources.replay import export_csv, export_lines, restore_line_numbers


def scan_csv_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered comma-separated files, parsing each with its own header."""
    return _scan(spark, data_dir, ",")


def scan_csv_semicolon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered semicolon-separated (spreadsheet-style) files, parsing each with its own header."""
    return _scan(spark, data_dir, ";")


def ingest_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest delivered files of both CSV dialects into one table and return the per-file ingestion log."""
    scratch_dir = create_scratch_dir(spark, "ingest")
    export_lines(tables.read_csv_lines(spark, data_dir), f"{scratch_dir}/inbox")
    return DeliveryStore(spark, f"{scratch_dir}/store").ingest(f"{scratch_dir}/inbox")


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file to reveal schema drift."""
    return deliveries.infer_column_types(tables.read_csv_lines(spark, data_dir))


def source_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered data line with its per-file and global row index."""
    return deliveries.index_lines(tables.read_csv_lines(spark, data_dir))


def sink_csv_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as comma-separated CSV and read it back."""
    return _csv_round_trip(spark, data_dir, ",")


def sink_csv_semicolon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as semicolon-separated CSV with decimal points and read it back."""
    return _csv_round_trip(spark, data_dir, ";")


def normalize_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp and value of each spreadsheet row, flagging parse failures."""
    return parse_sheet(tables.sheet(spark, data_dir)).select(
        ROW_ID_COL, CODE_COL, TIME_COL, VALUE_COL, "bad_time", "bad_value"
    )


def timestamps_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse feed timestamps as ISO 8601 of any precision and convert to UTC. Other strings become null."""
    return tables.feed(spark, data_dir).select(
        ROW_ID_COL, any_iso_time(col(TIME_COL)).alias(TIME_COL)
    )


def timestamps_day_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse spreadsheet timestamps in day-first format."""
    return normalize_sheet(spark, data_dir).select(ROW_ID_COL, TIME_COL, "bad_time")


def repair_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse spreadsheet values, treating the last dot as the decimal point."""
    return normalize_sheet(spark, data_dir).select(ROW_ID_COL, VALUE_COL, "bad_value")


def _scan(spark: SparkSession, data_dir: str, separator: str) -> DataFrame:
    scratch_dir = create_scratch_dir(spark, "scan")
    lines_df = tables.read_csv_lines(spark, data_dir)
    export_lines(lines_df, f"{scratch_dir}/inbox")
    return restore_line_numbers(
        scan_deliveries(
            spark, f"{scratch_dir}/inbox", separator, f"{scratch_dir}/rejected"
        ),
        lines_df,
    )


def _csv_round_trip(spark: SparkSession, data_dir: str, separator: str) -> DataFrame:
    path = f"{create_scratch_dir(spark, 'export')}/readings"
    csv_format = export_csv(tables.history(spark, data_dir), path, CsvFormat(separator))
    return read_csv(spark, path, tables.HISTORY_SCHEMA, csv_format)
