"""Schemas and readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

BARE_FEED_SCHEMA = (
    "row_id bigint, date_utc string, country_code string, load_value double"
)
FEED_SCHEMA = f"{BARE_FEED_SCHEMA}, coverage_pct int, source_note string, received_at timestamp_ntz"
HISTORY_SCHEMA = (
    "row_id bigint, date_utc timestamp_ntz, country_code string, load_value double"
)
SHEET_SCHEMA = "row_id bigint, date_utc string, country_code string, load_value string, coverage_pct int, source_note string"
TYPED_SHEET_SCHEMA = f"{HISTORY_SCHEMA}, coverage_pct int, source_note string"
TYPED_FEED_SCHEMA = f"{TYPED_SHEET_SCHEMA}, received_at timestamp_ntz"
LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
REVISIONS_SCHEMA = (
    "revision_id bigint, country_code string, date_utc timestamp_ntz, load_value double, "
    "withdrawn boolean, issued_at timestamp_ntz, reason_text string"
)
AREAS_SCHEMA = "country_code string, area_name string, region_id bigint, time_zone string, calendar_code string"
HOLIDAYS_SCHEMA = "calendar_code string, holiday_date date, holiday_name string"


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed as delivered, with reading timestamps as strings."""
    return _read(spark, data_dir, "load_raw", FEED_SCHEMA)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed historical readings from earlier years."""
    return _read(spark, data_dir, "load_history", HISTORY_SCHEMA)


def sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the spreadsheet export, with timestamps and values as strings."""
    return _read(spark, data_dir, "load_sheet", SHEET_SCHEMA)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV deliveries, one row per line."""
    return _read(spark, data_dir, "load_csv_lines", LINES_SCHEMA)


def revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corrections to historical readings, which they reference by code and timestamp."""
    return _read(spark, data_dir, "load_revisions", REVISIONS_SCHEMA)


def areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the area dimension table, with each area's region, time zone and holiday calendar."""
    return _read(spark, data_dir, "grid_areas", AREAS_SCHEMA)


def read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the local holiday dates of each calendar."""
    return _read(spark, data_dir, "holiday_dates", HOLIDAYS_SCHEMA)
