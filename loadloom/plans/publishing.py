"""A Parquet table of readings, partitioned by year so that each year can be read or overwritten separately."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from loadloom.functions.values import is_measured
from loadloom.operators.readings import has_key, filter_keyed_readings
from loadloom.series import CODE_COL, ROW_ID_COL, TIME_COL, VALUE_COL
from loadloom.sources import files
from loadloom.sources.tables import HISTORY_SCHEMA


def publish(readings: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Overwrite every year partition present in ``readings``; rows with no code or time go to ``quarantine_path``."""
    files.create_overwrite_writer(
        readings.filter(~has_key()).hint("rebalance"), quarantine_path
    ).parquet(quarantine_path)
    _write_year_partitions(filter_keyed_readings(readings), table_path)


def overwrite_year_partition(readings: DataFrame, table_path: str, year: int) -> None:
    """Overwrite the ``year`` partition with that year's rows from ``readings``."""
    _write_year_partitions(
        filter_keyed_readings(readings).filter(F.year(TIME_COL) == year), table_path
    )


def read_published(
    spark: SparkSession, table_path: str, schema: str = HISTORY_SCHEMA
) -> DataFrame:
    """Read the published readings with their ``year`` column. Filtering on it enables partition pruning."""
    return spark.read.schema(f"{schema}, year int").parquet(table_path)


def summarize_published(published_df: DataFrame) -> DataFrame:
    """Return the row count, valid count and time range per year and code."""
    return published_df.groupBy("year", CODE_COL).agg(
        count("*").alias("row_count"),
        count_if(is_measured(col(VALUE_COL))).alias("valid_count"),
        F.min(TIME_COL).alias("first_time"),
        F.max(TIME_COL).alias("last_time"),
    )


def _write_year_partitions(readings: DataFrame, table_path: str) -> None:
    sorted_df = readings.withColumn("year", F.year(TIME_COL)).orderBy(
        "year", CODE_COL, TIME_COL, ROW_ID_COL
    )
    sorted_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("year").parquet(table_path)
