"""Replay archived tables as job input files and deliveries, for backfills."""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, percentile_approx

from loadloom.operators.positions import add_group_row_index
from loadloom.sources.csv_files import DEFAULT_CSV_FORMAT, CsvFormat, write_csv
from loadloom.sources.deliveries import (
    FILE_NAME_COL,
    LINE_TEXT_COL,
    LINE_NO_COL,
    PARTS_DIR,
)

DEFAULT_DELIVERY_COUNT = 3


def export_csv(
    df: DataFrame, path: str, csv_format: CsvFormat = DEFAULT_CSV_FORMAT
) -> CsvFormat:
    """Write ``df`` as CSV and return a copy of ``csv_format`` that declares its schema."""
    write_csv(df, path, csv_format.separator, compression=csv_format.compression)
    return replace(csv_format, schema=df.schema.toNullable().toDDL())


def export_lines(lines_df: DataFrame, inbox: str) -> None:
    """Write archived lines back as deliveries. Large files are written as multiple parts by separate tasks."""
    sorted_df = lines_df.withColumnRenamed(FILE_NAME_COL, PARTS_DIR).orderBy(
        PARTS_DIR, LINE_NO_COL
    )
    sorted_df.select(PARTS_DIR, LINE_TEXT_COL).write.partitionBy(PARTS_DIR).text(inbox)


def restore_line_numbers(df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Restore the archived line numbers, which may be non-consecutive, on rows read from ``export_lines`` output."""
    indexed_df = add_group_row_index(
        lines_df.select(FILE_NAME_COL, LINE_NO_COL),
        [FILE_NAME_COL],
        [LINE_NO_COL],
        "index",
    )
    line_mapping_df = indexed_df.select(
        FILE_NAME_COL,
        (col("index") + 1).alias(LINE_NO_COL),
        col(LINE_NO_COL).alias("archived"),
    )
    joined_df = df.join(
        line_mapping_df.filter(col("archived") != col(LINE_NO_COL)),
        [FILE_NAME_COL, LINE_NO_COL],
        "left",
    )
    return joined_df.withColumn(LINE_NO_COL, coalesce("archived", LINE_NO_COL)).drop(
        "archived"
    )


def split_into_deliveries(
    df: DataFrame, arrival_col: str, count: int = DEFAULT_DELIVERY_COUNT
) -> Iterator[DataFrame]:
    """Split ``df`` into ``count`` deliveries of similar size, in ascending ``arrival_col`` order."""
    quantiles = [i / count for i in range(1, count)]
    upper_bounds = (
        df.agg(percentile_approx(arrival_col, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    is_delivered = lit(False)
    for upper_bound in upper_bounds or []:
        yield df.filter(~is_delivered & (col(arrival_col) <= upper_bound))
        is_delivered = col(arrival_col) <= upper_bound
    yield df.filter(~is_delivered)
