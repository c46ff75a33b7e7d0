"""Consecutive row indexes, computed without moving all rows into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
)

from loadloom.operators.blocks import POSITION_COL, Blocks
from loadloom.operators.lookup import lookup_join
from loadloom.session import materialize_with_metrics

PATH_COL = "_path"
# Columns that define the row order within one file.
SCAN_ORDER_COLS = ("_split_start", "_scan_id")
_SPLIT_KEYS = [PATH_COL, "_split_start"]


def add_group_row_index(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], index_col: str
) -> DataFrame:
    """Add each row's 0-based index within its ``keys`` group."""
    return _number(df, Blocks.of(df, keys, order), index_col)


def add_global_row_index(
    df: DataFrame, order: Sequence[str], index_col: str
) -> DataFrame:
    """Add each row's 0-based index within the whole table."""
    return _number(*_split_table_into_blocks(df, [], order), index_col).drop("_table")


def add_cumulative_offsets(
    df: DataFrame, order: Sequence[str], size_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``offset``, the sum of ``size_col`` over the preceding rows in ``order``, per ``within`` group."""
    df, blocks = _split_table_into_blocks(df, within, order)
    return Blocks.release(blocks.with_earlier_sum(df, "offset", col(size_col))).drop(
        "_table"
    )


def tag_scan(scan: DataFrame) -> DataFrame:
    """Add columns identifying each row's file split and its order within it. Apply directly to a file scan."""
    return scan.withColumns(
        {
            PATH_COL: col("_metadata.file_path"),
            "_split_start": col("_metadata.file_block_start"),
            "_scan_id": monotonically_increasing_id(),
        }
    )


def add_scan_row_index(
    tagged_df: DataFrame, index_col: str, within: Mapping[str, Column] | None = None
) -> DataFrame:
    """Replace the columns added by ``tag_scan`` with a 0-based row index, ordering files by name.

    ``within`` adds columns derived from ``PATH_COL`` and restarts the index for each group they define.
    Scan ids are consecutive within a split, so a count per split is enough and the rows are never sorted.
    The input must be materialized, since another scan might assign different ids.
    """
    within = dict(within or {})
    splits = tagged_df.groupBy(*_SPLIT_KEYS).agg(
        count("*").alias("rows"), F.min("_scan_id").alias("first_id")
    )
    splits = splits.withColumns({**within, "name": path_sort_key(col(PATH_COL))})
    splits = add_cumulative_offsets(
        splits, ["name", *_SPLIT_KEYS], "rows", list(within)
    )
    split_offsets = splits.select(
        *_SPLIT_KEYS, *within, (col("offset") - col("first_id")).alias("_shift")
    )
    indexed_df = lookup_join(tagged_df, split_offsets, _SPLIT_KEYS).withColumn(
        index_col, col("_scan_id") + col("_shift")
    )
    return indexed_df.drop(*_SPLIT_KEYS, "_scan_id", "_shift")


def path_sort_key(path: Column) -> Column:
    """Zero-pad the part number in a file path so that part files sort numerically.

    Spark pads part numbers to only five digits, which would sort part 100000 before part 99999.
    """
    part_number_pattern = r"(?<=/part-)\d+(?=-[^/]*\z)"
    return regexp_replace(
        path,
        lit(part_number_pattern),
        lpad(regexp_extract(path, part_number_pattern, 0), 20, "0"),
    )


def _number(df: DataFrame, blocks: Blocks, index_col: str) -> DataFrame:
    return Blocks.release(
        blocks.with_position(df).withColumn(index_col, col(POSITION_COL) - 1)
    )


def _split_table_into_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, Blocks]:
    """Add the constant key ``_table`` and compute the blocks. Materializing keeps that key from being optimised away."""
    df, metrics = materialize_with_metrics(
        df.withColumn("_table", lit(0)), size=count("*")
    )
    return df, Blocks.of(df, ["_table", *keys], order, at_most=metrics["size"])
