"""Fill gaps of any length from the nearest measured rows of the same series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from loadloom.functions.values import measured, interpolate_linear
from loadloom.operators.blocks import (
    NEXT_ANCHOR_COL,
    PREV_ANCHOR_COL,
    POSITION_COL,
    Blocks,
)
from loadloom.series import READINGS_SPEC, SeriesSpec


def add_fill_anchors(
    df: DataFrame, value: Column, series: SeriesSpec, blocks: Blocks | None = None
) -> DataFrame:
    """Add the nearest previous and next rows with a non-null ``value`` as anchors to each row without one.

    Each anchor holds that row's ``value``, and its tiebreaker as ``source``.
    """
    blocks = blocks or Blocks.of(df, series.keys, series.order)
    return blocks.with_anchors(
        df, value.isNotNull(), gaps_only=True, value=value, source=col(series.order[-1])
    )


def interpolate_between_anchors() -> Column:
    """Interpolate linearly between a row's two anchors by row position; null if either is missing."""
    prev_anchor = col(PREV_ANCHOR_COL)
    next_anchor = col(NEXT_ANCHOR_COL)
    return interpolate_linear(
        col(POSITION_COL),
        prev_anchor["position"],
        prev_anchor["value"],
        next_anchor["position"],
        next_anchor["value"],
    )


def interpolate(df: DataFrame, series: SeriesSpec = READINGS_SPEC) -> DataFrame:
    """Add ``filled_value``: interpolate interior gaps linearly, forward-fill trailing gaps, leave leading gaps null."""
    value = measured(series.keyed_value)
    filled_value = coalesce(
        value, interpolate_between_anchors(), col(PREV_ANCHOR_COL)["value"]
    )
    return Blocks.release(
        add_fill_anchors(df, value, series).withColumn("filled_value", filled_value)
    )


def fill_forward(df: DataFrame, series: SeriesSpec = READINGS_SPEC) -> DataFrame:
    """Add ``filled_value``, the last measured value at or before each row, and its ``source_row_id``."""
    return _fill_from_anchor(df, PREV_ANCHOR_COL, series)


def fill_backward(df: DataFrame, series: SeriesSpec = READINGS_SPEC) -> DataFrame:
    """Add ``filled_value``, the first measured value at or after each row, and its ``source_row_id``."""
    return _fill_from_anchor(df, NEXT_ANCHOR_COL, series)


def _fill_from_anchor(df: DataFrame, anchor_col: str, series: SeriesSpec) -> DataFrame:
    value = measured(series.keyed_value)
    anchor = col(anchor_col)
    fill_cols = {
        "filled_value": coalesce(value, anchor["value"]),
        "source_row_id": when(value.isNotNull(), col(series.order[-1])).otherwise(
            anchor["source"]
        ),
    }
    return Blocks.release(add_fill_anchors(df, value, series).withColumns(fill_cols))
