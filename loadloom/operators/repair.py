"""Repair logic shared by cleaning and auditing: remove dropouts and spikes, then fill the gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when, year

from loadloom.functions.values import differs, is_spike, measured, nan_to_null
from loadloom.operators.blocks import NEXT_ANCHOR_COL, PREV_ANCHOR_COL, Blocks
from loadloom.operators.fill import interpolate_between_anchors, add_fill_anchors
from loadloom.operators.spikes import (
    AUDIT_RULE,
    CLEANING_RULE,
    SpikeRule,
    add_rolling_medians,
)
from loadloom.series import READINGS_SPEC, SeriesSpec, add_columns

IS_SPIKE_COL = "_spike"
VALID_VALUE_COL = "_kept"
REPAIRED_VALUE_COL = "_repaired"


def add_repair_columns(
    df: DataFrame,
    rule: SpikeRule = CLEANING_RULE,
    series: SeriesSpec = READINGS_SPEC,
    blocks: Blocks | None = None,
    trusted: Column | None = None,
) -> DataFrame:
    """Compute the intermediate repair columns without modifying the value column.

    Adds ``IS_SPIKE_COL``, ``VALID_VALUE_COL`` (the value, or null if it is missing or a spike),
    ``REPAIRED_VALUE_COL`` and the nearest valid rows as interpolation anchors. Rows matching
    ``trusted`` are never flagged as spikes.
    """
    blocks = blocks or Blocks.of(df, series.keys, series.order, rule.reach, rule.reach)
    value = measured(series.keyed_value)
    spike_condition = is_spike(value, col("_median"), rule.threshold)
    flagged_df = (
        add_rolling_medians(df, {"_median": rule.reach}, series, blocks)
        .withColumn(
            IS_SPIKE_COL,
            spike_condition if trusted is None else spike_condition & ~trusted,
        )
        .withColumn(VALID_VALUE_COL, when(~col(IS_SPIKE_COL), value))
        .drop("_median")
    )
    repaired_value = coalesce(
        VALID_VALUE_COL,
        interpolate_between_anchors(),
        col(PREV_ANCHOR_COL)["value"],
        col(NEXT_ANCHOR_COL)["value"],
    )
    return add_fill_anchors(
        flagged_df, col(VALID_VALUE_COL), series, blocks
    ).withColumn(REPAIRED_VALUE_COL, repaired_value)


def drop_repair_columns(df: DataFrame) -> DataFrame:
    """Drop the columns added by ``add_repair_columns``."""
    return Blocks.release(df).drop(IS_SPIKE_COL, VALID_VALUE_COL, REPAIRED_VALUE_COL)


def repair_readings(
    df: DataFrame,
    rule: SpikeRule = CLEANING_RULE,
    series: SeriesSpec = READINGS_SPEC,
    flag: str | None = None,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Replace zeros, non-finite values and spikes; ``flag`` names an optional spike indicator column.

    Spike detection runs once. Gaps are linearly interpolated by row position, or filled with the
    nearest valid value at the ends of a series. Rows are neither added nor removed.
    """
    output_cols = {
        series.value: col(REPAIRED_VALUE_COL),
        **({flag: col(IS_SPIKE_COL)} if flag else {}),
    }
    return drop_repair_columns(
        add_columns(add_repair_columns(df, rule, series, blocks), output_cols)
    )


def clean(
    df: DataFrame,
    rule: SpikeRule = CLEANING_RULE,
    series: SeriesSpec = READINGS_SPEC,
    flag: str | None = None,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Apply ``repair_readings`` and add a calendar ``year`` column."""
    return add_columns(
        repair_readings(df, rule, series, flag, blocks), {"year": year(series.time)}
    )


def add_repair_diff(
    df: DataFrame,
    rule: SpikeRule = AUDIT_RULE,
    series: SeriesSpec = READINGS_SPEC,
    tolerance: float = 0.0,
) -> DataFrame:
    """Add ``original_value``, ``new_interpolated_value``, ``is_spike`` and ``is_changed`` to every row."""
    old_value = nan_to_null(col(series.value))
    new_value = col(REPAIRED_VALUE_COL)
    diff_cols = {
        "original_value": old_value,
        "new_interpolated_value": new_value,
        "is_spike": col(IS_SPIKE_COL),
        "is_changed": differs(old_value, new_value, tolerance),
    }
    return drop_repair_columns(
        add_repair_columns(df, rule, series).withColumns(diff_cols)
    )
