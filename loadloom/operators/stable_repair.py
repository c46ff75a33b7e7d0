"""Iterative repair: each pass shifts the rolling medians and can expose new spikes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from loadloom.functions.values import differs
from loadloom.operators.blocks import (
    NEXT_ANCHOR_COL,
    PREV_ANCHOR_COL,
    POSITION_COL,
    Blocks,
)
from loadloom.operators.repair import (
    VALID_VALUE_COL,
    REPAIRED_VALUE_COL,
    IS_SPIKE_COL,
    drop_repair_columns,
    add_repair_columns,
)
from loadloom.operators.spikes import CLEANING_RULE, SpikeRule
from loadloom.series import READINGS_SPEC, SeriesSpec
from loadloom.session import COMPACT_PARQUET_OPTIONS, materialize_with_metrics, stage

MAX_PASSES = 10
# The first pass replaces bad values throughout the dataset; by the second, replacements are rare.
_FULL_PASSES = 2
_TEMP_COLS = ("_changed", "_replaced", "_border")


def repair_until_stable(
    df: DataFrame,
    rule: SpikeRule = CLEANING_RULE,
    series: SeriesSpec = READINGS_SPEC,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Repair until convergence or ``max_passes``, adding ``first_spike_pass`` (1-based, null if never a spike).

    A row can only become a spike if its median window contains a row replaced in the previous
    pass. Only the initial passes therefore scan the full dataset; later passes process just the
    neighbourhoods of the rows that were still being replaced.
    """
    df = df.withColumns(
        {"first_spike_pass": lit(None).cast("int"), "_border": lit(False)}
    )
    blocks = Blocks.of(df, series.keys, series.order, rule.reach, rule.reach)
    passes = range(1, max_passes + 1)
    for pass_number in passes[:_FULL_PASSES]:
        df = _run_repair_pass(df, pass_number, rule, series, blocks)
        # Unsplit series share one shuffle across these passes; split series exchange boundary rows after each pass.
        df = stage(df, "pass", **COMPACT_PARQUET_OPTIONS) if blocks.is_split else df
    remaining_passes = passes[_FULL_PASSES:]
    if not remaining_passes:
        return df.drop(*_TEMP_COLS)

    df, metrics = materialize_with_metrics(
        _mark_active_rows(df, rule, len(remaining_passes), blocks),
        open=count_if("_open"),
    )
    active_df = df.filter("_open")
    blocks = Blocks.of(
        active_df,
        series.keys,
        series.order,
        rule.reach,
        rule.reach,
        at_most=metrics["open"],
    )
    for pass_number in remaining_passes:
        repaired_df = _run_repair_pass(active_df, pass_number, rule, series, blocks)
        active_df, metrics = materialize_with_metrics(
            repaired_df, changes=count_if("_changed")
        )
        if not metrics["changes"]:
            break
    return df.filter(~col("_open")).unionByName(active_df).drop("_open", *_TEMP_COLS)


def _run_repair_pass(
    df: DataFrame, pass_number: int, rule: SpikeRule, series: SeriesSpec, blocks: Blocks
) -> DataFrame:
    output_cols = {
        series.value: col(REPAIRED_VALUE_COL),
        "first_spike_pass": coalesce(
            "first_spike_pass", when(col(IS_SPIKE_COL), pass_number)
        ),
        "_changed": differs(col(series.value), col(REPAIRED_VALUE_COL)),
        "_replaced": isnull(VALID_VALUE_COL) & isnotnull(REPAIRED_VALUE_COL),
    }
    return drop_repair_columns(
        add_repair_columns(
            df, rule, series, blocks, trusted=col("_border")
        ).withColumns(output_cols)
    )


def _mark_active_rows(
    df: DataFrame, rule: SpikeRule, num_passes: int, blocks: Blocks
) -> DataFrame:
    """Flag as ``_open`` the rows that ``num_passes`` more passes could change, plus a ``_border`` around them.

    Border rows are never modified; they only provide window context and interpolation anchors.
    """
    affected_radius = rule.reach * num_passes
    position = col(POSITION_COL)
    anchor_distance = least(
        position - col(PREV_ANCHOR_COL)["position"],
        col(NEXT_ANCHOR_COL)["position"] - position,
    )
    distance = when(col("_replaced"), 0).otherwise(anchor_distance)
    flag_cols = {
        "_open": coalesce(distance <= affected_radius + rule.reach + 1, lit(False)),
        "_border": distance > affected_radius,
    }
    return Blocks.release(
        blocks.with_anchors(df, col("_replaced")).withColumns(flag_cols)
    )
