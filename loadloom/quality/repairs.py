"""Diagnostics and parameter tuning for the repair step. All functions take typed readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    year,
    zeroifnull,
)

from loadloom.functions.values import finite_or_null, is_measured, is_spike, measured
from loadloom.operators.blocks import NEXT_ANCHOR_COL, PREV_ANCHOR_COL, LENGTH_COL
from loadloom.operators.repair import (
    VALID_VALUE_COL,
    REPAIRED_VALUE_COL,
    IS_SPIKE_COL,
    add_repair_columns,
)
from loadloom.operators.spikes import CLEANING_RULE, SpikeRule, add_rolling_medians
from loadloom.series import CODE_COL, ROW_ID_COL, TIME_COL, VALUE_COL

SWEEP_WINDOWS = (5, 9, 25)
SWEEP_PERCENTS = (30, 60, 95)
DAY_WINDOW_RULE = SpikeRule(window=25)


def _drop_null_codes(readings: DataFrame) -> DataFrame:
    return readings.filter(isnotnull(CODE_COL))


def get_repair_provenance(
    readings: DataFrame, rule: SpikeRule = CLEANING_RULE
) -> DataFrame:
    """Return one row per replaced value, with its removal cause, gap length and imputation method."""
    repaired_df = add_repair_columns(_drop_null_codes(readings), rule)
    prev_anchor = col(PREV_ANCHOR_COL)
    next_anchor = col(NEXT_ANCHOR_COL)
    gap_end = coalesce(next_anchor["position"], col(LENGTH_COL) + 1)
    method = when(prev_anchor.isNotNull() & next_anchor.isNotNull(), "linear").when(
        isnotnull(REPAIRED_VALUE_COL), "edge"
    )
    return repaired_df.filter(isnull(VALID_VALUE_COL)).select(
        ROW_ID_COL,
        CODE_COL,
        TIME_COL,
        when(col(IS_SPIKE_COL), "spike")
        .when(col(VALUE_COL) == 0, "zero")
        .otherwise("empty")
        .alias("cause"),
        (gap_end - zeroifnull(prev_anchor["position"]) - 1).alias("gap_rows"),
        prev_anchor["source"].alias("before_row_id"),
        next_anchor["source"].alias("after_row_id"),
        method.otherwise("none").alias("method"),
        col(REPAIRED_VALUE_COL).alias("repaired_value"),
    )


def summarize_repairs_by_year(
    readings: DataFrame, rule: SpikeRule = CLEANING_RULE
) -> DataFrame:
    """Count replaced values by cause for each series and year, and compute their share of all rows."""
    value = col(VALUE_COL)
    medians_df = add_rolling_medians(
        _drop_null_codes(readings), {"median": rule.reach}
    ).filter(isnotnull(TIME_COL))
    counts_df = medians_df.groupBy(CODE_COL, year(TIME_COL).alias("year")).agg(
        count("*").alias("row_count"),
        count_if(finite_or_null(value).isNull()).alias("empty_count"),
        count_if(value == 0).alias("zero_count"),
        count_if(is_spike(measured(value), col("median"), rule.threshold)).alias(
            "spike_count"
        ),
    )
    replaced_count = col("empty_count") + col("zero_count") + col("spike_count")
    return counts_df.withColumn("replaced_share", replaced_count / col("row_count"))


def sweep_thresholds(
    readings: DataFrame,
    windows: Sequence[int] = SWEEP_WINDOWS,
    percents: Sequence[int] = SWEEP_PERCENTS,
) -> DataFrame:
    """Count the values and series flagged by each median window size and threshold, using a single sort."""
    value = col(VALUE_COL)
    medians_df = add_rolling_medians(
        _drop_null_codes(readings),
        {f"median_{width}": SpikeRule(window=width).reach for width in windows},
    )
    param_grid = {
        f"spikes_{width}_{percent}": (width, percent)
        for width in windows
        for percent in percents
    }
    spike_counts = [
        count_if(is_spike(value, col(f"median_{width}"), percent / 100)).alias(name)
        for name, (width, percent) in param_grid.items()
    ]
    per_series_df = (
        medians_df.filter(is_measured(value))
        .groupBy(CODE_COL)
        .agg(count("*").alias("tested"), *spike_counts)
    )
    result_structs = [
        struct(
            lit(width).alias("window_rows"),
            lit(percent).alias("threshold_pct"),
            zeroifnull(F.sum("tested")).alias("tested"),
            zeroifnull(F.sum(name)).alias("spike_count"),
            count_if(col(name) > 0).alias("series_count"),
        )
        for name, (width, percent) in param_grid.items()
    ]
    return per_series_df.agg(array(*result_structs).alias("outcomes")).select(
        inline("outcomes")
    )


def surviving_bursts(
    readings: DataFrame,
    narrow_rule: SpikeRule = CLEANING_RULE,
    wide_rule: SpikeRule = DAY_WINDOW_RULE,
) -> DataFrame:
    """Return outliers that ``wide_rule`` flags but ``narrow_rule`` misses because adjacent values are also outliers."""
    value = measured(col(VALUE_COL))
    medians_df = add_rolling_medians(
        _drop_null_codes(readings),
        {"narrow_median": narrow_rule.reach, "wide_median": wide_rule.reach},
    )
    fails_wide = is_spike(value, col("wide_median"), wide_rule.threshold)
    fails_narrow = is_spike(value, col("narrow_median"), narrow_rule.threshold)
    return medians_df.filter(fails_wide & ~fails_narrow).select(
        ROW_ID_COL, CODE_COL, TIME_COL, VALUE_COL, "narrow_median", "wide_median"
    )
