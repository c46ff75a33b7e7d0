"""Spike detection against a centred rolling median."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, when

from loadloom.functions.values import (
    is_spike,
    measured,
    median_of_sorted,
    relative_deviation,
)
from loadloom.operators.blocks import Blocks
from loadloom.series import READINGS_SPEC, SeriesSpec


@dataclass(frozen=True)
class SpikeRule:
    """Spike detection settings.

    A value is a spike if its relative deviation from the median of the ``window`` rows centred on
    it exceeds ``threshold``.
    """

    threshold: float = 0.60
    window: int = 5

    def __post_init__(self):
        if self.window < 1 or self.window % 2 == 0:
            raise ValueError(
                f"The median window must be a positive odd number of rows, not {self.window}."
            )
        if not self.threshold >= 0:
            raise ValueError(
                f"The spike threshold must not be negative, as {self.threshold} is."
            )

    @property
    def reach(self) -> int:
        """The window's half-width: the number of rows on each side of the current row."""
        return self.window // 2


# Cleaning removes deviations above 60%; the audit only flags extreme outliers.
CLEANING_RULE = SpikeRule(threshold=0.60)
AUDIT_RULE = SpikeRule(threshold=0.95)


def add_rolling_medians(
    df: DataFrame,
    half_widths: Mapping[str, int],
    series: SeriesSpec = READINGS_SPEC,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Add exact, centred rolling medians of the measured values.

    ``half_widths`` maps each output column name to the number of rows on each side of the current
    row. Rows with missing values still count towards the window size, and the window shrinks at
    the ends of a series.
    """
    max_half_width = max(half_widths.values())
    blocks = blocks or Blocks.of(
        df, series.keys, series.order, max_half_width, max_half_width
    )
    window_values = collect_list(measured(series.keyed_value))
    window_exprs = {
        name: sort_array(window_values.over(blocks.window.rowsBetween(-n, n)))
        for name, n in half_widths.items()
    }
    return blocks.with_frames(df, window_exprs).withColumns(
        {name: median_of_sorted(col(name)) for name in half_widths}
    )


def score_spikes(
    df: DataFrame, rule: SpikeRule = CLEANING_RULE, series: SeriesSpec = READINGS_SPEC
) -> DataFrame:
    """Set missing values to null and add ``median_value``, the signed ``deviation`` and ``is_spike``."""
    value = measured(col(series.value))
    median = col("median_value")
    return Blocks.release(
        add_rolling_medians(df, {"median_value": rule.reach}, series)
    ).withColumns(
        {
            series.value: value,
            "deviation": relative_deviation(value, median),
            "is_spike": is_spike(value, median, rule.threshold),
        }
    )


def mask_spikes(
    df: DataFrame, rule: SpikeRule = CLEANING_RULE, series: SeriesSpec = READINGS_SPEC
) -> DataFrame:
    """Set missing values and spikes to null without dropping their rows."""
    masked_df = score_spikes(df, rule, series).withColumn(
        series.value, when(~col("is_spike"), col(series.value))
    )
    return masked_df.drop("median_value", "deviation", "is_spike")
