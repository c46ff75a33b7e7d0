"""Calendar, lag and rolling-mean features.

Lags and the rolling mean are measured in rows, not hours, and the mean includes the current value.
For time-based features that exclude the current value, see ``analytics.clock_features``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from loadloom.functions.clock import calendar_columns
from loadloom.functions.values import finite_or_null, nan_to_null
from loadloom.operators.blocks import Blocks
from loadloom.operators.repair import clean
from loadloom.operators.spikes import CLEANING_RULE, SpikeRule
from loadloom.series import READINGS_SPEC, SeriesSpec, add_columns, all_not_null, named


@dataclass(frozen=True)
class History:
    """Lag offsets and the rolling-mean window size, both in rows."""

    lags: tuple[int, ...] = (1, 24)
    mean_rows: int = 24

    def __post_init__(self):
        if min((*self.lags, self.mean_rows)) < 1:
            raise ValueError(
                "Lags and the length of the rolling mean must be at least one row."
            )

    @property
    def reach(self) -> int:
        """The maximum lookback of any feature, in rows."""
        return max((*self.lags, self.mean_rows - 1))

    @property
    def lag_columns(self) -> dict[str, int]:
        return {f"load_lag_{lag}h": lag for lag in self.lags}

    @property
    def mean_column(self) -> str:
        return f"rolling_mean_{self.mean_rows}h"

    @property
    def columns(self) -> list[str]:
        return [*self.lag_columns, self.mean_column]


DEFAULT_HISTORY_CONFIG = History()


def add_calendar_features(
    df: DataFrame, series: SeriesSpec = READINGS_SPEC
) -> DataFrame:
    """Add ``hour``, ``day_of_week`` (Monday = 0), ``month`` and ``is_weekend`` from the unshifted timestamp."""
    return add_columns(df, calendar_columns(col(series.time)))


def add_history_features(
    df: DataFrame,
    config: History = DEFAULT_HISTORY_CONFIG,
    series: SeriesSpec = READINGS_SPEC,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Add the lagged values and the rolling mean of the finite values."""
    blocks = blocks or Blocks.of(df, series.keys, series.order, before=config.reach)
    value = nan_to_null(series.keyed_value)
    window_cols = {
        name: F.lag(value, lag).over(blocks.window)
        for name, lag in config.lag_columns.items()
    }
    window_cols[config.mean_column] = avg(finite_or_null(value)).over(
        blocks.window.rowsBetween(1 - config.mean_rows, 0)
    )
    return Blocks.release(blocks.with_frames(df, window_cols))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column, including pass-through columns."""
    return df.filter(all_not_null(df.columns))


def build_features(
    df: DataFrame,
    config: History = DEFAULT_HISTORY_CONFIG,
    series: SeriesSpec = READINGS_SPEC,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Append the calendar and history feature columns, in that order, and drop incomplete rows."""
    df = df.withColumn(series.value, nan_to_null(col(series.value)))
    features_df = add_calendar_features(
        add_history_features(df, config, series, blocks), series
    )
    non_history_cols = [
        named(name) for name in features_df.columns if name not in config.columns
    ]
    return drop_incomplete(features_df.select(*non_history_cols, *config.columns))


def clean_and_build_features(
    df: DataFrame,
    rule: SpikeRule = CLEANING_RULE,
    config: History = DEFAULT_HISTORY_CONFIG,
    series: SeriesSpec = READINGS_SPEC,
) -> DataFrame:
    """Clean the readings, then build features. Both steps share one shuffle unless a series has to be split."""
    blocks = Blocks.of(
        df, series.keys, series.order, max(rule.reach, config.reach), rule.reach
    )
    return build_features(
        clean(df, rule, series, blocks=blocks), config, series, blocks
    )
