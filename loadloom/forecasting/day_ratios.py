"""A day-ahead model for streaming inference that needs only the current reading and its hour of week."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    log,
    median,
    percentile_approx,
    try_divide,
    zeroifnull,
)

from loadloom.functions import clock
from loadloom.functions.values import finite_or_null
from loadloom.operators.hourly import HOUR, LOAD, hour_of_week, add_hourly_lags
from loadloom.operators.lookup import LookupTable
from loadloom.series import CODE_COL, TIME_COL, VALUE_COL
from loadloom.session import materialize

# Number of weeks of examples at which per-series and pooled ratios have equal weight.
_MIN_SERIES_RATIOS = 4


@dataclass(frozen=True)
class DayRatios:
    """Median log ratios of the load 24 hours ahead to the current load, by hour of week."""

    own: LookupTable
    pooled: LookupTable

    @staticmethod
    def train(hourly: DataFrame, model_dir: str) -> None:
        """Compute the per-series and pooled median log ratios and save them to a new directory."""
        log_ratio = log(try_divide(LOAD, "lag_24h"))
        examples = add_hourly_lags(hourly, clock.DAY_HOURS).withColumn(
            HOUR, col(HOUR) - clock.DAY_HOURS
        )
        examples = materialize(
            examples.select(
                CODE_COL,
                hour_of_week().alias("slot"),
                finite_or_null(log_ratio).alias("change"),
            ).dropna()
        )
        series_weight = count("*") / (count("*") + _MIN_SERIES_RATIOS)
        per_series_df = examples.groupBy(CODE_COL, "slot").agg(
            median("change").alias("own"), series_weight.alias("trust")
        )
        per_series_df.write.parquet(f"{model_dir}/own")
        pooled_df = examples.groupBy("slot").agg(
            percentile_approx("change", 0.5).alias("pooled")
        )
        pooled_df.write.parquet(f"{model_dir}/pooled")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "DayRatios":
        per_series_df, pooled_df = (
            spark.read.parquet(f"{model_dir}/{name}") for name in ("own", "pooled")
        )
        return cls(
            LookupTable(per_series_df, [CODE_COL, "slot"]),
            LookupTable(pooled_df, ["slot"]),
        )

    def forecast(self, measurements: DataFrame) -> DataFrame:
        """Add ``target_time``, 24 hours after each reading, and the load ``forecast`` for that time."""
        df = measurements.withColumn(HOUR, clock.hour_number(col(TIME_COL))).withColumn(
            "slot", hour_of_week()
        )
        df = self.own.join(self.pooled.join(df, "left"), "left")
        target_time = (col(TIME_COL) + clock.hours(clock.DAY_HOURS)).alias(
            "target_time"
        )
        return df.select(
            *measurements.columns,
            target_time,
            _apply_day_ratio(col(VALUE_COL)).alias("forecast"),
        )


def _apply_day_ratio(value: Column) -> Column:
    pooled = zeroifnull("pooled")
    return coalesce(
        finite_or_null(
            value * exp(pooled + zeroifnull(col("trust") * (col("own") - pooled)))
        ),
        value,
    )
