"""Training, evaluation, prediction intervals and forecasts for a day-ahead model pooled across all series."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.regression import GeneralizedLinearRegressionModel as Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    map_from_entries,
    max_by,
    median,
    percentile_approx,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from loadloom.forecasting.baselines import MIN_HISTORY_HOURS, expand_forecast_horizon
from loadloom.forecasting.examples import (
    decode,
    encode,
    build_examples_and_cutoffs,
    is_valid_example,
    with_features,
)
from loadloom.functions import clock
from loadloom.functions.values import finite_or_null
from loadloom.operators.hourly import HOUR, LOAD, hour_of_week, hour_start
from loadloom.operators.lookup import LookupTable
from loadloom.series import CODE_COL
from loadloom.session import materialize
from loadloom.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

# Adds the `predicted` load column to a DataFrame that has the input features.
Forecaster = Callable[[DataFrame], DataFrame]

TRAIN_PERCENT = 80
RIDGE_PENALTY = 2e-3
INTERVAL = (0.1, 0.9)
# Number of training examples at which per-series and pooled residual quantiles have equal weight.
_MIN_SERIES_RESIDUALS = clock.WEEK_HOURS

_FORECAST_SCHEMA = (
    "country_code string, origin timestamp_ntz, horizon int, hour_start timestamp_ntz, "
    "history_hours bigint, method string, forecast double"
)


@dataclass(frozen=True)
class ModelEvaluation:
    """Test set predictions and the mean absolute errors of the model and the baseline."""

    predictions: DataFrame
    mae: float | None
    baseline_mae: float | None


def build_training_set(examples: DataFrame) -> DataFrame:
    """Encode the examples, adding one all-null row so that empty input trains a model that predicts zero correction."""
    placeholder_df = examples.sparkSession.range(1, numPartitions=1).select()
    return encode(
        examples.unionByName(placeholder_df, allowMissingColumns=True)
    ).select("features", "label")


def train(examples: DataFrame, reg_param: float = RIDGE_PENALTY) -> Model:
    """Fit a ridge regression using the normal equations, which requires one aggregation over the examples."""
    return GeneralizedLinearRegression(family="gaussian", regParam=reg_param).fit(
        build_training_set(examples)
    )


def predict(model: Model, rows: DataFrame) -> DataFrame:
    """Add the ``predicted`` load column to rows that have the model's input features."""
    return model.transform(encode(rows)).withColumn(
        "predicted", decode(col("prediction"))
    )


def split_examples(
    hourly: DataFrame, train_percent: int = TRAIN_PERCENT
) -> tuple[DataFrame, DataFrame]:
    """Split the examples chronologically into training and test sets at a cutoff hour shared by all series."""
    examples, (cutoff,) = build_examples_and_cutoffs(hourly, train_percent)
    return examples.filter(col(HOUR) <= cutoff), examples.filter(col(HOUR) > cutoff)


def evaluate_pooled_model(hourly: DataFrame, model_path: str) -> ModelEvaluation:
    """Fit on the training set, save the model to a new directory, and evaluate the reloaded model on the test set."""
    train_df, test_df = split_examples(hourly)
    predictions = materialize(
        predict(_save_and_reload(train(train_df), model_path), test_df).select(
            *_evaluation_columns(), "predicted"
        )
    )
    mae_exprs = [
        avg(F.abs(col(name) - col("actual"))) for name in ("predicted", "baseline")
    ]
    evaluation = ModelEvaluation(predictions, *predictions.agg(*mae_exprs).first())
    log.info(
        "Mean absolute test error: %s for the model, %s for the day before",
        evaluation.mae,
        evaluation.baseline_mae,
    )
    return evaluation


def compute_prediction_intervals(
    hourly: DataFrame, interval: tuple[float, float] = INTERVAL
) -> DataFrame:
    """Compute prediction intervals for the test set from quantiles of the training residuals.

    Per-series quantiles are shrunk toward the pooled quantiles, more strongly for series with few residuals.
    """
    train_df, test_df = split_examples(hourly)
    model = train(train_df)
    scaled_residual = (col(LOAD) - col("predicted")) / col("scale")
    residuals_df = materialize(
        predict(model, train_df).select(CODE_COL, scaled_residual.alias("error"))
    )
    pooled_quantiles = residuals_df.approxQuantile("error", list(interval), 0.001) or [
        0.0,
        0.0,
    ]
    series_quantiles_df = residuals_df.groupBy(CODE_COL).agg(
        percentile_approx("error", list(interval), 1_000).alias("quantiles"),
        (count("*") / (count("*") + _MIN_SERIES_RESIDUALS)).alias("trust"),
    )
    bounds = [
        decode(
            col("prediction")
            + pooled
            + zeroifnull(col("trust") * (col("quantiles")[index] - pooled))
        )
        for index, pooled in enumerate(pooled_quantiles)
    ]
    lower = least(*bounds).alias("lower_bound")
    upper = greatest(*bounds).alias("upper_bound")
    return (
        predict(model, test_df)
        .join(series_quantiles_df, CODE_COL, "left")
        .select(*_evaluation_columns(), lower, upper)
    )


def forecast_next_day(
    hourly: DataFrame, forecaster: Forecaster | str, min_hours: int = MIN_HISTORY_HOURS
) -> DataFrame:
    """Forecast the 24 hours after each series' ``origin``.

    If ``forecaster`` is a path, a model is trained on the full history and saved to that new directory. Hours
    with no input features because of a long data gap fall back to the series' weekly profile. Series with
    fewer than ``min_hours`` loads repeat their last value.
    """
    series_stats_df = hourly.groupBy(CODE_COL).agg(
        count("*").alias("history_hours"),
        F.max(HOUR).alias("last_hour"),
        max_by(LOAD, HOUR).alias("last_load"),
    )
    features_df = materialize(
        with_features(
            hourly.unionByName(
                expand_forecast_horizon(series_stats_df), allowMissingColumns=True
            )
        )
    )
    if isinstance(forecaster, str):
        forecaster = partial(
            predict,
            _save_and_reload(train(features_df.filter(is_valid_example())), forecaster),
        )
    has_min_history = col("history_hours") >= min_hours
    horizon_df = forecaster(features_df.filter(isnotnull("horizon"))).withColumn(
        "predicted", finite_or_null(col("predicted"))
    )
    horizon_df = materialize(
        horizon_df.select(*series_stats_df.columns, HOUR, "horizon", "predicted")
    )
    fallback_series = LookupTable(
        horizon_df.filter(has_min_history & isnull("predicted"))
        .select(CODE_COL, "last_hour")
        .distinct(),
        [CODE_COL],
    )
    profiles_df = _compute_weekly_profiles(
        fallback_series.join(
            features_df.filter(isnull("horizon")).select(CODE_COL, HOUR, LOAD)
        )
    )
    profile_forecast = coalesce(
        try_element_at("profile", hour_of_week()), "profile_mean"
    ) + col("offset")
    return horizon_df.join(profiles_df, CODE_COL, "left").select(
        CODE_COL,
        clock.hour_start(col("last_hour")).alias("origin"),
        "horizon",
        hour_start(),
        "history_hours",
        when(has_min_history, "model").otherwise("last_value").alias("method"),
        when(has_min_history, coalesce("predicted", profile_forecast))
        .otherwise(col("last_load"))
        .alias("forecast"),
    )


def forecast_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of published forecasts. Upserts replace forecasts with the same origin and keep older ones."""
    return StoredTable(
        spark, path, _FORECAST_SCHEMA, keys=(CODE_COL, "origin", "horizon")
    )


def publish_next_day(
    hourly: DataFrame, base_dir: str, forecaster: Forecaster | None = None
) -> DataFrame:
    """Forecast the next day, upsert into the ``forecasts`` table in ``base_dir``, and return this run's rows.

    If no ``forecaster`` is given, a new model is trained and saved under the ``models`` subdirectory.
    """
    forecasts = materialize(
        forecast_next_day(
            hourly,
            forecaster or f"{base_dir}/models/{datetime.now(UTC):%Y%m%dT%H%M%S%f}",
        )
    )
    forecast_table(hourly.sparkSession, f"{base_dir}/forecasts").upsert(forecasts)
    return forecasts


def _compute_weekly_profiles(hourly: DataFrame) -> DataFrame:
    """Compute each series' median load by hour of week, and the median ``offset`` from it in the week ending at ``last_hour``."""
    is_recent = col(HOUR) > col("last_hour") - clock.WEEK_HOURS
    hour_of_week_df = hourly.groupBy(CODE_COL, hour_of_week().alias("slot")).agg(
        median(LOAD).alias("usual"), F.max(when(is_recent, col(LOAD))).alias("recent")
    )
    return hour_of_week_df.groupBy(CODE_COL).agg(
        map_from_entries(collect_list(struct("slot", "usual"))).alias("profile"),
        avg("usual").alias("profile_mean"),
        median(col("recent") - col("usual")).alias("offset"),
    )


def _save_and_reload(model: Model, path: str) -> Model:
    model.save(path)
    return Model.load(path)


def _evaluation_columns() -> list[Column | str]:
    return [
        CODE_COL,
        hour_start(),
        col(LOAD).alias("actual"),
        col("lag_24h").alias("baseline"),
    ]
