"""Forecasting and backtesting queries over the load history."""

from pyspark.sql import DataFrame, SparkSession

from loadloom.forecasting import baselines, day_ahead, least_squares, outlook, selection
from loadloom.operators.hourly import aggregate_hourly_loads
from loadloom.session import create_scratch_dir
from loadloom.sources import tables


def _read_hourly_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_hourly_loads(tables.history(spark, data_dir))


def naive_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for naive forecasts with a lag of one hour, one day and one week."""
    return baselines.backtest_naive(_read_hourly_loads(spark, data_dir))


def seasonal_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 24 hours of each series using exponential smoothing."""
    return baselines.forecast_exponential_smoothing(_read_hourly_loads(spark, data_dir))


def linear_forecast_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a next-hour linear model per series, save the coefficients and return holdout predictions."""
    fit_result = least_squares.fit_next_hour(_read_hourly_loads(spark, data_dir))
    fit_result.models.write.parquet(f"{create_scratch_dir(spark, 'linear')}/models")
    return fit_result.predictions


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly errors for a day-ahead linear model that is refitted at the start of each month."""
    return least_squares.backtest_monthly_refits(_read_hourly_loads(spark, data_dir))


def pooled_day_ahead_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions of a day-ahead model pooled across all series, with the 24-hour lag baseline."""
    model_path = f"{create_scratch_dir(spark, 'pooled')}/model"
    return day_ahead.evaluate_pooled_model(
        _read_hourly_loads(spark, data_dir), model_path
    ).predictions


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-ahead 80% prediction intervals for the holdout set."""
    return day_ahead.compute_prediction_intervals(_read_hourly_loads(spark, data_dir))


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the forecast for the next 24 hours of each series."""
    return day_ahead.publish_next_day(
        _read_hourly_loads(spark, data_dir), create_scratch_dir(spark, "forecast")
    ).drop("origin")


def forecast_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best day-ahead model for each series and report its validation and test errors."""
    return selection.search_models(
        _read_hourly_loads(spark, data_dir), create_scratch_dir(spark, "search")
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the day-ahead model's features by how much its error increases without each one."""
    return selection.rank_feature_importance(_read_hourly_loads(spark, data_dir))


def long_term_demand_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' monthly energy and peak load for the next two years."""
    return outlook.project_demand(_read_hourly_loads(spark, data_dir))
