"""Demand analytics queries over the load history."""

from pyspark.sql import DataFrame, SparkSession

from loadloom.analytics import (
    clock_features,
    clusters,
    gap_filling,
    level_shifts,
    local_time,
    point_in_time,
    regions,
    similarity,
    summaries,
)
from loadloom.operators.hourly import aggregate_hourly_loads
from loadloom.operators.readings import get_keyed_feed_rows
from loadloom.session import create_scratch_dir
from loadloom.sources import tables


def _read_hourly_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_hourly_loads(tables.history(spark, data_dir))


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range and summary statistics of each series."""
    return summaries.series_profile(tables.history(spark, data_dir))


def annual_peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten days by peak demand per series and year."""
    return summaries.annual_peak_days(tables.history(spark, data_dir))


def plot_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to at most 2,000 readings while preserving its plotted shape."""
    return summaries.plot_downsample(tables.history(spark, data_dir))


def daily_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy, base load, peak load and load factor per series and day."""
    return summaries.compute_daily_summary(_read_hourly_loads(spark, data_dir))


def weekly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' typical load by day of week and hour."""
    return summaries.compute_weekly_profile(_read_hourly_loads(spark, data_dir))


def monthly_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly demand and its year-over-year growth."""
    return summaries.monthly_year_over_year(_read_hourly_loads(spark, data_dir))


def load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load duration curve per series and year, in steps of 5%."""
    return summaries.compute_duration_curve(_read_hourly_loads(spark, data_dir))


def hourly_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hour-to-hour ramp rates per series and month."""
    return summaries.compute_monthly_ramps(_read_hourly_loads(spark, data_dir))


def clock_true_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-based lag and rolling-window features, all of which exclude the current hour's load."""
    return clock_features.add_lag_features(_read_hourly_loads(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time features for each hour of the feed, using only readings received before that hour."""
    return point_in_time.build_point_in_time_features(
        get_keyed_feed_rows(tables.feed(spark, data_dir))
    )


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of hourly load per series and lag."""
    return clock_features.autocorrelation(_read_hourly_loads(spark, data_dir))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose hourly load into trend, weekly seasonality and remainder."""
    return clock_features.decompose_load(_read_hourly_loads(spark, data_dir))


def level_shift_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series into segments at its level shifts."""
    return level_shifts.detect_level_segments(_read_hourly_loads(spark, data_dir))


def hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the raw feed to hourly, dropping faulty readings and interpolating gaps of up to a week."""
    return gap_filling.hourly_grid(get_keyed_feed_rows(tables.feed(spark, data_dir)))


def seasonal_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing hours from the same hour in neighbouring weeks."""
    return gap_filling.fill_from_other_weeks(_read_hourly_loads(spark, data_dir))


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of three imputation methods on gaps of 1 to 24 hours."""
    return gap_filling.backtest_fills(_read_hourly_loads(spark, data_dir))


def local_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar features in each area's local time, including a holiday flag."""
    history_df = tables.history(spark, data_dir)
    areas_df = tables.areas(spark, data_dir)
    return local_time.add_local_calendar_features(
        history_df, areas_df, tables.read_holidays(spark, data_dir)
    )


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand on each holiday with the same weekday in neighbouring weeks."""
    history_df = tables.history(spark, data_dir)
    areas_df = tables.areas(spark, data_dir)
    return local_time.holiday_effect(
        history_df, areas_df, tables.read_holidays(spark, data_dir)
    )


def region_coincident_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's annual energy and coincident peak, compared with the sum of its areas' individual peaks."""
    return regions.compute_coincident_peaks(
        _read_hourly_loads(spark, data_dir), tables.areas(spark, data_dir)
    )


def series_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between series in the same region."""
    return regions.correlate_neighbours(
        _read_hourly_loads(spark, data_dir), tables.areas(spark, data_dir)
    )


def neighbour_regression_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing hours by regression on the most correlated series in the same region."""
    return regions.fill_from_neighbours(
        _read_hourly_loads(spark, data_dir), tables.areas(spark, data_dir)
    )


def similar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five earlier days, across all series, most similar to each series' latest day."""
    return similarity.find_similar_days(_read_hourly_loads(spark, data_dir))


def similar_area_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group series with highly correlated weekly profiles, which could share a model."""
    return similarity.group_similar_series(_read_hourly_loads(spark, data_dir))


def daily_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete day to one of six load shape clusters and save the centroids."""
    clustering = clusters.cluster_days(_read_hourly_loads(spark, data_dir))
    clustering.centres.write.parquet(f"{create_scratch_dir(spark, 'shapes')}/centres")
    return clustering.days
