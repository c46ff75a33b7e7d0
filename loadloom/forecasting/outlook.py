"""Long-term monthly energy and peak load forecasts from a multiplicative level, trend and seasonality model."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    dayofmonth,
    exp,
    explode,
    expm1,
    greatest,
    isnotnull,
    last_day,
    lead,
    least,
    lit,
    log,
    median,
    month,
    months_between,
    percentile,
    percentile_approx,
    sequence,
    struct,
    when,
    zeroifnull,
)

from loadloom.functions import clock
from loadloom.operators.hourly import LOAD, load_date
from loadloom.series import CODE_COL
from loadloom.session import materialize

HORIZON_MONTHS = 24
# Months with fewer hourly loads are too sparse for estimating growth or seasonality.
MIN_MONTH_HOURS = clock.WEEK_HOURS
# Number of year-on-year comparisons at which the growth estimate is shrunk by half.
_GROWTH_SHRINKAGE = 2
# Loads more than this many interquartile ranges outside a month's quartiles are outliers.
_OUTLIER_FENCE = 3
# A month-to-month log change is a level shift (a metering change) if it exceeds both this minimum
# and this multiple of the median absolute change.
_SHIFT, _SHIFT_STEPS = math.log(1.15), 3


def project_demand(
    hourly_df: DataFrame, horizon_months: int = HORIZON_MONTHS
) -> DataFrame:
    """Forecast monthly demand for each series beyond its last observed month. ``basis`` gives the method:

    - ``trend``: uses the months with at least a week of loads. Growth is the median year-on-year change,
      excluding comparisons that span one of the series' ``level_shifts``.
    - ``short_history``: the last year has no such month, so the available loads are projected without growth.
    - ``signed_level``: a month in the last year has a non-positive mean, so neither growth nor seasonality applies.

    ``seasons`` gives the source of the seasonal factors: the series itself if it covers all twelve calendar months,
    otherwise the median across the series that do, otherwise a flat profile.
    """
    monthly_df = materialize(
        _with_trend(
            _with_level_shifts(_select_basis_months(_compute_monthly_levels(hourly_df)))
        )
    )
    own_seasons_df = (
        monthly_df.filter("basis = 'trend'")
        .groupBy(CODE_COL, "month")
        .agg(median("untrended").alias("untrended"))
    )
    series_window = Window.partitionBy(CODE_COL)
    own_season = when(
        count("*").over(series_window) == 12,
        col("untrended") / avg("untrended").over(series_window),
    )
    own_seasons_df = own_seasons_df.select(
        CODE_COL, "month", own_season.alias("own_season")
    ).filter(isnotnull("own_season"))
    shared_seasons_df = broadcast(
        own_seasons_df.groupBy("month").agg(
            percentile_approx("own_season", 0.5).alias("shared_season")
        )
    )

    def add_seasonal_factor(df: DataFrame) -> DataFrame:
        df = df.join(own_seasons_df, [CODE_COL, "month"], "left").join(
            shared_seasons_df, "month", "left"
        )
        df = df.withColumn(
            "shared_season", when(col("basis") != "signed_level", col("shared_season"))
        )
        return df.withColumn(
            "season", coalesce("own_season", "shared_season", lit(1.0))
        )

    last_year_df = add_seasonal_factor(
        monthly_df.filter("age < 12 AND later_shifts = 0")
    )
    baseline_df = last_year_df.groupBy(
        CODE_COL,
        "last_month",
        "basis",
        "annual_growth",
        "level_shifts",
        "history_months",
    ).agg(
        median(col("untrended") / col("season")).alias("level"),
        median(col("untrended_peak") / col("season")).alias("peak"),
    )
    forecast_df = baseline_df.withColumn(
        "months_ahead", explode(sequence(lit(1), lit(horizon_months)))
    )
    month_start = add_months("last_month", "months_ahead")
    forecast_df = add_seasonal_factor(
        forecast_df.withColumns(
            {"month_start": month_start, "month": month(month_start)}
        )
    )
    factor = _growth_factor(col("months_ahead")) * col("season")
    mean_load = col("level") * factor
    season_source = (
        when(isnotnull("own_season"), "own")
        .when(isnotnull("shared_season"), "shared")
        .otherwise("flat")
    )
    return forecast_df.select(
        CODE_COL,
        "month_start",
        "months_ahead",
        mean_load.alias("mean_load"),
        (mean_load * dayofmonth(last_day("month_start")) * clock.DAY_HOURS).alias(
            "energy_mwh"
        ),
        (col("peak") * factor).alias("peak_load"),
        "annual_growth",
        season_source.alias("seasons"),
        "history_months",
        "basis",
        "level_shifts",
    )


def _compute_monthly_levels(hourly_df: DataFrame) -> DataFrame:
    """Compute the mean and peak load per series and month, excluding outliers."""
    df = hourly_df.withColumn("month_start", clock.month_start(load_date()))
    df = df.withColumn(
        "quartiles",
        percentile(LOAD, [0.25, 0.75]).over(
            Window.partitionBy(CODE_COL, "month_start")
        ),
    )
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]
    inliers_df = df.filter(
        col(LOAD).between(
            q1 - _OUTLIER_FENCE * (q3 - q1), q3 + _OUTLIER_FENCE * (q3 - q1)
        )
    )
    return inliers_df.groupBy(CODE_COL, "month_start").agg(
        count("*").alias("hours"), avg(LOAD).alias("level"), F.max(LOAD).alias("peak")
    )


def _select_basis_months(df: DataFrame) -> DataFrame:
    """Select the months used by each series' ``basis`` and add their ``age``. At least one is from its last year."""
    series_window = Window.partitionBy(CODE_COL)
    df = df.withColumn("last_month", F.max("month_start").over(series_window))
    df = df.withColumn("age", months_between("last_month", "month_start").cast("int"))
    is_recent = col("age") < 12
    has_min_hours = col("hours") >= MIN_MONTH_HOURS
    is_positive = col("level") > 0
    df = df.withColumn(
        "has_full", bool_or(is_recent & has_min_hours).over(series_window)
    )
    df = df.filter(when(col("has_full"), has_min_hours).otherwise(is_recent))
    basis = when(bool_or(is_recent & ~is_positive).over(series_window), "signed_level")
    df = df.withColumn(
        "basis", basis.when(col("has_full"), "trend").otherwise("short_history")
    )
    return df.filter(is_recent | (is_positive & (col("basis") == "trend")))


def _with_level_shifts(df: DataFrame) -> DataFrame:
    """Detect step changes that do not recur in an adjacent year. Add the count and total ``shift`` of those after each month."""
    series_window = Window.partitionBy(CODE_COL)
    age_window = series_window.orderBy("age")
    df = df.withColumn("height", when(col("basis") == "trend", log("level")))
    gap_months = lead("age").over(age_window) - col("age")
    df = df.withColumns(
        {"step": col("height") - lead("height").over(age_window), "apart": gap_months}
    )
    step = col("step")
    step_per_month = F.abs("step") / col("apart")
    threshold = greatest(
        lit(_SHIFT),
        _SHIFT_STEPS * median(step_per_month).over(series_window) * col("apart"),
    )
    seasonal_residuals = [
        F.abs(step - F.max(step).over(age_window.rangeBetween(offset, offset)))
        for offset in (-12, 12)
    ]
    df = df.withColumn(
        "jump", when(least(F.abs(step), *seasonal_residuals) > threshold, step)
    )
    later_months_window = age_window.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {
            "later_shifts": count("jump").over(later_months_window),
            "shift": zeroifnull(F.sum("jump").over(later_months_window)),
            "level_shifts": count("jump").over(series_window),
        }
    )


def _with_trend(df: DataFrame) -> DataFrame:
    """Add the series' ``annual_growth``, and detrend each level and peak by rebasing it to the series' last month."""
    series_window = Window.partitionBy(CODE_COL)
    prior_year = F.max(struct("height", "later_shifts")).over(
        series_window.orderBy("age").rangeBetween(12, 12)
    )
    is_comparable = prior_year["later_shifts"] == col("later_shifts")
    df = df.withColumn(
        "change", when(is_comparable, col("height") - prior_year["height"])
    )
    weight = count("change").over(series_window) ** 2
    growth = expm1(
        zeroifnull(median("change").over(series_window))
        * weight
        / (weight + _GROWTH_SHRINKAGE**2)
    )
    df = df.withColumns(
        {
            "annual_growth": growth,
            "history_months": count("*").over(series_window),
            "month": month("month_start"),
        }
    )
    rebase_factor = _growth_factor(col("age")) * exp("shift")
    return df.withColumns(
        {
            "untrended": col("level") * rebase_factor,
            "untrended_peak": col("peak") * rebase_factor,
        }
    )


def _growth_factor(months: Column) -> Column:
    return F.pow(1 + col("annual_growth"), months / 12)
