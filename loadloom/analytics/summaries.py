"""Daily, weekly, monthly and annual summaries of each series.

Functions with a ``readings`` parameter take typed readings; the others take the output of
``hourly.aggregate_hourly_loads``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    month,
    sequence,
    size,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    weekday,
    when,
    year,
)

from loadloom.functions import clock
from loadloom.functions.values import median_of_sorted, ratio_to_positive, reaches_peak
from loadloom.operators.blocks import LENGTH_COL, POSITION_COL, Blocks
from loadloom.operators.hourly import LOAD, hour_of_day, load_date, add_hourly_lags
from loadloom.operators.lookup import lookup_join
from loadloom.operators.ordering import top_n_per_group
from loadloom.operators.readings import measurements
from loadloom.series import CODE_COL, ROW_ID_COL, TIME_COL, VALUE_COL

PEAK_DAYS = 10
PLOT_BUCKETS = 500
DURATION_STEP_PCT = 5


def series_profile(readings: DataFrame) -> DataFrame:
    """Compute the time range and summary statistics of each series' measurements.

    The quartiles are exact. They are computed from row ranks, so no series is collected into memory.
    """
    measurements_df = measurements(readings)
    ranked_df = Blocks.of(
        measurements_df, [CODE_COL], [VALUE_COL, ROW_ID_COL]
    ).with_position(measurements_df)

    def quantile(fraction: float) -> Column:
        rank_distance = F.abs(col(POSITION_COL) - 1 - fraction * (col(LENGTH_COL) - 1))
        return F.sum(when(rank_distance < 1, (1 - rank_distance) * col(VALUE_COL)))

    return ranked_df.groupBy(CODE_COL).agg(
        count("*").alias("readings"),
        F.min(TIME_COL).alias("first_time"),
        F.max(TIME_COL).alias("last_time"),
        avg(VALUE_COL).alias("mean_load"),
        stddev_samp(VALUE_COL).alias("stddev_load"),
        F.min(VALUE_COL).alias("min_load"),
        quantile(0.25).alias("q25"),
        quantile(0.5).alias("median_load"),
        quantile(0.75).alias("q75"),
        F.max(VALUE_COL).alias("max_load"),
    )


def annual_peak_days(readings: DataFrame, num_days: int = PEAK_DAYS) -> DataFrame:
    """Return the top ``num_days`` daily peak readings per series and year, breaking ties by earliest reading."""
    peak_sort_key = struct((-col(VALUE_COL)).alias("depth"), TIME_COL, ROW_ID_COL)
    peaks_df = (
        measurements(readings)
        .groupBy(CODE_COL, col(TIME_COL).cast("date"))
        .agg(F.min(peak_sort_key).alias("peak"))
    )
    peaks_df = peaks_df.withColumn("year", year(f"peak.{TIME_COL}"))
    return top_n_per_group(
        peaks_df, [CODE_COL, "year"], ["peak"], num_days, "peak_rank"
    ).select(
        CODE_COL,
        "year",
        "peak_rank",
        f"peak.{ROW_ID_COL}",
        f"peak.{TIME_COL}",
        (-col("peak.depth")).alias(VALUE_COL),
    )


def plot_downsample(readings: DataFrame, num_buckets: int = PLOT_BUCKETS) -> DataFrame:
    """Downsample each series to the first, last, minimum and maximum reading per equal-width time bucket."""
    measurements_df = measurements(readings)
    time_ranges_df = measurements_df.groupBy(CODE_COL).agg(
        clock.epoch_second(F.min(TIME_COL)).alias("first"),
        clock.epoch_second(F.max(TIME_COL)).alias("last"),
    )
    elapsed = clock.epoch_second(col(TIME_COL)) - col("first")
    duration = col("last") - col("first") + 1
    bucket = (
        call_function("div", num_buckets * elapsed, duration)
        .cast("int")
        .alias("bucket")
    )
    reading = struct(TIME_COL, ROW_ID_COL, VALUE_COL)
    extremes = [
        F.min(struct(key, reading.alias("reading")))["reading"]
        for key in (col(VALUE_COL), -col(VALUE_COL))
    ]
    sampled_readings = array_distinct(
        array(F.min(reading), F.max(reading), *extremes)
    ).alias("kept")
    points_df = (
        lookup_join(measurements_df, time_ranges_df, [CODE_COL])
        .groupBy(CODE_COL, bucket)
        .agg(sampled_readings)
    )
    return points_df.select(CODE_COL, "bucket", inline("kept")).select(
        ROW_ID_COL, CODE_COL, "bucket", TIME_COL, VALUE_COL
    )


def compute_daily_summary(hourly: DataFrame) -> DataFrame:
    """Compute energy, base load, peak load and load factor per series and UTC date."""
    df = hourly.withColumn("load_date", load_date())
    df = df.withColumn(
        "peak", F.max(LOAD).over(Window.partitionBy(CODE_COL, "load_date"))
    )
    return df.groupBy(CODE_COL, "load_date").agg(
        count("*").cast("int").alias("hours"),
        F.sum(LOAD).alias("energy_mwh"),
        F.min(LOAD).alias("base_load"),
        F.max(LOAD).alias("peak_load"),
        F.min(when(reaches_peak(col(LOAD), col("peak")), hour_of_day())).alias(
            "peak_hour"
        ),
        ratio_to_positive(F.sum(LOAD), count("*") * F.max(LOAD)).alias("load_factor"),
    )


def compute_weekly_profile(hourly: DataFrame) -> DataFrame:
    """Compute the mean and median load per series, UTC weekday and hour.

    ``relative_load`` is the mean normalized by the series' mean absolute load.
    """
    profile_df = hourly.groupBy(
        CODE_COL, weekday(load_date()).alias("day_of_week"), hour_of_day().alias("hour")
    ).agg(
        count("*").alias("hours"),
        avg(LOAD).alias("mean_load"),
        sort_array(collect_list(LOAD)).alias("loads"),
        F.sum(F.abs(LOAD)).alias("magnitude"),
    )
    series_window = Window.partitionBy(CODE_COL)
    mean_abs_load = F.sum("magnitude").over(series_window) / F.sum("hours").over(
        series_window
    )
    profile_df = profile_df.withColumn(
        "median_load", median_of_sorted(col("loads"))
    ).drop("loads")
    return profile_df.withColumn(
        "relative_load", try_divide("mean_load", mean_abs_load)
    ).drop("magnitude")


def monthly_year_over_year(hourly: DataFrame) -> DataFrame:
    """Compute monthly demand per series and its year-over-year growth factor."""
    monthly_df = hourly.groupBy(
        CODE_COL, year(load_date()).alias("year"), month(load_date()).alias("month")
    ).agg(
        count("*").alias("hours"),
        F.sum(LOAD).alias("energy_mwh"),
        avg(LOAD).alias("mean_load"),
    )
    prior_year_window = (
        Window.partitionBy(CODE_COL, "month").orderBy("year").rangeBetween(-1, -1)
    )
    monthly_df = monthly_df.withColumn(
        "prior_mean_load", F.max("mean_load").over(prior_year_window)
    )
    return monthly_df.withColumn(
        "growth_factor", ratio_to_positive(col("mean_load"), col("prior_mean_load"))
    )


def compute_duration_curve(
    hourly: DataFrame, step_pct: int = DURATION_STEP_PCT
) -> DataFrame:
    """Compute the load duration curve per series and year.

    Each point is the load reached or exceeded for that percentage of hours. A year has at most 8,784 hours,
    which bounds the size of the collected array.
    """
    loads_desc = sort_array(collect_list(LOAD), asc=False).alias("loads")
    yearly_df = hourly.groupBy(CODE_COL, year(load_date()).alias("year")).agg(
        loads_desc
    )
    points_df = yearly_df.withColumn(
        "duration_pct", explode(sequence(lit(0), lit(100), lit(step_pct)))
    )
    num_hours = size("loads")
    rank = greatest(lit(1), ceil(num_hours * col("duration_pct") / 100)).cast("int")
    return points_df.select(
        CODE_COL,
        "year",
        "duration_pct",
        num_hours.cast("long").alias("hours"),
        get("loads", rank - 1).alias(VALUE_COL),
    )


def compute_monthly_ramps(hourly: DataFrame) -> DataFrame:
    """Summarize ramps (load changes between consecutive clock hours) per series and month."""
    ramp = col(LOAD) - col("lag_1h")
    lagged_df = add_hourly_lags(hourly, 1).filter(isnotnull("lag_1h"))
    return lagged_df.groupBy(
        CODE_COL, clock.month_start(load_date()).alias("month_start")
    ).agg(
        count("*").alias("ramps"),
        F.max(ramp).alias("max_ramp"),
        F.min(ramp).alias("min_ramp"),
        avg(F.abs(ramp)).alias("mean_abs_ramp"),
    )
