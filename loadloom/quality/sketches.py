"""Single-pass approximate aggregations over the whole feed, using fixed-size mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
    zeroifnull,
)

from loadloom.functions import clock
from loadloom.functions.values import is_finite, is_measured
from loadloom.series import CODE_COL, TIME_COL, VALUE_COL
from loadloom.session import materialize_with_metrics

QUANTILE_PERCENTS = (1, 25, 50, 75, 99)
# The relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 5_000
# Retaining the 2**14 smallest hashes gives distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def estimate_load_quantiles(
    readings: DataFrame, percents: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Compute approximate quantiles per series. Each estimate is a value observed in that series."""
    estimates = percentile_approx(
        VALUE_COL, [percent / 100 for percent in percents], _RANK_ACCURACY
    )
    valid_df = readings.filter((col(CODE_COL) != "") & is_measured(col(VALUE_COL)))
    quantiles_df = valid_df.groupBy(CODE_COL).agg(
        count("*").alias("readings"), estimates.alias("estimates")
    )
    exploded_quantiles = explode(
        map_from_arrays(lit(list(percents)), "estimates")
    ).alias("quantile_pct", "estimate")
    return quantiles_df.select(CODE_COL, "readings", exploded_quantiles).select(
        CODE_COL, "quantile_pct", "readings", "estimate"
    )


def estimate_feed_coverage(readings: DataFrame) -> DataFrame:
    """Estimate distinct counts of series and series-hours per month, per year and overall.

    Yearly and overall counts are unions of the monthly sketches, so the input is scanned once. A union
    of theta sketches depends only on the set of hashes, so row order and duplicates do not affect it.
    """
    monthly_df = readings.groupBy(clock.month_start(col(TIME_COL)).alias("month")).agg(
        count("*").alias("rows"),
        theta_sketch_agg(xxhash64(CODE_COL), _SKETCH_BITS).alias("series"),
        theta_sketch_agg(
            xxhash64(CODE_COL, clock.hour_number(col(TIME_COL))), _SKETCH_BITS
        ).alias("series_hours"),
    )
    month_start_str = col("month").cast("string")
    periods = array(
        substring(month_start_str, 1, 7), substring(month_start_str, 1, 4), lit("all")
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(
            f"{name}_estimate"
        )
        for name in ("series", "series_hours")
    ]
    by_period = monthly_df.withColumn("period", explode(periods)).groupBy("period")
    return by_period.agg(F.sum("rows").alias("row_count"), *estimates)


def find_frequent_values(
    readings: DataFrame, inverse_support: int = 5_000, min_count: int = 5
) -> DataFrame:
    """Return finite values with a relative frequency of at least ``1 / inverse_support`` and at least ``min_count`` rows.

    A frequent-items sketch is built per partition, so only each partition's top-k values are shuffled.
    The count error is less than a quarter of the reporting threshold, and there are no false
    negatives.
    """
    finite_df = readings.filter(is_finite(col(VALUE_COL))).withColumn(
        "task", spark_partition_id()
    )
    top_k = call_function(
        "approx_top_k",
        col(VALUE_COL) + 0.0,
        lit(8 * inverse_support),
        lit(32 * inverse_support),
    )
    per_partition_df = finite_df.groupBy("task").agg(
        count("*").alias("rows"), top_k.alias("commonest")
    )
    top_k_df, metrics = materialize_with_metrics(
        per_partition_df, total=zeroifnull(F.sum("rows"))
    )
    by_value = top_k_df.select(inline("commonest")).groupBy(
        col("item").alias(VALUE_COL)
    )
    support_threshold = metrics["total"] / inverse_support
    is_frequent = col("estimated_count") + support_threshold // 4 >= max(
        min_count, support_threshold
    )
    return by_value.agg(F.sum("count").alias("estimated_count")).filter(is_frequent)
