"""Per-series linear regression, fitted from aggregated moments.

Spark aggregates the means and co-moments; NumPy only solves the resulting small systems of equations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    covar_pop,
    first,
    floor,
    map_from_entries,
    map_values,
    pandas_udf,
    struct,
    transform_values,
    try_element_at,
)

from loadloom.functions import clock
from loadloom.functions.clock import DAY_HOURS, WEEK_HOURS
from loadloom.functions.values import FLOAT_TOLERANCE
from loadloom.operators.blocks import LENGTH_COL, POSITION_COL, Blocks
from loadloom.operators.hourly import (
    HOUR,
    LOAD,
    hour_of_day,
    hour_start,
    hourly_range_window,
    load_at_offset,
    load_date,
    add_hourly_window_columns,
    add_hourly_lags,
)
from loadloom.series import CODE_COL
from loadloom.session import materialize

MIN_EXAMPLES = 2 * WEEK_HOURS
MIN_TRAIN_EXAMPLES = WEEK_HOURS
# The last 1/N of each series' examples is held out as the test set.
TEST_SPLIT_DIVISOR = 5


@dataclass(frozen=True)
class SeriesFits:
    """Per-series coefficients and test error (``models``) and hourly test set predictions (``predictions``)."""

    models: DataFrame
    predictions: DataFrame


def fit_next_hour(hourly_df: DataFrame, min_examples: int = MIN_EXAMPLES) -> SeriesFits:
    """Regress each series' load on lag and calendar features, and predict its held-out last fifth.

    Fitting an intercept per hour of day is equivalent to centring every variable per hour of day,
    which leaves only four slopes to solve for.
    """
    features = ["lag_1h", "lag_24h", "mean_24h", "is_weekend"]
    window_exprs = {
        "lag_1h": load_at_offset(-1),
        "lag_24h": load_at_offset(-DAY_HOURS),
        "mean_24h": avg(LOAD).over(hourly_range_window(-DAY_HOURS, -1)),
    }
    examples_df = materialize(
        add_hourly_window_columns(hourly_df, window_exprs, before=DAY_HOURS).na.drop()
    )
    examples_df = (
        Blocks.of(examples_df, [CODE_COL], [HOUR])
        .with_position(examples_df)
        .where(col(LENGTH_COL) >= min_examples)
    )
    examples_df = examples_df.withColumns(
        {
            "hour": hour_of_day(),
            "is_weekend": clock.is_weekend(load_date()).cast("double"),
        }
    )
    is_test = col(POSITION_COL) > col(LENGTH_COL) - floor(
        col(LENGTH_COL) / TEST_SPLIT_DIVISOR
    )

    variables = [*features, LOAD]
    hour_moments_df = (
        examples_df.where(~is_test)
        .groupBy(CODE_COL, "hour")
        .agg(*_moment_aggregates(variables))
    )
    moments_df = hour_moments_df.groupBy(CODE_COL).agg(
        array(*[F.sum(f"{x}*{y}") for x, y in _upper_triangle_pairs(variables)]).alias(
            "products"
        ),
        array(*[F.sum(col("count") * col(name) ** 2) for name in features]).alias(
            "levels"
        ),
        map_from_entries(collect_list(struct("hour", struct(*variables)))).alias(
            "hour_means"
        ),
    )
    intercepts = transform_values(
        "hour_means",
        lambda _, means: means[LOAD] - _dot_with_slopes([means[x] for x in features]),
    )
    models_df = materialize(
        moments_df.withColumn("slopes", _least_squares_slopes()).select(
            CODE_COL, "slopes", intercepts.alias("hour_constants")
        )
    )

    # An hour of day missing from the training set falls back to the series' smallest intercept.
    intercept = coalesce(
        try_element_at("hour_constants", "hour"),
        array_min(map_values("hour_constants")),
    )
    predicted = (intercept + _dot_with_slopes([col(name) for name in features])).alias(
        "predicted"
    )
    test_df = examples_df.where(is_test).join(models_df, CODE_COL)
    predictions_df = materialize(
        test_df.select(CODE_COL, hour_start(), col(LOAD).alias("actual"), predicted)
    )
    errors_df = predictions_df.groupBy(CODE_COL).agg(
        avg(F.abs(col("predicted") - col("actual"))).alias("test_mae")
    )
    slopes = [col("slopes")[index].alias(name) for index, name in enumerate(features)]
    return SeriesFits(
        models_df.select(CODE_COL, *slopes, "hour_constants").join(errors_df, CODE_COL),
        predictions_df,
    )


def backtest_monthly_refits(
    hourly_df: DataFrame, min_train_examples: int = MIN_TRAIN_EXAMPLES
) -> DataFrame:
    """Backtest a day-ahead linear model, scoring each month with a fit on all earlier months of its series.

    The training moments are cumulative sums over an expanding window, so refits do not rescan the examples.
    """
    features = ["lag_24h", "lag_168h"]
    variables = [*features, LOAD]
    examples_df = add_hourly_lags(hourly_df, DAY_HOURS, WEEK_HOURS).na.drop()
    examples_df = materialize(
        examples_df.select(
            CODE_COL, clock.month_start(load_date()).alias("month_start"), *variables
        )
    )
    monthly_df = examples_df.groupBy(CODE_COL, "month_start").agg(
        *_moment_aggregates(variables)
    )

    month_window = Window.partitionBy(CODE_COL).orderBy("month_start")

    def sum_prior_months(column: Column) -> Column:
        return F.sum(column).over(
            month_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    # Centre on the first month's means to avoid losing precision when values are large relative to their variance.
    monthly_df = monthly_df.withColumns(
        {f"origin_{name}": first(name).over(month_window) for name in variables}
    )
    count = col("count")
    train_count = sum_prior_months(col("count"))
    offsets = {name: col(name) - col(f"origin_{name}") for name in variables}
    mean_offsets = {
        name: sum_prior_months(count * offsets[name]) / train_count
        for name in variables
    }
    means = {name: col(f"origin_{name}") + mean_offsets[name] for name in variables}
    products = [
        sum_prior_months(col(f"{x}*{y}") + count * offsets[x] * offsets[y])
        - train_count * mean_offsets[x] * mean_offsets[y]
        for x, y in _upper_triangle_pairs(variables)
    ]
    models_df = monthly_df.select(
        CODE_COL,
        "month_start",
        train_count.alias("trained"),
        array(*products).alias("products"),
        array(*[train_count * means[name] ** 2 for name in features]).alias("levels"),
        *[mean.alias(f"mean_{name}") for name, mean in means.items()],
    )
    models_df = models_df.where(col("trained") >= min_train_examples).withColumn(
        "slopes", _least_squares_slopes()
    )

    predicted = col(f"mean_{LOAD}") + _dot_with_slopes(
        [col(name) - col(f"mean_{name}") for name in features]
    )
    grouped = examples_df.join(models_df, [CODE_COL, "month_start"]).groupBy(
        CODE_COL, "month_start", "trained"
    )
    return grouped.agg(
        F.count("*").alias("tested"),
        avg(F.abs(predicted - col(LOAD))).alias("mae"),
        avg(F.abs(col("lag_24h") - col(LOAD))).alias("baseline_mae"),
    )


def _upper_triangle_pairs(variables: Sequence[str]) -> list[tuple[str, str]]:
    """Return the variable pairs in the upper triangle of the co-moment matrix, in row-major order."""
    return list(combinations_with_replacement(variables, 2))


def _moment_aggregates(variables: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for a group's count, centred sums of products and means."""
    products = [
        (covar_pop(x, y) * F.count("*")).alias(f"{x}*{y}")
        for x, y in _upper_triangle_pairs(variables)
    ]
    return [
        F.count("*").alias("count"),
        *products,
        *[avg(name).alias(name) for name in variables],
    ]


def _dot_with_slopes(values: Sequence[Column]) -> Column:
    return sum(col("slopes")[index] * value for index, value in enumerate(values))


def _least_squares_slopes() -> Column:
    """Compute least-squares slopes from ``products`` (co-moments, target last) and ``levels`` (summed squared feature means)."""
    return pandas_udf(_solve_normal_equations, "array<double>")("products", "levels")


def _solve_normal_equations(products: pd.Series, levels: pd.Series) -> pd.Series:
    """Solve a batch of normal equations. Constant features get slope 0, and collinear ones share their weight."""
    squared_levels = np.stack(levels)
    num_features = squared_levels.shape[1]
    rows, columns = np.triu_indices(num_features + 1)
    comoments = np.empty((len(products), num_features + 1, num_features + 1))
    comoments[:, rows, columns] = comoments[:, columns, rows] = np.nan_to_num(
        np.stack(products), posinf=0, neginf=0
    )
    sum_squares = np.diagonal(comoments, axis1=1, axis2=2)[:, :num_features]
    has_variance = sum_squares > FLOAT_TOLERANCE**2 * squared_levels
    scale = has_variance / np.sqrt(np.where(has_variance, sum_squares, 1))
    correlations = (
        comoments[:, :num_features, :num_features]
        * scale[:, :, None]
        * scale[:, None, :]
    )
    inverse = np.linalg.pinv(correlations, rcond=FLOAT_TOLERANCE, hermitian=True)
    return pd.Series(
        list(
            np.einsum(
                "nij,nj->ni", inverse, comoments[:, :num_features, num_features] * scale
            )
            * scale
        )
    )
