"""Test model features against Spark window functions and regressors against MLlib. All data is synthetic."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, try_divide

from loadloom.forecasting import day_ahead, selection
from loadloom.forecasting.examples import LAGS, with_features
from loadloom.forecasting.fitting import can_fit_together, fit_estimators
from loadloom.operators.hourly import (
    LOAD,
    hourly_range_window,
    load_at_offset,
    add_hourly_window_columns,
)
from tests.brute_force import to_hourly_df
from tests.made_up import START, synthetic_load


@pytest.fixture(scope="module")
def training(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(6_000, 9))
    x[:, 6], x[:, 7], x[:, 8] = x[:, 6] > 1, x[:, 7] * (x[:, 6] > 1), 3
    label = (
        x[:, :6].sum(axis=1)
        + 2 * (x[:, 0] > 0) * x[:, 1]
        + 3 * x[:, 7]
        + rng.normal(size=len(x))
    )
    df = spark.createDataFrame(
        list(zip(x.tolist(), label.tolist())), "features array<double>, label double"
    )
    return df.coalesce(3).withColumn("features", array_to_vector("features"))


def predictions(model, df) -> np.ndarray:
    return model.transform(df).select("prediction").toArrow()["prediction"].to_numpy()


def test_ridge_and_tree_match_mllib_and_forest_has_similar_mae(training):
    candidates = selection.default_candidates()
    labels = training.select("label").toArrow()["label"].to_numpy()
    for name, model in fit_estimators(candidates, training, training).items():
        actual = predictions(model, training)
        expected = predictions(candidates[name].fit(training), training)
        if name == "forest_depth_6":
            assert np.abs(actual - labels).mean() == pytest.approx(
                np.abs(expected - labels).mean(), rel=0.05
            )
        else:
            assert actual == pytest.approx(expected, abs=1e-8), name


def test_identical_examples_produce_constant_models(spark, training):
    duplicates_df = training.where(training.label == training.first().label).crossJoin(
        spark.range(200)
    )
    for model in fit_estimators(
        selection.default_candidates(), duplicates_df, duplicates_df
    ).values():
        assert predictions(model, training) == pytest.approx(
            duplicates_df.first().label
        )


def test_unsupported_estimators_and_params_fall_back_to_mllib():
    unsupported = [
        GBTRegressor(),
        DecisionTreeRegressor(maxBins=64),
        GeneralizedLinearRegression(family="poisson"),
    ]
    assert not any(map(can_fit_together, unsupported))


def test_large_model_search_skips_caching_and_saves_best_models(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(selection, "MAX_CACHED_EXAMPLES", 1_000)
    monkeypatch.setattr(
        Estimator, "fit", lambda *_: pytest.fail("MLlib would cache the examples.")
    )
    hours = pd.date_range(START, periods=24 * 120, freq="h")
    noise = np.random.default_rng(0).normal(1, 0.03, len(hours))
    hourly_df = to_hourly_df(
        spark,
        {"noisy": pd.Series([synthetic_load(hour) for hour in hours], hours) * noise},
    )
    (selected,) = selection.search_models(hourly_df, str(tmp_path)).collect()
    assert (
        selected.model in selection.default_candidates()
        and selected.test_mae < 0.6 * selected.baseline_test_mae
    )
    forecasts = day_ahead.forecast_next_day(
        hourly_df, selection.load_selected_forecasters(spark, str(tmp_path))
    ).collect()
    assert [row.forecast for row in forecasts] == pytest.approx(
        [synthetic_load(row.hour_start) for row in forecasts], rel=0.1
    )
    assert len(forecasts) == 24


def test_features_match_window_functions_exactly_across_gaps_years_and_batches(
    spark, with_settings
):
    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 333})
    hourly_df = spark.range(12_000).where(
        "hash(id) % 9 <> 0 AND id NOT BETWEEN 3000 AND 5000"
    )
    hourly_df = hourly_df.selectExpr(
        "array('A', 'B', NULL)[id % 3] AS country_code",
        "(id DIV 3 - 2500)::INT AS hour_number",
        "CASE WHEN id % 53 = 0 THEN NULL WHEN id % 7 = 0 THEN 0 WHEN id = 9001 THEN 'inf'::DOUBLE "
        "ELSE hash(id) / 7 END AS load",
    )
    window_exprs = {f"lag_{lag}h": load_at_offset(-lag) for lag in LAGS}
    window_exprs["last_day_mean"] = avg(LOAD).over(hourly_range_window(-47, -24))
    window_exprs["week_ago_day_mean"] = avg(LOAD).over(hourly_range_window(-215, -192))
    lagged_load = coalesce("lag_168h", "lag_24h")
    relative_change = try_divide(
        F.abs(col(LOAD) - lagged_load), (F.abs(LOAD) + F.abs(lagged_load)) / 2
    )
    volatility = {
        "volatility": avg(relative_change).over(hourly_range_window(-95, -24))
    }
    expected_df = add_hourly_window_columns(
        hourly_df, window_exprs, before=max(LAGS), then=volatility
    )
    result_df = with_features(hourly_df).select(expected_df.columns)
    assert sorted(map(repr, result_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )
