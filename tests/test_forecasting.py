"""Test forecasts against brute-force references or holdout accuracy. Series built in the tests are synthetic."""

import numpy as np
import pandas as pd
import pytest

from loadloom.forecasting import day_ahead, least_squares, outlook, selection
from loadloom.queries import forecasts
from tests.brute_force import to_hourly_df, earlier, load_hourly_series
from tests.made_up import START, synthetic_load


def predict_least_squares(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    weights = np.linalg.lstsq(train.drop(columns="y").to_numpy(float), train["y"])[0]
    return test.drop(columns="y").to_numpy(float) @ weights


def build_day_ahead_examples(loads: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        {"y": loads, "day": earlier(loads, 24), "week": earlier(loads, 168), "one": 1}
    ).dropna()


def get_holdout_examples(data_dir: str) -> list[tuple]:
    series = load_hourly_series(data_dir)
    examples = [
        (code, hour)
        for code, loads in series.items()
        for hour in build_day_ahead_examples(loads).index
    ]
    cutoff = sorted(hour for _, hour in examples)[-(-len(examples) * 4 // 5) - 1]
    return sorted(example for example in examples if example[1] > cutoff)


def test_seasonal_smoothing_matches_reference_recurrence(spark, any_tables):
    expected = {}
    for code, loads in load_hourly_series(any_tables).items():
        level = loads.iloc[0]
        seasonal_offsets = np.zeros((7, 24))
        for time, load in loads.items():
            error = load - level - seasonal_offsets[time.weekday(), time.hour]
            level += 0.02 * error
            seasonal_offsets[time.weekday(), time.hour] += 0.3 * error
        for horizon in range(1, 25 if len(loads) >= 336 else 0):
            time = loads.index[-1] + pd.Timedelta(hours=horizon)
            expected[code, horizon, time] = (
                level + seasonal_offsets[time.weekday(), time.hour]
            )
    result = forecasts.seasonal_smoothing_forecast(spark, any_tables).collect()
    assert {row[:3]: row.forecast for row in result} == pytest.approx(expected)


def test_next_hour_models_match_ordinary_least_squares(spark, any_tables):
    expected = {}
    for code, loads in load_hourly_series(any_tables).items():
        rolling_mean = loads.rolling("24h", closed="left").mean()
        history_features = {
            "hour": earlier(loads, 1),
            "day": earlier(loads, 24),
            "mean": rolling_mean,
        }
        calendar_features = {
            "weekend": loads.index.weekday >= 5,
            **{hour: loads.index.hour == hour for hour in range(24)},
        }
        examples = pd.DataFrame(
            {"y": loads, **history_features, **calendar_features}
        ).dropna()
        if len(examples) >= 336:
            train, test = (
                examples.iloc[: -(len(examples) // 5)],
                examples.iloc[-(len(examples) // 5) :],
            )
            expected |= {
                (code, hour): y
                for hour, y in zip(test.index, predict_least_squares(train, test))
            }
    result = forecasts.linear_forecast_per_series(spark, any_tables).collect()
    assert {row[:2]: row.predicted for row in result} == pytest.approx(
        expected, rel=1e-7
    )


def test_monthly_refits_match_ordinary_least_squares(spark, any_tables):
    expected = []
    for code, loads in load_hourly_series(any_tables).items():
        examples = build_day_ahead_examples(loads)
        for month, test in examples.groupby(examples.index.to_period("M")):
            train = examples[examples.index < month.start_time]
            if len(train) >= 168:
                predictions = predict_least_squares(train, test), test["day"]
                maes = [
                    (predicted - test["y"]).abs().mean() for predicted in predictions
                ]
                expected.append(
                    (
                        code,
                        month.start_time.date(),
                        len(train),
                        len(test),
                        *map(pytest.approx, maes),
                    )
                )
    assert (
        sorted(
            map(tuple, forecasts.rolling_origin_backtest(spark, any_tables).collect())
        )
        == expected
    )


def test_constant_and_collinear_features_fit_exactly(spark):
    hours = pd.date_range(START, periods=1_200, freq="h")
    series = {
        "flat": 0.1,
        "daily": 1e6 + hours.hour.to_numpy(),
        "rising": 5.0 + np.arange(len(hours)),
    }
    hourly_df = to_hourly_df(
        spark, {code: pd.Series(loads, hours) for code, loads in series.items()}
    )
    models = least_squares.fit_next_hour(hourly_df).models.collect()
    assert [row.test_mae for row in models] == pytest.approx([0] * 3, abs=1e-6)
    monthly_metrics = least_squares.backtest_monthly_refits(hourly_df).collect()
    assert [row.mae for row in monthly_metrics] == pytest.approx([0] * 3, abs=1e-6)


def test_pooled_model_beats_previous_day_baseline_on_holdout(spark, any_tables):
    result = forecasts.pooled_day_ahead_model(spark, any_tables).toArrow().to_pandas()
    assert sorted(zip(result.country_code, result.hour_start)) == get_holdout_examples(
        any_tables
    )
    assert np.isfinite(result.predicted).all()
    assert (result.predicted - result.actual).abs().sum() < 0.9 * (
        result.baseline - result.actual
    ).abs().sum()


def test_predictions_have_no_leakage_from_last_24_hours(spark, small_tables, tmp_path):
    series = load_hourly_series(small_tables)
    cutoff = max(loads.index[-1] for loads in series.values()) - pd.Timedelta(hours=24)
    perturbed = {
        code: loads.mask(loads.index > cutoff, 1.1 * loads)
        for code, loads in series.items()
    }
    runs = {str(tmp_path / "before"): series, str(tmp_path / "after"): perturbed}
    evaluations = [
        day_ahead.evaluate_pooled_model(to_hourly_df(spark, loads), path)
        for path, loads in runs.items()
    ]
    before, after = (
        {row[:2]: row.predicted for row in evaluation.predictions.collect()}
        for evaluation in evaluations
    )
    assert after == pytest.approx(before)
    assert evaluations[0].mae != evaluations[1].mae


def test_prediction_intervals_have_80_percent_coverage_and_bounded_width(
    spark, medium_tables
):
    result = forecasts.forecast_intervals(spark, medium_tables).toArrow().to_pandas()
    assert sorted(zip(result.country_code, result.hour_start)) == get_holdout_examples(
        medium_tables
    )
    assert (result.lower_bound <= result.upper_bound).all()
    assert (
        0.7
        <= result.actual.between(result.lower_bound, result.upper_bound).mean()
        <= 0.9
    )
    assert (result.upper_bound - result.lower_bound).sum() <= 3 * (
        result.baseline - result.actual
    ).abs().sum()


def test_prediction_interval_coverage_holds_across_volatility_levels(spark):
    rng = np.random.default_rng(0)
    hours = pd.date_range(START, periods=8_000, freq="h")
    sigmas = {"calm": 0.01, "lively": 0.1, "volatile": 0.4, "wild": 1.0}
    series = {
        code: pd.Series(1_000 * rng.lognormal(0, sigma, len(hours)), hours)
        for code, sigma in sigmas.items()
    }
    result = (
        day_ahead.compute_prediction_intervals(to_hourly_df(spark, series))
        .toArrow()
        .to_pandas()
    )
    coverage = (
        result.actual.between(result.lower_bound, result.upper_bound)
        .groupby(result.country_code)
        .mean()
    )
    assert coverage.tolist() == pytest.approx([0.8] * 4, abs=0.05)


def test_forecast_follows_daily_profile_after_long_gap(spark, tmp_path):
    hours = pd.date_range(START, periods=24 * 70, freq="h")
    pattern = pd.Series([synthetic_load(hour) for hour in hours], hours)
    hourly_df = to_hourly_df(
        spark, {"paused": pattern.drop(hours[24 * 28 : -26])[:-24]}
    )
    result = sorted(
        day_ahead.forecast_next_day(hourly_df, str(tmp_path / "model")).collect()
    )
    assert {row.method for row in result} == {"model"}
    assert [row.forecast for row in result] == pytest.approx(
        pattern[-24:].tolist(), rel=0.2
    )
    assert [row.forecast for row in result[:22]] == pytest.approx(
        pattern[-24:-2].tolist()
    )


def test_next_day_forecasts_beat_last_value_and_publish_idempotently_per_origin(
    spark, medium_tables, tmp_path
):
    series = load_hourly_series(medium_tables)
    train_series = {
        code: loads[: loads.index[-1] - pd.Timedelta(hours=24)]
        for code, loads in series.items()
    }
    result = day_ahead.publish_next_day(
        to_hourly_df(spark, train_series), str(tmp_path)
    ).collect()
    assert len(result) == 24 * sum(len(loads) > 0 for loads in train_series.values())
    model_error = last_value_error = 0
    for row in result:
        history = train_series[row.country_code]
        assert (row.history_hours, row.method) == (
            len(history),
            "model" if len(history) >= 336 else "last_value",
        )
        assert row.method == "model" or row.forecast == history.iloc[-1]
        if row.method == "model" and row.hour_start in series[row.country_code]:
            actual = series[row.country_code][row.hour_start]
            model_error += abs(row.forecast - actual)
            last_value_error += abs(history.iloc[-1] - actual)
    assert model_error < 0.6 * last_value_error

    for _ in range(2):
        day_ahead.publish_next_day(to_hourly_df(spark, series), str(tmp_path))
    assert day_ahead.forecast_table(
        spark, str(tmp_path / "forecasts")
    ).read().count() == len(result) + 24 * len(series)


def test_model_search_selects_best_model_per_series(spark, tmp_path):
    rng = np.random.default_rng(0)
    hours = pd.date_range(START, periods=24 * 120, freq="h")
    pattern = pd.Series([synthetic_load(hour) for hour in hours], hours)
    series = {
        "noisy": pattern * rng.normal(1, 0.03, len(hours)),
        "exact": pattern,
        "ended": pattern.iloc[:400],
    }
    series["no examples"] = pattern.iloc[:3]
    selected_df = selection.search_models(to_hourly_df(spark, series), str(tmp_path))
    result = {row.country_code: row for row in selected_df.collect()}
    assert result["exact"].test_mae == pytest.approx(0, abs=1e-9)
    assert (tmp_path / result["noisy"].model).is_dir()
    assert result["noisy"].test_mae < 0.6 * result["noisy"].baseline_test_mae
    assert (result["ended"].chosen_on, result["ended"].test_mae) == ("all_series", None)
    assert result["no examples"].model == result["ended"].model

    forecaster = selection.load_selected_forecasters(spark, str(tmp_path))
    for row in (
        day_ahead.forecast_next_day(to_hourly_df(spark, series), forecaster)
        .where("method = 'model'")
        .collect()
    ):
        assert row.forecast == pytest.approx(
            synthetic_load(row.hour_start),
            rel=1e-9 if row.country_code == "exact" else 0.1,
        )


def test_feature_importance_ranks_predictive_lag_first(spark):
    # Each hour of the day is an independent random walk, so only the 24-hour lag is informative.
    loads = (
        1_000 + np.random.default_rng(0).normal(0, 10, (150, 24)).cumsum(axis=0).ravel()
    )
    hourly_df = to_hourly_df(
        spark,
        {"A": pd.Series(loads, pd.date_range(START, periods=len(loads), freq="h"))},
    )
    ranked = sorted(selection.rank_feature_importance(hourly_df).collect())
    assert ranked[0][:3] == (1, "lag_24h", "lag")
    assert ranked[0].importance > 0.2 > ranked[1].importance
    assert {row.kind for row in ranked} == {"calendar", "lag", "rolling"}


def test_feature_importance_ranks_predictive_rolling_mean_first(spark):
    # The daily level is a random walk with heavy hourly noise, so only the last day's mean estimates it well.
    rng = np.random.default_rng(0)
    loads = (
        2_000
        + np.repeat(rng.normal(0, 40, 400).cumsum(), 24)
        + rng.normal(0, 150, 400 * 24)
    )
    hourly_df = to_hourly_df(
        spark,
        {"A": pd.Series(loads, pd.date_range(START, periods=len(loads), freq="h"))},
    )
    ranked = sorted(selection.rank_feature_importance(hourly_df).collect())
    assert (
        ranked[0][:3] == (1, "last_day_mean", "rolling")
        and ranked[0].importance > 3 * ranked[1].importance
    )


def test_outlook_estimates_fast_growth_adjusts_for_level_shifts_and_covers_all_series(
    spark,
):
    hours = pd.date_range("2015-01-01", "2016-12-31 23:00", freq="h")
    steady = pd.Series([synthetic_load(hour) for hour in hours], hours)
    series = {
        "growing": steady * 1.25 ** (np.arange(len(hours)) / 8_766),
        "remetered": steady.mask(hours >= "2016-03-01", 1.6 * steady),
        "brief": steady[:5],
        "exporting": steady - 2_000,
    }
    result = (
        outlook.project_demand(to_hourly_df(spark, series))
        .toArrow()
        .to_pandas()
        .groupby("country_code")
    )
    trend_summary = (
        result[["basis", "level_shifts", "annual_growth"]].first().T.to_dict("list")
    )
    assert trend_summary == {
        "growing": ["trend", 0, pytest.approx(0.25, abs=0.01)],
        "remetered": ["trend", 1, pytest.approx(0, abs=0.01)],
        "brief": ["short_history", 0, 0],
        "exporting": ["signed_level", 0, 0],
    }
    mean = steady.mean()
    expected = {
        "growing": mean * 1.25**3,
        "remetered": 1.6 * mean,
        "exporting": mean - 2_000,
    }
    expected["brief"] = steady[:5].mean()
    assert result.mean_load.mean().to_dict() == pytest.approx(
        expected, rel=0.03
    ) and set(result.size()) == {24}


def test_outlook_predicts_holdout_year(spark):
    hours = pd.date_range("2015-01-01", "2018-12-31 23:00", freq="h")
    seasonality = 1 + 0.2 * np.cos(hours.dayofyear.to_numpy() / 365 * 2 * np.pi)
    loads = (
        pd.Series([synthetic_load(hour) for hour in hours], hours)
        * seasonality
        * 1.03 ** (np.arange(len(hours)) / 8_766)
    )
    train = loads[:"2017"].copy()
    train.iloc[::500] *= 50
    result = outlook.project_demand(
        to_hourly_df(spark, {"long": train, "young": train["2017-09":]}), 12
    ).collect()
    actual = loads["2018":].resample("MS")
    for code, seasonality_source, tolerance in (
        ("long", "own", 0.02),
        ("young", "shared", 0.06),
    ):
        monthly_rows = sorted(row for row in result if row.country_code == code)
        assert {row.seasons for row in monthly_rows} == {seasonality_source}
        assert [row.energy_mwh for row in monthly_rows] == pytest.approx(
            actual.sum().tolist(), rel=tolerance
        )
        assert [row.peak_load for row in monthly_rows] == pytest.approx(
            actual.max().tolist(), rel=tolerance + 0.03
        )
