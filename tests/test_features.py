"""Example-based tests for feature engineering. All readings are synthetic."""

from datetime import UTC
from zoneinfo import ZoneInfo, available_timezones

import pytest

from loadloom.analytics.local_time import add_local_calendar_features
from loadloom.operators.features import History, build_features
from loadloom.session import create_local_df
from loadloom.sources import tables
from tests.made_up import NAN, START, column, readings


def test_builds_features_for_linear_ramp_into_weekend(spark):
    df = build_features(readings(spark, {"A": range(100, 126)})).drop(
        "row_id", "date_utc", "country_code"
    )
    assert (
        df.columns[1:]
        == "hour day_of_week month is_weekend load_lag_1h load_lag_24h rolling_mean_24h".split()
    )
    assert sorted(df.collect()) == [
        (124, 0, 5, 1, 1, 123, 100, 112.5),
        (125, 1, 5, 1, 1, 124, 101, 113.5),
    ]


def test_drops_first_24_rows_of_each_series(spark):
    df = build_features(
        readings(spark, {"short": [1] * 24, "long": [1] * 30, None: [1] * 30})
    )
    assert column(df, "country_code") == ["long"] * 6


def test_drops_rows_with_missing_value_or_lag(spark):
    df = build_features(readings(spark, {"A": [0] * 30 + [NAN] + [0] * 30}))
    assert set(range(24, 61)) - set(column(df, "row_id")) == {30, 31, 54}


def test_supports_custom_lags_and_rolling_window(spark):
    df = build_features(
        readings(spark, {"A": [1, 2, 4, 8]}), History(lags=(3,), mean_rows=2)
    )
    assert df.select("load_lag_3h", "rolling_mean_2h").collect() == [(1, 6)]


def test_rejects_negative_lag():
    with pytest.raises(ValueError):
        History(lags=(-1,))


def test_converts_to_local_time_in_all_time_zones(spark):
    zones = available_timezones() - {"localtime"}
    expected = {
        zone: START.replace(tzinfo=UTC).astimezone(ZoneInfo(zone)).replace(tzinfo=None)
        for zone in zones
    }
    expected |= dict.fromkeys(["+02:00", "PST", "europe/berlin", "Mars/Olympus"], START)
    areas_df = create_local_df(
        spark,
        [(zone, None, None, zone, None) for zone in expected],
        tables.AREAS_SCHEMA,
    )
    readings_df = readings(spark, dict.fromkeys(expected, [1]))
    result_df = add_local_calendar_features(
        readings_df, areas_df, create_local_df(spark, [], tables.HOLIDAYS_SCHEMA)
    )
    assert dict(result_df.select("country_code", "local_time").collect()) == expected
