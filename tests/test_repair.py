"""Example-based and property tests for spike repair and gap filling. All readings are synthetic."""

import random
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from loadloom.operators import fill
from loadloom.operators.repair import clean, add_repair_diff, repair_readings
from loadloom.operators.spikes import AUDIT_RULE, SpikeRule, score_spikes
from loadloom.operators.stable_repair import repair_until_stable
from loadloom.series import SeriesSpec
from tests.made_up import INF, NAN, column, readings

_ = None

# Each case is (input values, spike indices, expected output).
CASES = {
    "dropout and spike": (
        [100, 110, 0, 130, 1000, 150, 160],
        [4],
        [100, 110, 120, 130, 140, 150, 160],
    ),
    "both edges": ([0, _, 100, 110, 0, _], [], [100, 100, 100, 110, 110, 110]),
    "long gap": ([100, -0.0, NAN, INF, 140], [], [100, 110, 120, 130, 140]),
    "no valid value": ([0, 0, 0], [], [_, _, _]),
    "one row": ([500], [], [500]),
    "at the threshold": ([100, 100, 160, 100, 100], [], [100, 100, 160, 100, 100]),
    "just above it": ([100, 100, 161, 100, 100], [2], [100] * 5),
    "dip": ([100, 100, 30, 100, 100], [2], [100] * 5),
    "deep dip": ([100, 100, 4, 100, 100], [2], [100] * 5),
    "two-row burst": ([100, 100, 100, 900, 900, 100, 100, 100], [3, 4], [100] * 8),
    "three-row burst": (
        [100] * 3 + [900] * 3 + [100] * 3,
        [],
        [100] * 3 + [900] * 3 + [100] * 3,
    ),
    "two rows": ([100, 1000], [0, 1], [_, _]),
    "zero median": ([-5, 5], [0, 1], [_, _]),
    "negative values": ([-100, -100, -300, -100, -100], [2], [-100] * 5),
    None: ([100, 100, 900], [], [_, _, _]),
}


@pytest.fixture
def cases(spark):
    return readings(spark, {name: case[0] for name, case in CASES.items()})


def test_repair_matches_expected_values_and_spike_flags(cases):
    rows = sorted(
        repair_readings(cases, flag="was_spike").collect(), key=lambda row: row.row_id
    )
    for name, (_values, spike_indices, expected_values) in CASES.items():
        series = [row for row in rows if row.country_code == name]
        assert [row.load_value for row in series] == expected_values, name
        assert [
            index for index, row in enumerate(series) if row.was_spike
        ] == spike_indices, name


def test_audit_threshold_allows_moderate_jumps(cases):
    changed = {
        row.country_code
        for row in add_repair_diff(cases, AUDIT_RULE).where("is_changed").collect()
    }
    unchanged = {
        "one row",
        "at the threshold",
        "just above it",
        "dip",
        "three-row burst",
        "two rows",
    }
    assert changed == set(CASES) - unchanged


def test_missing_values_count_toward_median_window_size(spark):
    scored_df = score_spikes(readings(spark, {"A": [100, 110, 0, 130, 1000, 150, 160]}))
    assert column(scored_df, "median_value") == [105, 110, 120, 140, 155, 155, 160]


def test_change_from_null_to_placeholder_is_reported(spark):
    assert column(
        add_repair_diff(readings(spark, {"A": [-9999, _, -9999]})), "is_changed"
    ) == [False, True, False]


def test_fills_handle_leading_and_trailing_gaps(spark):
    df = readings(spark, {"A": [0, 100, _, _, 130, NAN]})
    assert column(fill.interpolate(df), "filled_value") == [_, 100, 110, 120, 130, 130]
    assert column(fill.fill_forward(df), "source_row_id") == [_, 1, 1, 1, 4, 4]
    assert column(fill.fill_backward(df), "filled_value") == [
        100,
        100,
        130,
        130,
        130,
        _,
    ]


def test_gaps_are_filled_by_row_position_and_across_years(spark):
    df = readings(
        spark, {"A": [100, _, *[0] * 8, 130]}, datetime(2019, 12, 31, 22)
    ).where("row_id IN (0, 1, 10)")
    assert sorted(clean(df).select("load_value", "year").collect()) == [
        (100, 2019),
        (115, 2019),
        (130, 2020),
    ]


def test_repair_supports_custom_series_columns(spark):
    df = readings(spark, {"A": [10, 20, 0, 0, 12, 24]}).toDF("n", "at", "site", "kw")
    spec = SeriesSpec(keys=("site", "meter"), time="at", value="kw", tiebreak=None)
    repaired_df = repair_readings(df.withColumn("meter", col("n") % 2), series=spec)
    assert column(repaired_df, "kw", "n") == [10, 20, 11, 22, 12, 24]


def test_clean_rejects_case_insensitive_column_collision(cases):
    with pytest.raises(ValueError, match="Year"):
        clean(cases.withColumn("Year", lit("2018/19")))


@pytest.mark.parametrize(
    "settings", [{"window": 4}, {"window": -1}, {"threshold": -0.1}, {"threshold": NAN}]
)
def test_spike_rule_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        SpikeRule(**settings)


def test_iterative_repair_matches_ten_full_passes_on_noisy_series(spark):
    rng = random.Random(5)
    noisy_values = [
        rng.lognormvariate(0, 2) * rng.choice([1, 1, -1]) if n % 150 < 60 else 3.0
        for n in range(3_000)
    ]
    noisy_values += (
        [30.0] * 40
        + [5, -3, 1, 36, -22, -21, -96, 8, 95, 3, 83, -2, 64, -3]
        + [30.0] * 40
    )
    values = pd.Series(noisy_values)
    first_spike_pass = pd.Series([None] * len(noisy_values))
    for pass_number in range(1, 11):
        median = values.rolling(5, center=True, min_periods=1).median()
        is_spike = ((values - median) / median).abs() > 0.6
        first_spike_pass[is_spike & first_spike_pass.isna()] = pass_number
        values = values.mask(is_spike).interpolate(limit_direction="both")

    actual = sorted(repair_until_stable(readings(spark, {"A": noisy_values})).collect())
    assert first_spike_pass.dropna().max() == 9
    assert [row.first_spike_pass for row in actual] == first_spike_pass.tolist()
    assert [row.load_value for row in actual] == pytest.approx(values.tolist())
