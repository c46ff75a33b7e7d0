"""Boundary cases for each report, with hand-calculated expected results. All readings are synthetic.

Times are hours after Friday, 4 January 2019.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import nan, sqrt

import pytest

from loadloom.queries.catalog import get_all_queries
from tests.made_up import hours_after as at
from tests.made_up import write_tables

JANUARY = date(2019, 1, 1)
FEBRUARY = date(2019, 2, 1)
HOURS_PER_YEAR = 365 * 24


def make_hourly_readings(*values) -> list[tuple]:
    return list(enumerate(values))


# Per query: (hour, value) readings for series "A" (row IDs start at 0), the columns to check, and the expected rows.
CASES = {
    "hourly_grid": (
        [(0, 1_000), (169, 1_169), (169.5, 1_169), (339, 1_000)],
        "hour_start load_value readings",
        [(at(hour), 1_000 + hour, {0: 1, 169: 2}.get(hour, 0)) for hour in range(170)]
        + [(at(339), 1_000, 1)],
    ),
    "stuck_meter_runs": (
        make_hourly_readings(*[1] * 5, *[2] * 3, 0, *[2] * 3, *[3] * 5)
        + [(4, 1), (30, 9), (30, 3)],
        "start_time end_time row_count load_value",
        [(at(12), at(30), 6, 3)],
    ),
    "outage_runs": (
        [(0, None), (1, 5), (2, 0), (50, nan), (51, 5), (52, -0.0)],
        "first_row_id end_time row_count zero_count place",
        [
            (0, at(0), 1, 0, "leading"),
            (2, at(50), 2, 1, "interior"),
            (5, at(52), 1, 1, "trailing"),
        ],
    ),
    "missing_hours": (
        [(0, 1), (1.99, None), (3, 1), (3, 1), (200, 0)],
        "gap_start gap_end absent_hours",
        [(at(2), at(2), 1), (at(4), at(199), 196)],
    ),
    "monthly_completeness": (
        [(0, 1), (0, 1), (0.5, 1), (1, 0), (2, 1), (3, None), (672, 1)],
        "month_start row_count off_hour_rows valid_hours completeness usual_step_seconds",
        [(JANUARY, 6, 1, 2, 2 / 744, 1_800), (FEBRUARY, 1, 0, 1, 1 / 672, None)],
    ),
    "duplicate_timestamps": (
        [(0, 5), (0, 5), (0, 0), (1, 5), (1, 6), (2, None), (2, nan), (3, 5)],
        "first_row_id last_row_id copies distinct_values max_value conflicting",
        [(0, 2, 3, 1, 5, False), (3, 4, 2, 2, 6, True), (5, 6, 2, 0, None, False)],
    ),
    "lag_misalignment": (
        make_hourly_readings(*[1] * 25) + [(25.5, 1), (26.5, 1)],
        "checked wrong_1h wrong_24h min_age_hours max_age_hours",
        [(3, 1, 2, 24, 24.5)],
    ),
    "repair_provenance": (
        make_hourly_readings(None, 100, 100, 0, 900, 130, 130),
        "row_id cause gap_rows before_row_id after_row_id method repaired_value",
        [
            (0, "empty", 1, None, 1, "edge", 100),
            (3, "zero", 2, 2, 5, "linear", 110),
            (4, "spike", 2, 2, 5, "linear", 120),
        ],
    ),
    "repair_summary": (
        [(-74, 100), (-73, 100), (-72, 161), (-71, 0), (-70, nan), (-69, 100)],
        "year row_count empty_count zero_count spike_count replaced_share",
        [(2018, 2, 0, 0, 0, 0), (2019, 4, 1, 1, 1, 0.75)],
    ),
    "threshold_sweep": (
        make_hourly_readings(*[100] * 9, 160, *[100] * 9, 196, 196, 196, *[100] * 9),
        "window_rows threshold_pct spike_count",
        [
            (5, 30, 1),
            (5, 60, 0),
            (5, 95, 0),
            (9, 30, 4),
            (9, 60, 3),
            (9, 95, 3),
            (25, 30, 4),
            (25, 60, 3),
            (25, 95, 3),
        ],
    ),
    "surviving_bursts": (
        make_hourly_readings(
            *[100] * 5, 300, 300, *[100] * 5, 300, 300, 300, *[100] * 5
        ),
        "row_id narrow_median wide_median",
        [(12, 300, 100), (13, 300, 100), (14, 300, 100)],
    ),
    "feature_drop_reasons": (
        make_hourly_readings(1, 1, 1, None, *[1] * 21, None, 1, 1, 0),
        "row_count rejected warm_up own_null lag_null kept",
        [(29, 0, 24, 1, 2, 2)],
    ),
    # A single outlier among n values has a z-score of sqrt(n - 1): below 3 for n = 9, above 3 for n = 11.
    "sigma_clipped_baseline": (
        [*[(0, 1)] * 8, (0, 10), *[(1, 1)] * 10, (1, 12), (1, 1e6)],
        "hour rounds kept removed mean_load stddev_load",
        [(0, 0, 9, 0, 2, sqrt(8)), (1, 2, 10, 2, 1, 0)],
    ),
    "series_profile": (
        make_hourly_readings(-2, 0, 2, 6, None, 10),
        "readings last_time mean_load stddev_load q25 median_load q75",
        [(4, at(5), 4, sqrt(80 / 3), 1, 4, 7)],
    ),
    "annual_peak_days": (
        [
            (5, 7),
            (2, 7),
            (2, 7),
            *[(24 * day, 7) for day in range(1, 10)],
            (24 * 20, 8),
        ],
        "peak_rank row_id",
        [(1, 12), (2, 1), *[(rank, rank) for rank in range(3, 11)]],
    ),
    "daily_load_summary": (
        [(0, 1), (0.5, 3), (5, 4), (23, 4 + 1e-12), (24, -1)],
        "hours energy_mwh base_load peak_load peak_hour load_factor",
        [(1, -1, -1, -1, 0, None), (3, 10, 2, 4, 5, 10 / 12)],
    ),
    "load_duration_curve": (
        make_hourly_readings(10, 40, 20, 40),
        "duration_pct load_value",
        [
            (percent, 40 if percent <= 50 else 20 if percent <= 75 else 10)
            for percent in range(0, 101, 5)
        ],
    ),
    "hourly_ramps": (
        [(0, 5), (1, 8), (2, 7), (4, 99), (671, 10), (672, 4)],
        "month_start ramps max_ramp min_ramp mean_abs_ramp",
        [(JANUARY, 2, 3, -1, 2), (FEBRUARY, 1, -6, -6, 6)],
    ),
    "weekly_load_profile": (
        [(0, 1), (168, 2), (336, 4), (504, 9), (71, -4)],
        "day_of_week hour hours mean_load median_load relative_load",
        [(4, 0, 4, 4, 3, 1), (6, 23, 1, -4, -4, -1)],
    ),
    "monthly_year_over_year": (
        [
            (-HOURS_PER_YEAR, -1),
            (0, 2),
            (1, 6),
            (HOURS_PER_YEAR, 5),
            (3 * HOURS_PER_YEAR, 5),
        ],
        "year energy_mwh prior_mean_load growth_factor",
        [
            (2018, -1, None, None),
            (2019, 8, -1, None),
            (2020, 5, 4, 1.25),
            (2022, 5, None, None),
        ],
    ),
    "plot_downsample": (
        make_hourly_readings(5, 9, 9, 1, 1, 5, 5) + [(5_000, 5)],
        "row_id bucket",
        [(0, 0), (1, 0), (3, 0), (6, 0), (7, 499)],
    ),
    "clock_true_features": (
        [(0, 1), (24, 2), (25, 6), (168, 3), (169, 9)],
        "hour_start lag_1h lag_24h lag_168h mean_24h hours_24h mean_168h",
        [
            (at(0), None, None, None, None, 0, None),
            (at(24), None, 1, None, 1, 1, 1),
            (at(25), 2, None, None, 2, 1, 1.5),
            (at(168), None, None, 1, None, 0, 3),
            (at(169), 3, None, None, 3, 1, 11 / 3),
        ],
    ),
    "autocorrelation": (
        make_hourly_readings(*[1, 2] * 25),
        "lag_hours pairs correlation",
        [(1, 49, -1), (2, 48, 1)],
    ),
    "seasonal_decomposition": (
        make_hourly_readings(*[2] * 127),
        "hour_start trend seasonal remainder",
        [(at(hour), 2, 1, 1) for hour in range(42, 85)],
    ),
    "seasonal_gap_fill": (
        [(hour, {1: 0, 169: None, 200: 0}.get(hour, hour + 1)) for hour in range(400)],
        "hour_start donors estimate",
        [(at(1), 1, 338), (at(169), 1, 338), (at(200), 2, 201)],
    ),
    "imputation_backtest": (
        [(4, 10), (170, 1), (171, 5), (172, 2), (173, 7), (174, 9)],
        "gap_hours tested mae_linear mae_carry mae_weekly",
        [(1, 1, 4, 3, 8), (3, 1, 3, 1, 8)],
    ),
    # Every row is received 30 minutes after its event time.
    "point_in_time_features": (
        [(0, 1), (0.5, 3), (1, 4), (24, 8), (25, 9)],
        "hour_start actual last_value lag_24h known_24h mean_24h",
        [
            (at(0), 2, None, None, 0, None),
            (at(1), 4, 1, None, 1, 1),
            (at(24), 8, 4, 1, 3, 8 / 3),
            (at(25), 9, 8, 4, 2, 6),
        ],
    ),
    # Injected faults: a three-hour dropout from 14:00 on epoch day 17,900, and a one-hour dip at 15:00 the next day.
    "planted_fault_backtest": (
        make_hourly_readings(*[100] * 48),
        "factor_pct run_hours hours replaced mae_before mae_after",
        [(0, 3, 3, 3, 100, 0), (25, 1, 1, 1, 75, 0), (100, 0, 44, 0, 0, 0)],
    ),
}


def build_input_tables(readings: list[tuple]) -> dict[str, list[tuple]]:
    rows = [
        (row_id, at(hour), value and float(value))
        for row_id, (hour, value) in enumerate(readings)
    ]
    return {
        "load_history": [(row_id, time, "A", value) for row_id, time, value in rows],
        "load_raw": [
            (row_id, str(time), "A", value, 1, "note", at(0.5, time))
            for row_id, time, value in rows
        ],
        "load_sheet": [
            (
                row_id,
                f"{time:%d.%m.%Y %H:%M}",
                "A",
                "" if value is None else str(value),
                1,
                "note",
            )
            for row_id, time, value in rows
        ],
    }


def test_boundary_cases_match_expected_results(spark, tmp_path, subtests):
    def check_case(name: str) -> None:
        readings, columns, expected_rows = CASES[name]
        (tmp_path / name).mkdir()
        result_df = get_all_queries()[name](
            spark, write_tables(tmp_path / name, build_input_tables(readings))
        )
        for actual, expected in zip(
            sorted(result_df.select(columns.split()).collect()),
            expected_rows,
            strict=True,
        ):
            assert list(actual) == [
                pytest.approx(value) if type(value) in (int, float) else value
                for value in expected
            ]

    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {name: pool.submit(check_case, name) for name in CASES}
    for name, future in futures.items():
        with subtests.test(name):
            future.result()
