"""Hand-computed test cases for the reports that join readings to areas, holidays or revisions.

All rows are synthetic. Hour offsets are relative to Friday, 4 January 2019.
"""

from collections.abc import Callable
from datetime import date, datetime
from math import inf, nan

import pytest

from loadloom.queries import analytics, quality
from tests.made_up import hours_after as at
from tests.made_up import write_tables


@pytest.fixture
def report(spark, tmp_path) -> Callable:
    """Return a function that runs a query on (code, time, value) readings, with row IDs starting at 0.

    The function returns the requested columns as sorted tuples.
    """

    def run_query(
        query: Callable, columns: str, readings: list[tuple], **tables: list[tuple]
    ) -> list[tuple]:
        history = [
            (row_id, time, code, value)
            for row_id, (code, time, value) in enumerate(readings)
        ]
        result_df = query(
            spark, write_tables(tmp_path, {"load_history": history, **tables})
        )
        return [
            tuple(row)
            for row in result_df.select(*columns.split())
            .orderBy(*columns.split())
            .collect()
        ]

    return run_query


def area(
    code: str,
    region: int | None = None,
    zone: str | None = None,
    calendar: str | None = None,
) -> tuple:
    return code, None, region, zone, calendar


def make_revision(
    revision_id: int,
    hour: int,
    value: float | None,
    issued_hour: int | None,
    withdrawn: bool | None = None,
) -> tuple:
    return (
        revision_id,
        "A",
        at(hour),
        value,
        withdrawn,
        None if issued_hour is None else at(issued_hour),
        None,
    )


def test_local_calendar_features_handle_dst_and_fall_back_to_utc(report):
    late_sunday = datetime(2019, 3, 31, 22)
    dst_boundary_times = [
        datetime(2019, month, day, hour, 30)
        for month, day in ((3, 31), (10, 27))
        for hour in (0, 1)
    ]
    readings = [("A", time, None) for time in (*dst_boundary_times, late_sunday, None)]
    assert report(
        analytics.local_calendar_features,
        "row_id local_hour day_of_week month is_weekend is_holiday",
        [*readings, ("B", late_sunday, 1), ("unlisted", late_sunday, 1)],
        grid_areas=[
            area("A", zone="Europe/Berlin", calendar="c"),
            area("B", zone="Mars/Olympus"),
        ],
        holiday_dates=[
            ("c", date(2019, 4, 1), "one"),
            ("c", date(2019, 4, 1), "two"),
            (None, date(2019, 3, 31), None),
        ],
    ) == [
        (0, 1, 6, 3, 1, 0),
        (1, 3, 6, 3, 1, 0),
        (2, 2, 6, 10, 1, 0),
        (3, 2, 6, 10, 1, 0),
        (4, 0, 0, 4, 0, 1),
        (6, 22, 6, 3, 1, 0),
        (7, 22, 6, 3, 1, 0),
    ]


def test_holiday_effect_baseline_uses_only_local_non_holidays(report):
    daily_loads = [
        (0, 100),
        (7, 200),
        (7, 0),
        (14, 60),
        (21, 50),
        (28, 300),
        (29, 999),
        (100, 10),
    ]
    local_midnight_readings = [
        ("A", at(24 * day - 9), value) for day, value in daily_loads
    ]
    assert report(
        analytics.holiday_effect,
        "holiday_date holiday_load comparison_days usual_load load_ratio",
        [*local_midnight_readings, ("A", at(24 * 14 + 14), 90)],
        grid_areas=[area("A", zone="Asia/Tokyo", calendar="c")],
        holiday_dates=[("c", at(24 * day).date(), None) for day in (14, 14, 21, 100)],
    ) == [(date(2019, 1, 18), 75, 3, 200, 0.375), (date(2019, 1, 25), 50, 2, 250, 0.2)]


def test_region_peak_ties_use_earliest_hour_and_negative_peaks_have_null_coincidence(
    report,
):
    loads = [
        ("A", 0, 10),
        ("A", 1, 30),
        ("A", 1, 10),
        ("A", 2, 5),
        ("B", 0, 20),
        ("B", 1, 10),
        ("B", 2, 0),
    ]
    assert report(
        analytics.region_coincident_peaks,
        "year areas energy_mwh peak_hour peak_load sum_of_peaks coincidence",
        [
            (code, at(hour), value)
            for code, hour, value in [*loads, ("A", 9_000, -4), ("C", 1, 500)]
        ],
        grid_areas=[area("A", 1), area("B", 1), area("C")],
    ) == [(2019, 2, 65, at(0), 30, 40, 0.75), (2020, 1, -4, at(9_000), -4, -4, None)]


def test_correlation_requires_one_week_overlap_with_nonzero_variance(report):
    rising = range(1, 169)
    loads = {
        "A": rising,
        "B": rising[::-1],
        "short": rising[:167],
        "flat": [7] * 168 + [9],
        "elsewhere": rising,
    }
    assert report(
        analytics.series_correlation,
        "code_a code_b shared_hours correlation",
        [
            (code, at(hour), value)
            for code, values in loads.items()
            for hour, value in enumerate(values)
        ],
        grid_areas=[area(code, 2 if code == "elsewhere" else 1) for code in loads],
    ) == [
        ("A", "B", 168, pytest.approx(-1)),
        ("A", "flat", 168, None),
        ("B", "flat", 168, None),
    ]


def test_revision_history_deduplicates_and_orders_by_issue_time_then_id(report):
    tied_revisions = [
        make_revision(3, 0, 30, 50),
        make_revision(2, 0, 20, 50, withdrawn=True),
    ]
    assert report(
        quality.revision_history,
        "date_utc version revision_id load_value withdrawn valid_from valid_to is_current",
        [("A", at(0), 1), ("A", at(0), 2), ("A", at(5), 3)],
        load_revisions=[
            *tied_revisions,
            *tied_revisions,
            make_revision(9, 0, 90, None),
            make_revision(4, 1, nan, 60),
        ],
    ) == [
        (at(0), 0, None, 2, False, None, None, False),
        (at(0), 1, 9, 90, False, None, at(50), False),
        (at(0), 2, 2, None, True, at(50), at(50), False),
        (at(0), 3, 3, 30, False, at(50), None, True),
        (at(1), 1, 4, None, False, at(60), None, True),
    ]


def test_revision_impact_counts_each_reading_once_by_latest_revision(report):
    updated = [
        make_revision(1, 0, 7, 60),
        make_revision(2, 0, 99, 50),
        make_revision(3, 1, None, 50),
    ]
    unchanged = [
        make_revision(4, 2, inf, 50),
        make_revision(5, 3, 10, 50),
        make_revision(6, 9, 1, 50, withdrawn=True),
    ]
    assert report(
        quality.revision_impact,
        "month_start inserted updated deleted unchanged absolute_change",
        [
            ("A", at(hour), value)
            for hour, value in [(0, 10), (1, 10), (2, nan), (3, 5), (3, 10), (4, 10)]
        ],
        load_revisions=[
            *updated,
            *unchanged,
            make_revision(7, 4, 10, 50, withdrawn=True),
            make_revision(8, 672, 1, 700),
        ],
    ) == [(date(2019, 1, 1), 0, 2, 1, 3, 3), (date(2019, 2, 1), 1, 0, 0, 0, 0)]
