"""Test similarity search, clustering and segmentation against brute force. Series built in tests are synthetic."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from loadloom.analytics import clusters, level_shifts, regions, similarity
from loadloom.operators.components import connected_components
from loadloom.quality.anomaly_scores import score_readings
from loadloom.queries import analytics
from loadloom.session import TILE_ROWS, create_local_df
from tests.brute_force import to_hourly_df, compute_daily_profiles, load_hourly_series
from tests.made_up import START, synthetic_load, hours_after, readings


def make_hourly_series(loads) -> pd.Series:
    return pd.Series(
        loads, pd.date_range(START, periods=len(loads), freq="h"), dtype=float
    )


def assert_nearest_neighbors(actual, profiles, slack):
    latest_days = {code: day for code, day in sorted(profiles)}
    for code, day in latest_days.items():
        distances = {
            key: np.linalg.norm(profile - profiles[code, day])
            for key, profile in profiles.items()
            if key[1] < day
        }
        matches = sorted(row for row in actual if row.country_code == code)
        assert len({(row.match_code, row.match_date) for row in matches}) == len(
            matches
        )
        for rank, (row, exact_distance) in enumerate(
            zip(matches, sorted(distances.values())[:5], strict=True), start=1
        ):
            assert (row.match_rank, row.load_date) == (rank, day)
            assert row.distance == pytest.approx(
                distances[row.match_code, row.match_date], abs=1e-9
            )
            assert row.distance <= slack * exact_distance + 1e-6


def test_similar_days_are_approximate_nearest_neighbors(spark, any_tables):
    assert_nearest_neighbors(
        analytics.similar_days(spark, any_tables).collect(),
        compute_daily_profiles(load_hourly_series(any_tables)),
        1.1,
    )


@pytest.mark.parametrize("slack", [1.0, 1.1])
def test_similar_days_with_many_cells_and_duplicate_profiles(
    spark, small_tables, as_if_huge, slack
):
    series = {
        **load_hourly_series(small_tables),
        "copies": make_hourly_series(np.tile(np.arange(1, 25), 60)),
    }
    actual = similarity.find_similar_days(
        to_hourly_df(spark, series), slack=slack
    ).collect()
    assert_nearest_neighbors(actual, compute_daily_profiles(series), slack)


def test_similarity_search_scales_sublinearly_and_stays_accurate(
    spark, with_settings, monkeypatch
):
    with_settings({TILE_ROWS.name: 256})
    rng = np.random.default_rng(0)
    original_compare = similarity.compare_in_tiles
    comparisons = []

    def count_comparisons(probes_df, candidates_df, *args):
        comparisons.append(
            probes_df.join(candidates_df.groupBy("cell").count(), "cell")
            .groupBy()
            .sum("count")
            .first()[0]
            / 100
        )
        return original_compare(probes_df, candidates_df, *args)

    monkeypatch.setattr(similarity, "compare_in_tiles", count_comparisons)
    for num_days in (2_500, 10_000, 40_000):
        profiles = np.sin(
            np.arange(24) * np.pi / 12 + rng.normal(0, 0.5, (num_days, 1))
        ) + rng.normal(0, 0.1, (num_days, 24))
        dates = (
            np.datetime64("2015-01-01")
            + np.arange(num_days) // 100
            + np.arange(num_days) % 100 * 3
        )
        codes = (np.arange(num_days) % 100).astype(str)
        table = pa.table(
            {"country_code": codes, "load_date": dates, "shape": list(profiles)}
        )
        actual = similarity.find_nearest_earlier_days(
            spark.createDataFrame(table)
        ).collect()
        latest_days = range(num_days - 100, num_days)
        exact_distances = [
            np.sort(
                np.linalg.norm(profiles[dates < dates[day]] - profiles[day], axis=1)
            )[:5]
            for day in latest_days
        ]
        within_tolerance = [
            row.distance
            <= 1.1 * exact_distances[int(row.country_code)][row.match_rank - 1]
            for row in actual
        ]
        assert len(actual) == 500 and np.mean(within_tolerance) >= 0.95
    assert comparisons[2] < 5 * comparisons[0] and comparisons[2] < 0.07 * num_days


@pytest.mark.parametrize("tile_rows", [16, 128])
def test_similar_series_are_grouped_transitively_across_cells(
    spark, as_if_huge, with_settings, tile_rows
):
    with_settings({TILE_ROWS.name: tile_rows})
    angle = np.arange(168) * 2 * np.pi / 24
    # A phase difference of 0.3 gives a correlation of 0.955; a difference of 0.33 gives 0.946.
    phases = (
        [0.3 * n for n in range(8)] + [2.43 + 0.3 * n for n in range(8)] + [5.2] * 20
    )
    codes = [
        f"S{i:02d}" for i in random.Random(0).sample(range(len(phases)), len(phases))
    ]
    series = {
        code: make_hourly_series((2 + np.sin(angle + phase)) * (1 + int(code[1:])))
        for code, phase in zip(codes, phases)
    }
    series |= {
        "alone": make_hourly_series(2 + np.sin(2 * angle)),
        "flat": make_hourly_series([0.1] * 168),
        "short": make_hourly_series([1, 2]),
    }
    groups = [codes[:8], codes[8:16], codes[16:], ["alone"]]
    actual = similarity.group_similar_series(to_hourly_df(spark, series)).collect()
    assert sorted(actual) == sorted(
        (code, min(group), len(group)) for group in groups for code in group
    )


def test_connected_components_on_long_shuffled_chain(spark):
    chain = random.Random(0).sample(range(10, 210), 200)
    edges_df = create_local_df(
        spark, [*zip(chain, chain[1:]), (2, 1), (1, 2), (3, 3)], "a int, b int"
    )
    assert dict(connected_components(edges_df).collect()) == {
        2: 1,
        **dict.fromkeys(range(11, 210), 10),
    }


def test_gap_fill_falls_back_to_least_correlated_neighbor(spark):
    rng = np.random.default_rng(0)
    wave = make_hourly_series(100 + 20 * np.sin(np.arange(200) / 4))
    series = {
        f"N{n:02d}": (wave + rng.normal(0, 0.1, 200)).drop(wave.index[50])
        for n in range(20)
    }
    series["far"] = 2 * wave + rng.normal(0, 5, 200)
    areas_df = create_local_df(
        spark, [(code, 1) for code in series], "country_code string, region_id bigint"
    )
    actual = regions.fill_from_neighbours(
        to_hourly_df(spark, series), areas_df
    ).collect()
    assert [row.donor_code for row in actual] == ["far"] * 20


def best_k_means_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(25):
        centroids = rng.choice(points, 1)
        for step in range(20):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            min_sq_distances, labels = sq_distances.min(axis=1), sq_distances.argmin(
                axis=1
            )
            if step < 5:
                centroids = np.vstack(
                    [
                        centroids,
                        rng.choice(points, p=min_sq_distances / min_sq_distances.sum()),
                    ]
                )
            else:
                centroids = np.array(
                    [points[labels == label].mean(axis=0) for label in set(labels)]
                )
        costs.append(min_sq_distances.sum())
    return min(costs)


def test_days_are_assigned_to_nearest_centroid(spark, any_tables):
    profiles = compute_daily_profiles(load_hourly_series(any_tables))
    actual = analytics.daily_shape_clusters(spark, any_tables).collect()
    points = np.array([profiles[row[:2]] for row in actual])
    labels = np.array([row.cluster for row in actual])
    assert len(actual) == len(profiles) and set(labels) == set(range(6))
    distances = np.linalg.norm(
        points[:, None] - [points[labels == label].mean(axis=0) for label in range(6)],
        axis=2,
    )
    assert [row.distance for row in actual] == pytest.approx(
        distances[np.arange(len(actual)), labels], abs=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert sum(row.distance**2 for row in actual) <= 1.15 * best_k_means_cost(points)


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_rare_profiles_among_many_duplicates_get_separate_clusters(spark, distinct):
    days = [
        np.roll(np.arange(1, 25), 4 * shift)
        for shift in [0] * 200 + list(range(distinct))
    ]
    clustering = clusters.cluster_days(
        to_hourly_df(spark, {"A": make_hourly_series(np.concatenate(days))})
    )
    assert clustering.centres.count() == distinct
    assert max(row.distance for row in clustering.days.collect()) < 1e-9


def test_clustering_raises_if_it_does_not_converge(spark, small_tables, monkeypatch):
    monkeypatch.setattr(clusters, "_MAX_REFINEMENTS", 0)
    monkeypatch.setattr(
        clusters,
        "_merge",
        lambda centroids, sizes, count: (np.arange(len(sizes)) % count).tolist(),
    )
    with pytest.raises(RuntimeError, match="do not settle"):
        analytics.daily_shape_clusters(spark, small_tables)


def split_at_change_points(levels: pd.Series) -> list[pd.Series]:
    def cost(segment):
        return ((segment - segment.mean()) ** 2).sum()

    values = levels.to_numpy()
    splits = [
        (cost(values[:n]) + cost(values[n:]), n) for n in range(14, len(values) - 13)
    ]
    split_cost, split_index = min(splits, default=(np.inf, 0))
    return (
        split_at_change_points(levels.iloc[:split_index])
        + split_at_change_points(levels.iloc[split_index:])
        if split_cost < 0.8 * cost(values)
        else [levels]
    )


def test_level_segments_match_brute_force(spark, medium_tables):
    expected = []
    for code, loads in load_hourly_series(medium_tables).items():
        loads_by_day = loads.groupby(loads.index.date)
        levels = loads_by_day.mean()[loads_by_day.size() == 24]
        segments = split_at_change_points(levels) if len(levels) >= 28 else []
        expected += [
            (
                code,
                segment.index[0],
                segment.index[-1],
                len(segment),
                pytest.approx(segment.mean()),
            )
            for segment in segments
        ]
    assert (
        sorted(
            map(tuple, analytics.level_shift_segments(spark, medium_tables).collect())
        )
        == expected
    )


def test_level_segments_of_flat_short_and_tied_series(spark):
    levels = {
        "flat": [0.1] * 40,
        "short": [1] * 13 + [9] * 14,
        "tied": [1] * 14 + [5] + [9] * 14,
    }
    hourly_df = to_hourly_df(
        spark,
        {
            code: make_hourly_series(np.repeat(daily_levels, 24))
            for code, daily_levels in levels.items()
        },
    )
    actual = sorted(level_shifts.detect_level_segments(hourly_df).collect())
    assert [(row.country_code, row.days) for row in actual] == [
        ("flat", 40),
        ("tied", 14),
        ("tied", 15),
    ]


def test_anomaly_scores_detect_faults_missed_by_fixed_threshold(spark):
    rng = random.Random(0)
    values = [
        synthetic_load(hours_after(n)) * rng.gauss(1, 0.01) for n in range(24 * 56)
    ]
    faults = {400: 1.25, **dict.fromkeys(range(700, 708), 3.0), 1_000: 0.75}
    for index, factor in faults.items():
        values[index] *= factor
    scored = score_readings(
        readings(spark, {"A": values, "short": [1, 500], "flat": [7] * 240})
    ).collect()
    assert {row.row_id for row in scored if row.is_anomaly} == set(faults)
    assert {row.country_code for row in scored if row.score is None} == {"short"}


def test_short_series_use_pooled_statistics_and_unscorable_rows_are_null(spark):
    rng = random.Random(0)
    long_values = [
        -9999 if n % 100 == 50 else synthetic_load(hours_after(n)) * rng.gauss(1, 0.01)
        for n in range(24 * 21)
    ]
    series = {
        "short": [80, 81, 99_999, 83, 0, None],
        "single": [-9999],
        "pair": [5, 6],
        "long": long_values,
    }
    scored = sorted(score_readings(readings(spark, series)).collect())
    assert [(row.basis, row.is_anomaly) for row in scored[:10]] == [
        *[("pooled", is_anomaly) for is_anomaly in (False, False, True, False)],
        *[("missing", True)] * 2,
        ("placeholder", True),
        *[(None, None)] * 2,
        ("own", False),
    ]
