"""Check that sketch estimates stay within their documented error bounds of the exact results."""

import numpy as np
import pytest

from loadloom.quality import sketches
from loadloom.queries import quality
from loadloom.queries.shared_sql import KEYED_FEED
from tests.comparing import run_sql


def test_quantiles_are_observed_values_within_rank_error(spark, any_tables):
    statement = """SELECT country_code, list(load_value ORDER BY load_value) FROM load_raw
                   WHERE country_code <> '' AND isfinite(load_value) AND load_value <> 0 GROUP BY ALL"""
    sorted_values = dict(zip(*run_sql(statement, any_tables).to_pydict().values()))
    actual = quality.approx_load_quantiles(spark, any_tables).collect()
    assert len(actual) == 5 * len(sorted_values)
    for code, percentile, reading_count, estimate in actual:
        ranks = np.flatnonzero(np.array(sorted_values[code]) == estimate) + 1
        assert reading_count == len(sorted_values[code])
        assert (
            np.abs(ranks - reading_count * percentile / 100).min()
            <= 0.001 * reading_count + 1
        )


def test_coverage_is_within_five_percent(spark, any_tables):
    statement = f"""
        SELECT period, count(*) AS n, count(DISTINCT country_code) AS series,
               count(DISTINCT (country_code, date_trunc('hour', date_utc))) AS hours
        FROM (SELECT *, unnest([strftime(date_utc, '%Y-%m'), strftime(date_utc, '%Y'), 'all']) AS period
              FROM {KEYED_FEED})
        GROUP BY ALL ORDER BY ALL"""
    actual = sorted(quality.approx_feed_coverage(spark, any_tables).collect())
    for row, expected in zip(
        actual, run_sql(statement, any_tables).to_pylist(), strict=True
    ):
        assert row[:2] == (expected["period"], expected["n"])
        assert row[2:] == pytest.approx(
            (expected["series"], expected["hours"]), rel=0.05, abs=2
        )


def test_coverage_estimates_ignore_duplicates_and_row_order(spark):
    time_expr = (
        "TIMESTAMP_NTZ '2019-01-01' + make_dt_interval(0, int(id % 1400)) AS date_utc"
    )
    feed_df = spark.range(0, 140_000, numPartitions=1).selectExpr(
        time_expr, "string(id DIV 1400) AS country_code"
    )
    baseline_df, duplicated_df = (
        sketches.estimate_feed_coverage(df).drop("row_count")
        for df in (feed_df, feed_df.union(feed_df).repartition(5))
    )
    assert sorted(baseline_df.collect()) == sorted(duplicated_df.collect())
    assert max(baseline_df.collect()) == ("all", 100, pytest.approx(140_000, rel=0.05))


def assert_frequent_items(estimated_counts: dict, exact_counts: dict):
    total = sum(exact_counts.values())
    threshold = max(5, total / 5_000)
    assert {
        value for value, count in exact_counts.items() if count >= threshold
    } <= set(estimated_counts)
    for value, count in estimated_counts.items():
        assert exact_counts[value] >= threshold / 2
        assert abs(count - exact_counts[value]) <= total / 10_000


def test_frequent_values_in_feed(spark, any_tables):
    statement = "SELECT load_value, count(*) FROM load_raw WHERE isfinite(load_value) GROUP BY ALL"
    exact_counts = dict(zip(*run_sql(statement, any_tables).to_pydict().values()))
    assert_frequent_items(
        dict(quality.frequent_values(spark, any_tables).collect()), exact_counts
    )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 5000 = 0 THEN -1 WHEN id % 12000 = 1 THEN -2 WHEN id % 50 = 2 THEN 0 ELSE id END"
    df = spark.range(0, 400_000, numPartitions=2).selectExpr(
        f"double({value_expr}) AS load_value"
    )
    estimated_counts = dict(sketches.find_frequent_values(df).collect())
    assert set(estimated_counts) == {0, -1}
    assert_frequent_items(
        estimated_counts,
        df.toArrow()["load_value"].to_pandas().value_counts().to_dict(),
    )
