"""Check that every query with a reference SQL statement returns the same result as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loadloom.queries.catalog import get_all_queries, get_all_sql_statements
from tests.comparing import assert_same_rows, run_sql

QUERIES = get_all_queries()
STATEMENTS = get_all_sql_statements()

SORT_QUERIES = [name for name in STATEMENTS if name.startswith("sort_")]
# One query for each strategy that operators use to partition series, salt joins or tile comparisons.
SIZE_DEPENDENT_QUERIES = [
    "stream_clean_load",
    "stream_fault_alerts",
    "incremental_clean",
    "incremental_features",
    "point_in_time_features",
    "raw_to_features",
    "audit_load",
    "change_report",
    "source_row_index",
    "validate_raw_rows",
    "feature_drop_reasons",
    "repair_provenance",
    "repair_until_stable",
    "threshold_sweep",
    "outage_runs",
    "stuck_meter_runs",
    "sigma_clipped_baseline",
    "revision_history",
    "series_profile",
    "local_calendar_features",
    "neighbour_regression_fill",
]
# The main jobs, one report per table, and queries that need longer series than the synthetic tables have.
DELIVERED_DATA_QUERIES = [
    "clean_load",
    "audit_load",
    "load_features",
    "clean_then_audit",
    "ingest_delivered_files",
    "merge_revisions",
    "monthly_year_over_year",
    "clock_true_features",
    "point_in_time_features",
    "clean_delivered_files",
    "autocorrelation",
    "seasonal_decomposition",
    "seasonal_gap_fill",
    "imputation_backtest",
    "holiday_effect",
    "series_correlation",
    "similar_area_groups",
]
EMPTY_INPUT_QUERIES = [
    "run_all_stages",
    "audit_counts",
    "threshold_sweep",
    "ingest_delivered_files",
    "publish_by_year",
]
EMPTY_INPUT_QUERIES += [
    "clean_delivered_files",
    "scan_csv_comma",
    "stream_ingest_readings",
    "point_in_time_features",
]


@pytest.fixture
def check(spark, subtests):
    """Compare queries with their reference SQL. Runs them concurrently, as Spark is mostly idle on small tables."""

    def compare_query(name, data_dir):
        assert_same_rows(
            QUERIES[name](spark, data_dir), run_sql(STATEMENTS[name], data_dir)
        )

    def compare_queries(names, data_dir):
        with ThreadPoolExecutor(max_workers=6) as pool:
            futures = {
                name: pool.submit(compare_query, name, data_dir) for name in names
            }
        for name, future in futures.items():
            with subtests.test(name):
                future.result()

    return compare_queries


@pytest.mark.parametrize(
    "module", sorted({query.__module__ for query in QUERIES.values()})
)
def test_matches_sql_on_edge_case_tables(check, odd_tables, module):
    check(
        [name for name in STATEMENTS if QUERIES[name].__module__ == module], odd_tables
    )


def test_matches_sql_with_large_scale_partitioning(check, odd_tables, as_if_huge):
    check(SIZE_DEPENDENT_QUERIES, odd_tables)


def test_matches_sql_on_delivered_tables(check, medium_tables):
    check(DELIVERED_DATA_QUERIES, medium_tables)


def test_matches_sql_on_empty_tables(check, empty_tables):
    check(EMPTY_INPUT_QUERIES, empty_tables)


def test_queries_without_reference_sql_return_no_rows_for_empty_tables(
    spark, empty_tables
):
    names = [name for name in QUERIES if name not in STATEMENTS]
    with ThreadPoolExecutor(max_workers=6) as pool:
        counts = pool.map(
            lambda name: QUERIES[name](spark, empty_tables).count(), names
        )
    assert dict(zip(names, counts)) == dict.fromkeys(names, 0)


@pytest.mark.parametrize("name", SORT_QUERIES)
def test_sort_queries_match_sql_row_order(spark, odd_tables, name):
    actual = QUERIES[name](spark, odd_tables).toArrow()
    assert (
        actual["row_id"].to_pylist()
        == run_sql(STATEMENTS[name], odd_tables)["row_id"].to_pylist()
    )
