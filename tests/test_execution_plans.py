"""Execution plan tests for the core operators."""

import re

import pytest
from pyspark.sql.functions import (
    col,
    lag,
    lit,
    nullif,
    repeat,
    spark_partition_id,
    when,
    year,
)

from loadloom.operators.blocks import Blocks
from loadloom.operators.features import clean_and_build_features
from loadloom.operators.lookup import lookup_join
from loadloom.operators.ordering import top_n_per_group, sort_single_pass
from loadloom.operators.readings import parse_feed_readings
from loadloom.operators.repair import repair_readings
from loadloom.plans.cleaning import clean_files
from loadloom.plans.feature_files import build_feature_files
from loadloom.plans.ingestion import scan_deliveries
from loadloom.quality.validation import add_rejection_reasons
from loadloom.queries import analytics, quality
from loadloom.session import BLOCK_ROWS, BROADCAST_BYTES, BROADCAST_ROWS
from loadloom.sources import tables
from loadloom.sources.csv_files import DEFAULT_CSV_FORMAT, write_csv
from tests.event_log import recorded_stages

ROWS = 30_000


@pytest.fixture(scope="module")
def feed(spark):
    """Return a skewed synthetic feed in which one series has half of the rows."""
    return spark.range(ROWS, numPartitions=2).selectExpr(
        "id AS row_id",
        "string(timestampadd(HOUR, pmod(hash(id), 20000), TIMESTAMP_NTZ '2019-01-01')) AS date_utc",
        "IF(id % 2 = 0, 'hot', string(id % 40)) AS country_code",
        "IF(id % 9 = 0, 0, 100 + id % 7)::DOUBLE AS load_value",
    )


@pytest.fixture(scope="module")
def feed_files(feed, tmp_path_factory) -> str:
    write_csv(feed, path := str(tmp_path_factory.mktemp("feed") / "files"))
    return path


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_cleaning_and_features_share_one_shuffle_and_sort_in_jvm(
    spark, small_tables, plan
):
    plan_text = plan(
        clean_and_build_features(parse_feed_readings(tables.feed(spark, small_tables)))
    )
    assert (
        plan_text.count("Exchange"),
        plan_text.count("Sort ["),
        plan_text.count("FileScan"),
    ) == (1, 1, 1)
    assert "Python" not in plan_text
    assert "currentrow$(), unboundedfollowing$()" not in plan_text


def test_split_series_are_shuffled_once_by_block(spark, feed, with_settings):
    with_settings(
        {BLOCK_ROWS.name: 1_000, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    with recorded_stages(spark) as stages:
        repair_readings(parse_feed_readings(feed)).write.format("noop").mode(
            "overwrite"
        ).save()
    (window_stage,) = [stage for stage in stages if stage.fetched > ROWS / 2]
    assert window_stage.largest_task < ROWS / 3
    assert not any(
        "NestedLoop" in name or "Cartesian" in name
        for stage in stages
        for name in stage.operators
    )


@pytest.mark.parametrize(
    "block_rows", [BLOCK_ROWS.default, 3_000], ids=["uncut", "cut"]
)
@pytest.mark.parametrize("job", [clean_files, build_feature_files])
def test_job_has_one_window_stage_and_two_shuffles(
    spark, feed_files, tmp_path, with_settings, job, block_rows
):
    with_settings({BLOCK_ROWS.name: block_rows})
    with recorded_stages(spark) as stages:
        job(
            spark,
            feed_files,
            str(tmp_path / "out"),
            str(tmp_path / "bad"),
            form=DEFAULT_CSV_FORMAT,
        )
    assert (
        sum(
            "Window" in stage.operators and stage.fetched > ROWS / 3 for stage in stages
        )
        == 1
    )
    assert sum(stage.shuffled > ROWS / 3 for stage in stages) == 2


def test_single_pass_sort_matches_order_by_with_balanced_partitions(feed):
    df = parse_feed_readings(feed).withColumn(
        "date_utc", when(col("row_id") % 3 > 0, col("date_utc"))
    )
    sort_keys = [
        year("date_utc"),
        nullif("country_code", lit("hot")),
        col("date_utc"),
        col("row_id"),
    ]
    result = (
        sort_single_pass(df, sort_keys, df, ROWS)
        .select("row_id", spark_partition_id().alias("range"))
        .toArrow()
    )
    assert (
        result["row_id"]
        == df.orderBy(*[column.asc_nulls_last() for column in sort_keys]).toArrow()[
            "row_id"
        ]
    )
    assert result["range"].value_counts().field("counts").to_pylist() == pytest.approx(
        [ROWS / 3] * 3, rel=0.25
    )


def test_range_partition_assignment_uses_codegen(spark, plan):
    df = spark.range(70_000).selectExpr("pmod(id * 7919, 70000) AS place")
    sorted_df = sort_single_pass(df, [col("place")], df, 70_000)
    assert sorted_df.columns == df.columns and "lambdafunction" not in plan(sorted_df)
    result = sorted_df.withColumn("range", spark_partition_id()).toArrow()
    assert result["place"].to_pylist() == list(range(70_000))
    assert result["range"].value_counts().field("counts").to_pylist() == pytest.approx(
        [10_000] * 7, rel=0.25
    )


def test_sample_for_long_lags_is_not_sorted_in_single_task(spark, with_settings):
    with_settings(
        {BLOCK_ROWS.name: 200, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    df = spark.range(40_000).withColumn("key", col("id") < 0)
    with recorded_stages(spark) as stages:
        blocks = Blocks.of(df, ["key"], ["id"], before=50)
    assert max(stage.largest_task for stage in stages) < 5_000
    lagged_df = blocks.with_frames(
        df, {"back": col("id") - lag("id", 50).over(blocks.window)}
    )
    assert dict(lagged_df.groupBy("back").count().collect()) == {None: 50, 50: 39_950}


def test_deliveries_are_written_once_without_shuffle(spark, feed_files, tmp_path):
    with recorded_stages(spark) as stages:
        assert (
            scan_deliveries(spark, feed_files, ",", str(tmp_path / "bad")).count()
            == ROWS
        )
    assert (
        sum(stage.written for stage in stages) < 1.1 * ROWS
        and sum(stage.shuffled for stage in stages) < 100
    )


def test_validation_without_broadcast_shuffles_feed_twice(spark, feed, with_settings):
    with_settings({BROADCAST_ROWS.name: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    with recorded_stages(spark) as stages:
        add_rejection_reasons(feed).write.format("noop").mode("overwrite").save()
    assert sum(stage.shuffled > ROWS / 2 for stage in stages) == 2


def test_lookup_exceeding_byte_limit_is_not_broadcast(spark, with_settings, plan):
    with_settings(
        {BROADCAST_BYTES.name: 10_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    for key_length, is_shuffled in ((10, False), (10_000, True)):
        keys_df = spark.range(5).select(
            repeat(col("id").cast("string"), key_length).alias("key")
        )
        assert (
            "SortMergeJoin" in plan(lookup_join(keys_df, keys_df, ["key"]))
        ) == is_shuffled


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_tables, plan):
    assert "ReadSchema: struct<date_utc:string,country_code:string>" in plan(
        quality.missing_hours(spark, small_tables)
    )
    plan_text = plan(analytics.daily_load_summary(spark, small_tables))
    assert "row_id" not in plan_text
    assert "PushedFilters: [IsNotNull(" in plan_text and "partial_avg" in plan_text


def test_top_n_applies_group_limit_before_shuffle(spark, small_tables, plan):
    plan_text = plan(
        top_n_per_group(
            tables.history(spark, small_tables), ["country_code"], ["row_id"], 3, "rank"
        )
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan_text)
