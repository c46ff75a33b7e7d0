"""Block-wise windows and salted joins must match standard windows and joins while mitigating data skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    reverse,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from loadloom.operators.blocks import (
    NEXT_ANCHOR_COL,
    PREV_ANCHOR_COL,
    LENGTH_COL,
    POSITION_COL,
    Blocks,
)
from loadloom.operators.lookup import lookup_join
from loadloom.series import asc_nulls_last_keys
from loadloom.session import BLOCK_ROWS
from tests.comparing import assert_same_rows

ORDER = ["time", "id"]


@pytest.fixture
def skewed(spark):
    """Synthetic skewed series: a hot key with mostly tied or null times, a null key, and many short series."""
    return spark.range(9_000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 500) END AS key",
        "CASE id % 5 WHEN 0 THEN hash(id) WHEN 1 THEN NULL ELSE 7 END AS time",
        "IF(id BETWEEN 2000 AND 6000 OR hash(id) % 3 = 0, NULL, hash(id, 1) % 1000) AS value",
    )


@pytest.mark.parametrize("block_rows", [10, 400])
def test_blockwise_results_match_per_series_window(with_settings, skewed, block_rows):
    with_settings({BLOCK_ROWS.name: block_rows})
    blocks = Blocks.of(skewed, ["key"], ORDER, before=7, after=3)
    value = col("value")
    df = blocks.with_frames(
        skewed, {"near": F.sum("id").over(blocks.window.rowsBetween(-7, 3))}
    )
    df = blocks.with_anchors(df, value.isNotNull(), id=col("id"))
    df = blocks.with_earlier_sum(
        blocks.with_earlier_max(df, "top", value), "total", value
    )
    df = blocks.with_last_values(df, "latest", when(value > 800, value), 4)
    actual_df = df.select(
        "id",
        "near",
        POSITION_COL,
        LENGTH_COL,
        f"{PREV_ANCHOR_COL}.position",
        f"{NEXT_ANCHOR_COL}.id",
        "top",
        "total",
        "latest",
    )

    series_window = Window.partitionBy("key").orderBy(*asc_nulls_last_keys(*ORDER))
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.withColumn(
        "x", row_number().over(series_window).cast("long")
    ).select(
        "id",
        F.sum("id").over(series_window.rowsBetween(-7, 3)),
        "x",
        count("*").over(Window.partitionBy("key")),
        F.max(when(value.isNotNull(), col("x"))).over(preceding_window),
        expr("lead(IF(value IS NULL, NULL, id)) IGNORE NULLS").over(series_window),
        F.max(value).over(preceding_window),
        zeroifnull(F.sum(value).over(preceding_window)),
        F.slice(
            reverse(collect_list(when(value > 800, value)).over(preceding_window)), 1, 4
        ),
    )
    column_names = [
        "id",
        "near",
        "position",
        "length",
        "before",
        "after",
        "top",
        "total",
        "latest",
    ]
    string_casts = {"latest": col("latest").cast("string")}
    assert blocks.is_split
    assert_same_rows(
        actual_df.toDF(*column_names).withColumns(string_casts),
        expected_df.toDF(*column_names).withColumns(string_casts),
    )


def test_block_size_is_bounded_for_hot_keys(with_settings, skewed):
    with_settings({BLOCK_ROWS.name: 300})
    blocks = Blocks.of(skewed, ["key"], ORDER, before=2, after=2)
    df = blocks.with_frames(skewed, {"depth": row_number().over(blocks.window)})
    assert df.agg(F.max("depth")).first()[0] < 600


def test_short_series_are_not_split(skewed):
    assert not Blocks.of(skewed, ["key"], ORDER).is_split


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_standard_join(as_if_huge, skewed, how):
    lookup_df = skewed.filter("key = 'hot' OR key LIKE '1%'").groupBy("key").count()
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_salting_spreads_hot_and_null_keys_across_partitions(
    as_if_huge, with_settings, skewed
):
    with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    with_settings({"spark.sql.shuffle.partitions": 64})
    joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"], "left")
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 900
    )
