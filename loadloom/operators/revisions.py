"""Late-arriving corrections to readings, keyed by code and timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    isnotnull,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from loadloom.functions.clock import month_start
from loadloom.functions.values import finite_or_null, nan_to_null
from loadloom.operators.blocks import LENGTH_COL, POSITION_COL, Blocks
from loadloom.operators.lookup import lookup_join
from loadloom.operators.readings import filter_keyed_readings
from loadloom.series import CODE_COL, ROW_ID_COL, TIME_COL, VALUE_COL
from loadloom.session import materialize

READING_KEY = (CODE_COL, TIME_COL)


def latest_readings(readings_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate readings by key, keeping the highest ``row_id`` and computing any extra ``aggregates`` per key.

    Duplicate keys are rare, so the data is repartitioned first. Partial aggregation before the
    shuffle would save nothing and would hold every key of an input split in memory.
    """
    # The struct forces a single sort-based aggregation, which uses less memory than hash aggregation's two tables.
    latest_record = F.max(when(isnotnull(ROW_ID_COL), struct(ROW_ID_COL, VALUE_COL)))
    latest_cols = [latest_record[name].alias(name) for name in (ROW_ID_COL, VALUE_COL)]
    return (
        filter_keyed_readings(readings_df)
        .repartition(*READING_KEY)
        .groupBy(*READING_KEY)
        .agg(*latest_cols, *aggregates)
    )


def messages(revisions_df: DataFrame) -> DataFrame:
    """Return the revisions with a complete key, normalizing NaN values to null and a null ``withdrawn`` to false."""
    withdrawn = coalesce("withdrawn", lit(False)).alias("withdrawn")
    return filter_keyed_readings(revisions_df).select(
        *READING_KEY,
        "revision_id",
        "issued_at",
        nan_to_null(col(VALUE_COL)).alias(VALUE_COL),
        withdrawn,
    )


def revision_precedence() -> Column:
    """Return the sort key for a reading's revisions: ``issued_at`` (nulls first), then ``revision_id``."""
    return struct("issued_at", "revision_id")


def get_latest_revisions(revisions_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest revision per key by ``revision_precedence``, plus any ``aggregates`` over all its revisions."""
    latest_revision = F.max(
        struct("issued_at", "revision_id", VALUE_COL, "withdrawn")
    ).alias("winner")
    return (
        messages(revisions_df)
        .groupBy(*READING_KEY)
        .agg(latest_revision, *aggregates)
        .select("*", "winner.*")
        .drop("winner")
    )


def build_version_history(readings_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each revised reading, with validity intervals. The original is version 0."""
    deduplicated_df = materialize(
        messages(revisions_df).distinct().withColumn("dated", isnotnull("issued_at"))
    )
    blocks = Blocks.of(
        deduplicated_df, READING_KEY, ["dated", "issued_at", "revision_id"], after=1
    )
    numbered_df = blocks.with_position(
        blocks.with_frames(
            deduplicated_df, {"valid_to": lead("issued_at").over(blocks.window)}
        )
    )
    revised_df = numbered_df.select(
        *READING_KEY,
        col(POSITION_COL).cast("int").alias("version"),
        "revision_id",
        when(~col("withdrawn"), col(VALUE_COL)).alias(VALUE_COL),
        "withdrawn",
        col("issued_at").alias("valid_from"),
        "valid_to",
        (col(POSITION_COL) == col(LENGTH_COL)).alias("is_current"),
    )
    first_issued_df = deduplicated_df.groupBy(*READING_KEY).agg(
        F.min(revision_precedence())["issued_at"].alias("valid_to")
    )
    originals_df = latest_readings(
        lookup_join(readings_df, first_issued_df, READING_KEY),
        first("valid_to").alias("valid_to"),
    ).select(
        *READING_KEY,
        lit(0).alias("version"),
        nan_to_null(col(VALUE_COL)).alias(VALUE_COL),
        lit(False).alias("withdrawn"),
        "valid_to",
        lit(False).alias("is_current"),
    )
    return revised_df.unionByName(originals_df, allowMissingColumns=True)


def summarize_monthly_impact(
    readings_df: DataFrame, revisions_df: DataFrame
) -> DataFrame:
    """Count the revised keys that were inserted, updated, deleted or unchanged, per series and month."""
    latest_revisions_df = get_latest_revisions(revisions_df)
    revised_readings_df = lookup_join(
        readings_df, latest_revisions_df.select(*READING_KEY), READING_KEY
    )
    originals_df = latest_readings(revised_readings_df).select(
        *READING_KEY, ROW_ID_COL, finite_or_null(col(VALUE_COL)).alias("old")
    )
    has_original = isnotnull(ROW_ID_COL)
    is_withdrawn = col("withdrawn")
    new_value = finite_or_null(col(VALUE_COL))
    change_type = (
        when(is_withdrawn & has_original, "deleted")
        .when(~is_withdrawn & ~has_original, "inserted")
        .when(~is_withdrawn & ~new_value.eqNullSafe(col("old")), "updated")
        .otherwise("unchanged")
    )
    counts = [
        count_if(change_type == name).alias(name)
        for name in ("inserted", "updated", "deleted", "unchanged")
    ]
    absolute_change = zeroifnull(
        F.sum(when(change_type == "updated", F.abs(new_value - col("old"))))
    ).alias("absolute_change")
    joined_df = latest_revisions_df.join(originals_df, list(READING_KEY), "left")
    return joined_df.groupBy(
        CODE_COL, month_start(col(TIME_COL)).alias("month_start")
    ).agg(*counts, absolute_change)
