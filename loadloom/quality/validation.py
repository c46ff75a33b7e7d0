"""Validate the raw feed against the assumptions of the cleaning step."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    size,
    when,
)

from loadloom.functions.text import blank_to_null, iso_time
from loadloom.functions.values import finite_or_null
from loadloom.operators.lookup import LookupTable
from loadloom.series import CODE_COL, ROW_ID_COL, TIME_COL, VALUE_COL
from loadloom.sources import files

log = logging.getLogger(__name__)

REJECTION_REASONS = (
    "no_time",
    "bad_time",
    "no_code",
    "no_value",
    "zero_value",
    "repeated_key",
)


def add_rejection_reasons(feed: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing the rules each row violates. Other columns are unchanged."""
    # A valid timestamp has only one string representation, so duplicates can be detected before parsing.
    key_counts_df = feed.groupBy(CODE_COL, TIME_COL).agg(
        F.min(ROW_ID_COL).alias("_first_id"), count("*").alias("_copies")
    )
    duplicate_keys = LookupTable(
        key_counts_df.filter(col("_copies") > 1),
        [CODE_COL, TIME_COL],
        matches="_copies",
    )
    joined_df = duplicate_keys.join(feed, "left").withColumn(
        "_time", iso_time(col(TIME_COL))
    )
    is_time_missing = blank_to_null(col(TIME_COL)).isNull()
    violations = {
        "no_time": is_time_missing,
        "bad_time": ~is_time_missing & isnull("_time"),
        "no_code": blank_to_null(col(CODE_COL)).isNull(),
        "no_value": finite_or_null(col(VALUE_COL)).isNull(),
        "zero_value": col(VALUE_COL) == 0,
        "repeated_key": isnotnull("_time")
        & (col(CODE_COL) != "")
        & (col(ROW_ID_COL) > col("_first_id")),
    }
    reasons = array_remove(
        array(
            *[
                when(violations[reason], reason).otherwise("")
                for reason in REJECTION_REASONS
            ]
        ),
        "",
    )
    return joined_df.select(*feed.columns, reasons.alias("reasons"))


def validate_and_split_feed(feed: DataFrame, output_path: str) -> dict[str, int]:
    """Write each row once, to ``verdict=passed`` or ``verdict=quarantined`` under ``target``.

    Returns the number of rows that break each rule.
    """
    observation = Observation()
    violation_counts = [
        count_if(array_contains("reasons", reason)).alias(reason)
        for reason in REJECTION_REASONS
    ]
    verdict = when(size("reasons") > 0, "quarantined").otherwise("passed")
    validated_df = (
        add_rejection_reasons(feed)
        .withColumn("verdict", verdict)
        .observe(observation, *violation_counts)
    )
    files.create_overwrite_writer(
        validated_df, output_path, divided_by="verdict"
    ).parquet(output_path)
    log.info("Rows per broken rule: %s", observation.get)
    return observation.get
