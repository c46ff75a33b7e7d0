"""Audit reports on what a repair would change. All operate on the output of ``repair.add_repair_diff``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    posexplode,
    sort_array,
    struct,
)

from loadloom.series import READINGS_SPEC, SeriesSpec, asc_nulls_last_keys, sort_key

PREVIEW_ROWS = 100


def changed(diff_df: DataFrame) -> DataFrame:
    """Return the rows whose value the repair would change."""
    return diff_df.filter("is_changed").drop("is_changed", "is_spike")


def audit_count_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``row_count``, ``anomaly_count`` and ``change_count``."""
    return [
        F.count("*").alias("row_count"),
        count_if("is_spike").alias("anomaly_count"),
        count_if("is_changed").alias("change_count"),
    ]


def preview(
    changes: DataFrame, count: int = PREVIEW_ROWS, series: SeriesSpec = READINGS_SPEC
) -> DataFrame:
    """Return the first ``count`` changes ordered by series and time, numbered from 1 in ``change_no``."""
    sort_columns = (*series.keys, *series.order)
    first_changes = changes.orderBy(*asc_nulls_last_keys(*sort_columns)).limit(count)
    entries = first_changes.select(
        struct(sort_key(sort_columns), struct("*").alias("change")).alias("entry")
    )
    sorted_entries = entries.agg(sort_array(collect_list("entry")).alias("entries"))
    numbered = sorted_entries.select(
        posexplode("entries.change").alias("index", "change")
    )
    return numbered.select((col("index") + 1).alias("change_no"), "change.*")
