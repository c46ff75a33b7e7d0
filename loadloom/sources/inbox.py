"""Stream comma-separated files from an inbox. Each file is parsed by its own header, and no line is silently dropped."""

import csv
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    create_map,
    lit,
    min_by,
    size,
    struct,
    to_csv,
    trim,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from loadloom.functions import text
from loadloom.operators.positions import (
    PATH_COL,
    SCAN_ORDER_COLS,
    add_scan_row_index,
    tag_scan,
)
from loadloom.session import COMPACT_PARQUET_OPTIONS, scratch_scope, stage
from loadloom.sources import files
from loadloom.sources.csv_files import DEFAULT_CSV_FORMAT, COLUMN_TO_HEADER

# Approximate micro-batch size when processing a backlog.
BATCH_BYTES = 64 << 30

_CONVERTERS = {"double": text.float_number, "timestamp_ntz": text.any_iso_time}
# Size of the ID range reserved per batch for rows from files without an ID column.
_IDS_PER_BATCH = 1 << 40


def start_foreach_batch(
    source: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``process`` on each micro-batch, at the ``every`` interval (e.g. "5 minutes") or else with ``availableNow``."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process(batch_df, batch_id)

    writer = source.writeStream.foreachBatch(process_with_cleanup).option(
        "checkpointLocation", checkpoint
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def watch_inbox(
    spark: SparkSession,
    inbox: str,
    process: Callable[[list[str], int], object],
    checkpoint: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Run ``start_foreach_batch`` over the paths of new files under ``inbox``, oldest first."""
    reader = spark.readStream.format("binaryFile").options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )
    file_stream = reader.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    ).load(inbox)

    def process_paths(batch_df: DataFrame, batch_id: int) -> None:
        if paths := [files.escape_glob(row.path) for row in batch_df.collect()]:
            process(paths, batch_id)

    return start_foreach_batch(
        file_stream.select("path"), process_paths, checkpoint, every
    )


def read_batch_files(
    spark: SparkSession, paths: Sequence[str], schema: str, batch_id: int
) -> DataFrame:
    """Read a batch of CSV files into ``schema``, whose first column is the ID.

    Only the time, code and value columns are required. Rows from files without an ID column get IDs in arrival
    order, and fields not in ``schema`` are collected in the ``cells`` map. A line that cannot be fully parsed
    gets a ``fault`` struct with its ``file_name``, ``line_text`` and ``reason``.
    """
    target_schema = StructType.fromDDL(schema)
    line = col("value")
    layouts = (
        tag_scan(spark.read.text(paths))
        .filter(trim(line) != "")
        .groupBy(PATH_COL)
        .agg(
            min_by(line, struct(*SCAN_ORDER_COLS)).alias("header"),
            # collect_set makes Spark use hash aggregation on the few paths instead of sorting all lines.
            array_max(collect_set(text.has_unclosed_quote(line, ","))).alias("breaks"),
        )
        .groupBy("header", "breaks")
        .agg(collect_list(PATH_COL))
        .collect()
    )
    scans, all_have_ids = [], True
    for header_line, is_multiline, uris in layouts or [("none", False, [])]:
        headings = next(csv.reader([header_line.removeprefix("\ufeff")]), None) or [""]
        raw_schema = ", ".join(
            [
                *(f"field_{index} string" for index in range(len(headings))),
                "_corrupt_record string",
            ]
        )
        raw_df = (
            spark.read.options(**DEFAULT_CSV_FORMAT.options, multiLine=is_multiline)
            .schema(raw_schema)
            .csv(paths)
        )
        scans.append(
            _select_by_headers(
                tag_scan(raw_df.filter(col("_metadata.file_path").isin(uris))),
                headings,
                target_schema,
            )
        )
        all_have_ids &= target_schema[0].name in headings
    staged_df = stage(
        reduce(DataFrame.union, scans), "arrivals", **COMPACT_PARQUET_OPTIONS
    )
    if all_have_ids:
        return staged_df.drop(PATH_COL, *SCAN_ORDER_COLS)
    row_id = coalesce(
        target_schema[0].name, col("position") + batch_id * _IDS_PER_BATCH
    )
    return (
        add_scan_row_index(staged_df, "position")
        .withColumn(target_schema[0].name, row_id)
        .drop("position")
    )


def _select_by_headers(
    df: DataFrame, headings: list[str], columns: StructType
) -> DataFrame:
    fields = [col(f"field_{index}") for index in range(len(headings))]
    unmapped_fields = dict(reversed(list(zip(headings, fields))))
    reason = when(
        lit(not set(COLUMN_TO_HEADER.values()) <= set(headings)), "unusable_file"
    )
    reason = reason.when(
        size(text.split_csv_fields(col("_corrupt_record"), ",")) > len(headings),
        "surplus_fields",
    )
    cast_exprs, typed_cols = {}, []
    for index, column in enumerate(columns):
        header = COLUMN_TO_HEADER.get(column.name, column.name)
        field = unmapped_fields.pop(header, lit(None).cast("string"))
        cast_exprs[f"typed_{index}"], value = _cast_field(field, column), col(
            f"typed_{index}"
        )
        is_required = lit(column is columns[0] and header in headings)
        is_present = text.blank_to_null(
            field, DEFAULT_CSV_FORMAT.missing_tokens
        ).isNotNull()
        reason = reason.when(
            value.isNull() & (is_required | is_present), f"bad_{column.name}"
        )
        typed_cols.append(value.alias(column.name))
    # Project the casts once; repeating them at each use would make the generated method too large to JIT-compile.
    df = df.withColumns(cast_exprs).withColumn("reason", reason)
    reason = col("reason")
    cells = create_map(
        *[
            expr
            for header, field in unmapped_fields.items()
            for expr in (lit(header), field)
        ]
    )
    line = coalesce("_corrupt_record", to_csv(struct(*fields), {"escape": '"'}))
    reject_details = struct(
        col(PATH_COL).alias("file_name"),
        line.alias("line_text"),
        reason.alias("reason"),
    )
    fault = when(reason.isNotNull(), reject_details).alias("fault")
    return df.select(
        PATH_COL,
        *SCAN_ORDER_COLS,
        *typed_cols,
        cells.cast("map<string, string>").alias("cells"),
        fault,
    )


def _cast_field(field: Column, target_field: StructField) -> Column:
    converter = _CONVERTERS.get(target_field.dataType.simpleString())
    return converter(field) if converter else field.try_cast(target_field.dataType)
