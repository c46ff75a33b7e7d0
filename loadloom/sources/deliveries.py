"""Parse CSV deliveries in which each file has its own header, column order and dialect.

Spark's CSV reader takes one schema and one separator per scan, so a directory of mixed files would
need a scan per layout. Instead, all files are read in a single text scan, and each line is joined
to its file's header.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_from_arrays,
    min_by,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    struct,
    transform,
    transform_values,
    url_decode,
    when,
    zeroifnull,
)

from loadloom.functions import text
from loadloom.operators.lookup import LookupTable, lookup_join
from loadloom.operators.positions import (
    PATH_COL,
    SCAN_ORDER_COLS,
    add_scan_row_index,
    add_group_row_index,
    path_sort_key,
    tag_scan,
    add_cumulative_offsets,
)
from loadloom.series import CODE_COL, TIME_COL, VALUE_COL, add_columns_without_inlining
from loadloom.session import materialize, stage
from loadloom.sources import files
from loadloom.sources.csv_files import COLUMN_TO_HEADER

FILE_NAME_COL = "file_name"
LINE_NO_COL = "line_no"
LINE_TEXT_COL = "line_text"
NOTE_COL = "source_note"
CELLS_COL = "cells"

# A multi-part delivery is a directory named `delivery=<name>`, whose part files are ordered by name.
PARTS_DIR = "delivery"

_FIELD_HEADERS = {**COLUMN_TO_HEADER, NOTE_COL: "Note"}


@dataclass(frozen=True)
class ParsedDeliveries:
    """Each delivery's header, accepted readings, and rejected lines with their reject reasons."""

    headers: DataFrame
    accepted: DataFrame
    rejected: DataFrame


def list_files(
    spark: SparkSession, inbox: str, paths: Sequence[str] | None = None
) -> DataFrame:
    """List the delivery name and ``path`` of every non-empty file under ``inbox``, or in ``paths`` if given."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(paths or inbox)
    )
    return files_df.select(
        _delivery_name(col("_metadata.file_path"), files.depth(spark, inbox)).alias(
            FILE_NAME_COL
        ),
        "path",
    )


def parse_files(
    spark: SparkSession,
    inbox: str,
    paths: Sequence[str] | None = None,
    wanted: Column | None = None,
    comma_time: Callable[[Column], Column] = text.iso_time,
    with_cells: bool = False,
) -> ParsedDeliveries:
    """Parse the deliveries under ``inbox``, or only ``paths`` within it, whose header matches the ``wanted`` filter.

    A delivery is named by its path relative to the inbox, and its lines are numbered from 1. Comma-separated files
    have ISO timestamps. Semicolon-separated files are spreadsheet exports, with day-first timestamps and dots as
    thousands separators. ``with_cells`` adds ``CELLS_COL``, a map of each line's non-null extra fields by header name.
    Large files are split across tasks. One pass finds the headers, and a second parses and stages the lines.
    """
    lines_df = tag_scan(
        spark.read.text(paths or inbox, recursiveFileLookup=True)
    ).withColumnRenamed("value", LINE_TEXT_COL)
    delivery_name = _delivery_name(col(PATH_COL), files.depth(spark, inbox))
    line = col(LINE_TEXT_COL)
    parts_df = lines_df.groupBy(PATH_COL).agg(
        min_by(LINE_TEXT_COL, when(line != "", struct(*SCAN_ORDER_COLS))).alias(
            LINE_TEXT_COL
        )
    )
    header_line = min_by(
        LINE_TEXT_COL, when(line.isNotNull(), path_sort_key(col(PATH_COL)))
    ).over(Window.partitionBy(FILE_NAME_COL))
    parts_df = _parse_headers(
        parts_df.withColumn(FILE_NAME_COL, delivery_name)
        .withColumn(LINE_TEXT_COL, header_line)
        .dropna(subset=LINE_TEXT_COL)
    )
    field_indices = {
        f"_{name}_at": _place(header) for name, header in _FIELD_HEADERS.items()
    }
    field_indices["_further_at"] = map_from_arrays(
        extra_headers(), transform(extra_headers(), _place)
    )
    header_lookup = LookupTable(
        (parts_df if wanted is None else parts_df.filter(wanted)).withColumns(
            field_indices
        ),
        [PATH_COL],
    )

    parsed_df = _parse_typed_columns(
        add_columns_without_inlining(
            header_lookup.join(lines_df), {"fields": _fields(line)}
        ),
        comma_time,
    )
    line_status = (
        when(line == "", "empty")
        .when(line == col("header"), "header")
        .when(isnull("reason"), "accepted")
    )
    data_cols = [
        TIME_COL,
        CODE_COL,
        VALUE_COL,
        _extra_cells().alias(CELLS_COL) if with_cells else NOTE_COL,
    ]
    validation_cols = ["reason", when(isnotnull("reason"), line).alias(LINE_TEXT_COL)]
    validation_cols.append(line_status.otherwise("rejected").alias("verdict"))
    staged_df = stage(
        parsed_df.select(PATH_COL, *SCAN_ORDER_COLS, *data_cols, *validation_cols),
        "lines",
        divided_by="verdict",
    )
    numbered_df = add_scan_row_index(
        staged_df, "index", within={FILE_NAME_COL: delivery_name}
    ).withColumn(LINE_NO_COL, col("index") + 1)
    header_lines_df = numbered_df.filter("verdict = 'header'").withColumn(
        "first", F.min(LINE_NO_COL).over(Window.partitionBy(FILE_NAME_COL))
    )
    rejected_df = numbered_df.filter("verdict = 'rejected'").union(
        header_lines_df.filter(col(LINE_NO_COL) > col("first")).drop("first")
    )
    return ParsedDeliveries(
        header_lookup.table.select(
            FILE_NAME_COL, "separator", "headings", "usable"
        ).distinct(),
        numbered_df.filter("verdict = 'accepted'").select(
            FILE_NAME_COL,
            LINE_NO_COL,
            TIME_COL,
            CODE_COL,
            VALUE_COL,
            CELLS_COL if with_cells else NOTE_COL,
        ),
        rejected_df.select(FILE_NAME_COL, LINE_NO_COL, LINE_TEXT_COL, "reason"),
    )


def extra_headers() -> Column:
    """Return the distinct names in ``headings``, excluding the required time, code and value headers."""
    return array_except("headings", lit(list(COLUMN_TO_HEADER.values())))


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type and count the nulls for each column of each file, without sampling."""
    first_lines_df = (
        _drop_empty_lines(lines_df)
        .groupBy(FILE_NAME_COL)
        .agg(
            F.min(LINE_NO_COL).alias("header_no"),
            min_by(LINE_TEXT_COL, LINE_NO_COL).alias(LINE_TEXT_COL),
        )
    )
    headers_df = materialize(_parse_headers(first_lines_df))
    data_df = _extract_data_lines(lines_df, headers_df).filter(~_has_extra_fields())
    exploded_df = data_df.select(
        FILE_NAME_COL,
        "fields",
        explode(sequence(lit(0), col("width") - 1)).alias("column_no"),
    )
    cells_df = exploded_df.select(
        FILE_NAME_COL,
        "column_no",
        _clean_field(get("fields", "column_no")).alias("cell"),
    )
    cell = col("cell")
    type_index = text.infer_narrowest_type(cell)
    stats_df = cells_df.groupBy(FILE_NAME_COL, "column_no").agg(
        F.max(type_index).alias("type"), count_if(cell.isNull()).alias("nulls")
    )
    columns_df = headers_df.select(
        FILE_NAME_COL, posexplode("headings").alias("column_no", "column_name")
    )
    return columns_df.join(stats_df, [FILE_NAME_COL, "column_no"], "left").select(
        *columns_df.columns,
        coalesce(get(lit(list(text.INFERRED_TYPES)), "type"), lit("string")).alias(
            "inferred_type"
        ),
        zeroifnull("nulls").alias("null_count"),
    )


def index_lines(lines_df: DataFrame) -> DataFrame:
    """Return the data lines with a 0-based ``file_index`` within each file and an ``original_index`` across files."""
    lines_df = _drop_empty_lines(lines_df)
    line_counts_df = lines_df.groupBy(FILE_NAME_COL).agg(
        (count("*") - 1).alias("data_lines")
    )
    offsets_df = add_cumulative_offsets(
        line_counts_df, [FILE_NAME_COL], "data_lines"
    ).select(FILE_NAME_COL, "offset")
    data_df = add_group_row_index(
        lines_df, [FILE_NAME_COL], [LINE_NO_COL], "place"
    ).filter(col("place") > 0)
    file_index = col("place") - 1
    return lookup_join(data_df, offsets_df, [FILE_NAME_COL]).select(
        *lines_df.columns,
        file_index.alias("file_index"),
        (file_index + col("offset")).alias("original_index"),
    )


def _delivery_name(uri: Column, inbox_depth: int) -> Column:
    """Derive the delivery name from the URI of a file or part file. If the inbox is a single file, use its name."""

    def percent_decode(encoded: Column) -> Column:
        return url_decode(replace(encoded, lit("+"), lit("%2B")))

    relative_path = regexp_extract(
        uri, rf"\A[^:/]+:(?://[^/]*+)?+(?:/[^/]+){{0,{inbox_depth}}}/(.+)", 1
    )
    parent_path, partition_value = (
        regexp_extract(relative_path, rf"\A(.*/)?{PARTS_DIR}=([^/]+)/[^/]+\z", group)
        for group in (1, 2)
    )
    # Spark escapes partition values twice, for the directory and for the URI, and uses a placeholder for empty ones.
    name = when(partition_value == "__HIVE_DEFAULT_PARTITION__", "").otherwise(
        percent_decode(percent_decode(partition_value))
    )
    return when(
        partition_value != "", concat(percent_decode(parent_path), name)
    ).otherwise(percent_decode(relative_path))


def _parse_headers(headers_df: DataFrame) -> DataFrame:
    """Rename ``LINE_TEXT_COL`` to ``header`` and add ``separator``, ``headings``, ``width`` and the ``usable`` flag."""
    headers_df = headers_df.withColumn(
        "separator", when(col(LINE_TEXT_COL).contains(";"), ";").otherwise(",")
    )
    fields = _fields(regexp_replace(LINE_TEXT_COL, r"\A\ufeff", ""))
    headers_df = headers_df.withColumn(
        "headings", transform(fields, text.unquote)
    ).withColumnRenamed(LINE_TEXT_COL, "header")
    missing_headers = array_except(lit(list(COLUMN_TO_HEADER.values())), "headings")
    return headers_df.withColumns(
        {"width": size("headings"), "usable": size(missing_headers) == 0}
    )


def _parse_typed_columns(
    rows: DataFrame, comma_time: Callable[[Column], Column]
) -> DataFrame:
    """Parse each line's ``fields`` into typed columns using its header, and add a reject ``reason`` if it is invalid."""
    rows = rows.withColumns(
        {
            name: _clean_field(get("fields", col(f"_{name}_at")))
            for name in _FIELD_HEADERS
        }
    )
    raw_time = col(TIME_COL)
    raw_value = col(VALUE_COL)
    rows = rows.withColumns(
        {
            "_time": _by_dialect(comma_time(raw_time), text.day_first_time(raw_time)),
            "_number": text.parse_decimal(
                _by_dialect(raw_value, text.remove_thousands_separators(raw_value))
            ),
        }
    )
    reason = (
        when(~col("usable"), "unusable_file")
        .when(_has_extra_fields(), "surplus_fields")
        .when(raw_time.isNotNull() & isnull("_time"), "bad_time")
        .when(raw_value.isNotNull() & isnull("_number"), "bad_value")
    )
    return rows.withColumns(
        {"reason": reason, TIME_COL: col("_time"), VALUE_COL: col("_number")}
    )


def _place(heading: Column | str) -> Column:
    """Return the 0-based index of ``heading`` in ``headings``, using the first occurrence if it is duplicated."""
    return array_position("headings", heading).cast("int") - 1


def _extra_cells() -> Column:
    """Return a map of a line's non-null extra fields, keyed by header name."""
    fields = transform_values("_further_at", lambda _, index: get("fields", index))
    cells = transform_values(fields, lambda _, field: _clean_field(field))
    return map_filter(cells, lambda _, cell: cell.isNotNull())


def _drop_empty_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(col(LINE_TEXT_COL) != "")


def _by_dialect(comma_expr: Column, semicolon_expr: Column) -> Column:
    return when(col("separator") == ";", semicolon_expr).otherwise(comma_expr)


def _fields(line: Column) -> Column:
    return _by_dialect(
        text.split_csv_fields(line, ","), text.split_csv_fields(line, ";")
    )


def _clean_field(field: Column) -> Column:
    return text.blank_to_null(text.unquote(field), text.MISSING_TOKENS)


def _has_extra_fields() -> Column:
    return size("fields") > col("width")


def _extract_data_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        _drop_empty_lines(lines_df),
        headers_df.drop("header", "headings"),
        [FILE_NAME_COL],
    )
    return add_columns_without_inlining(
        joined_df.filter(col(LINE_NO_COL) > col("header_no")),
        {"fields": _fields(col(LINE_TEXT_COL))},
    )
