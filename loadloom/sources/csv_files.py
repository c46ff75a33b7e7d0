"""Read and write readings in CSV files that share one header. For mixed layouts, see ``deliveries``."""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, size, struct, when
from pyspark.sql.types import LongType, StringType, StructField, StructType

from loadloom.functions import text
from loadloom.operators.positions import add_scan_row_index, tag_scan
from loadloom.operators.readings import blanks_to_null, parse_text_columns
from loadloom.series import CODE_COL, ROW_ID_COL, TIME_COL, VALUE_COL, SeriesSpec, named
from loadloom.session import COMPACT_PARQUET_OPTIONS, stage
from loadloom.sources import files

log = logging.getLogger(__name__)

# CSV header names of the three required columns.
COLUMN_TO_HEADER = {TIME_COL: "DateUTC", CODE_COL: "CountryCode", VALUE_COL: "Value"}
FILE_POSITION = "_file_position"

TIME_PARSERS = {
    "iso": text.iso_time,
    "any-iso": text.any_iso_time,
    "day-first": text.day_first_time,
}
NUMBER_PARSERS = {"plain": text.float_number, "grouped": text.sheet_number}

# Compressed files are not splittable, so cap their size. Higher compression levels are much slower for little gain.
_COMPRESSED_WRITE_OPTIONS = {
    "maxRecordsPerFile": 1 << 19,
    "zlib.compress.level": "THREE",
}
_CORRUPT_RECORD_COL = "_malformed"
_HEADER_TO_COLUMN = {header: name for name, header in COLUMN_TO_HEADER.items()}


@dataclass(frozen=True)
class CsvFormat:
    """CSV dialect and parsing options for readings.

    ``schema`` declares the types of pass-through columns. Undeclared columns remain strings unless
    ``infer_types`` is set. ``missing_tokens`` apply only to the value column, so ``NA`` can be a country code.
    With ``line_breaks``, a first pass finds the files with a line break inside a quoted field. Only those are
    read in multiline mode, with one task per file. ``compression`` is the output codec; input codecs are
    detected from file extensions.
    """

    separator: str = ","
    times: str = "iso"
    numbers: str = "plain"
    schema: str = "row_id bigint"
    missing_tokens: tuple[str, ...] = text.MISSING_TOKENS
    line_breaks: bool = True
    infer_types: bool = False
    compression: str = "none"

    @property
    def options(self) -> dict[str, object]:
        return {"header": True, "sep": self.separator, "escape": '"'}


DEFAULT_CSV_FORMAT = CsvFormat()
GZIP_CSV_FORMAT = CsvFormat(compression="gzip")
STORED_CSV_FORMAT = CsvFormat(times="any-iso")
SHEET_CSV_FORMAT = CsvFormat(
    separator=";", times="day-first", numbers="grouped", missing_tokens=()
)


@dataclass(frozen=True)
class CsvScanResult:
    """The result of a CSV scan: typed ``readings``, ``rejected`` rows, their counts, and the series spec."""

    readings: DataFrame
    rejected: DataFrame
    count: int
    rejected_count: int
    series: SeriesSpec

    def quarantine(self, path: str) -> None:
        """Write the rejected rows to ``path`` as comma-separated CSV, overwriting previous output."""
        write_csv(self.rejected, path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    form: CsvFormat = DEFAULT_CSV_FORMAT,
    headings: Mapping[str, str] = COLUMN_TO_HEADER,
) -> DataFrame:
    """Read CSV files that match ``schema`` exactly, failing on any header or type mismatch."""
    target_schema = StructType.fromDDL(schema)
    file_schema = StructType(
        [
            StructField(headings.get(field.name, field.name), field.dataType)
            for field in target_schema
        ]
    )
    scans = _build_scans(
        spark, path, file_schema, form, mode="FAILFAST", enforceSchema=False
    )
    return reduce(DataFrame.union, scans).toDF(*target_schema.names)


def scan_readings(
    spark: SparkSession,
    path: str,
    form: CsvFormat = DEFAULT_CSV_FORMAT,
    numbered: bool = False,
    pass_through: bool = True,
) -> CsvScanResult:
    """Read a file or directory of readings, resolving columns by header name.

    Rejected rows keep their raw time and value strings and get a ``reject_reason``. Timestamp ties
    are broken by ``row_id`` if the files have one, otherwise by row position in the files, which is
    added as ``FILE_POSITION``. Set ``numbered`` to always add that column. If ``pass_through`` is false,
    extra columns are dropped from the readings. Rows are parsed once and staged as Parquet. Rejected rows are
    staged in separate columns, so column pruning makes quarantining them cheap.
    """
    schema = _read_file_schema(spark, path, form)
    # Spark generates names for unnamed columns, which would then fail header validation.
    all_columns_named = not any(re.fullmatch(r"_c\d+", name) for name in schema.names)
    options = {
        "enforceSchema": not all_columns_named,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL,
    }
    scans = _build_scans(
        spark,
        path,
        StructType([*schema, StructField(_CORRUPT_RECORD_COL, StringType())]),
        form,
        **options,
    )
    has_ids = ROW_ID_COL in schema.names
    numbered = numbered or not has_ids
    raw_df = reduce(DataFrame.union, map(tag_scan, scans) if numbered else scans)
    df = _parse_time_and_value(
        raw_df, form, [_HEADER_TO_COLUMN.get(name, name) for name in schema.names]
    )

    fault = col("_fault")
    observation = Observation()
    extra_cols = [
        name for name in schema.names if name not in (*_HEADER_TO_COLUMN, ROW_ID_COL)
    ]
    df = df if pass_through else df.drop(*map(named, extra_cols))
    observed_df = df.observe(
        observation, F.count("*").alias("rows"), F.count(fault).alias("rejected")
    )
    df = stage(
        observed_df.withColumn("_is_reading", fault.isNull()),
        "scan",
        **COMPACT_PARQUET_OPTIONS,
    )
    valid_count = observation.get["rows"] - observation.get["rejected"]
    rejected_count = observation.get["rejected"]
    if rejected_count and not valid_count:
        log.error(
            "All %d rows of %s were rejected. Are the separator, times and numbers right?",
            rejected_count,
            path,
        )

    rejected_df = df.filter(fault.isNotNull() & lit(rejected_count > 0)).select(
        "_fault.*"
    )
    df = add_scan_row_index(df, FILE_POSITION) if numbered else df
    readings_df = df.filter("_is_reading").drop("_fault", "_is_reading")
    if form.infer_types and pass_through:
        declared_cols = StructType.fromDDL(form.schema).names
        readings_df = _with_inferred_types(
            readings_df, [name for name in extra_cols if name not in declared_cols]
        )
    return CsvScanResult(
        readings_df,
        rejected_df,
        valid_count,
        rejected_count,
        SeriesSpec(tiebreak=ROW_ID_COL if has_ids else FILE_POSITION),
    )


def write_csv(
    df: DataFrame,
    path: str,
    separator: str = ",",
    headings: Mapping[str, str] = COLUMN_TO_HEADER,
    compression: str = "none",
) -> None:
    """Overwrite a directory with CSV part files that preserve the order of ``df`` when sorted by file name.

    Nulls are written as empty fields, strings are not trimmed, and timestamps are ``yyyy-MM-dd HH:mm:ss``
    with fractional seconds only when non-zero.
    """
    formatted_timestamps = {
        name: named(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    writer = files.create_overwrite_writer(
        df.drop(FILE_POSITION)
        .withColumns(formatted_timestamps)
        .withColumnsRenamed(dict(headings)),
        path,
    )
    writer.options(**({} if compression == "none" else _COMPRESSED_WRITE_OPTIONS)).csv(
        path,
        compression=compression,
        header=True,
        sep=separator,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _build_scans(
    spark: SparkSession,
    path: str,
    schema: StructType,
    form: CsvFormat,
    **options: object,
) -> list[DataFrame]:
    """Build a splittable scan, plus a non-splittable multiline scan for any files with line breaks inside fields."""

    def scan_csv(multiline: bool) -> DataFrame:
        return (
            spark.read.options(**form.options, **options, multiLine=multiline)
            .schema(schema)
            .csv(path)
        )

    file_path = col("_metadata.file_path")
    multiline_paths = []
    if form.line_breaks:
        unclosed_quotes_df = spark.read.text(path).filter(
            text.has_unclosed_quote(col("value"), form.separator)
        )
        multiline_paths = [
            row[0] for row in unclosed_quotes_df.select(file_path).distinct().collect()
        ]
    if not multiline_paths:
        return [scan_csv(False)]
    return [
        scan_csv(False).filter(~file_path.isin(multiline_paths)),
        scan_csv(True).filter(file_path.isin(multiline_paths)),
    ]


def _with_inferred_types(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Cast each of the given string columns to the narrowest type that fits all its values."""
    type_indices = (
        df.agg(
            *[F.max(text.infer_narrowest_type(named(name))) for name in col_names]
        ).first()
        if col_names
        else []
    )
    inferred_types = {
        name: text.INFERRED_TYPES[index]
        for name, index in zip(col_names, type_indices)
        if index is not None
    }
    return df.withColumns(
        {name: named(name).cast(dtype) for name, dtype in inferred_types.items()}
    )


def _read_file_schema(spark: SparkSession, path: str, form: CsvFormat) -> StructType:
    """Build the read schema from the header and the declared types. Time and value columns are read as strings."""
    headers = spark.read.options(**form.options).csv(path).columns
    missing_headers = [
        header for header in COLUMN_TO_HEADER.values() if header not in headers
    ]
    if missing_headers:
        raise ValueError(
            f"{path} lacks the column(s) {', '.join(missing_headers)}; its header has: {', '.join(headers)}"
        )
    declared_types = {
        field.name: field.dataType
        for field in StructType.fromDDL(form.schema)
        if field.name not in _HEADER_TO_COLUMN
    }
    declared_types.setdefault(ROW_ID_COL, LongType())
    return StructType(
        [
            StructField(header, declared_types.get(header, StringType()))
            for header in headers
        ]
    )


def _parse_time_and_value(
    raw_df: DataFrame, form: CsvFormat, col_names: Sequence[str]
) -> DataFrame:
    """Parse the time and value columns, storing each rejected row's raw fields and reject reason in ``_fault``."""
    df = blanks_to_null(raw_df.withColumnsRenamed(_HEADER_TO_COLUMN))
    df = df.withColumn(
        VALUE_COL, text.blank_to_null(col(VALUE_COL), form.missing_tokens)
    )
    df = df.withColumn("_fault", struct(*map(named, col_names)))
    df = parse_text_columns(df, TIME_PARSERS[form.times], NUMBER_PARSERS[form.numbers])
    # Spark also flags lines with too few fields as corrupt, but we treat their missing fields as null.
    is_malformed = isnotnull(_CORRUPT_RECORD_COL) & (
        size(text.split_csv_fields(col(_CORRUPT_RECORD_COL), form.separator))
        >= len(col_names)
    )
    reason = (
        when(is_malformed, "malformed")
        .when(col("bad_time"), "bad_time")
        .when(col("bad_value"), "bad_value")
    )
    reject_details = (
        col("_fault")
        .withField("reject_reason", col("_reason"))
        .withField("reject_line", col(_CORRUPT_RECORD_COL))
    )
    fault = when(isnotnull("_reason"), reject_details)
    df = df.withColumn("_reason", reason).withColumn("_fault", fault)
    return df.drop(_CORRUPT_RECORD_COL, "bad_time", "bad_value", "_reason")
