"""End-to-end batch jobs that run on the tables in a data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    map_from_arrays,
    map_keys,
    pmod,
    sort_array,
    transform,
    when,
    xxhash64,
    year,
)

from loadloom.functions.text import day_first_time
from loadloom.operators.readings import filter_keyed_readings
from loadloom.plans import publishing
from loadloom.plans.auditing import VERIFY_TOLERANCE, audit_files
from loadloom.plans.cleaning import clean_files
from loadloom.plans.delivery_cleaning import CleanedDeliveryTable
from loadloom.plans.feature_files import (
    build_feature_files,
    clean_into_feature_files,
    get_feature_headers,
    write_sheet,
)
from loadloom.plans.incremental import IncrementalCleaner, RevisedFeatures
from loadloom.plans.revising import RevisedReadings
from loadloom.plans.stages import run_stages
from loadloom.series import CODE_COL, ROW_ID_COL, TIME_COL, VALUE_COL
from loadloom.session import create_scratch_dir
from loadloom.sources import tables
from loadloom.sources.csv_files import (
    GZIP_CSV_FORMAT,
    COLUMN_TO_HEADER,
    SHEET_CSV_FORMAT,
    STORED_CSV_FORMAT,
    read_csv,
)
from loadloom.sources.deliveries import CELLS_COL, FILE_NAME_COL, LINE_NO_COL
from loadloom.sources.replay import (
    DEFAULT_DELIVERY_COUNT,
    export_csv,
    export_lines,
    split_into_deliveries,
    restore_line_numbers,
)

_FEATURES_SCHEMA = (
    "hour int, day_of_week int, month int, is_weekend int, "
    "load_lag_1h double, load_lag_24h double, rolling_mean_24h double"
)


def clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return the feed with dropouts and spikes repaired."""
    scratch_dir = create_scratch_dir(spark, "clean")
    csv_format = export_csv(
        tables.feed(spark, data_dir), f"{scratch_dir}/raw", GZIP_CSV_FORMAT
    )
    clean_files(
        spark,
        f"{scratch_dir}/raw",
        f"{scratch_dir}/cleaned",
        f"{scratch_dir}/rejected",
        form=csv_format,
    )
    return read_csv(
        spark,
        f"{scratch_dir}/cleaned",
        f"{tables.TYPED_FEED_SCHEMA}, year int",
        csv_format,
    )


def audit_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history values that a repair at the audit threshold would change."""
    readings_path = f"{create_scratch_dir(spark, 'audit')}/readings"
    csv_format = export_csv(
        tables.history(spark, data_dir).orderBy(ROW_ID_COL),
        readings_path,
        STORED_CSV_FORMAT,
    )
    return audit_files(spark, readings_path, form=csv_format).changes


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete spreadsheet rows with calendar, lag and rolling-mean features."""
    scratch_dir = create_scratch_dir(spark, "features")
    csv_format = export_csv(
        tables.sheet(spark, data_dir), f"{scratch_dir}/sheet", SHEET_CSV_FORMAT
    )
    build_feature_files(
        spark,
        f"{scratch_dir}/sheet",
        f"{scratch_dir}/features",
        f"{scratch_dir}/rejected",
        form=csv_format,
    )
    schema = f"{tables.TYPED_SHEET_SCHEMA}, {_FEATURES_SCHEMA}"
    return read_csv(
        spark, f"{scratch_dir}/features", schema, csv_format, get_feature_headers()
    )


def raw_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model-ready feature table from the raw feed in a single run."""
    scratch_dir = create_scratch_dir(spark, "raw-features")
    csv_format = export_csv(
        tables.feed(spark, data_dir), f"{scratch_dir}/raw", GZIP_CSV_FORMAT
    )
    clean_into_feature_files(
        spark,
        f"{scratch_dir}/raw",
        f"{scratch_dir}/features",
        f"{scratch_dir}/rejected",
        form=csv_format,
    )
    schema = f"{tables.TYPED_FEED_SCHEMA}, year int, {_FEATURES_SCHEMA}"
    return read_csv(
        spark,
        f"{scratch_dir}/features",
        schema,
        replace(csv_format, separator=";"),
        get_feature_headers(),
    )


def clean_then_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed, audit the output files and return the values the audit would still change."""
    scratch_dir = create_scratch_dir(spark, "verify")
    csv_format = export_csv(
        tables.feed(spark, data_dir), f"{scratch_dir}/raw", GZIP_CSV_FORMAT
    )
    clean_files(
        spark,
        f"{scratch_dir}/raw",
        f"{scratch_dir}/cleaned",
        f"{scratch_dir}/rejected",
        form=csv_format,
    )
    return audit_files(
        spark, f"{scratch_dir}/cleaned", form=csv_format, tolerance=VERIFY_TOLERANCE
    ).changes


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restartable clean, audit and feature stages on the feed and return per-stage row counts."""
    scratch_dir = create_scratch_dir(spark, "stages")
    csv_format = export_csv(
        tables.feed(spark, data_dir), f"{scratch_dir}/raw", GZIP_CSV_FORMAT
    )
    return run_stages(
        spark, f"{scratch_dir}/raw", f"{scratch_dir}/run", form=csv_format
    )


def convert_to_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history in the spreadsheet format that the feature job expects, then read it back."""
    sheet_path = f"{create_scratch_dir(spark, 'sheet')}/sheet"
    write_sheet(tables.history(spark, data_dir), sheet_path)
    schema = "row_id bigint, date_text string, country_code string, load_value double"
    sheet_df = read_csv(
        spark,
        sheet_path,
        schema,
        SHEET_CSV_FORMAT,
        {**COLUMN_TO_HEADER, "date_text": COLUMN_TO_HEADER[TIME_COL]},
    )
    return sheet_df.select(
        ROW_ID_COL,
        "date_text",
        day_first_time(col("date_text")).alias(TIME_COL),
        CODE_COL,
        VALUE_COL,
    )


def publish_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history partitioned by year, overwrite the latest partition and summarize the table."""
    scratch_dir = create_scratch_dir(spark, "publish")
    history_df = tables.history(spark, data_dir)
    publishing.publish(history_df, f"{scratch_dir}/table", f"{scratch_dir}/set_aside")
    latest_year = (
        filter_keyed_readings(history_df).agg(year(F.max(TIME_COL))).first()[0]
    )
    if latest_year is not None:
        publishing.overwrite_year_partition(
            history_df, f"{scratch_dir}/table", latest_year
        )
    return publishing.summarize_published(
        publishing.read_published(spark, f"{scratch_dir}/table")
    )


def merge_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all revisions into the stored history and return the result."""
    store = RevisedReadings(spark, create_scratch_dir(spark, "merge"))
    store.start(tables.history(spark, data_dir))
    store.merge(tables.revisions(spark, data_dir))
    return store.read()


def incremental_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed incrementally, one delivery at a time, and return the cleaned table."""
    cleaner = IncrementalCleaner(spark, create_scratch_dir(spark, "incremental-clean"))
    for delivery_df in split_into_deliveries(tables.feed(spark, data_dir), ROW_ID_COL):
        cleaner.apply(delivery_df)
    return cleaner.read()


def clean_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all CSV deliveries and return the cleaned table with each line's extra columns and their types."""
    scratch_dir = create_scratch_dir(spark, "clean-deliveries")
    lines_df = tables.read_csv_lines(spark, data_dir)
    store = CleanedDeliveryTable(spark, f"{scratch_dir}/store")
    for batch_id in range(DEFAULT_DELIVERY_COUNT):
        export_lines(
            lines_df.filter(
                pmod(xxhash64(FILE_NAME_COL), lit(DEFAULT_DELIVERY_COUNT)) == batch_id
            ),
            f"{scratch_dir}/inbox-{batch_id}",
        )
        store.ingest(f"{scratch_dir}/inbox-{batch_id}")
    column_types = dict(store.column_types().collect())
    cells = col(CELLS_COL)
    type_map = map_from_arrays(
        *[
            lit(items).cast("array<string>")
            for items in (list(column_types), list(column_types.values()))
        ]
    )
    typed_headers = transform(
        sort_array(map_keys(cells)),
        lambda header: concat_ws(":", header, type_map[header]),
    )
    is_string = {
        header: lit(column_types.get(header) == "string")
        for header in ("Coverage", "Note")
    }
    return restore_line_numbers(store.read_with_cells(), lines_df).select(
        *[FILE_NAME_COL, LINE_NO_COL, TIME_COL, CODE_COL, VALUE_COL, "year"],
        array_join(typed_headers, ",").alias("other_columns"),
        when(~is_string["Coverage"], cells["Coverage"].cast("double")).alias(
            "coverage"
        ),
        when(is_string["Note"], cells["Note"]).alias("source_note"),
    )


def incremental_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored history features after refreshing only the rows affected by revisions."""
    store = RevisedFeatures(spark, create_scratch_dir(spark, "incremental-features"))
    store.start(tables.history(spark, data_dir))
    store.merge(tables.revisions(spark, data_dir))
    return store.features.read()
