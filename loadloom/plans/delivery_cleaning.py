"""Incrementally maintain a cleaned table from deliveries where only the time, code and value columns are known upfront."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    lit,
    struct,
    when,
    year,
)
from pyspark.sql.types import StructType, TimestampNTZType

from loadloom.functions import text
from loadloom.operators.spikes import CLEANING_RULE, SpikeRule
from loadloom.plans.incremental import IncrementalCleaner
from loadloom.plans.ingestion import DeliveryStore
from loadloom.series import (
    CODE_COL,
    ROW_ID_COL,
    TIME_COL,
    VALUE_COL,
    make_unique_column_names,
)
from loadloom.session import create_local_df
from loadloom.sources import deliveries
from loadloom.sources.csv_files import COLUMN_TO_HEADER
from loadloom.sources.deliveries import (
    CELLS_COL,
    FILE_NAME_COL,
    LINE_NO_COL,
    ParsedDeliveries,
)
from loadloom.sources.stored_table import StoredTable

_PARSED_LINES_SCHEMA = (
    "row_id struct<file_name string, line_no bigint>, date_utc string, country_code string, "
    "load_value double, cells map<string, string>"
)


class CleanedDeliveryTable(DeliveryStore):
    """A cleaned table built from CSV deliveries in any dialect, supporting extra columns and zoned timestamps.

    Series can span files, and timestamp ties are broken by file name and line number. The result
    is independent of arrival order.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rule: SpikeRule = CLEANING_RULE
    ):
        super().__init__(spark, folder)
        self.cleaner = IncrementalCleaner(spark, folder, rule, _PARSED_LINES_SCHEMA)
        column_stats_schema = (
            "file_name string, heading string, filled bigint, type int"
        )
        self.columns = self.declare(
            "columns", column_stats_schema, (FILE_NAME_COL, "heading")
        )

    def column_types(self) -> DataFrame:
        """Return each extra column's ``heading`` and the narrowest ``type`` that fits all accepted lines across files."""
        accepted_count = self.ledger.read().agg(F.sum("accepted")).scalar()
        null_type_index = when(
            col("filled") < accepted_count,
            text.infer_narrowest_type(lit(None).cast("string")),
        )
        column_stats_df = (
            self.columns.read()
            .groupBy("heading")
            .agg(F.sum("filled").alias("filled"), F.max("type").alias("type"))
        )
        inferred_type = get(
            lit(list(text.INFERRED_TYPES)), greatest("type", null_type_index)
        )
        return column_stats_df.select(
            "heading", coalesce(inferred_type, lit("string")).alias("type")
        )

    def read_with_cells(self) -> DataFrame:
        """Return the cleaned readings, with non-null extra fields as strings in the ``cells`` map column."""
        df = self.cleaner.read(pass_through=True)
        return df.select(
            f"{ROW_ID_COL}.*",
            TIME_COL,
            CODE_COL,
            VALUE_COL,
            year(TIME_COL).alias("year"),
            "was_spike",
            CELLS_COL,
        )

    def read(self, infer_types: bool = False) -> DataFrame:
        """Return the cleaned readings with one column per extra header, null where the source file lacks it."""
        df = self.read_with_cells()
        types_by_header = dict(sorted(self.column_types().collect()))
        base_cols = df.drop(CELLS_COL).columns
        extra_cols = [
            col(CELLS_COL)[header]
            .cast(types_by_header[header] if infer_types else "string")
            .alias(name)
            for header, name in make_unique_column_names(
                list(types_by_header), base_cols
            ).items()
        ]
        return df.select(*base_cols, *extra_cols)

    def _parse(self, inbox: str, paths: Sequence[str]) -> ParsedDeliveries:
        return deliveries.parse_files(
            self.spark, inbox, paths, comma_time=text.zoned_iso_time, with_cells=True
        )

    def _keep(self, parsed: ParsedDeliveries) -> None:
        header_col = explode(deliveries.extra_headers()).alias("heading")
        headers_df = parsed.headers.filter("usable").select(FILE_NAME_COL, header_col)
        cells_df = parsed.accepted.select(
            FILE_NAME_COL, explode(CELLS_COL).alias("heading", "cell")
        )
        typed_cells_df = cells_df.withColumn(
            "type", text.infer_narrowest_type(col("cell"))
        )
        grouped_cells = headers_df.unionByName(
            typed_cells_df, allowMissingColumns=True
        ).groupBy(FILE_NAME_COL, "heading")
        self.columns.upsert(
            grouped_cells.agg(
                count("cell").alias("filled"), F.max("type").alias("type")
            )
        )
        self.cleaner.add(
            parsed.accepted.withColumn(ROW_ID_COL, struct(FILE_NAME_COL, LINE_NO_COL))
        )


def clean_parquet_delivery(
    spark: SparkSession, source: str, folder: str, rule: SpikeRule = CLEANING_RULE
) -> DataFrame:
    """Add a Parquet delivery to the cleaned table in ``folder`` and return the table with its merged schema.

    The three required columns may use their CSV header names, and times may be strings or
    timestamps. If ``row_id`` is absent, rows are identified by file path and row index.
    """
    delivery_df = spark.read.parquet(source)
    if ROW_ID_COL not in delivery_df.columns:
        delivery_df = delivery_df.withColumn(
            ROW_ID_COL, struct("_metadata.file_path", "_metadata.row_index")
        )
    header_to_column = {
        header: name
        for name, header in COLUMN_TO_HEADER.items()
        if name not in delivery_df.columns
    }
    delivery_df = delivery_df.withColumnsRenamed(header_to_column)
    if missing_cols := [
        name for name in COLUMN_TO_HEADER if name not in delivery_df.columns
    ]:
        raise ValueError(f"{source} lacks the column(s) {', '.join(missing_cols)}.")
    delivery_df = delivery_df.withColumns(
        {
            CODE_COL: col(CODE_COL).cast("string"),
            VALUE_COL: col(VALUE_COL).cast("double"),
        }
    )
    merged_schema = _merge_delivery_schemas(
        spark,
        folder,
        delivery_df.withColumn(
            TIME_COL, col(TIME_COL).cast("string")
        ).schema.toNullable(),
    )
    cleaner = IncrementalCleaner(spark, folder, rule, merged_schema.toDDL())
    if dict(delivery_df.dtypes)[TIME_COL] == "string":
        cleaner.apply(delivery_df.to(merged_schema))
    else:
        typed_schema = StructType(
            [field for field in merged_schema if field.name != TIME_COL]
        ).add(TIME_COL, TimestampNTZType())
        cleaner.add(delivery_df.to(typed_schema))
    return cleaner.read(pass_through=True)


def _merge_delivery_schemas(
    spark: SparkSession, folder: str, incoming_schema: StructType
) -> StructType:
    """Merge new columns into the stored schema, then persist and return it. Existing columns keep their original type."""
    schema_table = StoredTable(spark, f"{folder}/layout", "columns string")
    stored_row = schema_table.read().first()
    existing_schema = StructType.fromDDL(stored_row[0]) if stored_row else StructType()
    existing_names = {name.lower() for name in existing_schema.names}
    merged_schema = StructType(
        [
            *existing_schema,
            *(
                field
                for field in incoming_schema
                if field.name.lower() not in existing_names
            ),
        ]
    )
    if merged_schema != existing_schema:
        schema_table.overwrite(
            create_local_df(spark, [(merged_schema.toDDL(),)], schema_table.schema),
            schema_table.next_number(),
        )
    return merged_schema
