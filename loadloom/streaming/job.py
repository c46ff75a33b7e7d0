"""Base class and helpers for starting, resuming and replaying streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, map_keys
from pyspark.sql.streaming import StreamingQuery

from loadloom.series import ROW_ID_COL, make_unique_column_names
from loadloom.sources.csv_files import write_csv
from loadloom.sources.inbox import (
    BATCH_BYTES,
    read_batch_files,
    start_foreach_batch,
    watch_inbox,
)
from loadloom.sources.replay import DEFAULT_DELIVERY_COUNT, split_into_deliveries
from loadloom.sources.stored_table import TableStore


class StreamJob(TableStore, ABC):
    """A streaming job that stores its tables and checkpoint under ``folder``.

    Each table commits a batch under its batch ID and skips IDs that are already committed. A job reads
    its state as it was before the batch, so replaying an interrupted batch neither loses nor duplicates rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.malformed = self.declare(
            "malformed", "file_name string, line_text string, reason string"
        )
        self.further_fields = self.declare(
            "further_fields", "row_id bigint, cells map<string, string>"
        )

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def finish(self) -> None:
        """Signal the end of the stream and flush any buffered rows."""

    def start(
        self, source_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job on the stream ``source_df``.

        Runs at ``trigger_interval``, such as "5 minutes", or by default until all available data is processed.
        """
        return start_foreach_batch(
            source_df, self.process, f"{self.folder}/checkpoint", trigger_interval
        )

    def follow(
        self,
        inbox_dir: str,
        schema: str,
        trigger_interval: str | None = None,
        batch_bytes: int = BATCH_BYTES,
    ) -> StreamingQuery:
        """Start or resume the job on an inbox of CSV files, which ``read_batch_files`` parses with ``schema``.

        Unparseable lines go to ``malformed``, and extra fields that the job does not use to ``further_fields``.
        """

        def process_files(paths: list[str], batch_id: int) -> None:
            parsed_df = read_batch_files(self.spark, paths, schema, batch_id)
            valid_df = parsed_df.filter("fault IS NULL").drop("fault")
            self.malformed.upsert(
                parsed_df.filter("fault IS NOT NULL").select("fault.*"), batch_id
            )
            self.further_fields.upsert(
                valid_df.filter("size(cells) > 0").withColumn(ROW_ID_COL, valid_df[0]),
                batch_id,
            )
            self.process(valid_df.drop("cells"), batch_id)

        return watch_inbox(
            self.spark,
            inbox_dir,
            process_files,
            f"{self.folder}/checkpoint",
            trigger_interval,
            batch_bytes,
        )

    def read_with_further_fields(self) -> DataFrame:
        """Return the result, adding a string column for each extra CSV header if the result has a row ID."""
        result_df = self.read()
        extra_fields_df = self.further_fields.read()
        if ROW_ID_COL not in result_df.columns:
            return result_df
        headers = sorted(
            row[0]
            for row in extra_fields_df.select(explode(map_keys("cells")))
            .distinct()
            .collect()
        )
        names_by_header = make_unique_column_names(headers, result_df.columns)
        extra_cols = [
            col("cells")[header].alias(name) for header, name in names_by_header.items()
        ]
        return (
            result_df.join(extra_fields_df, ROW_ID_COL, "left").select(
                *result_df.columns, *extra_cols
            )
            if extra_cols
            else result_df
        )


def replay_table(
    job: StreamJob,
    df: DataFrame,
    arrival_col: str,
    delivery_count: int = DEFAULT_DELIVERY_COUNT,
    as_csv: bool = False,
) -> DataFrame:
    """Stream an archived table through ``job`` in ``arrival_col`` order and return the final result.

    The table is written to an inbox one delivery at a time, and the job resumes after each.
    """
    inbox_dir = f"{job.folder}/inbox"
    schema = df.schema.toNullable().toDDL()
    for index, delivery_df in enumerate(
        split_into_deliveries(df, arrival_col, delivery_count)
    ):
        if as_csv:
            write_csv(delivery_df, f"{inbox_dir}/{index}")
            job.follow(inbox_dir, schema).awaitTermination()
        else:
            delivery_df.write.parquet(f"{inbox_dir}/{index}")
            job.start(
                job.spark.readStream.schema(schema).parquet(f"{inbox_dir}/*")
            ).awaitTermination()
    job.finish()
    return job.read()
