"""Ingestion of delivered CSV files into a single typed table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, flatten, when
from pyspark.sql.streaming import StreamingQuery

from loadloom.functions.clock import floor_div
from loadloom.operators.positions import add_global_row_index
from loadloom.series import TIME_COL
from loadloom.sources import deliveries, files
from loadloom.sources.deliveries import FILE_NAME_COL, ParsedDeliveries
from loadloom.sources.inbox import watch_inbox
from loadloom.sources.stored_table import TableStore

log = logging.getLogger(__name__)

# The batch size limits both the number of paths passed to one scan and the work lost on interruption.
DELIVERIES_PER_COMMIT = 10_000

_READINGS_SCHEMA = (
    "file_name string, line_no bigint, date_utc timestamp_ntz, country_code string, "
    "load_value double, source_note string"
)
_REJECTED_SCHEMA = "file_name string, line_no bigint, line_text string, reason string"
_LEDGER_SCHEMA = (
    "file_name string, separator string, usable boolean, accepted bigint, rejected bigint, "
    "first_time timestamp_ntz, last_time timestamp_ntz"
)


def scan_deliveries(
    spark: SparkSession, inbox: str, separator: str, quarantine_path: str
) -> DataFrame:
    """Read the usable files delimited by ``separator``, overwriting ``quarantine_path`` with their rejected lines."""
    files.require_disjoint_paths(spark, inbox, quarantine_path)
    parsed = deliveries.parse_files(
        spark, inbox, wanted=col("usable") & (col("separator") == separator)
    )
    files.create_overwrite_writer(parsed.rejected, quarantine_path).parquet(
        quarantine_path
    )
    return parsed.accepted


class DeliveryStore(TableStore):
    """Stores the typed readings, rejected lines and ledger for all deliveries ingested into ``folder``.

    The ledger is written last and acts as the commit record for a batch. Rows left by an interrupted
    batch are keyed by file and line, so ingesting the same files again replaces them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        line_key = (FILE_NAME_COL, deliveries.LINE_NO_COL)
        self.readings = self.declare("readings", _READINGS_SCHEMA, line_key)
        self.rejected = self.declare("rejected", _REJECTED_SCHEMA, line_key)
        self.ledger = self.declare("ledger", _LEDGER_SCHEMA)

    def ingest(
        self,
        inbox: str,
        per_commit: int = DELIVERIES_PER_COMMIT,
        paths: Sequence[str] | None = None,
    ) -> DataFrame:
        """Ingest the deliveries not yet recorded in the ledger, and return the full ledger.

        ``inbox`` is a directory or a single file. If ``paths`` is given, only deliveries containing those files are ingested.
        """
        new_files = deliveries.list_files(self.spark, inbox).join(
            self.ledger.read(), FILE_NAME_COL, "left_anti"
        )
        if paths:
            new_files = new_files.join(
                deliveries.list_files(self.spark, inbox, paths),
                FILE_NAME_COL,
                "left_semi",
            )
        indexed_df = add_global_row_index(
            new_files.groupBy(FILE_NAME_COL).agg(collect_list("path").alias("parts")),
            [FILE_NAME_COL],
            "number",
        )
        batches = indexed_df.groupBy(floor_div(col("number"), per_commit)).agg(
            flatten(collect_list("parts"))
        )
        for _, batch_paths in batches.toLocalIterator():
            self._load(
                self._parse(inbox, [files.escape_glob(path) for path in batch_paths])
            )
        return self.ledger.read()

    def follow(self, inbox: str, trigger_interval: str | None = None) -> StreamingQuery:
        """Stream files from ``inbox`` at ``trigger_interval`` (e.g. "5 minutes"), or until it is drained if unset."""
        checkpoint_path = f"{self.folder}/checkpoint"
        return watch_inbox(
            self.spark,
            inbox,
            lambda paths, _: self.ingest(inbox, paths=paths),
            checkpoint_path,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self.readings.read()

    def _parse(self, inbox: str, paths: Sequence[str]) -> ParsedDeliveries:
        return deliveries.parse_files(self.spark, inbox, paths)

    def _keep(self, parsed: ParsedDeliveries) -> None:
        self.readings.upsert(parsed.accepted)

    def _load(self, parsed: ParsedDeliveries) -> None:
        self._keep(parsed)
        self.rejected.upsert(parsed.rejected)
        time_range_aggs = [
            F.min(TIME_COL).alias("first_time"),
            F.max(TIME_COL).alias("last_time"),
        ]
        ledger_entries = (
            parsed.headers.join(
                parsed.accepted.groupBy(FILE_NAME_COL).agg(
                    count("*").alias("accepted"), *time_range_aggs
                ),
                FILE_NAME_COL,
                "left",
            )
            .join(
                parsed.rejected.groupBy(FILE_NAME_COL).agg(
                    count("*").alias("rejected")
                ),
                FILE_NAME_COL,
                "left",
            )
            .fillna(0, ["accepted", "rejected"])
        )
        observation = Observation()
        fully_rejected_file = when(
            (col("accepted") == 0) & (col("rejected") > 0), col(FILE_NAME_COL)
        )
        self.ledger.upsert(
            ledger_entries.observe(
                observation,
                count(fully_rejected_file).alias("files"),
                F.min(fully_rejected_file).alias("first"),
            )
        )
        if observation.get["files"]:
            log.warning(
                "Every line was rejected in %(files)d file(s), such as %(first)r; see the ledger.",
                observation.get,
            )
