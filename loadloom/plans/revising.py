"""A persistent table of readings that supports merging revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from loadloom.functions.values import nan_to_null
from loadloom.operators.readings import has_key
from loadloom.operators.revisions import (
    READING_KEY,
    get_latest_revisions,
    latest_readings,
    revision_precedence,
)
from loadloom.series import TIME_COL, VALUE_COL
from loadloom.sources.stored_table import Selection, TableStore
from loadloom.sources.tables import REVISIONS_SCHEMA

_READINGS_SCHEMA = (
    "country_code string, date_utc timestamp_ntz, load_value double, "
    "revision_id bigint, issued_at timestamp_ntz, withdrawn boolean"
)


class RevisedReadings(TableStore):
    """Stores one reading per code and time in ``folder``.

    Each key records its latest revision, with withdrawals retained as tombstones, so an older
    revision that arrives in a later merge cannot overwrite it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self.declare(
            "readings", _READINGS_SCHEMA, READING_KEY, dated_by=TIME_COL
        )
        self.quarantine = self.declare("quarantine", REVISIONS_SCHEMA, ("revision_id",))

    def start(self, readings: DataFrame) -> None:
        """Initialize the table with the last delivered reading per key. No-op if already initialized."""
        initial_cols = {
            VALUE_COL: nan_to_null(col(VALUE_COL)),
            "revision_id": lit(None),
            "issued_at": lit(None),
            "withdrawn": lit(False),
        }
        self.table.upsert(latest_readings(readings).withColumns(initial_cols), number=0)

    def merge(self, revisions: DataFrame) -> None:
        """Update, insert and soft-delete readings in a single commit. Revisions without a key are quarantined."""
        self.quarantine.upsert(
            revisions.filter(~has_key()).dropDuplicates(["revision_id"])
        )
        incoming = Selection.of(
            get_latest_revisions(revisions).select(
                *READING_KEY, struct("*").alias("offer")
            ),
            READING_KEY,
            col(TIME_COL),
        )
        revision = col("offer")
        is_stale = (
            struct(revision["issued_at"], revision["revision_id"])
            <= revision_precedence()
        )
        stale_df = self.table.read(incoming).filter(is_stale)
        self.table.upsert(
            incoming.lookup.table.join(stale_df, list(READING_KEY), "left_anti").select(
                "offer.*"
            )
        )

    def read(self, selection: Selection | None = None) -> DataFrame:
        """Return the current, non-withdrawn readings with their latest ``revision_id``."""
        return (
            self.table.read(selection)
            .filter(~col("withdrawn"))
            .drop("issued_at", "withdrawn")
        )
