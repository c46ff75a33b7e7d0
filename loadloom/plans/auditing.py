"""Audit job: dry-run the repair on stored readings and report what it would change."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from loadloom.operators import audit
from loadloom.operators.ordering import sort_by_series_time
from loadloom.operators.repair import add_repair_diff
from loadloom.operators.spikes import AUDIT_RULE, SpikeRule
from loadloom.series import CODE_COL, TIME_COL, SeriesSpec
from loadloom.session import materialize, scratch_scope
from loadloom.sources.csv_files import (
    FILE_POSITION,
    COLUMN_TO_HEADER,
    STORED_CSV_FORMAT,
    CsvFormat,
    scan_readings,
    write_csv,
)

log = logging.getLogger(__name__)

# When auditing cleaned data, differences below this tolerance are floating-point noise.
VERIFY_TOLERANCE = 1e-9

# Maps report column names to CSV headers.
REPORT_HEADERS = {
    **COLUMN_TO_HEADER,
    "original_index": "Original_Index",
    "original_value": "Original_Value",
    "new_interpolated_value": "New_Interpolated_Value",
}
_REPORT_SERIES = SeriesSpec(value="original_value", tiebreak="original_index")


@dataclass(frozen=True)
class AuditReport:
    """Audit metrics, plus one row in ``changes`` for each value that a repair would change."""

    rows: int
    rejected: int
    spikes: int
    changed: int
    changes: DataFrame

    def preview(self, count: int = audit.PREVIEW_ROWS) -> DataFrame:
        """Return the first ``count`` changes, ordered by code and timestamp."""
        return audit.preview(self.changes, count, _REPORT_SERIES)

    def save(self, path: str) -> None:
        """Overwrite the ``path`` directory with all changes as comma-delimited CSV, sorted by code and timestamp."""
        write_csv(
            sort_by_series_time(self.changes, _REPORT_SERIES),
            path,
            headings=REPORT_HEADERS,
        )


@scratch_scope()
def audit_files(
    spark: SparkSession,
    source: str,
    rule: SpikeRule = AUDIT_RULE,
    form: CsvFormat = STORED_CSV_FORMAT,
    tolerance: float = 0.0,
) -> AuditReport:
    """Audit the readings in ``source`` without modifying them.

    ``original_index`` is a row's 0-based position across the input files, sorted by file name.
    """
    scan = scan_readings(spark, source, form, numbered=True, pass_through=False)
    diff_df = add_repair_diff(scan.readings, rule, scan.series, tolerance)
    columns = [
        col(FILE_POSITION).alias("original_index"),
        CODE_COL,
        TIME_COL,
        "original_value",
        "new_interpolated_value",
    ]
    observation = Observation()
    changes_df = materialize(
        audit.changed(
            diff_df.observe(observation, *audit.audit_count_aggregates())
        ).select(*columns)
    )
    metrics = observation.get
    report = AuditReport(
        metrics["row_count"],
        scan.rejected_count,
        metrics["anomaly_count"],
        metrics["change_count"],
        changes_df,
    )
    log.info(
        "Audited %s: %d spikes and %d changes in %d rows",
        source,
        report.spikes,
        report.changed,
        report.rows,
    )
    return report
