"""Cleaning job: read raw CSV files, repair the readings and write cleaned CSV files."""

import logging
from dataclasses import dataclass

from pyspark.sql import Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, year

from loadloom.operators.ordering import sort_single_pass
from loadloom.operators.repair import clean
from loadloom.operators.spikes import CLEANING_RULE, SpikeRule
from loadloom.series import CODE_COL, TIME_COL
from loadloom.session import scratch_scope
from loadloom.sources import files
from loadloom.sources.csv_files import (
    DEFAULT_CSV_FORMAT,
    CsvFormat,
    scan_readings,
    write_csv,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningReport:
    rows: int
    rejected: int
    spikes: int


@scratch_scope()
def clean_files(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    rule: SpikeRule = CLEANING_RULE,
    form: CsvFormat = DEFAULT_CSV_FORMAT,
) -> CleaningReport:
    """Repair the readings in ``source`` and overwrite ``target``, sorted by year, code and timestamp.

    Rows with an unparseable timestamp or value are written to ``quarantine``. Extra columns pass through.
    """
    files.require_disjoint_paths(spark, source, target, quarantine)
    scan = scan_readings(spark, source, form)
    sort_cols = [year(TIME_COL), col(CODE_COL), *map(col, scan.series.order)]
    cleaned_df = sort_single_pass(
        clean(scan.readings, rule, scan.series, flag="_was_spike"),
        sort_cols,
        scan.readings,
        scan.count,
    )
    scan.quarantine(quarantine)
    observation = Observation()
    observed_df = cleaned_df.observe(
        observation, count("*").alias("rows"), count_if("_was_spike").alias("spikes")
    )
    write_csv(observed_df.drop("_was_spike"), target, compression=form.compression)
    report = CleaningReport(rejected=scan.rejected_count, **observation.get)
    log.info("Cleaned %s: %s", source, report)
    return report
