"""A resumable pipeline that runs the clean, audit and features stages.

Each completed stage writes a receipt: a completion marker with a fingerprint of its input files and
parameters. The receipt is cleared before the stage modifies its outputs and written once they are
complete, so a stage is skipped only if its outputs are complete and match the current input.
"""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, bit_xor, col, count, lit, xxhash64

from loadloom.operators.features import DEFAULT_HISTORY_CONFIG, History
from loadloom.operators.spikes import AUDIT_RULE, CLEANING_RULE, SpikeRule
from loadloom.plans.auditing import VERIFY_TOLERANCE, audit_files
from loadloom.plans.cleaning import clean_files
from loadloom.plans.feature_files import build_feature_files
from loadloom.session import create_local_df
from loadloom.sources import files
from loadloom.sources.csv_files import DEFAULT_CSV_FORMAT, CsvFormat

log = logging.getLogger(__name__)

LEDGER_SCHEMA = "stage string, rows_in bigint, rows_rejected bigint, rows_out bigint"


@dataclass(frozen=True)
class StageCounts:
    rows_in: int
    rows_rejected: int
    rows_out: int


def run_stages(
    spark: SparkSession,
    source: str,
    folder: str,
    cleaning: SpikeRule = CLEANING_RULE,
    auditing: SpikeRule = AUDIT_RULE,
    history: History = DEFAULT_HISTORY_CONFIG,
    form: CsvFormat = DEFAULT_CSV_FORMAT,
) -> DataFrame:
    """Run any stale stages and return the ledger of row counts for all three.

    Writes ``cleaned``, ``rejected``, ``audit``, ``features`` and ``ledger`` under ``folder``.
    """
    files.require_disjoint_paths(spark, source, folder)
    cleaned_path, rejected_path, audit_path, features_path = (
        f"{folder}/{name}" for name in ("cleaned", "rejected", "audit", "features")
    )
    cleaned_format = replace(form, separator=",", times="any-iso", numbers="plain")

    def run_clean() -> StageCounts:
        report = clean_files(spark, source, cleaned_path, rejected_path, cleaning, form)
        return StageCounts(report.rows + report.rejected, report.rejected, report.rows)

    def run_audit() -> StageCounts:
        report = audit_files(
            spark, cleaned_path, auditing, cleaned_format, VERIFY_TOLERANCE
        )
        report.save(audit_path)
        return StageCounts(
            report.rows + report.rejected, report.rejected, report.changed
        )

    def run_features() -> StageCounts:
        report = build_feature_files(
            spark,
            cleaned_path,
            features_path,
            f"{features_path}_rejected",
            history,
            cleaned_format,
        )
        return StageCounts(ledger["clean"].rows_out, report.rejected, report.rows)

    ledger = {}
    for name, stage_fn, input_path, parameters, output_paths in (
        ("clean", run_clean, source, (cleaning, form), [cleaned_path, rejected_path]),
        ("audit", run_audit, cleaned_path, (auditing, cleaned_format), [audit_path]),
        (
            "features",
            run_features,
            cleaned_path,
            (history, cleaned_format),
            [features_path],
        ),
    ):
        fingerprint = repr((_fingerprint_files(spark, input_path), parameters))
        ledger[name] = _run_stage_if_stale(
            spark, f"{folder}/receipts/{name}.json", fingerprint, output_paths, stage_fn
        )

    ledger_df = create_local_df(
        spark,
        [(name, *astuple(counts)) for name, counts in ledger.items()],
        LEDGER_SCHEMA,
    )
    files.create_overwrite_writer(ledger_df, f"{folder}/ledger").parquet(
        f"{folder}/ledger"
    )
    stored_df = spark.read.schema(LEDGER_SCHEMA).parquet(f"{folder}/ledger")
    return stored_df.orderBy(array_position(lit(list(ledger)), col("stage")))


def _fingerprint_files(spark: SparkSession, path: str) -> tuple:
    """Hash the paths, sizes and modification times of the files without reading their contents."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return tuple(
        listing.agg(
            count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
    )


def _run_stage_if_stale(
    spark: SparkSession,
    receipt_path: str,
    fingerprint: str,
    outputs: Sequence[str],
    work: Callable[[], StageCounts],
) -> StageCounts:
    try:
        receipt = json.loads(files.read_text(spark, receipt_path) or "{}")
    except json.JSONDecodeError:
        receipt = {}
    if receipt.get("fingerprint") == fingerprint and all(
        files.is_write_complete(spark, output) for output in outputs
    ):
        log.info("Up to date: %s", ", ".join(outputs))
        return StageCounts(*receipt["counts"])
    files.write_text(spark, receipt_path, "")
    counts = work()
    files.write_text(
        spark,
        receipt_path,
        json.dumps({"fingerprint": fingerprint, "counts": astuple(counts)}),
    )
    return counts
