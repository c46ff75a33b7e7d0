"""Spark session setup, size settings, and scratch directories on shared storage."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadloom.sources import files

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class SizeSetting:
    """A size setting read from the Spark config. It affects how work is partitioned, never the result."""

    name: str
    default: int

    def of(self, rows: DataFrame) -> int:
        return int(rows.sparkSession.conf.get(self.name, str(self.default)))


# Maximum consecutive rows of one series per task. The default fits seven years of hourly readings.
BLOCK_ROWS = SizeSetting("spark.loadloom.blockRows", 65_536)
# Size thresholds for broadcasting a lookup table.
BROADCAST_ROWS = SizeSetting("spark.loadloom.broadcastRows", 500_000)
BROADCAST_BYTES = SizeSetting("spark.loadloom.broadcastBytes", 32 << 20)
# Number of vectors on each side of a pairwise comparison tile.
TILE_ROWS = SizeSetting("spark.loadloom.tileRows", 2_048)

# Parquet options for staging readings. IDs, timestamps and positions increase steadily, so they delta-encode well.
# The files compress heavily, so records per file are capped to keep any one task from reading too many rows.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
    "maxRecordsPerFile": 1 << 18,
}

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("loadloom").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only local sessions may leave it unset; they fall back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder on storage shared by all executors."
            )
        shared_dir = tempfile.mkdtemp(prefix="loadloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application or ``scratch_scope`` exits."""
    scratch_dir = f"{get_shared_dir(spark)}/loadloom-{label}-{uuid.uuid4().hex}"
    cleanup = files.make_temporary_folder(spark, scratch_dir)
    if scope := _SCRATCH_SCOPE.get():
        scope.callback(cleanup)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this block's scratch directories on exit, so they do not accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so executor loss cannot change them through recomputation."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect small ``aggregates`` as observed metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation,
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
    )
    return materialized_df, observation.get


def stage(
    rows: DataFrame, label: str, divided_by: str | None = None, **options: object
) -> DataFrame:
    """Materialize ``rows`` as Parquet, enabling column pruning and partition pruning on ``divided_by``."""
    spark = rows.sparkSession
    staging_dir = f"{create_scratch_dir(spark, label)}/rows"
    rows.write.options(**options).parquet(staging_dir, partitionBy=divided_by)
    return spark.read.schema(rows.schema).parquet(files.escape_glob(staging_dir))
