"""DataFrame helpers shared by the corpus operators."""

import gc
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from loadloom.llm.arrays import parts

T = TypeVar("T")

# Bytes of text that Python processes per chunk. Worker memory is bounded by this or by the longest row.
PART_SIZE = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def with_computed_columns(
    df: DataFrame,
    source_col: Column,
    compute_fn: Callable[[pa.Array], Sequence],
    schema: str,
    max_chunk_size: int = PART_SIZE,
    max_chunk_rows: int | None = None,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to size-limited chunks of ``source_col``.

    Only ``source_col`` is sent to Python, and only once, however often later steps reference the new columns.
    """
    result_type = StructType.fromDDL(schema)
    _limit_arrow_batch_size(df.sparkSession)

    @arrow_udf(result_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in parts(batch, max_chunk_size, max_chunk_rows):
                yield pa.StructArray.from_arrays(
                    compute_fn(batch[chunk_slice]), result_type.names
                )
            _release_memory()

    temp_col = f"computed_{uuid.uuid4().int}"
    df = df.withColumn(temp_col, compute_udf.asNondeterministic()(source_col))
    return df.withColumns(
        {name: col(temp_col)[name] for name in result_type.names}
    ).drop(temp_col)


def map_batches(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` on small batches, releasing unused memory after each one."""
    _limit_arrow_batch_size(df.sparkSession)

    def with_memory_release(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            _release_memory()

    return df.mapInArrow(lambda batches: map_fn(with_memory_release(batches)), schema)


def string_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that lazily builds an object once per Python worker and reuses it across tasks."""
    cache = spark.sparkContext.broadcast([])
    _limit_arrow_batch_size(spark)

    def get_or_create() -> T:
        if not cache.value:
            # Objects cached for an earlier operator may not have been garbage collected yet.
            gc.collect()
            _release_memory()
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def lot(*keys: str | Column) -> Column:
    """Hash the keys to a pseudorandom number in [0, 1). It is deterministic, so task retries get the same value."""
    return shiftrightunsigned(xxhash64(*keys, lit("lot")), 11) / float(1 << 53)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deduplicate_by_id(df: DataFrame, id_column: str, *order_columns: str) -> DataFrame:
    """Drop rows with a null id, and for each id keep the row that sorts first by ``order_columns``.

    The ids are checked first, so that full rows are shuffled only if there are duplicates.
    """
    df = df.filter(col(id_column).isNotNull())
    if df.groupBy(id_column).count().filter("count > 1").isEmpty():
        return df
    first_row = min_by(struct("*"), struct(*order_columns))
    return df.groupBy(id_column).agg(first_row.alias("row")).select("row.*")


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, since each batch is buffered several times off-heap."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _release_memory() -> None:
    """Return memory freed by Arrow and NumPy (via the system allocator) to the OS. An idle worker would retain it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
