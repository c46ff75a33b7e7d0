"""Exact deduplication using deterministic block naming (after Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are dictionary-encoded by sorting so that equal blocks
share an integer id (``name``). Adjacent ids are then paired and encoded in the same way, until one id
represents the whole text. Equality is always tested on the bytes or ids themselves, so collisions are
impossible; hashes are used only for partitioning. No row is larger than a block, and the text is shuffled once.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from loadloom.llm.frames import lot, deduplicate_by_id, string_or_empty
from loadloom.operators.lookup import lookup_join
from loadloom.session import create_local_df, stage

# Fraction of documents sampled to detect hot keys, which are encoded without being shuffled to a single partition.
_SAMPLE_FRACTION = 1 / 64
_HOT_KEY_BYTES = 8 << 20


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. The pattern skips single spaces for speed."""
    return regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def find_exact_duplicates(docs_df: DataFrame, block_bytes: int = 1_024) -> DataFrame:
    """Group documents whose ``text`` is identical after ``collapse_whitespace``. Null text is treated as empty.

    Returns ``doc_id``, ``keep_id`` (the minimum id in its group), ``group_size`` and ``kept`` for every id.
    Rows with a null id are dropped, and duplicate ids keep the row whose text sorts first.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive.")
    content_ids_df = _compute_content_ids(
        deduplicate_by_id(docs_df.select("doc_id", "text"), "doc_id", "text"),
        block_bytes,
    )
    groups_df = content_ids_df.groupBy("level", "name").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    keep_id = coalesce("keep_id", "doc_id")
    return lookup_join(
        content_ids_df, groups_df.filter("group_size > 1"), ["level", "name"], "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
    )


def _compute_content_ids(docs_df: DataFrame, block_bytes: int) -> DataFrame:
    """Return each document's final id (``name``) and the pairing ``level`` at which it was assigned."""
    max_hot_keys = _HOT_KEY_BYTES // max(block_bytes, 256)
    blocks_df = _split_into_blocks(docs_df, block_bytes)
    finished_dfs = []
    for level in count():
        encoded_df = stage(
            _dictionary_encode_keys(blocks_df, max_hot_keys), "block-names"
        )
        finished_dfs.append(
            encoded_df.filter("width = 1").select(
                "doc_id", lit(level).alias("level"), "name"
            )
        )
        pending_df = encoded_df.filter("width > 1")
        if pending_df.isEmpty():
            return reduce(DataFrame.union, finished_dfs)
        blocks_df = _pair_adjacent_blocks(pending_df)


def _split_into_blocks(docs_df: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block with its index (``place``), its document's block count (``width``) and its bytes (``key``)."""
    texts_df = docs_df.select(
        "doc_id",
        collapse_whitespace(string_or_empty("text")).cast("binary").alias("bytes"),
    )
    texts_df = texts_df.withColumn(
        "width", greatest(ceil(length("bytes") / block_bytes), lit(1)).cast("int")
    )
    exploded_df = texts_df.withColumn(
        "place", explode(sequence(lit(0), col("width") - 1))
    )
    key = substring("bytes", col("place") * block_bytes + 1, block_bytes)
    return exploded_df.select("doc_id", "place", "width", key.alias("key"))


def _pair_adjacent_blocks(encoded_df: DataFrame) -> DataFrame:
    """Build the next level's rows. Each ``key`` holds two adjacent ids, or an unpaired last id and null."""
    left, right = (
        F.max(when(col("place") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    pair_cols = [
        shiftright("place", 1).alias("pair"),
        shiftright(col("width") + 1, 1).alias("pairs"),
    ]
    pairs_df = encoded_df.groupBy("doc_id", *pair_cols).agg(
        struct(left.alias("left"), right.alias("right"))
    )
    return pairs_df.toDF("doc_id", "place", "width", "key")


def _dictionary_encode_keys(blocks_df: DataFrame, max_hot_keys: int) -> DataFrame:
    """Replace ``key`` with an integer id (``name``) that two rows share if and only if their keys are equal.

    The id is the position of the key's first occurrence in the sorted partitions. To avoid skew, up to
    ``max_hot_keys`` frequent keys are pre-assigned negative ids, so that their rows can go to any partition.
    """
    repeated_keys_df = (
        blocks_df.filter(lot("doc_id") < _SAMPLE_FRACTION)
        .groupBy("key")
        .count()
        .filter("count > 1")
    )
    hot_keys = (
        repeated_keys_df.orderBy(desc("count"), "key")
        .limit(max_hot_keys)
        .toArrow()["key"]
        .to_pylist()
    )
    schema = f"key {blocks_df.schema['key'].dataType.simpleString()}, hot_name bigint"
    hot_keys_df = create_local_df(
        blocks_df.sparkSession,
        [(key, -rank) for rank, key in enumerate(hot_keys, 1)],
        schema,
    )
    is_hot = col("hot_name").isNotNull()
    bucketed_df = blocks_df.join(broadcast(hot_keys_df), "key", "left").withColumns(
        {
            "bucket": when(is_hot, xxhash64("doc_id", "place")).otherwise(
                xxhash64("key")
            ),
            "key": when(~is_hot, col("key")),
        }
    )
    sorted_df = bucketed_df.repartition("bucket").sortWithinPartitions("bucket", "key")
    sorted_df = sorted_df.withColumn("position", monotonically_increasing_id())
    first_position = F.min("position").over(Window.partitionBy("bucket", "key"))
    return sorted_df.select(
        "doc_id", "place", "width", coalesce("hot_name", first_position).alias("name")
    )
