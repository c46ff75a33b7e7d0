"""Pack documents into fixed-length training sequences using minimum bin slack (Gupta and Ho, 1999).

A document is split only if it is longer than a sequence. The packing plan is computed from the
histogram of chunk lengths, which has at most ``capacity`` rows regardless of corpus size.
Each chunk is then assigned a position based on its rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    least,
    lit,
    row_number,
    rpad,
    sequence,
    struct,
    substring,
    xxhash64,
)

from loadloom.llm.frames import lot, get_shuffle_partitions
from loadloom.llm.tokenizing import with_token_ids
from loadloom.session import create_local_df, stage

SEQUENCE_CAPACITY = 2_048

_ID_BYTES, _ROW_BYTES = 4, 64
_RANGES_PER_PARTITION = 8
_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, each bigint, first_sequence bigint, first_offset bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = 1,
) -> DataFrame:
    """Split documents with ``chunk_documents`` and pack the chunks with ``assign_chunks_to_sequences``."""
    return assign_chunks_to_sequences(
        chunk_documents(docs, tokenizer_path, capacity, end_id), capacity
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = 1,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and split the ids into chunks of ``capacity`` plus a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit).
    A null or empty text produces only ``end_id``. Every row is chunked, even if its id is null or duplicated.
    """
    ids = concat("ids", lit(end_id.to_bytes(_ID_BYTES, "little")))
    tokenised = with_token_ids(docs.select("doc_id", "text"), tokenizer_path).select(
        "doc_id", ids.alias("ids")
    )
    tokenised = tokenised.withColumn("doc_tokens", expr(f"length(ids) DIV {_ID_BYTES}"))
    chunk_starts = tokenised.withColumn(
        "start", explode(sequence(lit(0), col("doc_tokens") - 1, lit(capacity)))
    )
    length = least(col("doc_tokens") - col("start"), lit(capacity))
    chunk = substring(
        "ids", (col("start") * _ID_BYTES + 1).cast("int"), capacity * _ID_BYTES
    )
    return chunk_starts.select(
        "doc_id", "start", length.alias("length"), "doc_tokens", chunk.alias("ids")
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and ``offset`` by its ``length``, leaving no gaps between chunks.

    Chunks of equal length are assigned in a pseudo-random order derived from ``doc_id`` and ``start``. This
    mixes the corpus and is independent of its partitioning. Empty input produces no sequences.
    """
    spark = chunks.sparkSession
    chunks = stage(chunks.drop("sequence_id", "offset"), "pieces")
    histogram = dict(chunks.groupBy("length").count().limit(capacity + 1).collect())
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every length must be between 1 and {capacity}.")
    slots = create_local_df(
        spark, list(_generate_slots(histogram, capacity)), _SLOT_SCHEMA
    )
    rank = col("rank")
    joined = _rank_within_length(chunks, histogram).join(broadcast(slots), "length")
    return joined.filter(
        (rank >= col("first_rank")) & (rank < col("end_rank"))
    ).selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's ``ids`` padded to ``capacity``, with its ``n_tokens``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return sequences.select(
        "sequence_id",
        rpad(
            ids, capacity * _ID_BYTES, lit(pad_id.to_bytes(_ID_BYTES, "little"))
        ).alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (multisets of chunk lengths), each with the number of sequences that use it.

    Each pattern starts with the longest remaining chunk, since that is the hardest to place later.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        pattern = Counter([longest]) + solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        num_sequences = min(
            remaining[length] // per_sequence
            for length, per_sequence in pattern.items()
        )
        for length, per_sequence in pattern.items():
            remaining[length] -= per_sequence * num_sequences
            if not remaining[length]:
                del remaining[length]
        yield pattern, num_sequences


def solve_subset_sum(counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the chunk counts per length with the largest total within ``capacity``, preferring earlier lengths.

    Bit ``s`` of ``reachable`` is set if a subset of the chunks seen so far sums to ``s``. Chunks of equal length
    are added in groups of 1, 2, 4, ... (binary splitting), which can be combined to form any count.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in counts.items():
        if reachable >> capacity:
            break
        count = min(count, capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            history.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            count = count - group_size
            group_size = 2 * group_size
    selected = Counter()
    target = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(history):
        if not prev_reachable >> target & 1:
            selected[length] += group_size
            target -= length * group_size
    return selected


def _generate_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_SCHEMA`` row for each length in each pattern, with the range of chunk ranks assigned to it.

    Each pattern leaves too few chunks of some length to be reused, and at least halves that length's
    count. The number of rows therefore depends only on ``capacity``.
    """
    next_rank, sequence_id = Counter(), 0
    for pattern, num_sequences in plan_sequences(histogram, capacity):
        offset = 0
        for length, per_sequence in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * num_sequences, per_sequence, sequence_id, offset
            next_rank[length] += per_sequence * num_sequences
            offset += per_sequence * length
        sequence_id += num_sequences


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each chunk as a ``piece`` struct, with its ``length`` and its ``rank`` among chunks of that length.

    Each length is ranked in range buckets sized to a fraction of a shuffle partition's bytes,
    so the bucket table has at most one row per length plus a few per partition.
    """
    token_bytes = _ID_BYTES if "ids" in chunks.columns else 0
    bytes_by_length = {
        length: count * (_ROW_BYTES + length * token_bytes)
        for length, count in histogram.items()
    }
    bucket_bytes = (
        sum(bytes_by_length.values())
        // (_RANGES_PER_PARTITION * get_shuffle_partitions(chunks))
        + 1
    )
    buckets_per_length = [
        (length, -(-size // bucket_bytes)) for length, size in bytes_by_length.items()
    ]
    bucketed = chunks.select(
        struct("*").alias("piece"), "length", lot("doc_id", "start").alias("lot")
    )
    bucketed = bucketed.join(
        broadcast(
            create_local_df(
                chunks.sparkSession, buckets_per_length, "length bigint, ways bigint"
            )
        ),
        "length",
    )
    bucketed = bucketed.withColumn("range", floor(col("lot") * col("ways")))
    preceding_rows = F.sum("count").over(
        Window.partitionBy("length").orderBy("range")
    ) - col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "range")
        .count()
        .select("length", "range", preceding_rows.alias("before"))
    )
    window = Window.partitionBy("length", "range").orderBy("lot", xxhash64("piece"))
    numbered = bucketed.withColumn("number", row_number().over(window)).join(
        broadcast(bucket_offsets), ["length", "range"]
    )
    return numbered.select(
        "piece", "length", (col("before") + col("number") - 1).alias("rank")
    )
