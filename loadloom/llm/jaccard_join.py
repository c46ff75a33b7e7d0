"""An exact Jaccard similarity self-join on word shingles that uses set relations to skip comparisons.

1. Identical sets are deduplicated before the join. Sets that are likely to be highly similar are grouped
   into a *family*.
2. Each set's prefix (its rarest tokens) goes into an inverted index, with one entry per token and family.
   The posting lists are probed block by block (``probe_lists``). Families that co-occur in enough
   posting lists become candidate pairs.
3. For each family and each candidate pair, the leader sets are intersected, and each member's results
   are derived from its leader's (``Family``).

Family assignment and token order are heuristics that affect only performance, never recall. Long posting
lists and large families are split into bounded partitions that are compared in separate tasks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from loadloom.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    pack_binary,
    ranges,
    mark_run_starts,
    unpack_column,
)
from loadloom.llm.frames import (
    map_batches,
    deduplicate_by_id,
    string_or_empty,
    with_computed_columns,
)
from loadloom.llm.links import TILE_LINKS_SCHEMA, merge_tiles, summarise_tile
from loadloom.llm.set_skipping import Family, probe_lists
from loadloom.llm.shingles import MIN_RECURRING_TOKEN, Shingler, fit_shingler
from loadloom.operators.lookup import LookupTable, lookup_join, sparse_join
from loadloom.series import ROW_ID_COL
from loadloom.session import TILE_ROWS, stage

_SKETCH_SCHEMA = "size bigint, fingerprint binary, signature array<int>, needed bigint, prefix array<bigint>"
_PART_COLUMNS = ("ids", "copies", *Family._fields)
_BANDS, _BAND_WIDTH = 8, 4
_TOKENS_PER_PART = 1 << 19


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in ``words``, and the minimum Jaccard similarity (``threshold``) for linking two documents."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "words must be positive, and threshold above 0 and at most 1."
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    max_sample: int = 100_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``n_links`` for each id.

    See ``Shingler`` for the definition of a shingle. Texts that are null or have no words are never linked.
    Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the minimum text. Token
    order is fitted on a sample of up to about ``max_sample`` documents; all documents are indexed and joined.
    """
    docs = deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint"), "text"), "doc_id", "text"
    )
    get_shingler = fit_shingler(docs, similarity.words, max_sample)
    threshold = similarity.fraction
    sketches = with_computed_columns(
        docs,
        string_or_empty("text"),
        lambda texts: _compute_sketches(*get_shingler()(texts), threshold),
        _SKETCH_SCHEMA,
    )
    sketches = _with_duplicate_counts(stage(sketches.drop("text"), "sketches"))
    sets = _with_families(sketches.filter("size > 0 AND doc_id = first_id"), threshold)

    candidates = stage(_find_candidate_pairs(sets, threshold), "candidates")
    links = merge_tiles(
        _verify_candidates(
            candidates,
            _build_family_parts(docs, sets, candidates, get_shingler),
            threshold,
        )
    )
    return lookup_join(
        sketches.select("doc_id", "size", "copies", col("first_id").alias("node")),
        links,
        ["node"],
        "left",
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "node").alias("component_id"),
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each component from ``find_jaccard_components``, with all its columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicate_ids = (
        find_jaccard_components(docs, similarity)
        .filter("doc_id != component_id")
        .select(col("doc_id").alias(ROW_ID_COL))
    )
    rows = docs.select(struct("*").alias("row"), col("doc_id").alias(ROW_ID_COL))
    return sparse_join(rows, duplicate_ids, [ROW_ID_COL], "anti").select("row.*")


def _compute_sketches(
    tokens: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> list:
    """Compute the ``_SKETCH_SCHEMA`` columns of each set, which are used for candidate generation.

    By prefix filtering, two similar sets share a token within their first ``size - min_overlap + 1`` tokens.
    Extending ``prefix`` by ``needed - 1`` tokens guarantees ``needed`` shared tokens, which prunes most
    pairs that only have a phrase in common.
    """
    starts, sizes = offsets[:-1], np.diff(offsets)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    required_matches = np.minimum(min_overlap, 3 + sizes // 64)
    prefix_lengths = sizes - min_overlap + required_matches
    prefixes = to_list_array(
        tokens[ranges(starts, starts + prefix_lengths)[1]],
        lengths_to_offsets(prefix_lengths),
    )

    minhashes = np.zeros((len(sizes), _BANDS * _BAND_WIDTH), np.int32)
    tokens_int32 = tokens.astype(np.int32)
    multipliers = (
        mix64(np.arange(1, minhashes.shape[1] + 1, dtype=np.uint64)).astype(np.int32)
        | 1
    )
    for column, multiplier in enumerate(multipliers):
        minhashes[sizes > 0, column] = np.minimum.reduceat(
            tokens_int32 * multiplier, starts[sizes > 0]
        )
    signatures = to_list_array(
        minhashes.ravel(), np.arange(len(sizes) + 1) * minhashes.shape[1]
    )
    fingerprints = pa.array(
        [xxh3_128_digest(set_tokens) for set_tokens in np.split(tokens, offsets[1:-1])],
        pa.binary(),
    )
    return [sizes, fingerprints, signatures, required_matches, prefixes]


def _with_duplicate_counts(sketches: DataFrame) -> DataFrame:
    """Add the count (``copies``) and minimum id (``first_id``) of each group of identical non-empty sets."""
    groups = sketches.filter("size > 0").groupBy("fingerprint")
    duplicates = groups.agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    ).filter("copies > 1")
    joined = lookup_join(
        sketches.withColumn(ROW_ID_COL, col("doc_id")),
        duplicates,
        ["fingerprint"],
        "left",
    )
    return joined.withColumns(
        {
            "first_id": coalesce("first_id", "doc_id"),
            "copies": coalesce("copies", lit(1)),
        }
    )


def _with_families(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Add ``family``: the minimum id among the similar heads of a set's MinHash LSH buckets, or else its own id."""
    bands = [
        xxhash64(F.slice("signature", band * _BAND_WIDTH + 1, _BAND_WIDTH))
        for band in range(_BANDS)
    ]
    banded = sets.select("doc_id", "signature", explode(array(*bands)).alias("band"))
    bucket_heads = (
        banded.groupBy("band")
        .agg(F.min("doc_id").alias("head"), F.count("*").alias("sets"))
        .filter("sets > 2")
    )
    bucket_heads = bucket_heads.join(
        sets.select(col("doc_id").alias("head"), col("signature").alias("of_head")),
        "head",
    )
    is_similar = (
        F.size(array_intersect("signature", "of_head"))
        >= (float(threshold) - 0.2) * _BANDS * _BAND_WIDTH
    )
    assignments = (
        lookup_join(banded, bucket_heads, ["band"])
        .filter(is_similar)
        .groupBy("doc_id")
        .agg(F.min("head").alias("head"))
    )
    return lookup_join(sets, assignments, ["doc_id"], "left").withColumn(
        "family", coalesce("head", "doc_id")
    )


def _find_candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the family pairs (``left <= right``) that may contain a link."""
    cooccurrences = map_batches(
        _index(sets, threshold),
        _probe_posting_lists,
        "left bigint, right bigint, needed bigint",
    )
    frequent_pairs = (
        cooccurrences.groupBy("left", "right")
        .agg((F.count("*") >= F.min("needed")).alias("often"))
        .filter("often")
    )
    multi_member_families = sets.groupBy("family").count().filter("count > 1")
    return frequent_pairs.select("left", "right").union(
        multi_member_families.select("family", "family")
    )


def _index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build the inverted index, with posting lists sorted as ``probe_lists`` requires.

    Posting lists too long for one tile are hash-partitioned into stripes, and each pair of stripes is a ``cell``.
    """
    entries = sets.select(
        "head",
        "family",
        "size",
        "needed",
        posexplode("prefix").alias("position", "token"),
    )
    min_unmatched = greatest(col("position") + 1 - col("needed"), lit(0))
    numerator, denominator = threshold.as_integer_ratio()
    max_match_size = call_function(
        "div", (col("size") - min_unmatched) * (numerator + denominator), lit(numerator)
    ) - col("size")
    entries = entries.withColumn("reach", least(max_match_size, lit(2**31 - 1)))
    loosest_bounds = [F.min("size"), F.min("needed"), F.max("reach")]
    family_entries = (
        entries.filter("head IS NOT NULL")
        .groupBy("token", "family")
        .agg(*loosest_bounds)
    )
    entries = (
        entries.filter("head IS NULL")
        .select("token", "family", "size", "needed", "reach")
        .union(family_entries)
    )

    list_lengths = (
        entries.filter(col("token") >= MIN_RECURRING_TOKEN).groupBy("token").count()
    )
    num_stripes = ceil(col("count") / _half_tile_size(sets)).alias("stripes")
    long_lists = list_lengths.select("token", num_stripes).filter("stripes > 1")
    entries = lookup_join(entries, long_lists, ["token"], "left").fillna({"stripes": 1})
    entries = entries.withColumn("stripe", pmod(xxhash64("family"), "stripes"))
    stripe = col("stripe")
    other_stripe = col("other")
    cells = entries.withColumn("other", _explode_range("stripes")).select(
        "token",
        (
            least(stripe, other_stripe) * col("stripes")
            + greatest(stripe, other_stripe)
        ).alias("cell"),
        signum(stripe - other_stripe).cast("tinyint").alias("side"),
        *["size", "reach", "family", "needed"],
    )
    return cells.repartition("token", "cell").sortWithinPartitions(
        "token", "cell", "size", desc("reach")
    )


def _probe_posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per family pair for each posting list in which the pair matches."""
    for batch in _rebatch_by_cell(batches):
        token, cell, side, size, max_match_size, family, required_matches = (
            column.to_numpy() for column in batch.columns
        )
        for first, second in probe_lists(
            mark_run_starts(token, cell), size, max_match_size
        ):
            is_valid_pair = (side[first] == -side[second]) & (
                family[first] != family[second]
            )
            pairs = np.stack([first[is_valid_pair], second[is_valid_pair]])
            columns = [
                family[pairs].min(axis=0),
                family[pairs].max(axis=0),
                required_matches[pairs].min(axis=0),
            ]
            yield pa.record_batch(columns, ["left", "right", "needed"])


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no ``(token, cell)`` group spans two batches."""
    carryover = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        last_cell_start = np.flatnonzero(
            mark_run_starts(batch["token"].to_numpy(), batch["cell"].to_numpy())
        )[-1]
        carryover = [batch[last_cell_start:]]
        yield batch[:last_cell_start]
    yield from carryover


def _build_family_parts(
    docs: DataFrame,
    sets: DataFrame,
    candidates: DataFrame,
    get_shingler: Callable[[], Shingler],
) -> DataFrame:
    """Build the full shingle sets of the candidate families, as one ``Family`` per size-bounded ``part``.

    Shingles are recomputed because that is cheaper than storing the sets of all documents.
    """
    candidate_families = candidates.select(
        explode(array("left", "right")).alias("family")
    ).distinct()
    num_parts = ceil(
        greatest(F.count("*") / _half_tile_size(sets), F.sum("size") / _TOKENS_PER_PART)
    )
    families = (
        sets.groupBy("family")
        .agg(num_parts.alias("parts"))
        .join(candidate_families, "family")
    )
    members = lookup_join(
        sets.select("doc_id", "family", "copies"), families, ["family"]
    )
    members = sparse_join(
        docs, members.withColumn("part", pmod(xxhash64("doc_id"), "parts")), ["doc_id"]
    )
    members = with_computed_columns(
        members,
        col("text"),
        lambda texts: [pack_binary(*get_shingler()(texts))],
        "tokens binary",
    )
    grouped = members.groupBy("family", "part", "parts").agg(
        collect_list(struct("doc_id", "copies", "tokens"))
    )
    schema = "family bigint, part bigint, parts bigint" + "".join(
        f", {name} array<bigint>" for name in _PART_COLUMNS
    )
    return stage(
        map_batches(
            grouped.toDF("family", "part", "parts", "members"),
            _to_family_batches,
            schema,
        ),
        "families",
    )


def _to_family_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for members in batch["members"]:
            ids, copies, packed_tokens = members.values.flatten()
            tokens, offsets = unpack_column(packed_tokens, np.int64)
            rows.append(
                (
                    ids.to_numpy(),
                    copies.to_numpy(),
                    *Family.of(np.split(tokens, offsets[1:-1])),
                )
            )
        if rows:
            columns = [pa.array(column, pa.list_(pa.int64())) for column in zip(*rows)]
            yield pa.record_batch(
                [*batch.columns[:3], *columns],
                [*batch.schema.names[:3], *_PART_COLUMNS],
            )


def _verify_candidates(
    candidates: DataFrame, parts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join the parts of each candidate family pair and summarise the links between their members."""
    part_counts = LookupTable(
        parts.filter("parts > 1").select("family", "parts").distinct(), ["family"]
    )
    pairs = candidates
    for side in ("left", "right"):
        pairs = part_counts.join(pairs.withColumn("family", col(side)), "left").fillna(
            {"parts": 1}
        )
        pairs = pairs.withColumn(f"{side}_part", _explode_range("parts")).drop(
            "family", "parts"
        )
    pairs = pairs.filter("left < right OR left_part <= right_part")
    for side in ("left", "right"):
        sets = parts.select("family", "part", struct(*_PART_COLUMNS)).toDF(
            side, f"{side}_part", f"{side}_sets"
        )
        pairs = pairs.join(sets, [side, f"{side}_part"])

    def compare_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = []
            for (row_ids, row_copies, *left), (
                column_ids,
                column_copies,
                *right,
            ) in zip(*map(_rows, batch.columns)):
                adjacency = Family(*left).links(Family(*right), threshold)
                if adjacency.any():
                    summaries.append(
                        summarise_tile(
                            adjacency, row_ids, column_ids, row_copies, column_copies
                        )
                    )
            if summaries:
                yield pa.concat_batches(summaries)

    return map_batches(
        pairs.select("left_sets", "right_sets"), compare_parts, TILE_LINKS_SCHEMA
    )


def _rows(parts: pa.StructArray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each row of a struct of lists as a tuple of NumPy views."""
    fields = [
        (
            field.flatten().to_numpy(),
            lengths_to_offsets(field.value_lengths().to_numpy()),
        )
        for field in parts.flatten()
    ]
    for row in range(len(parts)):
        yield tuple(
            values[offsets[row] : offsets[row + 1]] for values, offsets in fields
        )


def _explode_range(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))


def _half_tile_size(df: DataFrame) -> int:
    return max(TILE_ROWS.of(df) // 2, 1)
