"""Near-duplicate embedding detection using tiled int8 matrix products with rigorous error bounds.

A unit vector ``x`` is quantised to ``scale * codes``, and ``error`` is the L2 norm of the residual.
By the Cauchy-Schwarz inequality, the cosine similarity of two vectors exceeds the dot product of their
quantised forms by at most ``error_x + error_y + error_x * error_y``. Tiles of codes, at one byte per
component, therefore prune nearly all pairs with no false negatives. Full vectors are fetched only for the
remaining candidates and verified in double precision, so the result matches an exact all-pairs comparison.

Identical vectors are deduplicated first. Every pair of tiles in a group is compared; that work is evenly
distributed, but quadratic in the number of distinct vectors in the group.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from loadloom.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    offsets_to_row_indices,
    unpack_column,
)
from loadloom.llm.frames import deduplicate_by_id, with_computed_columns
from loadloom.llm.links import TILE_LINKS_SCHEMA, merge_tiles, summarise_tile
from loadloom.operators.lookup import lookup_join
from loadloom.series import ROW_ID_COL
from loadloom.session import TILE_ROWS

_GROUP_KEYS = ["group", "dimensions"]
_TILE_PAIR_KEYS = [*_GROUP_KEYS, "row_tile", "column_tile"]
_MAX_QUANTISED_VALUE = 127
# Allows for rounding error, since the bounds are compared in single precision.
_ROUNDING_TOLERANCE = 1e-5
_COMPONENTS_PER_BATCH = 1 << 20
# At or above this fraction of candidate pairs, one matrix product is cheaper than a dot product per pair.
_DENSITY_THRESHOLD = 1 / 64


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.98, within: str | None = "label"
) -> DataFrame:
    """Link rows that share a ``within`` value and whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the minimum id in the connected component) and ``kept``
    for every id. A row has no links if ``within`` is null, or if its vector is null, empty or zero or contains
    a null or non-finite component. Vectors of different dimensions are never linked. Rows with a null id are
    dropped, and duplicate ids keep the row that sorts first. With ``within=None``, all rows form one group.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine.")
    group_col = col(within) if within else lit(0)
    vectors_df = embeddings.select(
        col("vec_id").cast("bigint"), group_col.alias("group"), "embedding"
    )
    vectors_df = _with_duplicate_counts(
        deduplicate_by_id(vectors_df, "vec_id", "group", "embedding")
    )
    distinct_df = vectors_df.filter(
        _is_valid_vector() & (col("vec_id") == col("node"))
    ).withColumn("dimensions", size("embedding"))

    def screen_tile_pair(tile_pair: pa.Table) -> pa.Table:
        return _screen_candidates(tile_pair, threshold)

    def verify_tile_pair(tile_pair: pa.Table) -> pa.Table:
        return _verify_candidates(tile_pair, threshold)

    tiled_df = _assign_tile_pairs(distinct_df)
    schema = f"{tiled_df.select(*_TILE_PAIR_KEYS, 'tile', 'vec_id').schema.toNullable().toDDL()}, partners binary"
    candidates_df = tiled_df.groupBy(*_TILE_PAIR_KEYS).applyInArrow(
        screen_tile_pair, schema
    )
    candidates_df = candidates_df.join(
        vectors_df.select("vec_id", "embedding", "copies"), "vec_id"
    )
    links_df = merge_tiles(
        candidates_df.groupBy(*_TILE_PAIR_KEYS).applyInArrow(
            verify_tile_pair, TILE_LINKS_SCHEMA
        )
    )

    component_id = coalesce("component_id", "node")
    return lookup_join(
        vectors_df.select("vec_id", "node", "copies"), links_df, ["node"], "left"
    ).select(
        "vec_id",
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def quantise(vectors: pa.Array) -> list:
    """Normalise the vectors and quantise them to int8, returning ``codes``, ``scale`` and ``error``."""
    values, offsets = _normalise_vectors(vectors)
    scales = np.maximum.reduceat(np.abs(values), offsets[:-1]) / _MAX_QUANTISED_VALUE
    value_scales = scales[offsets_to_row_indices(offsets)]
    codes = np.rint(values / value_scales).astype(np.int8)
    return [
        pack_binary(codes, offsets),
        scales,
        np.sqrt(np.add.reduceat((values - codes * value_scales) ** 2, offsets[:-1])),
    ]


def cosine_upper_bounds(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Return an upper bound on the cosine similarity of every pair of vectors from two quantised tiles."""
    row_codes, column_codes = (
        _to_matrix(tile["codes"], np.int8) for tile in (left, right)
    )
    # BLAS has no integer matrix product, but a float type that represents every partial sum exactly is equivalent.
    dtype = (
        np.float32
        if row_codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 1 << 24
        else np.float64
    )
    upper_bounds = row_codes.astype(dtype) @ column_codes.astype(dtype).T
    upper_bounds *= np.outer(
        *(tile["scale"].to_numpy().astype(dtype) for tile in (left, right))
    )
    upper_bounds += np.outer(
        *(1 + tile["error"].to_numpy().astype(dtype) for tile in (left, right))
    )
    upper_bounds -= 1 - _ROUNDING_TOLERANCE
    return upper_bounds


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (
        col("group").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _with_duplicate_counts(df: DataFrame) -> DataFrame:
    """Add the count (``copies``) and minimum id (``node``) of identical vectors per group, matched by 128-bit hash."""
    hash_cols = {
        f"hash_{seed}": xxhash64(lit(seed), array_size("embedding"), "embedding")
        for seed in (0, 1)
    }
    df = df.withColumns({**hash_cols, ROW_ID_COL: col("vec_id")})
    grouped = df.filter(_is_valid_vector()).groupBy("group", *hash_cols)
    duplicates_df = grouped.agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    ).filter("copies > 1")
    joined_df = lookup_join(df, duplicates_df, ["group", *hash_cols], "left").drop(
        ROW_ID_COL, *hash_cols
    )
    return joined_df.withColumns(
        {"node": coalesce("node", "vec_id"), "copies": coalesce("copies", lit(1))}
    )


def _assign_tile_pairs(df: DataFrame) -> DataFrame:
    """Hash-partition each group's quantised vectors into tiles, and replicate each vector to all pairs of its tile."""
    group_sizes_df = df.groupBy(*_GROUP_KEYS).count().filter("count > 1")
    tile_counts_df = group_sizes_df.select(
        *_GROUP_KEYS, ceil(col("count") / TILE_ROWS.of(df)).alias("tiles")
    )
    schema = "codes binary, scale double, error double"
    quantised_df = with_computed_columns(
        lookup_join(df, tile_counts_df, _GROUP_KEYS),
        col("embedding"),
        quantise,
        schema,
        _COMPONENTS_PER_BATCH,
    )
    quantised_df = quantised_df.withColumn("tile", pmod(xxhash64("vec_id"), "tiles"))
    paired_df = quantised_df.withColumn(
        "other", explode(sequence(lit(0), col("tiles") - 1))
    )
    paired_df = paired_df.withColumns(
        {"row_tile": least("tile", "other"), "column_tile": greatest("tile", "other")}
    )
    return paired_df.select(
        *_TILE_PAIR_KEYS, "tile", "vec_id", "codes", "scale", "error"
    )


def _screen_candidates(tile_pair: pa.Table, threshold: float) -> pa.Table:
    """Return the candidate vectors of a tile pair, each with a ``partners`` bitmap of its possible matches."""
    left, right = _split_tile_pair(tile_pair)
    shape = len(left), len(right)
    candidate_mask = (
        cosine_upper_bounds(left, right) >= threshold
        if all(shape)
        else np.zeros(shape, bool)
    )
    if left is right:
        np.fill_diagonal(candidate_mask, False)
        candidate_mask |= candidate_mask.T
    row_mask = candidate_mask.any(axis=1)
    column_mask = candidate_mask.any(axis=0)
    candidate_mask = candidate_mask[row_mask][:, column_mask]

    def with_partner_bitmaps(tile: pa.Table, partner_mask: np.ndarray) -> pa.Table:
        bits = np.packbits(partner_mask, axis=1)
        bitmaps = pack_binary(bits.ravel(), np.arange(len(bits) + 1) * bits.shape[1])
        return tile.select([*_TILE_PAIR_KEYS, "tile", "vec_id"]).append_column(
            "partners", bitmaps
        )

    left_candidates = with_partner_bitmaps(left.filter(row_mask), candidate_mask)
    return (
        left_candidates
        if left is right
        else pa.concat_tables(
            [
                left_candidates,
                with_partner_bitmaps(
                    right.filter(column_mask), candidate_mask.T[:, :0]
                ),
            ]
        )
    )


def _verify_candidates(tile_pair: pa.Table, threshold: float) -> pa.Table:
    """Verify the candidate pairs of two tiles in double precision, and summarise those that meet the threshold."""
    left, right = _split_tile_pair(tile_pair)
    candidate_mask = np.unpackbits(
        _to_matrix(left["partners"], np.uint8), axis=1, count=len(right)
    ).view(bool)
    unit_vectors = (
        _normalise_vectors(tile["embedding"].combine_chunks())[0].reshape(len(tile), -1)
        for tile in (left, right)
    )
    link_mask = candidate_mask.copy()
    link_mask[candidate_mask] = (
        _compute_cosines(candidate_mask, *unit_vectors) >= threshold
    )
    ids_and_counts = (
        tile[name].to_numpy() for name in ("vec_id", "copies") for tile in (left, right)
    )
    return pa.Table.from_batches([summarise_tile(link_mask, *ids_and_counts)])


def _compute_cosines(
    pair_mask: np.ndarray, row_vectors: np.ndarray, column_vectors: np.ndarray
) -> np.ndarray:
    """Return the dot products of the unit vector pairs selected by ``pair_mask``, in row-major order."""
    if pair_mask.mean() >= _DENSITY_THRESHOLD:
        return (row_vectors @ column_vectors.T)[pair_mask]
    return np.concatenate(
        [
            column_vectors[partner_mask] @ vector
            for vector, partner_mask in zip(row_vectors, pair_mask)
        ]
    )


def _split_tile_pair(tile_pair: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the row and column tiles, each sorted by ``vec_id``. For a self-pair, both are the same object."""
    tile_pair = tile_pair.sort_by("vec_id")
    if tile_pair["row_tile"][0] == tile_pair["column_tile"][0]:
        return tile_pair, tile_pair
    return tuple(
        tile_pair.filter(pc.equal(tile_pair["tile"], tile_pair[side]))
        for side in ("row_tile", "column_tile")
    )


def _to_matrix(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return unpack_column(column.combine_chunks(), dtype)[0].reshape(len(column), -1)


def _normalise_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the L2-normalised vectors. Scaling first keeps the squares from overflowing."""
    values = vectors.flatten().to_numpy().astype(float)
    offsets = lengths_to_offsets(vectors.value_lengths().to_numpy())
    row_indices = offsets_to_row_indices(offsets)
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1])[row_indices]
    return (
        values / np.sqrt(np.add.reduceat(values**2, offsets[:-1]))[row_indices],
        offsets,
    )
