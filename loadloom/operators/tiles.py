"""Pairwise comparison of vector groups using matrix operations on bounded-size tiles.

Vector pairs are never materialized as rows: each tile emits only the output of its comparison function.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pandas_udf,
    percentile_approx,
    pmod,
    sequence,
    xxhash64,
)

from loadloom.operators.lookup import LookupTable
from loadloom.session import materialize

CELL = "cell"

# Limits the point-to-pivot distances that a task holds in memory at once.
_MAX_DISTANCES_PER_BATCH = 1 << 21
# Number of quantiles used to summarize the ordering column within each cell.
_ORDER_STEPS = 8
# Allows for floating-point error in distances computed from dot products.
_DISTANCE_TOLERANCE = 1e-6


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: int,
    compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` per tile, covering each pair of left and right rows with matching ``keys`` exactly once.

    Both sides of each key are hashed into buckets of about ``tile_rows`` rows, so a large group is
    spread across many tasks. Both inputs are read twice and should be materialized.
    """

    def count_buckets(df: DataFrame, bucket_col: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            ceil(count("*") / tile_rows).cast("int").alias(f"{bucket_col}s")
        )

    bucket_counts = LookupTable(
        count_buckets(left, "_row").join(count_buckets(right, "_column"), list(keys)),
        keys,
    )

    def group_by_tile(df: DataFrame, bucket_col: str, replica_col: str) -> GroupedData:
        bucketed_df = bucket_counts.join(
            df.withColumn(bucket_col, xxhash64("*"))
        ).withColumn(bucket_col, pmod(bucket_col, f"{bucket_col}s").cast("int"))
        replicated_df = bucketed_df.withColumn(
            replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
        )
        columns = [col(name).alias(name) for name in (*df.columns, "_row", "_column")]
        return replicated_df.select(*columns).groupBy(*keys, "_row", "_column")

    def compare_non_empty(left_pdf, right_pdf):
        return (
            pd.DataFrame()
            if left_pdf.empty or right_pdf.empty
            else compare(left_pdf, right_pdf)
        )

    tiles = group_by_tile(left, "_row", "_column").cogroup(
        group_by_tile(right, "_column", "_row")
    )
    return tiles.applyInPandas(compare_non_empty, schema)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between the rows of ``a`` and ``b``."""
    return np.maximum(
        (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0
    )


@dataclass(frozen=True)
class Cells:
    """An index that partitions vectors into Voronoi cells around pivots to prune most comparisons.

    ``members`` holds the input rows with their ``CELL`` and ``pivot_distance``. ``pivots`` holds
    the sampled pivot rows, ordered by cell ID.
    """

    members: DataFrame
    pivots: pd.DataFrame
    vector: str

    @classmethod
    def of(cls, rows: DataFrame, vector_col: str, rows_per_cell: int) -> "Cells | None":
        """Partition materialized ``rows`` into cells of about ``rows_per_cell`` rows; return None if empty.

        Pivots are sampled by hash, so dense regions get more and smaller cells. The pivot count is
        capped at twice the square root of the row count, which balances cell lookup against in-cell
        search and bounds the broadcast size: 400,000 pivots for 40 billion rows.
        """
        row_count = rows.count()
        num_pivots = math.ceil(min(row_count / rows_per_cell, 2 * math.sqrt(row_count)))
        if not num_pivots:
            return None
        pivots = (
            rows.orderBy(xxhash64(*rows.columns))
            .limit(num_pivots)
            .toArrow()
            .to_pandas()
        )
        _, unique_indices = np.unique(
            np.stack(pivots[vector_col]).round(6), axis=0, return_index=True
        )
        pivots = pivots.iloc[unique_indices].reset_index(drop=True)
        pivots_bc = rows.sparkSession.sparkContext.broadcast(
            np.stack(pivots[vector_col])
        )

        def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                points = np.stack(batch[vector_col])
                chunks = _parts(points, num_pivots)
                cell_ids = np.concatenate(
                    [
                        squared_distances(points[chunk], pivots_bc.value).argmin(axis=1)
                        for chunk in chunks
                    ]
                )
                yield batch.assign(
                    cell=cell_ids,
                    pivot_distance=np.linalg.norm(
                        points - pivots_bc.value[cell_ids], axis=1
                    ),
                )

        schema = (
            f"{rows.schema.toNullable().toDDL()}, {CELL} int, pivot_distance double"
        )
        return cls(
            materialize(rows.mapInPandas(assign_cells, schema)), pivots, vector_col
        )

    def nearest(
        self, candidates_df: DataFrame, order: Column, min_candidates: int
    ) -> Column:
        """Return each row's nearest cells that together hold ``min_candidates`` candidates with a lower ``order``.

        If there are too few such candidates, return every cell that holds one.
        """
        percentiles = np.arange(_ORDER_STEPS) / _ORDER_STEPS
        aggregates = [
            count("*").alias("size"),
            percentile_approx(order, percentiles.tolist(), 1_000).alias("steps"),
        ]
        stats_pdf = (
            candidates_df.groupBy(CELL)
            .agg(*aggregates)
            .toArrow()
            .sort_by(CELL)
            .to_pandas()
        )
        cell_ids = stats_pdf[CELL].to_numpy()
        sizes = stats_pdf["size"].to_numpy()
        quantiles = np.stack(stats_pdf["steps"], axis=1)
        pivot_vectors = np.stack(self.pivots[self.vector])[cell_ids]
        index_bc = candidates_df.sparkSession.sparkContext.broadcast(
            (cell_ids, pivot_vectors, sizes, quantiles)
        )

        @pandas_udf("array<int>")
        def find_nearest_cells(
            vectors: pd.Series, order_values: pd.Series
        ) -> pd.Series:
            points = np.stack(vectors)
            order_limits = order_values.to_numpy()
            chunks = _parts(points, len(index_bc.value[0]))
            chunk_results = (
                _probe_nearest_cells(
                    points[chunk], order_limits[chunk], min_candidates, *index_bc.value
                )
                for chunk in chunks
            )
            return pd.Series(
                [
                    point_cells
                    for chunk_result in chunk_results
                    for point_cells in chunk_result
                ]
            )

        return find_nearest_cells(self.vector, order)

    def within(self, reach: Column) -> Column:
        """Return the cells that may hold a member within distance ``reach`` of each row's vector, with no false negatives."""
        bounds_bc = self._outlines

        @pandas_udf("array<int>")
        def find_cells_in_range(
            vectors: pd.Series, search_radii: pd.Series
        ) -> pd.Series:
            points = np.stack(vectors)
            max_distances = search_radii.to_numpy() + _DISTANCE_TOLERANCE
            candidate_cells = []
            for chunk in _parts(points, len(bounds_bc.value[0])):
                candidate_cells += map(
                    np.flatnonzero,
                    _distance_lower_bounds(points[chunk], *bounds_bc.value)
                    <= max_distances[chunk, None],
                )
            return pd.Series(candidate_cells)

        return find_cells_in_range(self.vector, reach)

    @cached_property
    def _outlines(self) -> Broadcast:
        """A broadcast variable holding each cell's pivot vector and radius."""
        radii = np.full(len(self.pivots), -np.inf)
        for cell_id, radius in (
            self.members.groupBy(CELL).agg(F.max("pivot_distance")).collect()
        ):
            radii[cell_id] = radius
        return self.members.sparkSession.sparkContext.broadcast(
            (np.stack(self.pivots[self.vector]), radii)
        )


def _parts(points: np.ndarray, num_pivots: int) -> list[slice]:
    chunk_size = _MAX_DISTANCES_PER_BATCH // num_pivots + 1
    return [
        slice(start, start + chunk_size) for start in range(0, len(points), chunk_size)
    ]


def _probe_nearest_cells(
    points: np.ndarray,
    order_limits: np.ndarray,
    min_candidates: int,
    *index: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield each point's nearest cells.

    The number of candidates below the point's order limit is estimated conservatively from each cell's quantiles.
    """
    cell_ids, pivot_vectors, sizes, quantiles = index
    quantiles_below = sum(quantile < order_limits[:, None] for quantile in quantiles)
    estimated_counts = np.where(
        quantiles_below > 0,
        np.maximum((quantiles_below - 1) * sizes // _ORDER_STEPS, 1),
        0,
    )
    for cell_counts, sorted_indices in zip(
        estimated_counts,
        squared_distances(points, pivot_vectors)
        .round(6)
        .argsort(axis=1, kind="stable"),
    ):
        eligible_indices = sorted_indices[cell_counts[sorted_indices] > 0]
        yield cell_ids[
            eligible_indices[
                : np.searchsorted(
                    cell_counts[eligible_indices].cumsum(), min_candidates
                )
                + 1
            ]
        ]


def _distance_lower_bounds(
    points: np.ndarray, pivot_vectors: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the distance from each point to any member of each cell.

    A member lies within its cell's radius, and beyond the hyperplane that bisects the segment
    between its pivot and the point's nearest pivot.
    """
    sq_distances = squared_distances(points, pivot_vectors)
    inter_pivot_distances = np.sqrt(
        squared_distances(pivot_vectors[sq_distances.argmin(axis=1)], pivot_vectors)
    )
    hyperplane_distances = (sq_distances - sq_distances.min(axis=1, keepdims=True)) / (
        2 * (inter_pivot_distances + _DISTANCE_TOLERANCE)
    )
    return np.maximum(np.sqrt(sq_distances) - radii, hyperplane_distances)
