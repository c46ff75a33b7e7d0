"""Similarity search over day and series shapes. Vectors are partitioned into cells to prune comparisons."""

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    rint,
    transform,
    unix_date,
    when,
)

from loadloom.analytics.shapes import SHAPE, compute_daily_shapes, compute_weekly_shapes
from loadloom.functions.clock import WEEK_HOURS
from loadloom.operators.components import (
    connected_components,
    label_bipartite_components,
)
from loadloom.operators.lookup import lookup_join
from loadloom.operators.ordering import top_n_per_group
from loadloom.operators.tiles import CELL, Cells, compare_in_tiles, squared_distances
from loadloom.series import CODE_COL
from loadloom.session import (
    TILE_ROWS,
    materialize,
    materialize_with_metrics,
    create_local_df,
)

DEFAULT_NUM_MATCHES = 5
MIN_LINK_CORRELATION = 0.95

_MATCH_SCHEMA = "country_code string, load_date date, match_code string, match_date date, distance double"
_GROUP_SCHEMA = "country_code string, group_code string, group_size bigint"
# Both searches use a small radius, so cells much smaller than a tile prune more effectively.
_CELLS_PER_TILE = 8
# Each query is compared with _SEARCH_WIDTH * sqrt(number of days) candidates, and at least one full tile.
_SEARCH_WIDTH = 8


def find_similar_days(
    hourly: DataFrame, matches: int = DEFAULT_NUM_MATCHES, slack: float | None = None
) -> DataFrame:
    """Find approximate nearest neighbours of each series' latest complete day among earlier days of any series.

    Each query probes its nearest cells, so its cost grows with the square root of the number of days, and nearly
    all matches are within 10% of the exact distance for their rank. ``slack`` guarantees an approximation ratio,
    at a cost that grows with the number of days: every cell that could contain a match more than ``slack``
    times closer is also probed. A slack of 1 gives exact results.
    """
    return find_nearest_earlier_days(compute_daily_shapes(hourly), matches, slack)


def find_nearest_earlier_days(
    shapes: DataFrame, matches: int = DEFAULT_NUM_MATCHES, slack: float | None = None
) -> DataFrame:
    """Run the ``find_similar_days`` search on precomputed daily shapes."""
    days, metrics = materialize_with_metrics(shapes, days=F.count("*"))
    tile_rows = TILE_ROWS.of(days)
    cells = Cells.of(days, SHAPE, max(1, tile_rows // _CELLS_PER_TILE))
    if cells is None:
        return _select_top_matches(
            create_local_df(days.sparkSession, [], _MATCH_SCHEMA), matches
        )
    members = cells.members.select(CELL, CODE_COL, "load_date", SHAPE)
    # Keep only the earliest duplicates of each shape: they match every query that later ones could.
    shape_key = transform(SHAPE, lambda value: rint(value * 1e12).cast("long"))
    candidates = materialize(
        top_n_per_group(
            members, [shape_key], ["load_date", CODE_COL], matches, "copy"
        ).drop("copy")
    )
    min_candidates = max(
        matches, tile_rows, _SEARCH_WIDTH * math.isqrt(metrics["days"])
    )
    latest_days = top_n_per_group(members, [CODE_COL], [desc("load_date")], 1, "age")
    latest_days = materialize(
        latest_days.withColumn(
            "nearest", cells.nearest(candidates, unix_date("load_date"), min_candidates)
        )
    )

    def search_cells(queries: DataFrame, cell_ids: Column) -> DataFrame:
        probes = queries.select(
            explode(cell_ids).alias(CELL), CODE_COL, "load_date", SHAPE
        )
        return compare_in_tiles(
            probes,
            candidates,
            [CELL],
            tile_rows,
            partial(_find_nearest_in_tile, count=matches),
            _MATCH_SCHEMA,
        )

    top_matches = _select_top_matches(
        search_cells(latest_days, col("nearest")), matches
    )
    if slack is None:
        return top_matches
    top_matches = materialize(top_matches)
    kth_distances = top_matches.where(col("match_rank") == matches).select(
        CODE_COL, "distance"
    )
    radius = coalesce(col("distance") / slack, lit(math.inf))
    radius_queries = materialize(
        latest_days.join(kth_distances, CODE_COL, "left").withColumn(
            "reachable", cells.within(radius)
        )
    )
    return _select_top_matches(
        top_matches.drop("match_rank").unionByName(
            search_cells(radius_queries, array_except("reachable", "nearest"))
        ),
        matches,
    )


def group_similar_series(
    hourly: DataFrame, min_correlation: float = MIN_LINK_CORRELATION
) -> DataFrame:
    """Group series into connected components, linking weekly shapes with at least ``min_correlation``.

    Most series are linked to their cell's pivot, and pivots to each other, which resolves dense
    groups without pairwise comparison. Only series that are still disconnected are compared,
    and each tile emits a spanning forest instead of all its edges.
    """
    spark = hourly.sparkSession
    weekly_shapes = materialize(compute_weekly_shapes(hourly))
    tile_rows = TILE_ROWS.of(weekly_shapes)
    cells = Cells.of(weekly_shapes, SHAPE, max(1, tile_rows // _CELLS_PER_TILE))
    if cells is None:
        return create_local_df(spark, [], _GROUP_SCHEMA)
    radius = math.sqrt(2 * WEEK_HOURS * (1 - min_correlation))

    pivot_shapes = np.stack(cells.pivots[SHAPE])
    _, labels = label_bipartite_components(
        squared_distances(pivot_shapes, pivot_shapes) <= radius**2
    )
    representatives = cells.pivots[CODE_COL].groupby(labels).transform("min")
    representatives = broadcast(
        create_local_df(
            spark, list(enumerate(representatives)), f"{CELL} int, leader string"
        )
    )
    # Collapse each series linked to its pivot into the representative (``leader``) of the pivot's component.
    is_linked_to_pivot = col("pivot_distance") <= radius
    node = (
        when(is_linked_to_pivot, col("leader")).otherwise(col(CODE_COL)).alias("node")
    )
    members = cells.members.join(representatives, CELL).select(
        CELL, CODE_COL, node, SHAPE
    )

    probes = members.select(
        explode(cells.within(lit(radius))).alias(CELL), CODE_COL, "node", SHAPE
    )
    probes = materialize(
        probes.join(representatives, CELL)
        .where(col("node") != col("leader"))
        .drop("leader")
    )
    edges = compare_in_tiles(
        probes,
        members,
        [CELL],
        tile_rows,
        partial(_build_spanning_forest, reach=radius),
        "a string, b string",
    )

    roots = connected_components(edges)
    series_roots = lookup_join(
        members.select(CODE_COL, "node"), roots, ["node"], "left"
    )
    series_roots = series_roots.select(CODE_COL, coalesce("root", "node").alias("root"))
    groups = series_roots.groupBy("root").agg(
        F.min(CODE_COL).alias("group_code"), F.count("*").alias("group_size")
    )
    return lookup_join(series_roots, groups, ["root"]).drop("root")


def _select_top_matches(matches: DataFrame, count: int) -> DataFrame:
    ranked = top_n_per_group(
        matches,
        [CODE_COL],
        ["distance", "match_date", "match_code"],
        count,
        "match_rank",
    )
    return ranked.select(
        CODE_COL, "match_rank", "load_date", "match_code", "match_date", "distance"
    )


def _find_nearest_in_tile(
    days: pd.DataFrame, candidates: pd.DataFrame, count: int
) -> pd.DataFrame:
    """Return each day's ``count`` nearest earlier candidates within one tile."""
    query_shapes = np.stack(days[SHAPE])
    candidate_shapes = np.stack(candidates[SHAPE])
    query_dates, candidate_dates = (
        side["load_date"].to_numpy("datetime64[D]") for side in (days, candidates)
    )
    squared_dists = np.where(
        candidate_dates < query_dates[:, None],
        squared_distances(query_shapes, candidate_shapes),
        np.inf,
    )
    count = min(count, len(candidates))
    query_indices = np.repeat(np.arange(len(days)), count)
    match_indices = np.argpartition(squared_dists, count - 1, axis=1)[:, :count].ravel()
    is_earlier = np.isfinite(squared_dists[query_indices, match_indices])
    query_indices = query_indices[is_earlier]
    match_indices = match_indices[is_earlier]
    return pd.DataFrame(
        {
            CODE_COL: days[CODE_COL].to_numpy()[query_indices],
            "load_date": days["load_date"].to_numpy()[query_indices],
            "match_code": candidates[CODE_COL].to_numpy()[match_indices],
            "match_date": candidates["load_date"].to_numpy()[match_indices],
            "distance": np.linalg.norm(
                query_shapes[query_indices] - candidate_shapes[match_indices], axis=1
            ),
        }
    )


def _build_spanning_forest(
    visitors: pd.DataFrame, residents: pd.DataFrame, reach: float
) -> pd.DataFrame:
    """Return at most one edge per input row, preserving the connectivity of the tile's full edge set."""
    adjacency = (
        squared_distances(np.stack(visitors[SHAPE]), np.stack(residents[SHAPE]))
        <= reach**2
    )
    labels = np.concatenate(label_bipartite_components(adjacency))
    nodes = np.concatenate([visitors["node"], residents["node"]])
    edges = pd.DataFrame(
        {
            "a": nodes[labels >= 0],
            "b": residents["node"].to_numpy()[labels[labels >= 0]],
        }
    )
    return edges.drop_duplicates()
