"""Aggregate per-tile links into link counts and connected components without materialising the linked pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from loadloom.operators.components import (
    connected_components,
    label_bipartite_components,
)
from loadloom.session import stage

TILE_LINKS_SCHEMA = "node bigint, root bigint, n_links bigint"


def summarise_tile(
    adjacency: np.ndarray,
    row_ids: np.ndarray,
    column_ids: np.ndarray,
    row_weights: np.ndarray | int = 1,
    column_weights: np.ndarray | int = 1,
) -> pa.RecordBatch:
    """Return one ``TILE_LINKS_SCHEMA`` row per linked id, with its component root and total neighbour weight.

    Row and column ids must be either disjoint or identical. If they are identical, links are treated as symmetric.
    """
    is_diagonal = np.array_equal(row_ids, column_ids)
    if is_diagonal:
        adjacency = adjacency | adjacency.T | np.eye(len(row_ids), dtype=bool)
    row_labels, column_labels = label_bipartite_components(adjacency)
    counts = np.sum(
        np.broadcast_to(column_weights, adjacency.shape), axis=1, where=adjacency
    )
    if is_diagonal:
        nodes = row_ids
        labels = row_labels
        counts = counts - row_weights
    else:
        nodes = np.append(row_ids, column_ids)
        labels = np.append(row_labels, column_labels)
        counts = np.append(
            counts,
            np.sum(
                np.broadcast_to(row_weights, adjacency.T.shape),
                axis=1,
                where=adjacency.T,
            ),
        )
    has_link = counts > 0
    roots = column_ids[labels[has_link]]
    return pa.record_batch(
        {"node": nodes[has_link], "root": roots, "n_links": counts[has_link]}
    )


def merge_tiles(tile_links: DataFrame) -> DataFrame:
    """Return one row per linked ``node``, with ``n_links`` and ``component_id`` (the component's minimum node)."""
    tile_links = stage(tile_links, "links")
    counts = tile_links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(tile_links.select("node", "root"))
    component_id = coalesce("root", "node").alias("component_id")
    return counts.join(roots, "node", "left").select("node", "n_links", component_id)
