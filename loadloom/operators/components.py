"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from loadloom.operators.lookup import lookup_join
from loadloom.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, root) rows for undirected (a, b) edges, where root is the component's smallest node.

    Roots have no row of their own. Each iteration shortens all paths at once, so long chains converge quickly.
    """
    edges = materialize(_normalize_edges(input_edges.toDF("node", "root")))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def label_bipartite_components(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a boolean biadjacency matrix with its component's smallest column index.

    Rows and columns without an edge are labelled -1.
    """
    row_labels = np.full(adjacency.shape[0], -1)
    column_labels = np.full(adjacency.shape[1], -1)
    for seed in np.flatnonzero(adjacency.any(axis=0)):
        frontier_columns = np.array(
            [seed] if column_labels[seed] < 0 else [], dtype=int
        )
        while frontier_columns.size:
            column_labels[frontier_columns] = seed
            frontier_rows = np.flatnonzero(
                adjacency[:, frontier_columns].any(axis=1) & (row_labels < 0)
            )
            row_labels[frontier_rows] = seed
            frontier_columns = np.flatnonzero(
                adjacency[frontier_rows].any(axis=0) & (column_labels < 0)
            )
    return row_labels, column_labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        greatest("node", "root").alias("node"),
        least("node", "root").alias("root"),
    ]
    return edges.filter(col("node") != col("root")).select(*endpoints).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup_join(
        edges, _min_neighbours(edges).toDF("root", "least"), ["root"], "left"
    )
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _min_neighbours(edges), ["node"])
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select("node", lit(True).alias("points")).union(
        edges.select("root", lit(False))
    )
    nodes = endpoints.groupBy("node").agg(
        (bool_or("points") & (count("*") > 1)).alias("is_inner")
    )
    return nodes.filter("is_inner").isEmpty()
