"""Clustering of daily load shapes across all series.

K-means with a small k often converges to a poor local optimum when faulty days form small outlier
groups. To avoid this, days are first split into many subclusters, which are then merged and refined.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    col,
    lit,
    map_from_arrays,
    struct,
)

from loadloom.analytics.shapes import SHAPE, compute_daily_shapes, distance
from loadloom.functions.clock import DAY_HOURS
from loadloom.series import CODE_COL
from loadloom.session import materialize, create_local_df

DEFAULT_NUM_CLUSTERS = 6

_SUBCLUSTERS_PER_CLUSTER = 10
# Refinement has converged once at most this fraction of days would be reassigned.
_CONVERGENCE_TOLERANCE = 0.005
# Largest fraction still accepted if refinement stops before converging.
_MAX_REASSIGNED_FRACTION = 0.05
_MAX_REFINEMENTS = 50


@dataclass(frozen=True)
class ClusteringResult:
    """``centres`` has one row per cluster; ``days`` has each day's cluster and distance to its centroid."""

    centres: DataFrame
    days: DataFrame


def cluster_days(
    hourly: DataFrame, num_clusters: int = DEFAULT_NUM_CLUSTERS
) -> ClusteringResult:
    """Cluster complete days by shape, using mean shapes as centroids. Raise RuntimeError on non-convergence."""
    days = materialize(compute_daily_shapes(hourly)).withColumn(
        "features", array_to_vector(col(SHAPE))
    )
    label, centroids = lit(0), []
    if not days.isEmpty():
        # Unlike the block solver, the row solver handles fewer than k distinct shapes.
        kmeans = KMeans(
            k=num_clusters * _SUBCLUSTERS_PER_CLUSTER,
            maxIter=8,
            solver="row",
            predictionCol="fine",
            seed=0,
        )
        days = kmeans.fit(days).transform(days)
        subclusters = _compute_centroids(days, col("fine"))
        merged_labels = _merge(
            np.array([row.centre for row in subclusters]),
            np.array([row.days for row in subclusters], float),
            num_clusters,
        )
        label = map_from_arrays(
            lit([row.cluster for row in subclusters]), lit(merged_labels)
        )[col("fine")]
        label, centroids = _refine_clusters(days, label)
    centroids_df = create_local_df(
        days.sparkSession, centroids, "cluster int, days bigint, centre array<double>"
    )
    assignments = days.withColumn("cluster", label).join(
        broadcast(centroids_df), "cluster"
    )
    centroid_distance = distance(col(SHAPE), col("centre")).alias("distance")
    return ClusteringResult(
        centroids_df,
        assignments.select(CODE_COL, "load_date", "cluster", centroid_distance),
    )


def _compute_centroids(days: DataFrame, label: Column) -> list[Row]:
    """Collect each cluster's size and mean shape to the driver. The number of clusters is small."""
    mean_shape = array(*[avg(col(SHAPE)[hour]) for hour in range(DAY_HOURS)])
    return (
        days.groupBy(label.alias("cluster"))
        .agg(F.count("*").alias("days"), mean_shape.alias("centre"))
        .collect()
    )


def _merge(centroids: np.ndarray, sizes: np.ndarray, num_clusters: int) -> list[int]:
    """Apply Ward's method: repeatedly merge the pair that least increases the within-cluster sum of squares."""
    labels = np.arange(len(sizes))
    while len(sizes) > num_clusters:
        costs = ((centroids[:, None] - centroids) ** 2).sum(axis=2) / (
            1 / sizes[:, None] + 1 / sizes
        )
        np.fill_diagonal(costs, np.inf)
        target, source = pair = sorted(np.unravel_index(costs.argmin(), costs.shape))
        centroids[target], sizes[target] = (
            np.average(centroids[pair], axis=0, weights=sizes[pair]),
            sizes[pair].sum(),
        )
        centroids = np.delete(centroids, source, axis=0)
        sizes = np.delete(sizes, source)
        labels = np.where(labels == source, target, labels - (labels > source))
    return labels.tolist()


def _refine_clusters(days: DataFrame, label: Column) -> tuple[Column, list[Row]]:
    """Reassign days to their nearest centroid until convergence. Stop early if a cluster would become empty."""
    centroids = _compute_centroids(days, label)
    for iteration in range(_MAX_REFINEMENTS + 1):
        nearest_label = _nearest_centroid_id(centroids)
        transitions = (
            days.groupBy(label.alias("old"), nearest_label.alias("new"))
            .count()
            .collect()
        )
        reassigned_fraction = sum(
            count for old, new, count in transitions if old != new
        ) / sum(row.days for row in centroids)
        if (
            reassigned_fraction <= _CONVERGENCE_TOLERANCE
            or len({row.new for row in transitions}) < len(centroids)
            or iteration == _MAX_REFINEMENTS
        ):
            break
        label, centroids = nearest_label, _compute_centroids(days, nearest_label)
    if reassigned_fraction > _MAX_REASSIGNED_FRACTION:
        raise RuntimeError(
            f"The clusters do not settle: {reassigned_fraction:.1%} of the days are nearer to another centre."
        )
    return label, centroids


def _nearest_centroid_id(centroids: list[Row]) -> Column:
    candidates = [
        struct(distance(col(SHAPE), lit(row.centre)), lit(row.cluster).alias("id"))
        for row in centroids
    ]
    return array_min(array(*candidates))["id"]
