"""Joint training of several regressors on datasets too large for the executors to cache.

MLlib keeps about 300 bytes of objects per example while training trees, and fits one model at a time. Here the
examples are binned and packed once, at one byte per feature, and materialized on shared storage. Packing also
aggregates the moments for all ridge regressions, and each further pass adds one level to every tree. The training
set is not downsampled.

Losses, penalties and split rules match MLlib's. The random sampling for forests and for bin edges does not; as in
MLlib, it depends on how the examples are partitioned.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GeneralizedLinearRegression,
    RandomForestRegressor,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, posexplode

from loadloom.functions.values import FLOAT_TOLERANCE
from loadloom.session import materialize

# Bins per feature and sample size for computing bin edges. Both match MLlib's defaults.
BINS, EDGE_ROWS = 32, 10_000

_SUPPORTED_PARAMS = {
    GeneralizedLinearRegression: {"regParam"},
    DecisionTreeRegressor: {"maxDepth", "minInstancesPerNode", "seed"},
    RandomForestRegressor: {"maxDepth", "minInstancesPerNode", "seed", "numTrees"},
}
_BATCHES_PER_PACK = 16
_PACK_SCHEMA = "bins binary, labels binary, draws binary, moments array<double>"
_SPLIT_SCHEMA = "tree bigint, node bigint, mean double, feature bigint, edge bigint, left double, right double"


class Regressor(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Transformer that adds a ``prediction`` from ``features``, using a linear model or the mean of a tree ensemble."""

    fitted = Param(
        Params._dummy(), "fitted", "JSON of either `slopes` and `intercept`, or `trees`"
    )

    @classmethod
    def of(cls, **fitted: object) -> "Regressor":
        return cls()._set(fitted=json.dumps(fitted))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fitted = json.loads(self.getOrDefault(self.fitted))

        @arrow_udf("double")
        def predict(features: pa.Array) -> pa.Array:
            feature_matrix = _to_feature_matrix([features])
            if "slopes" in fitted:
                return pa.array(
                    np.dot(fitted["slopes"], feature_matrix) + fitted["intercept"]
                )
            total = np.zeros(len(features))
            stack = [(tree, np.arange(len(features))) for tree in fitted["trees"]]
            while stack:
                node, row_indices = stack.pop()
                if isinstance(node, list):
                    feature, threshold, *children = node
                    stack += zip(
                        children,
                        _split_rows(row_indices, feature_matrix[feature], threshold),
                    )
                else:
                    total[row_indices] += node
            return pa.array(total / len(fitted["trees"]))

        return dataset.withColumn("prediction", predict(vector_to_array("features")))


@dataclass
class _Tree:
    """Training state of a decision tree. The root is node 1, and the children of node n are 2n and 2n + 1."""

    model: str
    depth: int
    min_rows: int
    seed: tuple[int, int]
    in_forest: bool
    open: set[int] = field(default_factory=lambda: {1})
    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    means: dict[int, float] = field(default_factory=dict)

    def candidates(self, node: int, features: int) -> np.ndarray:
        """Return a node's candidate split features: a random third in a forest, otherwise all of them."""
        if not self.in_forest:
            return np.arange(features)
        return np.random.default_rng([*self.seed, node]).permutation(features)[
            : math.ceil(features / 3)
        ]

    def draw(self, num_rows: int, *pack_key: int) -> np.ndarray:
        """Return sample weights for the rows of a pack: Poisson bootstrap counts in a forest, otherwise ones."""
        counts = (
            np.random.default_rng([*self.seed, 0, *pack_key]).poisson(1, num_rows)
            if self.in_forest
            else np.ones(num_rows)
        )
        return counts.astype(np.uint8)

    def open_rows(
        self, bins: np.ndarray, row_indices: np.ndarray, node: int = 1
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each open node in the subtree at ``node``, with the ``row_indices`` routed to it."""
        if node in self.open:
            yield node, row_indices
        elif node in self.splits:
            feature, edge = self.splits[node]
            for side, child_indices in enumerate(
                _split_rows(row_indices, bins[feature], edge)
            ):
                yield from self.open_rows(bins, child_indices, 2 * node + side)

    def nested(self, edges: Sequence[np.ndarray], node: int = 1) -> list | float:
        """Serialize a subtree: a leaf as its mean, a split as [feature, threshold, left, right]."""
        if node not in self.splits:
            return self.means[node]
        feature, edge = self.splits[node]
        return [
            feature,
            edges[feature][edge],
            self.nested(edges, 2 * node),
            self.nested(edges, 2 * node + 1),
        ]


def can_fit_together(estimator: Estimator) -> bool:
    """Return whether ``fit_estimators`` supports the estimator's type and all of its explicitly set params."""
    explicit_params = {
        param.name for param in estimator.params if estimator.isSet(param)
    }
    return (
        type(estimator) in _SUPPORTED_PARAMS
        and explicit_params <= _SUPPORTED_PARAMS[type(estimator)]
    )


def fit_estimators(
    estimators: Mapping[str, Estimator], training_df: DataFrame, sample_df: DataFrame
) -> dict[str, Regressor]:
    """Fit on all (features, label) rows of ``training_df``, with bin edges from ``sample_df`` (about ``EDGE_ROWS`` rows)."""
    if not estimators:
        return {}
    columns = [vector_to_array("features").alias("features"), "label"]
    edges = [
        _compute_bin_edges(values)
        for values in _to_feature_matrix(
            sample_df.select(*columns).toArrow()["features"].chunks
        )
    ]
    trees = [
        tree
        for name, estimator in estimators.items()
        for tree in _init_trees(name, estimator)
    ]
    packed_df = materialize(
        training_df.select(*columns).mapInArrow(
            partial(_pack_examples, edges, trees), _PACK_SCHEMA
        )
    )
    moment_sums = (
        packed_df.select(posexplode("moments"))
        .groupBy("pos")
        .agg(F.sum("col"))
        .collect()
    )
    moments = np.array([total for _, total in sorted(moment_sums)]).reshape(
        len(edges) + 2, -1
    )
    while any(tree.open for tree in trees):
        _grow_tree_level(packed_df.drop("moments"), trees, len(edges))
    return {
        name: (
            _fit_ridge(moments, estimator.getRegParam())
            if isinstance(estimator, GeneralizedLinearRegression)
            else Regressor.of(
                trees=[tree.nested(edges) for tree in trees if tree.model == name]
            )
        )
        for name, estimator in estimators.items()
    }


def _init_trees(name: str, estimator: Estimator) -> list[_Tree]:
    if isinstance(estimator, GeneralizedLinearRegression):
        return []
    num_trees = (
        estimator.getNumTrees() if isinstance(estimator, RandomForestRegressor) else 1
    )
    limits = estimator.getMaxDepth(), estimator.getMinInstancesPerNode()
    return [
        _Tree(name, *limits, (estimator.getSeed() % 2**32, index), num_trees > 1)
        for index in range(num_trees)
    ]


def _to_feature_matrix(chunks: Sequence[pa.Array]) -> np.ndarray:
    """Convert Arrow list arrays to a matrix of shape (features, examples)."""
    return np.hstack(
        [
            chunk.flatten().to_numpy().reshape(len(chunk), -1).T.copy()
            for chunk in chunks
            if len(chunk)
        ]
    )


def _split_rows(
    row_indices: np.ndarray, values: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    left_mask = values.take(row_indices, mode="clip") <= threshold
    return row_indices.compress(left_mask), row_indices.compress(~left_mask)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values that form at most ``BINS`` bins of roughly equal frequency."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    edge_indices = []
    for index, rank in enumerate((counts.cumsum() - counts / 2)[1:].tolist()):
        if len(distinct) <= BINS or rank > (len(edge_indices) + 1) * len(values) / BINS:
            edge_indices.append(index)
    return midpoints[edge_indices]


def _pack_examples(
    edges: Sequence[np.ndarray],
    trees: Sequence[_Tree],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Bin the examples and pack many into each row, with the Gram matrix of [features, label, 1] as ``moments``."""

    def encode_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        feature_matrix = _to_feature_matrix([batch["features"]])
        labels = batch["label"].to_numpy().copy()
        bins = [
            (feature > thresholds[:, None]).sum(axis=0, dtype=np.uint8)
            for feature, thresholds in zip(feature_matrix, edges)
        ]
        augmented = np.vstack([feature_matrix, labels, np.ones(len(labels))])
        return np.stack(bins), labels, augmented @ augmented.T

    encoded_batches, pack_id = map(encode_batch, batches), 0
    while chunk := list(islice(encoded_batches, _BATCHES_PER_PACK)):
        bins, labels, moments = zip(*chunk)
        labels, pack_id = np.concatenate(labels), pack_id + 1
        weights = b"".join(
            tree.draw(len(labels), TaskContext.get().partitionId(), pack_id).tobytes()
            for tree in trees
        )
        pack = {
            "bins": np.hstack(bins).tobytes(),
            "labels": labels.tobytes(),
            "draws": weights,
        }
        yield pa.RecordBatch.from_pylist([{**pack, "moments": sum(moments).ravel()}])


def _fit_ridge(moments: np.ndarray, penalty: float) -> Regressor:
    """Fit a ridge regression on standardised features and label. Constant features get slope 0."""
    moments = moments / moments[-1, -1]
    means = moments[-1, :-1]
    covariance = moments[:-1, :-1] - np.outer(means, means)
    has_variance = np.diag(covariance) > FLOAT_TOLERANCE * np.diag(moments)[:-1]
    stddev = np.sqrt(np.where(has_variance, np.diag(covariance), 1))
    scale = has_variance / stddev
    correlations = covariance * np.outer(scale, scale)
    regularised = correlations[:-1, :-1] + penalty / stddev[-1] * np.eye(len(means) - 1)
    slopes = (
        np.linalg.lstsq(regularised, correlations[:-1, -1], rcond=None)[0]
        * scale[:-1]
        * stddev[-1]
    )
    return Regressor.of(
        slopes=slopes.tolist(), intercept=means[-1] - slopes @ means[:-1]
    )


def _grow_tree_level(
    packed_df: DataFrame, trees: Sequence[_Tree], features: int
) -> None:
    """Split the open nodes of all trees. Only one row per node is collected to the driver."""
    histograms_df = packed_df.mapInArrow(
        partial(_build_histograms, trees, features),
        "tree bigint, node bigint, cells binary",
    )
    splits_df = histograms_df.groupBy("tree", "node").applyInArrow(
        lambda group: _find_best_split(trees, features, group), _SPLIT_SCHEMA
    )
    for split in splits_df.collect():
        tree = trees[split.tree]
        child_means = {2 * split.node: split.left, 2 * split.node + 1: split.right}
        tree.open.remove(split.node)
        tree.means[split.node] = split.mean
        if split.feature >= 0 and tree.depth:
            tree.splits[split.node] = split.feature, split.edge
            tree.means |= child_means
            if split.node.bit_length() < tree.depth:
                tree.open.update(child_means)


def _build_histograms(
    trees: Sequence[_Tree], features: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate the weighted example count and label sum per open node, candidate feature and bin.

    Count and sum are the real and imaginary parts of a complex number, so one pass accumulates both. Row indices
    are always in range; ``mode="clip"`` is used only because it is faster than bounds checking.
    """
    node_features = {
        (index, node): tree.candidates(node, features)
        for index, tree in enumerate(trees)
        for node in tree.open
    }
    histograms = {
        key: np.zeros((len(candidates), BINS), complex)
        for key, candidates in node_features.items()
    }
    for pack in (pack for batch in batches for pack in zip(*batch.columns)):
        bins, labels, weights = (
            np.frombuffer(blob.as_buffer(), dtype)
            for blob, dtype in zip(pack, ("u1", "f8", "u1"))
        )
        bins = bins.reshape(features, -1)
        weights = weights.reshape(len(trees), -1)
        row_stats = 1 + 1j * labels
        for index in {index for index, _ in node_features}:
            for node, row_indices in trees[index].open_rows(
                bins, np.flatnonzero(weights[index] > 0)
            ):
                weighted_stats = row_stats.take(row_indices, mode="clip")
                weighted_stats *= weights[index].take(row_indices, mode="clip")
                for histogram, feature in zip(
                    histograms[index, node], node_features[index, node]
                ):
                    np.add.at(
                        histogram,
                        bins[feature].take(row_indices, mode="clip"),
                        weighted_stats,
                    )
    records = [
        {"tree": tree, "node": node, "cells": sums.tobytes()}
        for (tree, node), sums in histograms.items()
    ]
    yield pa.RecordBatch.from_pylist(records)


def _find_best_split(
    trees: Sequence[_Tree], features: int, histograms: pa.Table
) -> pa.Table:
    """Return the split that most reduces a node's squared error, with feature -1 if no valid split reduces it."""
    tree_index = histograms["tree"][0].as_py()
    node = histograms["node"][0].as_py()
    left = (
        sum(np.frombuffer(blob.as_py(), complex) for blob in histograms["cells"])
        .reshape(-1, BINS)
        .cumsum(axis=1)
    )
    right = left[:, -1:] - left
    left_mean, right_mean = (
        side.imag / np.maximum(side.real, 1) for side in (left, right)
    )
    is_valid = np.minimum(left.real, right.real) >= trees[tree_index].min_rows
    gain = is_valid * left.real * right.real * (left_mean - right_mean) ** 2
    best = np.unravel_index(gain.argmax(), gain.shape)
    feature = (
        trees[tree_index].candidates(node, features)[best[0]] if gain[best] > 0 else -1
    )
    split = {
        "feature": feature,
        "edge": best[1],
        "left": left_mean[best],
        "right": right_mean[best],
    }
    return pa.Table.from_pylist(
        [{"tree": tree_index, "node": node, "mean": left_mean[0, -1], **split}]
    )
