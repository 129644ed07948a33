"""Histogram-based gradient-boosted trees for binary classification (Friedman 2001; Ke et al. 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tileloom.llm.training import log_odds, sigmoid


@dataclass(frozen=True)
class BoostingParams:
    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.15
    leaf_penalty: float = 1.0
    min_leaf_rows: int = 2
    feature_share: float = 0.5


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of equal depth, stored as arrays with one row per tree.

    Node n has children 2n+1 and 2n+2. Values above a node's threshold go to the right child. Nodes without a split
    have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees for all samples one level at a time."""
        num_trees, num_internal = self.features.shape
        roots = np.arange(num_trees) * num_internal
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(
                samples, self.features.take(roots + nodes), axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds.take(roots + nodes))
        return sigmoid(
            self.base
            + self.leaves[np.arange(num_trees), nodes - num_internal].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, settings: BoostingParams = BoostingParams()
) -> Forest:
    """Fit trees by Newton boosting on the logistic loss. With no samples, the model always predicts 0.5."""
    num_internal = 2**settings.depth - 1
    shape = (settings.trees if len(samples) else 0, num_internal)
    forest = Forest(
        log_odds(labels),
        np.zeros(shape, np.int64),
        np.zeros(shape),
        np.zeros((shape[0], num_internal + 1)),
    )
    edges = np.array([_bin_edges(column, settings.bins) for column in samples.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    margins = np.full(len(samples), forest.base)
    rng = np.random.default_rng(0)

    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        probs = sigmoid(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        feature_subset = rng.permutation(len(edges))[
            : max(2, round(settings.feature_share * len(edges)))
        ]
        nodes = np.zeros(len(samples), np.int64)
        for num_nodes in 2 ** np.arange(settings.depth):
            subset_indices, split_bins = _find_best_splits(
                binned[feature_subset], nodes, num_nodes, gradients, hessians, settings
            )
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            split_features = feature_subset[subset_indices]
            features[level], thresholds[level] = (
                split_features,
                edges[split_features, split_bins],
            )
            nodes = 2 * nodes + (
                binned[split_features[nodes], np.arange(len(samples))]
                > split_bins[nodes]
            )
        gradient_sums, hessian_sums = (
            np.bincount(nodes, values, len(leaves)) for values in (gradients, hessians)
        )
        leaves[:] = (
            -settings.learning_rate
            * gradient_sums
            / (hessian_sums + settings.leaf_penalty)
        )
        margins += leaves[nodes]
    return forest


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges: midpoints between adjacent distinct values, taken at quantiles. The last is infinite."""
    distinct = np.unique(values)
    edges = (distinct[1:] + distinct[:-1]) / 2
    if len(edges) >= num_bins:
        edges = edges[np.linspace(0, len(edges) - 1, num_bins - 1).astype(np.int64)]
    return np.pad(edges, (0, num_bins - len(edges)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and last left-child bin for each node in a level. With no gain, all bins go left."""
    flat_bins = nodes * settings.bins + binned
    histogram_size = num_nodes * settings.bins
    histograms = [
        [np.bincount(bins, weights, histogram_size) for bins in flat_bins]
        for weights in (gradients, hessians, None)
    ]
    left = (
        np.array(histograms)
        .reshape(3, len(binned), num_nodes, settings.bins)
        .cumsum(axis=-1)
    )
    parent = left[..., -1:]

    def score(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + settings.leaf_penalty)

    is_valid = np.minimum(left[2], parent[2] - left[2]) >= settings.min_leaf_rows
    gains = (
        np.where(is_valid, score(left) + score(parent - left) - score(parent), 0)
        .swapaxes(0, 1)
        .reshape(num_nodes, -1)
    )
    features, split_bins = np.divmod(gains.argmax(axis=1), settings.bins)
    return features, np.where(gains.max(axis=1) > 1e-9, split_bins, settings.bins - 1)
