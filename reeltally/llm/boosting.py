"""Histogram-based gradient-boosted trees with logistic loss, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NUM_BINS = 256


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. The L2 ``penalty`` shrinks leaves with few samples."""

    trees: int = 80
    depth: int = 4
    rate: float = 0.2
    penalty: float = 1.0
    feature_share: float = 0.25


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row. Node ``i`` has children ``2i+1`` and ``2i+2``."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1, vectorized over samples and trees at each level."""
        n_trees, n_internal = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return sigmoid(self.bias + self.leaves[tree, node - n_internal].sum(axis=1))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    params: BoostingParams = BoostingParams(),
    directions: np.ndarray | None = None,
) -> Forest:
    """Fit a forest to labels between 0 and 1. With no samples, the forest predicts 0.5.

    ``directions`` sets per-feature monotonic split constraints: 1 increasing, -1 decreasing.
    """
    n_samples, n_features = samples.shape
    n_internal = 2**params.depth - 1
    forest = Forest(
        bias=float(np.log((labels.sum() + 1) / (n_samples - labels.sum() + 1))),
        features=np.zeros((params.trees, n_internal), np.intp),
        thresholds=np.full((params.trees, n_internal), np.inf),
        leaves=np.zeros((params.trees, n_internal + 1)),
    )
    if n_samples == 0:
        return forest

    edges = np.array([_compute_bin_edges(column) for column in samples.T])
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T)], np.uint8
    )
    logits = np.full(n_samples, forest.bias)
    directions = np.zeros(n_features) if directions is None else directions
    rng = np.random.default_rng(0)
    for tree in range(params.trees):
        probs = sigmoid(logits)
        residuals, hessians = labels - probs, probs * (1 - probs)
        feature_subset = rng.permutation(n_features)[
            : int(np.ceil(params.feature_share * n_features))
        ]
        node = np.zeros(n_samples, np.intp)
        for level in range(params.depth):
            n_nodes = 2**level
            histograms = (
                _build_cumulative_histograms(
                    binned[feature_subset], node, n_nodes, weights
                )
                for weights in (residuals, hessians)
            )
            subset_idx, split_bin = _find_best_splits(
                *histograms, directions[feature_subset], params.penalty
            )
            feature = feature_subset[subset_idx]
            forest.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
            forest.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                feature, split_bin
            ]
            node = 2 * node + (
                binned[feature[node], np.arange(n_samples)] > split_bin[node]
            )
        residual_sums, hessian_sums = (
            np.bincount(node, weights, n_internal + 1)
            for weights in (residuals, hessians)
        )
        forest.leaves[tree] = (
            params.rate * residual_sums / (hessian_sums + params.penalty)
        )
        logits += forest.leaves[tree, node]
    return forest


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges: half at quantiles, half evenly spaced to cover gaps in the data."""
    quantiles = np.quantile(values, np.linspace(0, 1, NUM_BINS // 2))
    uniform_edges = np.linspace(values.min(), values.max(), NUM_BINS // 2 - 1)
    return np.sort(np.concatenate([quantiles, uniform_edges, [np.inf]]))


def _build_cumulative_histograms(
    binned: np.ndarray, node: np.ndarray, n_nodes: int, weights: np.ndarray
) -> np.ndarray:
    """Return the cumulative sum of weights over bins for each node and feature."""
    histograms = [
        np.bincount(node * NUM_BINS + column, weights, n_nodes * NUM_BINS)
        for column in binned
    ]
    return np.reshape(histograms, (-1, n_nodes, NUM_BINS)).swapaxes(0, 1).cumsum(axis=2)


def _find_best_splits(
    left_residuals: np.ndarray,
    left_hessians: np.ndarray,
    directions: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and bin, taking the middle tied bin to maximize margin."""
    right_residuals = left_residuals[..., -1:] - left_residuals
    right_hessians = left_hessians[..., -1:] - left_hessians
    left_value = left_residuals / (left_hessians + penalty)
    right_value = right_residuals / (right_hessians + penalty)
    allowed = (directions[:, None] * (right_value - left_value) >= 0) | (
        np.arange(NUM_BINS) == NUM_BINS - 1
    )
    gains = np.where(
        allowed, left_value * left_residuals + right_value * right_residuals, -np.inf
    )
    feature = gains.max(axis=2).argmax(axis=1)
    bin_gains = gains[np.arange(len(gains)), feature]
    cumulative_ties = (bin_gains == bin_gains.max(axis=1, keepdims=True)).cumsum(axis=1)
    return feature, (2 * cumulative_ties >= cumulative_ties[:, -1:]).argmax(axis=1)
