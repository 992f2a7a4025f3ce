"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_NUM_BINS = 64
_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 1e-3


class TreeEnsemble(NamedTuple):
    """Complete binary trees, one per row. Node n has children 2n + 1 and 2n + 2; leaves follow all internal nodes.

    A split with insufficient gain has an infinite threshold, which sends every sample left.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1. Traversal is vectorized over samples and trees, one level at a time."""
        num_trees, num_splits = self.features.shape
        tree_idx = np.arange(num_trees)
        row_idx = np.arange(len(samples))[:, None]
        node = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_splits.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    samples[row_idx, self.features[tree_idx, node]]
                    > self.thresholds[tree_idx, node]
                )
            )
        return sigmoid(self.base + self.leaves[tree_idx, node - num_splits].sum(axis=1))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    trees: int,
    depth: int,
    rate: float,
) -> TreeEnsemble:
    """Fit `trees` trees by Newton boosting on the logistic loss. With no samples, the model always predicts 0.5."""
    base_score = float(
        np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5))
    )
    num_splits = 2**depth - 1
    features = np.zeros((trees, num_splits), np.int64)
    thresholds = np.full((trees, num_splits), np.inf)
    ensemble = TreeEnsemble(
        base_score, features, thresholds, np.zeros((trees, num_splits + 1))
    )
    if not len(samples):
        return ensemble
    edges = np.array([_bin_edges(column) for column in samples.T])
    bins = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    log_odds = np.full(len(samples), base_score)
    row_idx = np.arange(len(samples))
    for tree_idx in range(trees):
        probs = sigmoid(log_odds)
        gradients, hessians = weights * (probs - labels), weights * probs * (1 - probs)
        node = np.zeros(len(samples), np.int64)
        for level in range(depth):
            split_feature, split_bin = _find_best_splits(
                bins, node, 2**level, gradients, hessians
            )
            level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            ensemble.features[tree_idx, level_nodes] = split_feature
            ensemble.thresholds[tree_idx, level_nodes] = edges[split_feature, split_bin]
            node = 2 * node + (bins[split_feature[node], row_idx] > split_bin[node])
        leaf_grad, leaf_hess = (
            np.bincount(node, values, num_splits + 1)
            for values in (gradients, hessians)
        )
        ensemble.leaves[tree_idx] = -rate * leaf_grad / (leaf_hess + _L2_REGULARIZATION)
        log_odds += ensemble.leaves[tree_idx, node]
    return ensemble


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway between two distinct values. The last edge is infinite."""
    distinct = np.append(np.unique(values), np.inf)
    lower_idx = np.searchsorted(
        distinct,
        np.quantile(values, np.arange(1, _NUM_BINS + 1) / _NUM_BINS, method="lower"),
    )
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each node in a level, return the feature and last left-side bin of the split with the highest gain."""
    histogram_idx = bins + node * _NUM_BINS

    def cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(feature_bins, values, num_nodes * _NUM_BINS)
                for feature_bins in histogram_idx
            ]
        )
        return (
            histograms.reshape(len(bins), num_nodes, _NUM_BINS)
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    left_grad = cumulative_histograms(gradients)
    left_hess = cumulative_histograms(hessians)
    scores = left_grad**2 / (left_hess + _L2_REGULARIZATION)
    scores += (left_grad[..., -1:] - left_grad) ** 2 / (
        left_hess[..., -1:] - left_hess + _L2_REGULARIZATION
    )
    gains = (scores - scores[..., -1:]).reshape(num_nodes, -1)
    return np.divmod(
        np.where(
            gains.max(axis=1) > _MIN_SPLIT_GAIN, gains.argmax(axis=1), _NUM_BINS - 1
        ),
        _NUM_BINS,
    )
