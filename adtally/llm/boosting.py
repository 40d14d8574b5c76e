"""Gradient-boosted trees for binary classification, small enough to train on a sample and serialize with each task."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_N_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def margins(self, samples: np.ndarray) -> np.ndarray:
        n_trees, n_internal_nodes = self.cuts.shape
        tree_ids = np.arange(n_trees)
        node_ids = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            feature_values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = (
                2 * node_ids + 1 + (feature_values > self.cuts[tree_ids, node_ids])
            )
        return self.leaves[tree_ids, node_ids - n_internal_nodes].sum(axis=1)

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        return sigmoid(self.scale * self.margins(samples) + self.shift)

    def calibrated(self, samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy with ``scale`` and ``shift`` fitted to held-out samples using Platt scaling."""
        n_positive = labels.sum()
        targets = np.where(
            labels,
            (n_positive + 1) / (n_positive + 2),
            1 / (len(labels) - n_positive + 2),
        )
        design_matrix = np.column_stack([self.margins(samples), np.ones(len(samples))])
        coefs = np.zeros(2)
        for _ in range(30):
            probs = sigmoid(design_matrix @ coefs)
            hessian = design_matrix.T @ (
                design_matrix * (probs * (1 - probs))[:, None]
            ) + 1e-6 * np.eye(2)
            coefs -= np.linalg.solve(hessian, design_matrix.T @ (probs - targets))
        return replace(self, scale=float(coefs[0]), shift=float(coefs[1]))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 50,
    depth: int = 5,
    learning_rate: float = 0.3,
    l2: float = 1.0,
) -> BoostedTrees:
    """Train an ensemble by Newton boosting on logistic loss, growing trees level-wise from quantile-bin histograms."""
    bin_edges = np.quantile(
        samples, np.linspace(0, 1, _N_BINS), axis=0, method="lower"
    ).T
    bins = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(bin_edges, samples.T)
        ]
    )
    features, split_bins = np.zeros((2, n_trees, 2**depth - 1), np.intp)
    leaves = np.zeros((n_trees, 2**depth))
    margins = np.zeros(len(samples))
    sample_ids = np.arange(len(samples))
    for tree in range(n_trees):
        probs = sigmoid(margins)
        gradients = probs - labels
        hessians = probs * (1 - probs)
        node_ids = np.zeros(len(samples), np.intp)
        for n_nodes in 2 ** np.arange(depth):
            best_features, best_bins = _find_best_splits(
                bins + node_ids * _N_BINS, gradients, hessians, n_nodes, l2
            )
            (
                features[tree, n_nodes - 1 : 2 * n_nodes - 1],
                split_bins[tree, n_nodes - 1 : 2 * n_nodes - 1],
            ) = (best_features, best_bins)
            node_ids = 2 * node_ids + (
                bins[best_features[node_ids], sample_ids] > best_bins[node_ids]
            )
        leaves[tree] = (
            -learning_rate
            * np.bincount(node_ids, gradients, 2**depth)
            / (np.bincount(node_ids, hessians, 2**depth) + l2)
        )
        margins += leaves[tree, node_ids]
    return BoostedTrees(features, bin_edges[features, split_bins], leaves)


def _find_best_splits(
    histogram_indices: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    n_nodes: int,
    l2: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain split as a feature index and the last bin assigned to the left child."""

    def cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(column, weights, n_nodes * _N_BINS).reshape(n_nodes, _N_BINS)
            for column in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    g = cumulative_histograms(gradients)
    h = cumulative_histograms(hessians)
    gains = g**2 / (h + l2) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + l2)
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), _N_BINS)
