"""Learn space partitions from a sample of vectors.

Follows Dong et al., "Learning Space Partitions for Nearest Neighbor Search", 2020: the sample's k-NN graph is
split into balanced partitions, and a small neural network is trained to predict which partitions contain a
vector's neighbours. When one sample is too small to train enough partitions, each is subdivided the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROW_BATCH_SIZE = 512
_MAX_SCORES_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class Router:
    """A neural network with one hidden layer. Inputs are normalised, so only a vector's direction matters."""

    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

    @property
    def n_partitions(self) -> int:
        return len(self.layers[-1])

    def log_probabilities(self, vectors: np.ndarray) -> np.ndarray:
        logits = _forward(self.layers, _normalize_vectors(vectors))[1]
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def partitions(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return self.log_probabilities(vectors).argmax(axis=1)


@dataclass(frozen=True)
class RouterTree:
    """A two-level router in which each partition of ``root`` is subdivided by its own router in ``branches``.

    Leaves are numbered consecutively in branch order.
    """

    root: Router
    branches: tuple[Router, ...]

    @property
    def n_partitions(self) -> int:
        return sum(branch.n_partitions for branch in self.branches)

    def log_probabilities(self, vectors: np.ndarray) -> np.ndarray:
        scored_branches = zip(self.root.log_probabilities(vectors).T, self.branches)
        return np.hstack(
            [
                root_log_probs[:, None] + branch.log_probabilities(vectors)
                for root_log_probs, branch in scored_branches
            ]
        )

    def partitions(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable leaf of each vector's most probable branch, using only two forward passes per vector."""
        branch_ids = self.root.partitions(vectors)
        leaf_ids = np.cumsum([0, *(branch.n_partitions for branch in self.branches)])[
            branch_ids
        ]
        for branch_id in np.unique(branch_ids):
            leaf_ids[branch_ids == branch_id] += self.branches[branch_id].partitions(
                vectors[branch_ids == branch_id]
            )
        return leaf_ids


def rank_partitions(
    router: Router | RouterTree, vectors: np.ndarray
) -> Iterator[np.ndarray]:
    """For each vector, yield all partition ids in descending order of probability."""
    batch_size = max(_MAX_SCORES_PER_BATCH // router.n_partitions, 1)
    for start in range(0, len(vectors), batch_size):
        yield from np.argsort(
            -router.log_probabilities(vectors[start : start + batch_size]),
            axis=1,
            kind="stable",
        )


def fit_router(
    sample: np.ndarray, n_partitions: int, degree: int = 10, seed: int = 0
) -> Router:
    """Partition the cosine k-NN graph (k = ``degree``) of the distinct vectors and train a router on the result.

    ``n_partitions`` is reduced for small samples, so that each partition has a few times ``degree`` vectors.
    """
    rng = np.random.default_rng(seed)
    points = np.unique(_normalize_vectors(sample), axis=0)
    n_partitions = max(min(n_partitions, len(points) // (3 * degree)), 1)
    neighbours = build_knn_graph(points, min(degree, len(points) - 1))
    assignments = partition_graph(neighbours, n_partitions, rng)
    targets = np.eye(n_partitions, dtype=np.float32)[
        np.column_stack([assignments, assignments[neighbours]])
    ].mean(axis=1)
    return Router(_train_network(points, targets, rng))


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each point's ``degree`` nearest neighbours by inner product, excluding itself."""
    neighbour_batches = []
    for start in range(0, len(points), _ROW_BATCH_SIZE):
        distances = -points[start : start + _ROW_BATCH_SIZE] @ points.T
        np.fill_diagonal(distances[:, start:], np.inf)
        neighbour_batches.append(
            np.argpartition(distances, degree, axis=1)[:, :degree].copy()
        )
    return np.concatenate(neighbour_batches)


def partition_graph(
    neighbours: np.ndarray,
    n_partitions: int,
    rng: np.random.Generator,
    imbalance: float = 0.05,
    n_passes: int = 12,
) -> np.ndarray:
    """Assign each node to a partition, keeping the edge cut small and sizes within ``imbalance`` of the mean.

    Recursive spectral bisection produces equal-sized partitions. Greedy refinement then moves nodes to the
    partition containing most of their neighbours, in descending order of gain and subject to the size limits.
    """
    n_nodes, degree = neighbours.shape
    directed_edges = np.stack(
        [np.repeat(np.arange(n_nodes), degree), neighbours.ravel()]
    )
    edges = np.hstack([directed_edges, directed_edges[::-1]])
    assignments = _spectral_bisect(edges, n_nodes, n_partitions, rng)
    sizes = np.bincount(assignments, minlength=n_partitions)
    nodes = np.arange(n_nodes)
    min_size = math.floor((1 - imbalance) * n_nodes / n_partitions)
    max_size = math.ceil((1 + imbalance) * n_nodes / n_partitions)
    for _ in range(n_passes):
        neighbour_counts = np.bincount(
            edges[0] * n_partitions + assignments[edges[1]],
            minlength=n_nodes * n_partitions,
        ).reshape(n_nodes, -1)
        best_partitions = neighbour_counts.argmax(axis=1)
        gains = (
            neighbour_counts[nodes, best_partitions]
            - neighbour_counts[nodes, assignments]
        ) * (rng.random(n_nodes) < 0.5)
        for node in np.argsort(-gains)[: np.count_nonzero(gains)]:
            if (
                sizes[assignments[node]] > min_size
                and sizes[best_partitions[node]] < max_size
            ):
                sizes[assignments[node]] -= 1
                sizes[best_partitions[node]] += 1
                assignments[node] = best_partitions[node]
    return assignments


def _spectral_bisect(
    edges: np.ndarray, n_nodes: int, n_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Recursively split the nodes along the Fiedler vector, approximated by power iteration on a lazy random walk."""
    assignments = np.zeros(n_nodes, np.int64)
    if n_partitions == 1:
        return assignments
    degrees = np.maximum(np.bincount(edges[0], minlength=n_nodes), 1)
    fiedler = rng.standard_normal(n_nodes)
    for _ in range(60):
        fiedler += np.bincount(edges[0], fiedler[edges[1]], n_nodes) / degrees
        fiedler -= np.average(fiedler, weights=degrees)
    n_lower = n_partitions // 2
    is_lower = np.argsort(np.argsort(fiedler)) < n_nodes * n_lower // n_partitions
    for mask, offset, n_subpartitions in (
        (is_lower, 0, n_lower),
        (~is_lower, n_lower, n_partitions - n_lower),
    ):
        subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
        assignments[mask] = offset + _spectral_bisect(
            subgraph_edges, mask.sum(), n_subpartitions, rng
        )
    return assignments


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to a root mean square of 1. Vectors must be non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.sqrt((scaled**2).mean(axis=1, keepdims=True))).astype(
        np.float32
    )


def _forward(
    layers: tuple[np.ndarray, ...], points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(points @ layers[0] + layers[1], 0)
    return hidden, hidden @ layers[2] + layers[3]


def _train_network(
    points: np.ndarray,
    targets: np.ndarray,
    rng: np.random.Generator,
    hidden_size: int = 128,
    n_steps: int = 600,
) -> tuple[np.ndarray, ...]:
    """Minimise cross-entropy loss using Adam with weight decay, on mini-batches of 256."""
    shapes = (
        (points.shape[1], hidden_size),
        hidden_size,
        (hidden_size, targets.shape[1]),
        targets.shape[1],
    )
    layers = tuple(
        rng.normal(0, 0.3 / math.sqrt(points.shape[1]), shape).astype(np.float32)
        for shape in shapes
    )
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in layers] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        batch = rng.integers(len(points), size=256)
        hidden, logits = _forward(layers, points[batch])
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        grad_logits = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch]
        ) / len(batch)
        grad_hidden = grad_logits @ layers[2].T * (hidden > 0)
        gradients = (
            points[batch].T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )
        learning_rate = 0.01 * (1 - step / n_steps)
        for layer, first_moment, second_moment, gradient in zip(
            layers, first_moments, second_moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            layer -= learning_rate * (
                first_moment / (np.sqrt(second_moment) + 1e-8) + 0.5 * layer
            )
    return layers
