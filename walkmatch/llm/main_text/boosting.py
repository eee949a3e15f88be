"""Gradient-boosted trees for binary classification, small enough to ship in a task closure."""

from dataclasses import dataclass

import numpy as np

from walkmatch.llm.training import sigmoid

_NUM_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in 1-based heap order. Rows above a node's threshold go right."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row of a C-contiguous feature matrix."""
        flat_values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        node_indices = np.ones(len(rows), np.int64)
        for _ in range(len(self.leaves).bit_length() - 1):
            node_indices = 2 * node_indices + (
                flat_values[row_offsets + self.features[node_indices]]
                > self.thresholds[node_indices]
            )
        return self.leaves[node_indices - len(self.leaves)]


def _fit_tree(
    bins: np.ndarray, bin_edges: np.ndarray, derivatives: np.ndarray, depth: int
) -> Tree:
    """Fit one tree, level by level, to the gradients and Hessians in ``derivatives``."""
    n_features = bins.shape[1]
    features = np.zeros(2**depth, np.int64)
    thresholds = np.zeros(2**depth, np.float32)
    node_indices, bin_offsets = (
        np.zeros(len(bins), np.int64),
        bins + np.arange(n_features) * _NUM_BINS,
    )
    for n_nodes in 2 ** np.arange(depth):
        histogram_indices = (
            bin_offsets + node_indices[:, None] * n_features * _NUM_BINS
        ).ravel()
        grad_sums, hess_sums = (
            np.bincount(
                histogram_indices,
                np.repeat(derivative, n_features),
                n_nodes * n_features * _NUM_BINS,
            )
            .reshape(n_nodes, n_features, _NUM_BINS)
            .cumsum(axis=2)
            for derivative in derivatives
        )
        gain = grad_sums**2 / (hess_sums + _L2_PENALTY)
        gain += (grad_sums[..., -1:] - grad_sums) ** 2 / (
            hess_sums[..., -1:] - hess_sums + _L2_PENALTY
        )
        split_feature, split_bin = np.divmod(
            gain.reshape(n_nodes, -1).argmax(axis=1), _NUM_BINS
        )
        features[n_nodes : 2 * n_nodes], thresholds[n_nodes : 2 * n_nodes] = (
            split_feature,
            bin_edges[split_feature, split_bin],
        )
        node_indices = 2 * node_indices + (
            bins[np.arange(len(bins)), split_feature[node_indices]]
            > split_bin[node_indices]
        )
    grad_sums, hess_sums = (
        np.bincount(node_indices, derivative, 2**depth) for derivative in derivatives
    )
    return Tree(
        features, thresholds, np.clip(-grad_sums / (hess_sums + _L2_PENALTY), -4, 4)
    )


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float,
    rows_per_tree: int,
) -> list[Tree]:
    """Fit boosted trees that minimise logistic loss using Newton steps on feature histograms.

    Each tree uses about ``rows_per_tree`` rows, sampled by gradient magnitude and weighted by
    inverse sampling probability, so that later trees focus on rows that are still misclassified.
    """
    rows = np.ascontiguousarray(rows)
    bin_edges = np.full((rows.shape[1], _NUM_BINS), np.inf, np.float32)
    for feature_edges, column in zip(bin_edges, rows.T):
        values = np.unique(column)
        if len(values) >= _NUM_BINS:
            quantiles = np.linspace(0, 1, _NUM_BINS - 1, endpoint=False)
            values = np.unique(np.quantile(column, quantiles, method="lower"))
        feature_edges[: len(values)] = values
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, rows.T)], np.uint8
    ).T
    rng = np.random.default_rng(0)
    log_odds = np.zeros(len(rows))
    trees = []
    for _ in range(n_trees):
        probs = sigmoid(log_odds)
        derivatives = np.array([probs - labels, probs * (1 - probs)])
        grad_magnitudes = np.abs(derivatives[0]) + 1e-9
        sample_probs = np.minimum(
            rows_per_tree * grad_magnitudes / grad_magnitudes.sum(), 1
        )
        sample_mask = rng.random(len(rows)) < sample_probs
        tree = _fit_tree(
            bins[sample_mask],
            bin_edges,
            derivatives[:, sample_mask] / sample_probs[sample_mask],
            depth,
        )
        trees.append(Tree(tree.features, tree.thresholds, tree.leaves * learning_rate))
        log_odds += trees[-1].predict(rows)
    return trees


def predict_log_odds(trees: list[Tree], rows: np.ndarray) -> np.ndarray:
    """Return the log odds of the positive class for each row."""
    rows = np.ascontiguousarray(rows)
    return sum((tree.predict(rows) for tree in trees), np.zeros(len(rows)))
