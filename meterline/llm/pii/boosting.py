"""Gradient-boosted trees for binary classification on small integer features.

Each tree takes a Newton step on the log loss (Friedman, 2001; Chen and Guestrin, 2016). Trees are
complete and stored as arrays, so that a task scores a whole batch with a few numpy operations.
"""

from dataclasses import dataclass

import numpy as np

_MAX_BINS = 64
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble where node i routes to 2i + 1 if its feature exceeds its threshold, else 2i."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        rows = np.minimum(rows, _MAX_BINS - 1)
        num_leaves = self.leaves.shape[1]
        margins = np.zeros(len(rows))
        row_indices = np.arange(len(rows))
        for features, thresholds, leaves in zip(
            self.features, self.limits, self.leaves
        ):
            nodes = np.ones(len(rows), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    rows[row_indices, features[nodes]] > thresholds[nodes]
                )
            margins += leaves[nodes - num_leaves]
        return margins


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 48,
    depth: int = 6,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    columns = np.minimum(rows, _MAX_BINS - 1).T.copy()
    num_leaves = 2**depth
    features, thresholds = np.zeros((2, trees, num_leaves), np.int64)
    leaves = np.zeros((trees, num_leaves))
    margins = np.zeros(len(rows))
    row_indices = np.arange(len(rows))
    for tree in range(trees):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes = np.ones(len(rows), np.int64)
        for level_start in 2 ** np.arange(depth):
            splits = _find_best_splits(
                columns, nodes - level_start, level_start, residuals, hessians
            )
            (
                features[tree, level_start : 2 * level_start],
                thresholds[tree, level_start : 2 * level_start],
            ) = splits
            nodes = 2 * nodes + (
                columns[features[tree, nodes], row_indices] > thresholds[tree, nodes]
            )
        leaf_indices = nodes - num_leaves
        residual_sums, hessian_sums = (
            np.bincount(leaf_indices, values, num_leaves)
            for values in (residuals, hessians)
        )
        leaves[tree] = learning_rate * residual_sums / (hessian_sums + _L2_PENALTY)
        margins += leaves[tree, leaf_indices]
    return BoostedTrees(features, thresholds, leaves)


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling on held-out margins and return the slope and intercept (Platt, 1999)."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def _find_best_splits(
    columns: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest gain for each node in a tree level."""
    bin_indices = nodes * _MAX_BINS + columns

    def build_cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(indices, values, num_nodes * _MAX_BINS)
                for indices in bin_indices
            ]
        )
        return (
            histograms.reshape(len(bin_indices), num_nodes, _MAX_BINS)
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    residual_sums = build_cumulative_histograms(residuals)
    hessian_sums = build_cumulative_histograms(hessians)
    left_gain = residual_sums**2 / (hessian_sums + _L2_PENALTY)
    right_gain = (residual_sums[..., -1:] - residual_sums) ** 2 / (
        hessian_sums[..., -1:] - hessian_sums + _L2_PENALTY
    )
    return np.divmod(
        (left_gain + right_gain).reshape(num_nodes, -1).argmax(axis=1), _MAX_BINS
    )
