"""Gradient-boosted decision trees with logistic loss and binned features."""

from dataclasses import dataclass

import numpy as np

from playlens.llm import logistic
from playlens.llm.logistic import leaf_gain, leaf_value

_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of perfect binary trees, one per array row; node i has children 2i+1 and 2i+2."""

    intercept: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each feature row."""
        logits = np.full(len(rows), self.intercept)
        row_starts = np.arange(len(rows)) * rows.shape[1]
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.zeros(len(rows), np.intp)
            for _ in range(len(features).bit_length()):
                node = (
                    2 * node
                    + 1
                    + (rows.take(row_starts + features[node]) > thresholds[node])
                )
            logits += leaves[node - len(features)]
        return logits


def _find_best_splits(
    bins: np.ndarray, node: np.ndarray, num_nodes: int, derivatives: tuple
):
    """Return the best split feature and the left child's last bin for each node in a level."""
    cells = bins + node * _BINS
    histograms = np.array(
        [[np.bincount(c, d, num_nodes * _BINS) for c in cells] for d in derivatives]
    )
    left_sums = histograms.reshape(2, len(bins), num_nodes, _BINS).cumsum(axis=3)
    gains = leaf_gain(left_sums) + leaf_gain(left_sums[..., -1:] - left_sums)
    return np.divmod(
        gains.transpose(1, 0, 2).reshape(num_nodes, -1).argmax(axis=1), _BINS
    )


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit the ensemble, growing each tree level by level on the previous trees' residuals."""
    edges = np.full((rows.shape[1], _BINS), np.inf)
    for edge_row, column in zip(edges, rows.T):
        column_edges = logistic.compute_bin_edges(column, _BINS)
        edge_row[: len(column_edges)] = column_edges
    bins = np.array(
        [np.searchsorted(edge_row, column) for edge_row, column in zip(edges, rows.T)]
    )
    intercept = logistic.prior_logit(labels)
    logits = np.full(len(labels), intercept)
    fitted_trees = []
    for _ in range(num_trees):
        derivatives = logistic.loss_derivatives(logits, labels)
        node, splits = np.zeros(len(labels), np.intp), []
        for level in range(depth):
            feature, split_bin = _find_best_splits(bins, node, 1 << level, derivatives)
            node = 2 * node + (
                bins[feature[node], np.arange(len(node))] > split_bin[node]
            )
            splits.append((feature, edges[feature, split_bin]))
        sums = np.array([np.bincount(node, d, 1 << depth) for d in derivatives])
        leaves = learning_rate * leaf_value(sums)
        logits += leaves[node]
        fitted_trees.append((*map(np.concatenate, zip(*splits)), leaves))
    return BoostedTrees(intercept, *map(np.array, zip(*fitted_trees)))
