"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Shallow trees are boosted cyclically over the features and summed into a lookup table per feature.
The pairs that best explain the residuals get their own tables. A score is a sum of table lookups.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from playlens.llm import logistic
from playlens.llm.logistic import leaf_gain, leaf_value

_BINS, _PAIR_BINS = 256, 24


@dataclass(frozen=True)
class Term:
    """The log-odds contribution of one or two features, with one table axis per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            np.searchsorted(e, rows[:, f]) for f, e in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept and lookup tables, fitted on ``examples`` training rows."""

    intercept: float
    terms: tuple[Term, ...]
    examples: int

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        logits = np.full(len(rows), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(rows))
        return logistic.sigmoid(logits)


def _build_histogram(
    cells: np.ndarray, shape: tuple[int, ...], derivatives: tuple
) -> np.ndarray:
    """Sum residuals and Hessians per cell and stack them along a new first axis."""
    return np.stack(
        [np.bincount(cells, d, np.prod(shape)).reshape(shape) for d in derivatives]
    )


def _fit_interval_tree(sums: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a shallow tree on one feature and return the leaf value for each bin."""
    total = sums.sum(axis=1, keepdims=True)
    if depth == 0 or sums.shape[1] == 1:
        return np.repeat(leaf_value(total), sums.shape[1])
    left = sums.cumsum(axis=1)[:, :-1]
    split = 1 + np.argmax(leaf_gain(left) + leaf_gain(total - left))
    return np.concatenate(
        [_fit_interval_tree(child, depth - 1) for child in np.hsplit(sums, [split])]
    )


def _compute_quadrant_sums(sums: np.ndarray) -> list[np.ndarray]:
    """Compute the four quadrant sums for a split after each histogram cell."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return [top_left, top - top_left, left - top_left, total - top - left + top_left]


def _fit_quadrant_tree(sums: np.ndarray) -> np.ndarray:
    """Fit a tree with one split on each of two features and return each cell's leaf value."""
    quadrants = _compute_quadrant_sums(sums)
    i, j = np.unravel_index(sum(map(leaf_gain, quadrants)).argmax(), sums.shape[1:])
    values = np.array([leaf_value(quadrant[:, i, j]) for quadrant in quadrants])
    rows, columns = np.indices(sums.shape[1:])
    return values[2 * (rows > i) + (columns > j)]


def _create_empty_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features, term_edges, np.zeros([len(bin_edges) + 1 for bin_edges in term_edges])
    )


def _select_top_interactions(
    rows: np.ndarray, derivatives: tuple, num_pairs: int
) -> list[Term]:
    edges = [logistic.compute_bin_edges(column, _PAIR_BINS) for column in rows.T]
    bins = [
        np.searchsorted(bin_edges, column) for bin_edges, column in zip(edges, rows.T)
    ]

    def compute_gain(pair):
        cells = bins[pair[0]] * _PAIR_BINS + bins[pair[1]]
        sums = _build_histogram(cells, (_PAIR_BINS, _PAIR_BINS), derivatives)
        return sum(map(leaf_gain, _compute_quadrant_sums(sums))).max()

    ranked_pairs = sorted(
        combinations(range(rows.shape[1]), 2), key=compute_gain, reverse=True
    )
    return [_create_empty_term(pair, edges) for pair in ranked_pairs[:num_pairs]]


def fit_additive_model(
    rows: np.ndarray,
    labels: np.ndarray,
    num_rounds: int = 60,
    num_pairs: int = 6,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Boost main effects, then the top ``num_pairs`` interactions, for ``num_rounds`` each."""
    intercept = logistic.prior_logit(labels)
    logits = np.full(len(labels), intercept)

    def boost(terms: list[Term], fit_tree: Callable) -> list[Term]:
        term_lookups = [(term.table, term.cells(rows)) for term in terms]
        for _ in range(num_rounds):
            for table, cells in term_lookups:
                derivatives = logistic.loss_derivatives(logits, labels)
                step = learning_rate * fit_tree(
                    _build_histogram(cells, table.shape, derivatives)
                )
                table += step
                logits[:] += step.take(cells)
        return terms

    edges = [logistic.compute_bin_edges(column, _BINS) for column in rows.T]
    main_effects = boost(
        [_create_empty_term((f,), edges) for f in range(rows.shape[1])],
        _fit_interval_tree,
    )
    interactions = _select_top_interactions(
        rows, logistic.loss_derivatives(logits, labels), num_pairs
    )
    return AdditiveModel(
        intercept,
        (*main_effects, *boost(interactions, _fit_quadrant_tree)),
        len(labels),
    )
