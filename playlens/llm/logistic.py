"""Shared helpers for the lightweight classifiers: logistic loss, binning and a linear model."""

import numpy as np

# L2 penalty on tree leaf values, in the same units as the Hessian of the loss.
_LEAF_PENALTY = 1.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_logit(labels: np.ndarray) -> float:
    """Return the smoothed log-odds of the positive class, or 0 if ``labels`` is empty."""
    return float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))


def loss_derivatives(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-row residual (negative gradient) and Hessian of the logistic loss."""
    probs = sigmoid(logits)
    return labels - probs, probs * (1 - probs)


def leaf_value(sums: np.ndarray) -> np.ndarray:
    """Compute a leaf's Newton step from the ``sums`` of its residuals and Hessians."""
    return sums[0] / (sums[1] + _LEAF_PENALTY)


def leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Return twice the loss reduction from a leaf's Newton step."""
    return sums[0] * leaf_value(sums)


def compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return edges for up to ``max_bins`` quantile bins, each midway between observed values."""
    distinct, counts = np.unique(values, return_counts=True)
    lower_idx = np.arange(max(len(distinct) - 1, 0))
    if len(distinct) > max_bins:
        quantiles = np.arange(1, max_bins) * len(values) / max_bins
        lower_idx = np.unique(
            np.searchsorted(np.cumsum(counts), quantiles).clip(0, lower_idx[-1])
        )
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def fit_monotone_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a ridge logistic regression and return the intercept and non-negative weights."""
    design = np.column_stack([np.ones(len(labels)), features])
    while True:
        weights = np.zeros(design.shape[1])
        for _ in range(50):
            residuals, row_hessians = loss_derivatives(design @ weights, labels)
            hessian = (design.T * row_hessians) @ design + penalty * np.eye(
                len(weights)
            )
            step = np.linalg.solve(hessian, design.T @ residuals - penalty * weights)
            weights += step / max(1.0, np.abs(step).max() / 2)
            if np.abs(step).max() < 1e-8:
                break
        if weights[1:].min() >= 0:
            return weights
        design[:, 1 + weights[1:].argmin()] = 0
