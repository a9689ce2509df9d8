"""Shared utilities for the boosted models: feature binning and Newton steps on the logistic loss."""

import numpy as np

# Added to a leaf's Hessian sum to shrink updates for leaves with few rows or confident predictions.
_L2_REGULARIZATION = 1.0


def compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return sorted edges for at most ``max_bins`` bins: half quantiles, half evenly spaced to cover gaps between clusters."""
    distinct = np.unique(values)
    if len(distinct) <= max_bins:
        return (distinct[:-1] + distinct[1:]) / 2
    fractions = np.linspace(0, 1, max_bins // 2 + 1)[1:-1]
    low, high = np.quantile(values, [0.001, 0.999])
    return np.unique(
        np.concatenate([np.quantile(values, fractions), low + fractions * (high - low)])
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def prior_logit(labels: np.ndarray) -> float:
    """Return the log odds of label 1, smoothed so that it is always finite and is 0 for empty input."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def compute_derivatives(labels: np.ndarray, logits: np.ndarray) -> np.ndarray:
    """Return two rows: the gradient and the absolute Hessian of each example's log-likelihood."""
    probs = sigmoid(logits)
    return np.stack([labels - probs, probs * (1 - probs)])


def build_histogram(
    bin_indices: np.ndarray, derivatives: np.ndarray, n_bins: int
) -> np.ndarray:
    """Sum the gradients and Hessians from ``compute_derivatives`` by bin."""
    return np.stack([np.bincount(bin_indices, row, n_bins) for row in derivatives])


def leaf_value(derivative_sums: np.ndarray) -> np.ndarray:
    return derivative_sums[0] / (derivative_sums[1] + _L2_REGULARIZATION)


def leaf_gain(derivative_sums: np.ndarray) -> np.ndarray:
    return derivative_sums[0] * leaf_value(derivative_sums)


def split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the gain from splitting after each bin along the last axis. The last bin's gain is 0."""
    left = np.cumsum(histogram, axis=-1)
    total = left[..., -1:]
    return leaf_gain(left) + leaf_gain(total - left) - leaf_gain(total)
