"""Gradient-boosted decision trees for binary classification.

The trees are oblivious: all nodes at a level use the same split. Evaluating a tree therefore takes
one vectorized comparison per level and one table lookup.
"""

from dataclasses import dataclass

import numpy as np

from paytide.llm.boosting import (
    compute_bin_edges,
    split_gains,
    build_histogram,
    leaf_value,
    prior_logit,
    compute_derivatives,
)


@dataclass(frozen=True)
class TreeBoostingParams:
    """Training hyperparameters. Splits are chosen on about ``search_rows`` sampled rows; leaf values use all rows."""

    trees: int = 160
    depth: int = 6
    bins: int = 24
    learning_rate: float = 0.3
    search_rows: int = 2000
    search_features: float = 0.6
    seed: int = 0


@dataclass(frozen=True)
class Tree:
    features: list[int]
    thresholds: list[float]
    values: np.ndarray


@dataclass(frozen=True)
class BoostedTrees:
    intercept: float
    trees: list[Tree]

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for a matrix of shape (n_features, n_examples)."""
        logits = np.full(features.shape[1], self.intercept)
        for tree in self.trees:
            logits += tree.values.take(
                _leaf_indices(features, tree.features, tree.thresholds)
            )
        return logits


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, params: TreeBoostingParams
) -> BoostedTrees:
    """Fit a model to a matrix of shape (n_features, n_examples) and a non-empty array of 0/1 labels."""
    rng = np.random.default_rng(params.seed)
    bin_edges = [
        np.append(compute_bin_edges(row, params.bins), np.inf).astype(features.dtype)
        for row in features
    ]
    binned = np.array(
        [np.searchsorted(edges, row) for edges, row in zip(bin_edges, features)],
        np.uint8,
    )
    model = BoostedTrees(prior_logit(labels), [])
    logits = np.full(len(labels), model.intercept)
    for _ in range(params.trees):
        derivatives = compute_derivatives(labels, logits)
        # Sample rows by gradient magnitude, then weight by inverse probability to correct the bias.
        sample_probs = np.minimum(
            np.abs(derivatives[0])
            * params.search_rows
            / (np.abs(derivatives[0]).sum() or 1),
            1,
        )
        sampled_rows = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        sampled_features = rng.permutation(len(features))[
            : int(np.ceil(len(features) * params.search_features))
        ]
        splits = _find_best_splits(
            binned[:, sampled_rows][sampled_features],
            derivatives[:, sampled_rows] / sample_probs[sampled_rows],
            params,
        )

        split_features = [int(sampled_features[i]) for i, _ in splits]
        thresholds = [
            float(bin_edges[feature].take(split_bin, mode="clip"))
            for feature, (_, split_bin) in zip(split_features, splits)
        ]
        leaves = _leaf_indices(features, split_features, thresholds)
        values = params.learning_rate * leaf_value(
            build_histogram(leaves, derivatives, 2**params.depth)
        )
        model.trees.append(Tree(split_features, thresholds, values))
        logits += values[leaves]
    return model


def _find_best_splits(
    binned: np.ndarray, derivatives: np.ndarray, params: TreeBoostingParams
) -> list[tuple[int, int]]:
    """Return, for each level, the (feature, bin) split with the highest total gain across the current leaves."""
    n_features, n_rows = binned.shape
    flat_bins = np.arange(n_features)[:, None] * params.bins + binned
    tiled_derivatives = np.tile(derivatives, n_features)
    leaves, splits = np.zeros(n_rows, np.int64), []
    for level in range(params.depth):
        shape = (2**level, n_features, params.bins)
        histogram = build_histogram(
            (leaves * n_features * params.bins + flat_bins).ravel(),
            tiled_derivatives,
            np.prod(shape),
        ).reshape(2, *shape)
        feature, split_bin = np.unravel_index(
            split_gains(histogram).sum(axis=0).argmax(), shape[1:]
        )
        leaves = 2 * leaves + (binned[feature] > split_bin)
        splits.append((feature, split_bin))
    return splits


def _leaf_indices(
    features: np.ndarray, split_features: list[int], thresholds: list[float]
) -> np.ndarray:
    leaves = np.zeros(features.shape[1], np.uint16)
    for feature, threshold in zip(split_features, thresholds):
        leaves += leaves + (features[feature] > threshold)
    return leaves
