"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Cyclic gradient boosting fits shallow trees to one feature at a time and sums them into a lookup table
per feature. The feature pairs that best explain the residuals get two-dimensional tables in the same
way. Scoring takes only a few table lookups, and each table can be interpreted as its term's effect.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from paytide.llm.boosting import (
    compute_bin_edges,
    split_gains,
    build_histogram,
    leaf_value,
    prior_logit,
    sigmoid,
    compute_derivatives,
)

Term = tuple[int, ...]


@dataclass(frozen=True)
class CyclicBoostingParams:
    """Hyperparameters for cyclic gradient boosting."""

    bins: int = 128
    pair_bins: int = 16
    cycles: int = 60
    pair_cycles: int = 20
    pairs: int = 8
    learning_rate: float = 0.05


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. ``tables`` maps each term (one or two feature indices) to its log odds per bin."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def bin(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T)
        ]

    def cells(
        self, binned: list[np.ndarray], term: Term, shape: tuple[int, ...]
    ) -> np.ndarray:
        """Return each row's index into a term's flattened lookup table, which may merge adjacent bins."""
        merged_bins = [
            binned[feature] * size // (len(self.edges[feature]) + 1)
            for feature, size in zip(term, shape)
        ]
        return np.ravel_multi_index(merged_bins, shape)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        binned = self.bin(features)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table.take(self.cells(binned, term, table.shape))
        return sigmoid(logits)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, params: CyclicBoostingParams
) -> AdditiveModel:
    """Fit the model to a feature matrix and 0/1 labels. With no training rows, it always predicts 0.5."""
    model = AdditiveModel(
        prior_logit(labels),
        [compute_bin_edges(column, params.bins) for column in features.T],
        {},
    )
    binned = model.bin(features)
    logits = np.full(len(labels), model.intercept)

    def boost_terms(
        shapes: dict[Term, tuple[int, ...]],
        fit_tree: Callable[[np.ndarray], np.ndarray],
        cycles: int,
    ) -> None:
        cell_indices = {
            term: model.cells(binned, term, shape) for term, shape in shapes.items()
        }
        model.tables.update({term: np.zeros(shape) for term, shape in shapes.items()})
        for term in list(shapes) * cycles:
            table = model.tables[term]
            sums = build_histogram(
                cell_indices[term], compute_derivatives(labels, logits), table.size
            ).reshape(2, *table.shape)
            step = params.learning_rate * fit_tree(sums)
            table += step
            logits[:] += step.take(cell_indices[term])

    nonconstant_features = [
        feature for feature, edges in enumerate(model.edges) if len(edges)
    ]
    boost_terms(
        {
            (feature,): (len(model.edges[feature]) + 1,)
            for feature in nonconstant_features
        },
        _fit_univariate_tree,
        params.cycles,
    )

    pair_shape = (params.pair_bins, params.pair_bins)
    derivatives = compute_derivatives(labels, logits)

    def compute_interaction_gain(pair: Term) -> float:
        sums = build_histogram(
            model.cells(binned, pair, pair_shape), derivatives, params.pair_bins**2
        ).reshape(2, *pair_shape)
        return float((_fit_interaction_tree(sums) * sums[0]).sum())

    top_pairs = sorted(
        combinations(nonconstant_features, 2),
        key=compute_interaction_gain,
        reverse=True,
    )[: params.pairs]
    boost_terms(
        dict.fromkeys(top_pairs, pair_shape), _fit_interaction_tree, params.pair_cycles
    )
    return model


def _fit_univariate_tree(sums: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a tree to one feature's gradient histogram and return the leaf value for each bin."""
    gains = split_gains(sums)
    if depth == 0 or gains.max() <= 0:
        return np.full(sums.shape[1], leaf_value(sums.sum(axis=1)))
    # Splits within a run of empty bins have equal gain; pick the middle one to maximize the margin.
    best_splits = np.flatnonzero(gains == gains.max())
    children = np.split(sums, [best_splits[len(best_splits) // 2] + 1], axis=1)
    return np.concatenate(
        [_fit_univariate_tree(child, depth - 1) for child in children]
    )


def _fit_interaction_tree(sums: np.ndarray) -> np.ndarray:
    """Fit a tree that splits on one feature and then on the other in each child.

    Tries both feature orders and returns the per-cell leaf values of the tree with the higher gain.
    """
    trees = [_fit_row_first_tree(sums), _fit_row_first_tree(sums.transpose(0, 2, 1)).T]
    return max(trees, key=lambda tree: (tree * sums[0]).sum())


def _fit_row_first_tree(sums: np.ndarray) -> np.ndarray:
    left_sums = np.cumsum(sums, axis=1)
    right_sums = left_sums[:, -1:] - left_sums
    split = np.argmax(
        split_gains(sums.sum(axis=2))
        + split_gains(left_sums).max(axis=1)
        + split_gains(right_sums).max(axis=1)
    )
    is_left = np.arange(sums.shape[1])[:, None] <= split
    return np.where(
        is_left,
        _fit_univariate_tree(left_sums[:, split], depth=1),
        _fit_univariate_tree(right_sums[:, split], depth=1),
    )
