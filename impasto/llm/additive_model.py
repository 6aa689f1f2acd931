"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds of a row are a sum of lookup table entries: one table per feature, indexed by the feature's bin,
and one per selected feature pair. Cyclic boosting iterates over the tables, fits a shallow tree to the
residuals using only that table's bins, and adds the tree to the table, scaled by the learning rate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]

# L2 regularization added to each leaf's Hessian sum, which shrinks updates for leaves with few rows.
_RIDGE = 2.0


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. `edges` holds each feature's bin edges; `tables` holds per-bin log-odds for each term."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            edges.searchsorted(column) for edges, column in zip(self.edges, features.T)
        ]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of `features`."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return logistic(log_odds)


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Return a leaf's loss reduction, given its residual and Hessian sums stacked along the first axis."""
    return sums[0] ** 2 / (sums[1] + _RIDGE)


def _leaf_values(sums: np.ndarray) -> np.ndarray:
    return np.full(sums.shape[1:], sums[0].sum() / (sums[1].sum() + _RIDGE))


def _fit_single_feature_tree(sums: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a greedy tree on one feature and return its prediction for each bin."""
    if depth == 0 or sums.shape[1] == 1:
        return _leaf_values(sums)
    left_sums = sums.cumsum(1)
    split = 1 + int(
        (_leaf_gain(left_sums) + _leaf_gain(left_sums[:, -1:] - left_sums))[
            :-1
        ].argmax()
    )
    return np.concatenate(
        [
            _fit_single_feature_tree(sums[:, :split], depth - 1),
            _fit_single_feature_tree(sums[:, split:], depth - 1),
        ]
    )


def _pairwise_split_gains(sums: np.ndarray) -> np.ndarray:
    """Return the gain from splitting both features of a pair, for every combination of split points."""
    prefix_sums = sums.cumsum(1).cumsum(2)
    rows = prefix_sums[:, :, -1:]
    columns = prefix_sums[:, -1:]
    total = prefix_sums[:, -1:, -1:]
    return sum(
        map(
            _leaf_gain,
            (
                prefix_sums,
                rows - prefix_sums,
                columns - prefix_sums,
                total - rows - columns + prefix_sums,
            ),
        )
    )


def _fit_pairwise_tree(sums: np.ndarray) -> np.ndarray:
    """Fit the best tree that splits each feature of a pair once, and return its prediction for each bin pair."""
    gains = _pairwise_split_gains(sums)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    halves = np.split(sums, [row + 1], axis=1)
    return np.block(
        [
            [
                _leaf_values(quadrant)
                for quadrant in np.split(half, [column + 1], axis=2)
            ]
            for half in halves
        ]
    )


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges near the quantiles and in the widest gaps, each midway between adjacent observed values."""
    values = np.unique(column)
    quantile_indices = values.searchsorted(
        np.quantile(column, np.arange(1, n_bins) / n_bins, method="lower")
    )
    left_indices = np.union1d(
        quantile_indices[quantile_indices < len(values) - 1],
        np.diff(values).argsort()[-(n_bins // 8) :],
    )
    return (values[left_indices] + values[left_indices + 1]) / 2


def fit_additive(
    features: np.ndarray,
    labels: np.ndarray,
    n_bins: int = 48,
    n_rounds: int = 60,
    pairs: int = 8,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Boost the main effects, then the top `pairs` interactions that best explain the residuals.

    If there are no training rows, the model always predicts 0.5.
    """
    if not len(labels):
        return AdditiveModel(0.0, [], {})
    prior = math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    model = AdditiveModel(
        prior, [_bin_edges(column, n_bins) for column in features.T], {}
    )
    binned = model.bins(features)
    log_odds = np.full(len(labels), prior)

    def get_bin_layout(term: Term) -> tuple[np.ndarray, list[int]]:
        shape = [len(model.edges[feature]) + 1 for feature in term]
        return np.ravel_multi_index([binned[feature] for feature in term], shape), shape

    def build_histogram(bin_indices: np.ndarray, shape: list[int]) -> np.ndarray:
        probabilities = logistic(log_odds)
        weights = (labels - probabilities, probabilities * (1 - probabilities))
        return np.stack(
            [
                np.bincount(bin_indices, weight, math.prod(shape)).reshape(shape)
                for weight in weights
            ]
        )

    def boost(terms: list[Term], fit_tree) -> None:
        layouts = {term: get_bin_layout(term) for term in terms}
        for _ in range(n_rounds):
            for term, (bin_indices, shape) in layouts.items():
                update = learning_rate * fit_tree(build_histogram(bin_indices, shape))
                model.tables[term] = model.tables.get(term, 0) + update
                log_odds[:] += update.ravel()[bin_indices]

    feature_indices = range(features.shape[1])
    boost([(feature,) for feature in feature_indices], _fit_single_feature_tree)
    pair_gains = {
        pair: _pairwise_split_gains(build_histogram(*get_bin_layout(pair))).max()
        for pair in combinations(feature_indices, 2)
    }
    boost(
        sorted(pair_gains, key=pair_gains.get, reverse=True)[:pairs], _fit_pairwise_tree
    )
    return model
