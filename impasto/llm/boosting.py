"""Gradient-boosted trees over small integer features, evaluated as a Spark SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from impasto.llm.additive_model import logistic


@dataclass(frozen=True)
class Split:
    """A tree node that routes rows to `low` if their `feature` is at most `bound`, and to `high` otherwise."""

    feature: int
    bound: int
    low: Tree
    high: Tree


Tree = Split | float


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain = residual_sum**2 / (hessian_sum + 1) + 0.5
    best_split = None
    for feature, column in enumerate(features.T if depth else ()):
        low_residual, low_hessian = (
            np.bincount(column, values).cumsum() for values in (residuals, hessians)
        )
        gains = low_residual**2 / (low_hessian + 1) + (
            residual_sum - low_residual
        ) ** 2 / (hessian_sum - low_hessian + 1)
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return float(learning_rate * residual_sum / (hessian_sum + 1))
    low_mask = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(
            features[mask], residuals[mask], hessians[mask], depth - 1, learning_rate
        )
        for mask in (low_mask, ~low_mask)
    )
    return Split(*best_split, *children)


def _predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    return np.where(
        features[:, tree.feature] <= tree.bound,
        _predict_tree(tree.low, features),
        _predict_tree(tree.high, features),
    )


def _tree_to_sql(tree: Tree, feature_exprs: Sequence[str]) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    low_sql = _tree_to_sql(tree.low, feature_exprs)
    high_sql = _tree_to_sql(tree.high, feature_exprs)
    return f"if({feature_exprs[tree.feature]} <= {tree.bound}, {low_sql}, {high_sql})"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble. A row's log-odds are `slope` times the sum of its leaf values, plus `intercept`."""

    trees: tuple[Tree, ...]
    slope: float = 1.0
    intercept: float = 0.0

    def _margin(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features) for tree in self.trees)

    def predict(self, features: np.ndarray) -> np.ndarray:
        return logistic(self.slope * self._margin(features) + self.intercept)

    def as_sql(self, feature_exprs: Sequence[str]) -> str:
        """Return the SQL equivalent of `predict`, given one SQL expression per feature."""
        margin = " + ".join(_tree_to_sql(tree, feature_exprs) for tree in self.trees)
        return f"1 / (1 + exp(-({self.slope!r}D * ({margin}) + {self.intercept!r}D)))"

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy calibrated on held-out rows with Platt scaling (Platt, 1999)."""
        n_positives = labels.sum()
        targets = np.where(
            labels,
            (n_positives + 1) / (n_positives + 2),
            1 / (len(labels) - n_positives + 2),
        )
        inputs = np.column_stack([self._margin(features), np.ones(len(labels))])
        weights = np.zeros(2)
        for _ in range(30):
            probabilities = logistic(inputs @ weights)
            hessian = inputs.T * (
                probabilities * (1 - probabilities)
            ) @ inputs + 1e-3 * np.eye(2)
            weights += np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
        return BoostedTrees(self.trees, *weights.tolist())


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 30,
    max_depth: int = 4,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees by Newton boosting on logistic loss. `features` holds non-negative integers, one row per example."""
    fitted_trees, margin = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probabilities = logistic(margin)
        fitted_trees.append(
            _grow_tree(
                features,
                labels - probabilities,
                probabilities * (1 - probabilities),
                max_depth,
                learning_rate,
            )
        )
        margin += _predict_tree(fitted_trees[-1], features)
    return BoostedTrees(tuple(fitted_trees))
