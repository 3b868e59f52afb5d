"""Gradient-boosted decision trees for binary classification, fitted on a bounded sample of feature rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BINS = 64
# Added to each leaf's Hessian sum to prevent extreme values in small or pure leaves.
L2_PENALTY = 1.0
MIN_SPLIT_GAIN = 1e-3


@dataclass(frozen=True, order=True)
class Condition:
    """A split predicate: ``feature > threshold`` if ``is_above``, otherwise its negation."""

    feature: int
    is_above: bool
    threshold: float


@dataclass(frozen=True)
class Split:
    """An internal tree node. Leaves are floats that are added to the log odds."""

    feature: int
    threshold: float
    below: Split | float
    above: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of trees whose outputs are added to the prior log odds."""

    bias: float
    trees: tuple[Split | float, ...]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return logistic(
            sum(
                (_predict_tree(tree, features) for tree in self.trees),
                np.full(len(features), self.bias),
            )
        )

    def paths(self) -> Iterator[tuple[Condition, ...]]:
        """Yield the decision path from each tree's root to each of its descendants."""
        stack = [(tree, ()) for tree in self.trees]
        while stack:
            node, path = stack.pop()
            if isinstance(node, Split):
                for child, is_above in ((node.below, False), (node.above, True)):
                    child_path = (
                        *path,
                        Condition(node.feature, is_above, node.threshold),
                    )
                    stack.append((child, child_path))
                    yield child_path


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, smoothed to be finite for a single class and 0 for empty input."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    *,
    trees: int,
    depth: int,
    rate: float = 0.3,
    feature_share: float = 1.0,
) -> BoostedTrees:
    """Minimise logistic loss with Newton boosting, fitting each tree on a random subset of quantile-binned features."""
    bias = prior_log_odds(labels)
    if len(np.unique(labels)) < 2:
        return BoostedTrees(bias, ())
    thresholds = [_compute_bin_thresholds(column) for column in features.T]
    bins = [
        np.searchsorted(edges, column) for edges, column in zip(thresholds, features.T)
    ]
    rng = np.random.default_rng(0)
    log_odds = np.full(len(labels), bias)
    fitted_trees = []

    def grow_tree(rows: np.ndarray, remaining_depth: int) -> Split | float:
        node_residuals = residuals[rows]
        node_hessians = hessians[rows]
        splits = [
            (
                *_find_best_split(bins[feature][rows], node_residuals, node_hessians),
                feature,
            )
            for feature in sampled_features
            if remaining_depth
        ]
        gain, split_bin, feature = max(splits, default=(0, 0, 0))
        if gain < MIN_SPLIT_GAIN:
            return float(
                rate * node_residuals.sum() / (node_hessians.sum() + L2_PENALTY)
            )
        is_above = bins[feature][rows] > split_bin
        children = (
            grow_tree(rows[mask], remaining_depth - 1) for mask in (~is_above, is_above)
        )
        return Split(int(feature), float(thresholds[feature][split_bin]), *children)

    for _ in range(trees):
        probabilities = logistic(log_odds)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        sampled_features = rng.permutation(len(bins))[
            : max(1, round(feature_share * len(bins)))
        ]
        fitted_trees.append(grow_tree(np.arange(len(labels)), depth))
        log_odds += _predict_tree(fitted_trees[-1], features)
    return BoostedTrees(bias, tuple(fitted_trees))


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent values, at each quantile and at the widest gap in each quantile interval."""
    values = np.unique(column)
    quantile_indices = np.unique(
        np.searchsorted(
            values, np.quantile(column, np.linspace(0, 1, BINS + 1), method="lower")
        )
    )
    gaps = np.diff(values)
    max_gap_indices = [
        low + gaps[low:high].argmax()
        for low, high in zip(quantile_indices, quantile_indices[1:])
    ]
    edge_indices = np.union1d(quantile_indices[:-1], max_gap_indices).astype(int)
    return values[edge_indices] + gaps[edge_indices] / 2


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the highest split gain (loss reduction) and the bin to split after."""
    cum_residual = np.bincount(bins, residuals).cumsum()
    cum_hessian = np.bincount(bins, hessians).cumsum()
    scores = cum_residual**2 / (cum_hessian + L2_PENALTY) + (
        cum_residual[-1] - cum_residual
    ) ** 2 / (cum_hessian[-1] - cum_hessian + L2_PENALTY)
    return float(scores.max() - scores[-1]), int(scores.argmax())


def _predict_tree(node: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(node, Split):
        return node
    is_above = features[:, node.feature] > node.threshold
    return np.where(
        is_above,
        _predict_tree(node.above, features),
        _predict_tree(node.below, features),
    )
