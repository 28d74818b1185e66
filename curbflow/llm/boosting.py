"""Gradient-boosted trees for yes-or-no labels, fitted on a sample that fits in memory.

Trees are grown on feature histograms with Newton steps on the logistic loss (Friedman, "Greedy
Function Approximation"). A fitted model is a few kilobytes, and scores either NumPy matrices inside
tasks or, as a SQL expression, columns in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A leaf with a ``value``, or a split that sends ``feature <= limit`` to ``low``."""

    value: float = 0.0
    feature: int = 0
    limit: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        if self.low is None:
            return np.full(len(features), self.value)
        goes_low = features[:, self.feature] <= self.limit
        return np.where(
            goes_low, self.low.predict(features), self.high.predict(features)
        )

    def sql(self, columns: Sequence[str]) -> str:
        if self.low is None:
            return f"{self.value!r}D"
        test = f"{columns[self.feature]} <= {self.limit!r}D"
        return f"if({test}, {self.low.sql(columns)}, {self.high.sql(columns)})"


@dataclass(frozen=True)
class BoostedTrees:
    """The log-odds of a label are ``prior`` plus the values of all trees."""

    prior: float
    trees: tuple[Tree, ...]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        start = np.full(len(features), self.prior)
        return sum((tree.predict(features) for tree in self.trees), start)

    def log_odds_sql(self, columns: Sequence[str]) -> str:
        """The same sum in SQL, given an expression for each feature."""
        return " + ".join(
            [f"{self.prior!r}D", *(tree.sql(columns) for tree in self.trees)]
        )


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    rate: float,
    bins: int = 64,
) -> BoostedTrees:
    """Fit a model. Without rows it gives even odds, and with one class it leans towards that."""
    edges = bin_edges(features, bins)
    binned = to_bins(features, edges)
    prior = prior_log_odds(labels)
    log_odds, grown = np.full(len(labels), prior), []
    for _ in range(trees if len(labels) else 0):
        grown.append(_grow(binned, *newton_terms(labels, log_odds), edges, depth, rate))
        log_odds += grown[-1].predict(features)
    return BoostedTrees(prior, tuple(grown))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def prior_log_odds(labels: np.ndarray) -> float:
    """The log-odds of label 1, as if each label had been seen once more."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def newton_terms(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's residual and weight: the negative gradient and the curvature of its loss."""
    chance = sigmoid(log_odds)
    return labels - chance, chance * (1 - chance)


def newton_step(residual, weight):
    """The best constant to add to a group of rows, from the sums of their terms."""
    return residual / (weight + _L2_PENALTY)


def step_gain(residual, weight):
    """Twice the loss that :func:`newton_step` saves."""
    return residual * newton_step(residual, weight)


def find_best_split(residuals: np.ndarray, weights: np.ndarray) -> tuple[float, int]:
    """The gain of the best cut through a histogram of terms, and the number of bins below it."""
    if len(residuals) < 2:
        return 0.0, 0
    residual = np.cumsum(residuals)
    weight = np.cumsum(weights)
    gains = step_gain(residual, weight) + step_gain(
        residual[-1] - residual, weight[-1] - weight
    )
    # Across empty bins every cut is as good, and the middle one generalizes best.
    best = np.flatnonzero(gains[:-1] == gains[:-1].max())
    cut = int(best[len(best) // 2])
    return float(gains[cut] - gains[-1]), cut + 1


def bin_edges(features: np.ndarray, bins: int) -> list[np.ndarray]:
    """Per feature, upper bounds of at most ``bins`` bins, halfway between values that occur.

    Three quarters are at quantiles. The rest lie in the widest gaps, where classes tend to part.
    """
    edges = []
    for column in np.sort(features, axis=0).T:
        values = np.unique(column)
        gaps = np.arange(max(len(values) - 1, 0))
        if len(values) > bins:
            quantiles = column[
                np.linspace(0, len(column) - 1, bins - bins // 4).astype(int)[1:]
            ]
            widest = np.argsort(np.diff(values))[len(gaps) - bins // 4 :]
            gaps = np.union1d(
                np.maximum(np.searchsorted(values, quantiles) - 1, 0), widest
            )
        edges.append((values[gaps] + values[gaps + 1]) / 2)
    return edges


def to_bins(features: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """The bin numbers, with one row per feature."""
    return np.array(
        [np.searchsorted(bounds, column) for bounds, column in zip(edges, features.T)]
    )


def _grow(
    binned: np.ndarray,
    residuals: np.ndarray,
    weights: np.ndarray,
    edges: Sequence[np.ndarray],
    depth: int,
    rate: float,
) -> Tree:
    leaf = Tree(value=float(rate * newton_step(residuals.sum(), weights.sum())))
    if not depth:
        return leaf
    cuts = [
        find_best_split(np.bincount(bins, residuals), np.bincount(bins, weights))
        for bins in binned
    ]
    feature = max(range(len(cuts)), key=lambda n: cuts[n][0])
    gain, cut = cuts[feature]
    if gain < 1e-6:
        return leaf
    goes_low = binned[feature] < cut
    low, high = (
        _grow(binned[:, side], residuals[side], weights[side], edges, depth - 1, rate)
        for side in (goes_low, ~goes_low)
    )
    return Tree(
        feature=feature, limit=float(edges[feature][cut - 1]), low=low, high=high
    )
