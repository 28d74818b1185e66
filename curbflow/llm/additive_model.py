"""A generalized additive model with pairwise interactions (GA2M), trained by cyclic boosting.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions".
Shallow trees, each restricted to one feature or feature pair, are fitted to the residuals in
round-robin order. Each term's trees are summed into a lookup table, so scoring takes one lookup
and one addition per term, and every term can be plotted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from curbflow.llm import boosting


@dataclass(frozen=True)
class AdditiveSettings:
    """Hyperparameters for lookup table sizes, boosting cycles and learning rate."""

    bins: int = 64
    cycles: int = 120
    pairs: int = 6
    pair_bins: int = 16
    pair_cycles: int = 40
    rate: float = 0.1


@dataclass(frozen=True)
class Term:
    """The log-odds contribution of a feature or pair. ``table`` has one bin axis per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, features: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = boosting.to_bins(features[:, self.features], self.edges)
        return np.ravel_multi_index(tuple(bins), self.table.shape)

    def histogram(self, cells: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(cells, values, self.table.size).reshape(self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds of label 1 are ``prior`` plus one table entry per term."""

    prior: float
    terms: tuple[Term, ...]

    def probability(self, features: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(features), self.prior)
        for term in self.terms:
            log_odds += term.table.take(term.cells(features))
        return boosting.sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    settings: AdditiveSettings = AdditiveSettings(),
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    With no training rows, the model always predicts 0.5.
    """
    prior = boosting.prior_log_odds(labels)
    if not len(labels):
        return AdditiveModel(prior, ())
    log_odds = np.full(len(labels), prior)
    feature_indices = range(features.shape[1])

    edges = boosting.bin_edges(features, settings.bins)
    main_effects = [_init_term((index,), edges) for index in feature_indices]
    _boost(main_effects, features, labels, log_odds, settings.cycles, settings.rate)

    edges = boosting.bin_edges(features, settings.pair_bins)
    grad_stats = boosting.newton_terms(labels, log_odds)

    def score_interaction(term: Term) -> float:
        cells = term.cells(features)
        return _find_best_quadrant_split(
            *(term.histogram(cells, stat) for stat in grad_stats)
        )[0]

    candidates = (_init_term(pair, edges) for pair in combinations(feature_indices, 2))
    interactions = sorted(candidates, key=score_interaction, reverse=True)[
        : settings.pairs
    ]
    _boost(
        interactions, features, labels, log_odds, settings.pair_cycles, settings.rate
    )
    return AdditiveModel(prior, (*main_effects, *interactions))


def _init_term(feature_indices: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
    term_edges = tuple(edges[index] for index in feature_indices)
    return Term(
        feature_indices,
        term_edges,
        np.zeros([len(bounds) + 1 for bounds in term_edges]),
    )


def _boost(
    terms: Sequence[Term],
    features: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
    rate: float,
) -> None:
    """Fit one shallow tree per term per cycle, updating the tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(features) for term in terms]
    for _ in range(cycles):
        for term, cells in zip(terms, cells_by_term):
            hists = [
                term.histogram(cells, stat)
                for stat in boosting.newton_terms(labels, log_odds)
            ]
            step = np.zeros_like(term.table)
            for leaf in _find_leaf_regions(*hists):
                step[leaf] = rate * boosting.newton_step(
                    *(hist[leaf].sum() for hist in hists)
                )
            term.table[...] += step
            log_odds += step.take(cells)


def _find_leaf_regions(
    residuals: np.ndarray, hessians: np.ndarray
) -> list[tuple[slice, ...]]:
    """Return the leaf regions of the best tree with one split per table axis."""
    if residuals.ndim == 1:
        return [
            (region,)
            for region in _split_slices(
                boosting.find_best_split(residuals, hessians)[1]
            )
        ]
    _, row, column = _find_best_quadrant_split(residuals, hessians)
    return [
        (rows, columns)
        for rows in _split_slices(row)
        for columns in _split_slices(column)
    ]


def _split_slices(split_index: int) -> tuple[slice, slice]:
    return slice(None, split_index), slice(split_index, None)


def _find_best_quadrant_split(
    residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int, int]:
    """Return the best four-way split's gain and the number of rows and columns before it."""

    def sum_quadrants(hist: np.ndarray) -> np.ndarray:
        top_left = hist.cumsum(axis=0).cumsum(axis=1)
        top, left = top_left[:, -1:], top_left[-1:]
        bottom_right = top_left[-1, -1] - top - left + top_left
        return np.array([top_left, top - top_left, left - top_left, bottom_right])

    gains = boosting.step_gain(sum_quadrants(residuals), sum_quadrants(hessians)).sum(
        axis=0
    )
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    return float(gains[row, column] - gains[-1, -1]), int(row) + 1, int(column) + 1
