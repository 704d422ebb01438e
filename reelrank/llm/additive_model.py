"""A generalised additive classifier with pairwise interactions (Lou et al., 2013).

The log-odds are an intercept plus one lookup table entry per feature and selected feature pair.
Cyclic boosting fits a shallow tree to each term's histogram in turn and adds it to that term's
table. Scoring takes only a few lookups, and each table can be inspected and plotted.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

Term = tuple[int, ...]
Box = tuple[slice, ...]


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. ``ridge`` is an L2 penalty that shrinks leaves with little data."""

    bins: int = 64
    cycles: int = 80
    pairs: int = 6
    pair_cycles: int = 40
    leaves: int = 4
    learning_rate: float = 0.1
    ridge: float = 5.0


@dataclass(frozen=True)
class AdditiveModel:
    """Bin ``edges`` per feature, and a log-odds lookup table per feature or feature pair."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``features``."""
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit to labels in [0, 1]. Empty input gives a model that always predicts 0.5."""
    if not len(labels):
        return AdditiveModel([np.zeros(0)] * features.shape[1], 0.0, {})
    edges = [_compute_bin_edges(column, settings.bins) for column in features.T]
    bins = _bin_features(features, edges)
    intercept = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    log_odds = np.full(len(labels), intercept)
    tables: dict[Term, np.ndarray] = {}

    def fit_tree(term: Term) -> tuple[np.ndarray, float, np.ndarray]:
        shape = tuple(len(edges[feature]) + 1 for feature in term)
        cell_indices = np.ravel_multi_index([bins[feature] for feature in term], shape)
        predicted = _sigmoid(log_odds)
        gradient, hessian = (
            np.bincount(cell_indices, values, np.prod(shape)).reshape(shape)
            for values in (labels - predicted, predicted * (1 - predicted))
        )
        return *_grow_tree(gradient, hessian, settings), cell_indices

    def boost(terms: list[Term], cycles: int) -> None:
        # Scale each step by the term's relative gain to keep weak features from fitting noise.
        gains = {term: fit_tree(term)[1] for term in terms}
        for term in terms * cycles:
            tree, gains[term], cell_indices = fit_tree(term)
            tree *= settings.learning_rate * gains[term] / (max(gains.values()) or 1)
            tables[term] = tables.get(term, 0) + tree
            log_odds[:] += tree.ravel()[cell_indices]

    boost([(feature,) for feature in range(len(edges))], settings.cycles)
    ranked_pairs = sorted(
        combinations(range(len(edges)), 2), key=lambda pair: -fit_tree(pair)[1]
    )
    boost(ranked_pairs[: settings.pairs], settings.pair_cycles)
    return AdditiveModel(edges, intercept, tables)


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Place bin edges midway between adjacent distinct values, at quantiles and the widest gaps."""
    distinct = np.unique(values)
    quantile_bins = max_bins * 3 // 4
    quantiles = np.quantile(
        values, np.arange(1, quantile_bins) / quantile_bins, method="lower"
    )
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[
        : max_bins - quantile_bins
    ]
    lower_indices = np.union1d(np.searchsorted(distinct, quantiles), widest_gaps)
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [
        np.searchsorted(col_edges, column)
        for col_edges, column in zip(edges, features.T, strict=True)
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _grow_tree(
    gradient: np.ndarray, hessian: np.ndarray, settings: BoostingSettings
) -> tuple[np.ndarray, float]:
    """Grow a best-first tree on a histogram and return its table of Newton steps and its gain.

    A single split may not reveal an interaction, so pairwise trees start from the best quadrants.
    """

    def find_best_split(box: Box) -> tuple[float, Box, list[Box]]:
        gain, children = 0.0, []
        for axis, span in enumerate(box):
            other_axes = tuple(other for other in range(len(box)) if other != axis)
            g, h = (
                np.cumsum(values[box].sum(axis=other_axes))
                for values in (gradient, hessian)
            )
            scores = g**2 / (h + settings.ridge) + (g[-1] - g) ** 2 / (
                h[-1] - h + settings.ridge
            )
            if scores.max() - scores[-1] > gain:
                gain = scores.max() - scores[-1]
                split = span.start + int(scores.argmax()) + 1
                sides = slice(span.start, split), slice(split, span.stop)
                children = [(*box[:axis], side, *box[axis + 1 :]) for side in sides]
        return gain, box, children

    root = tuple(slice(0, size) for size in gradient.shape)
    boxes = (
        [root]
        if len(root) == 1
        else _find_best_quadrants(gradient, hessian, settings.ridge)
    )
    leaves = sorted(map(find_best_split, boxes), key=lambda leaf: leaf[0])
    while len(leaves) < settings.leaves and leaves[-1][0] > 0:
        children = leaves.pop()[2]
        leaves = sorted(
            [*leaves, *map(find_best_split, children)], key=lambda leaf: leaf[0]
        )
    table = np.zeros(gradient.shape)
    for _, box, _ in leaves:
        table[box] = gradient[box].sum() / (hessian[box].sum() + settings.ridge)
    return table, float((table * gradient).sum())


def _find_best_quadrants(
    gradient: np.ndarray, hessian: np.ndarray, ridge: float
) -> list[Box]:
    """Find the best quadrants by scoring all pairs of splits at once with cumulative sums."""

    def sum_quadrants(values: np.ndarray) -> np.ndarray:
        top_left = values.cumsum(axis=0).cumsum(axis=1)
        top = top_left[:, -1:]
        left = top_left[-1:, :]
        total = top_left[-1, -1]
        return np.stack(
            [top_left, top - top_left, left - top_left, total - top - left + top_left]
        )

    scores = (sum_quadrants(gradient) ** 2 / (sum_quadrants(hessian) + ridge)).sum(
        axis=0
    )
    splits = np.add(np.unravel_index(scores.argmax(), scores.shape), 1)
    sides = [
        (slice(0, split), slice(split, size))
        for split, size in zip(splits, scores.shape, strict=True)
    ]
    return [box for box in product(*sides) if gradient[box].size]
