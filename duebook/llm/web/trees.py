"""Small decision trees, alone or boosted, that are fitted on a bounded table and applied inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 64
_MIN_GAIN = 1e-9


@dataclass(frozen=True)
class Tree:
    """A leaf with a ``value``, or a split that sends rows up to ``threshold`` to ``low`` and the rest to ``high``."""

    value: float
    feature: int = 0
    threshold: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        values = np.empty(len(features))
        waiting = [(self, np.arange(len(features)))]
        while waiting:
            node, rows = waiting.pop()
            if node.low is None:
                values[rows] = node.value
            else:
                is_low = features[rows, node.feature] <= node.threshold
                waiting += [(node.low, rows[is_low]), (node.high, rows[~is_low])]
        return values


class _TreeBuilder:
    """Grows trees over one table, choosing each split from histograms over the quantiles of the features."""

    def __init__(self, features: np.ndarray, least_rows: int, damping: float) -> None:
        self._least_rows = least_rows
        self._damping = damping
        quantiles = np.quantile(
            features, np.linspace(0, 1, _BINS), axis=0, method="nearest"
        )
        self._thresholds = [
            (values[1:] + values[:-1]) / 2 for values in map(np.unique, quantiles.T)
        ]
        self._bins = np.column_stack(
            list(map(np.searchsorted, self._thresholds, features.T))
        )

    def grow(self, residuals: np.ndarray, weights: np.ndarray, depth: int) -> Tree:
        """The tree whose leaves hold the sum of their rows' ``residuals`` over the sum of their ``weights``."""
        return self._split(
            self._bins, np.stack([residuals, weights, np.ones(len(weights))]), depth
        )

    def _worth(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + self._damping)

    def _split(self, bins: np.ndarray, amounts: np.ndarray, depth: int) -> Tree:
        total = amounts.sum(axis=1)
        value = float(total[0] / (total[1] + self._damping))
        if depth == 0:
            return Tree(value)
        width = bins.shape[1]
        cells = (bins + _BINS * np.arange(width)).ravel()
        histograms = [
            np.bincount(cells, np.repeat(amount, width), _BINS * width)
            for amount in amounts
        ]
        low = np.reshape(histograms, (-1, width, _BINS)).cumsum(axis=2)
        high = total[:, None, None] - low
        gains = self._worth(low) + self._worth(high) - self._worth(total)
        gains[np.minimum(low[2], high[2]) < self._least_rows] = 0
        feature, cut = map(int, np.unravel_index(gains.argmax(), gains.shape))
        if gains[feature, cut] < _MIN_GAIN:
            return Tree(value)
        is_low = bins[:, feature] <= cut
        sides = [
            self._split(bins[side], amounts[:, side], depth - 1)
            for side in (is_low, ~is_low)
        ]
        return Tree(value, feature, float(self._thresholds[feature][cut]), *sides)


def fit_tree(
    features: np.ndarray, labels: np.ndarray, depth: int, least_rows: int = 5
) -> Tree:
    """A classification tree, split by Gini impurity, whose leaves hold their share of true ``labels``."""
    return _TreeBuilder(features, least_rows, damping=1e-9).grow(
        labels.astype(float), np.ones(len(labels)), depth
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Trees whose values, times ``rate``, add up to log odds."""

    trees: tuple[Tree, ...]
    rate: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(
            self.rate
            * sum(
                (tree.predict(features) for tree in self.trees), np.zeros(len(features))
            )
        )


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    rounds: int,
    depth: int,
    rate: float = 0.3,
    least_rows: int = 3,
) -> BoostedTrees:
    """Gradient boosting: each tree takes one Newton step on the logistic loss. No rows give even odds."""
    if not len(labels):
        return BoostedTrees((), rate)
    grower = _TreeBuilder(features, least_rows, damping=1.0)
    log_odds = np.zeros(len(labels))
    trees = []
    for _ in range(rounds):
        expected = _sigmoid(log_odds)
        trees.append(grower.grow(labels - expected, expected * (1 - expected), depth))
        log_odds += rate * trees[-1].predict(features)
    return BoostedTrees(tuple(trees), rate)
