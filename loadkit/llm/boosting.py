"""Gradient-boosted decision trees for small tables of whole-number features.

Trees are fitted with numpy and become column expressions, so that scoring runs inside Spark.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class Split:
    """Rows with ``feature <= limit`` go ``low``, the others ``high``; leaves are log-odds."""

    feature: int
    limit: float
    low: Split | float
    high: Split | float

    def column(self, features: list[Column]) -> Column:
        low, high = (x.column(features) if isinstance(x, Split) else F.lit(x) for x in (self.low, self.high))
        return F.when(features[self.feature] <= self.limit, low).otherwise(high)

    def values(self, rows: np.ndarray) -> np.ndarray:
        low, high = (x.values(rows) if isinstance(x, Split) else x for x in (self.low, self.high))
        return np.where(rows[:, self.feature] <= self.limit, low, high)


def _grow(rows: np.ndarray, slope: np.ndarray, bend: np.ndarray, depth: int, rate: float) -> Split | float:
    """The tree that lowers the logistic loss most, by its first and second derivatives."""
    leaf = float(rate * slope.sum() / (bend.sum() + 1))
    best = (slope.sum() ** 2 / (bend.sum() + 1) + 1e-6, None)
    if depth:
        for feature in range(rows.shape[1]):
            for limit in np.unique(rows[:, feature])[:-1]:
                low = rows[:, feature] <= limit
                gain = sum(slope[x].sum() ** 2 / (bend[x].sum() + 1) for x in (low, ~low))
                best = max(best, (gain, (feature, float(limit))), key=lambda b: b[0])
    if best[1] is None:
        return leaf
    feature, limit = best[1]
    low = rows[:, feature] <= limit
    return Split(
        feature,
        limit,
        _grow(rows[low], slope[low], bend[low], depth - 1, rate),
        _grow(rows[~low], slope[~low], bend[~low], depth - 1, rate),
    )


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 25, depth: int = 3, rate: float = 0.3) -> list[Split]:
    """Boosted trees for 0/1 labels; ``rows`` has one column per feature."""
    odds, found = np.zeros(len(rows)), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        tree = _grow(rows, labels - chance, chance * (1 - chance), depth, rate)
        if isinstance(tree, Split):
            found.append(tree)
            odds += tree.values(rows)
    return found


def log_odds(trees: list[Split], rows: np.ndarray) -> np.ndarray:
    """The trees' verdict on each row."""
    return sum((tree.values(rows) for tree in trees), np.zeros(len(rows)))


def log_odds_column(trees: list[Split], features: Mapping[str, Column] | list[Column]) -> Column:
    """The trees' verdict as an expression over feature columns, in the order used for fitting."""
    ordered = list(features.values()) if isinstance(features, Mapping) else features
    return sum((tree.column(ordered) for tree in trees), F.lit(0.0))
