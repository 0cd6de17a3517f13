"""A small decision tree, fitted on a bounded in-memory table and evaluated as a SQL expression."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class Branch(NamedTuple):
    """A split node. Rows with ``feature <= threshold`` go to ``low``, and the rest to ``high``.

    Leaves are booleans.
    """

    feature: str
    threshold: float
    low: Branch | bool
    high: Branch | bool


Tree = Branch | bool

# Prune a subtree unless it avoids more than this many errors per split, compared with a leaf.
_MIN_SPLIT_GAIN = 4


def fit_tree(
    features: Mapping[str, np.ndarray], labels: np.ndarray, max_depth: int
) -> Tree:
    """Fit a tree by splitting greedily on Gini impurity, then prune. Ties go to the first feature."""
    return _grow_tree(features, labels, max_depth)[0]


def predict(tree: Tree, features: Mapping[str, Column]) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return F.when(is_low, predict(tree.low, features)).otherwise(
        predict(tree.high, features)
    )


def _grow_tree(
    features: Mapping[str, np.ndarray], labels: np.ndarray, max_depth: int
) -> tuple[Tree, int]:
    """Return a pruned tree and its cost: the misclassification count plus a penalty per split."""
    majority_label = bool(2 * labels.sum() > len(labels))
    leaf = majority_label, int((labels != majority_label).sum())
    if not max_depth or leaf[1] <= _MIN_SPLIT_GAIN:
        return leaf
    splits = {
        name: _find_best_split(values, labels) for name, values in features.items()
    }
    best_feature = min(splits, key=lambda name: splits[name][0])
    impurity, threshold = splits[best_feature]
    if impurity == np.inf:
        return leaf

    (low, low_cost), (high, high_cost) = (
        _grow_tree(
            {name: values[mask] for name, values in features.items()},
            labels[mask],
            max_depth - 1,
        )
        for mask in (
            features[best_feature] <= threshold,
            features[best_feature] > threshold,
        )
    )
    cost = low_cost + high_cost + _MIN_SPLIT_GAIN
    return (
        (Branch(best_feature, threshold, low, high), cost) if cost < leaf[1] else leaf
    )


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return np.inf, 0.0
    counts = np.cumsum(np.bincount(inverse))
    positives = np.cumsum(np.bincount(inverse, labels))
    sides = (counts[:-1], positives[:-1]), (
        counts[-1] - counts[:-1],
        positives[-1] - positives[:-1],
    )
    impurity = sum(
        num_positive * (1 - num_positive / num_rows) for num_rows, num_positive in sides
    )
    best_idx = int(np.argmin(impurity))
    return (
        round(float(impurity[best_idx]), 9),
        float(unique_values[best_idx] + unique_values[best_idx + 1]) / 2,
    )
