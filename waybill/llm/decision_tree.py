"""A small decision tree classifier, fitted using Gini impurity and evaluated as a native Spark expression."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Split:
    """An internal node that routes rows with ``feature <= threshold`` to ``low``. Leaves are boolean predictions."""

    feature: str
    threshold: float
    low: Split | bool
    high: Split | bool


Tree = Split | bool


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    depth: int = 12,
    min_leaf_rows: int = 8,
) -> Tree:
    """Fit a tree to boolean ``labels``, with maximum depth ``depth`` and at least ``min_leaf_rows`` rows per leaf."""
    majority = bool(2 * labels.sum() > len(labels))
    if depth == 0 or labels.all() or not labels.any():
        return majority
    splits = {
        name: split
        for name, values in features.items()
        if (split := _find_best_split(values, labels, min_leaf_rows))
    }
    if not splits:
        return majority
    best_feature = min(splits, key=lambda feature: splits[feature][0])
    is_low = features[best_feature] <= splits[best_feature][1]
    low, high = (
        fit_tree(
            {feature: values[mask] for feature, values in features.items()},
            labels[mask],
            depth - 1,
            min_leaf_rows,
        )
        for mask in (is_low, ~is_low)
    )
    return (
        low if low == high else Split(best_feature, splits[best_feature][1], low, high)
    )


def predict(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Return the tree's prediction as a column expression."""
    if isinstance(tree, bool):
        return lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return when(is_low, predict(tree.low, features)).otherwise(
        predict(tree.high, features)
    )


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf_rows: int
) -> tuple[float, float] | None:
    """Return ``(impurity, threshold)`` for the lowest-impurity split on ``values``, or None if no split is valid."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    positives_low = np.cumsum(labels[order])[:-1]
    n_low = np.arange(1, len(values))
    n_high = len(values) - n_low
    positives_high = labels.sum() - positives_low
    impurity = positives_low * (1 - positives_low / n_low) + positives_high * (
        1 - positives_high / n_high
    )
    candidates = np.flatnonzero(
        (values[:-1] < values[1:]) & (np.minimum(n_low, n_high) >= min_leaf_rows)
    )
    if not len(candidates):
        return None
    best = candidates[np.argmin(impurity[candidates])]
    return float(impurity[best]), float(values[best] + values[best + 1]) / 2
