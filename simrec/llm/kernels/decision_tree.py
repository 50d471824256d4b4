"""A binary decision tree classifier for small datasets, trained using Gini impurity."""

from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """An internal node. Values at or under the threshold go ``below``; leaves are class labels."""

    feature: int
    threshold: float
    below: "Split | bool"
    above: "Split | bool"


Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf_size: int
) -> Tree:
    """Fit a tree up to ``max_depth`` splits deep, with at least ``min_leaf_size`` rows per leaf."""
    majority = bool(2 * labels.sum() > len(labels))
    if max_depth == 0 or (labels == majority).all():
        return majority
    splits = [_find_best_split(column, labels, min_leaf_size) for column in features.T]
    feature = min(range(len(splits)), key=lambda index: splits[index][0])
    impurity, threshold = splits[feature]
    if impurity == np.inf:
        return majority
    left_mask = features[:, feature] <= threshold
    left, right = (
        fit_tree(features[s], labels[s], max_depth - 1, min_leaf_size)
        for s in (left_mask, ~left_mask)
    )
    return left if left == right else Split(feature, threshold, left, right)


def classify(tree: Tree, row: tuple) -> bool:
    """Predict the label for one row of features."""
    while not isinstance(tree, bool):
        tree = tree.below if row[tree.feature] <= tree.threshold else tree.above
    return tree


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf_size: int
) -> tuple[float, float]:
    """Return the weighted impurity and threshold of the best split on one feature."""
    distinct, inverse = np.unique(values, return_inverse=True)
    left_sizes = np.bincount(inverse).cumsum()[:-1]
    left_positives = np.bincount(inverse, labels).cumsum()[:-1]
    sides = (left_sizes, left_positives), (
        len(labels) - left_sizes,
        labels.sum() - left_positives,
    )
    impurities = sum(positives * (size - positives) / size for size, positives in sides)
    candidates = np.flatnonzero(
        (left_sizes >= min_leaf_size) & (left_sizes <= len(labels) - min_leaf_size)
    )
    if not len(candidates):
        return np.inf, 0.0
    best_index = candidates[impurities[candidates].argmin()]
    return float(impurities[best_index]), float(
        distinct[best_index : best_index + 2].mean()
    )
