"""Small gradient-boosted trees for binary classification, fitted on a bounded sample and scored in Spark SQL."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """An internal tree node. Leaves are represented as plain floats."""

    feature: int
    threshold: float
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _grow_tree(
    features: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    """Grow one tree by exact greedy splits on the second-order gain (Chen and Guestrin, 2016), with L2 penalty 1."""
    total_g, total_h = gradient.sum(), hessian.sum()
    best_gain, best_split = 1e-6, None
    for feature in range(features.shape[1] if depth else 0):
        values, bins = np.unique(features[:, feature], return_inverse=True)
        g, h = (
            np.cumsum(np.bincount(bins, weights))[:-1]
            for weights in (gradient, hessian)
        )
        gains = (
            g**2 / (h + 1)
            + (total_g - g) ** 2 / (total_h - h + 1)
            - total_g**2 / (total_h + 1)
        )
        if len(gains) and gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (
                feature,
                float(values[gains.argmax() : gains.argmax() + 2].mean()),
            )
    if best_split is None:
        return float(-learning_rate * total_g / (total_h + 1))
    low_mask = features[:, best_split[0]] <= best_split[1]
    return Split(
        *best_split,
        *(
            _grow_tree(
                features[mask], gradient[mask], hessian[mask], depth - 1, learning_rate
            )
            for mask in (low_mask, ~low_mask)
        ),
    )


def _predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    low_mask = features[:, tree.feature] <= tree.threshold
    return np.where(
        low_mask, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def predict_margins(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    return sum(
        (_predict_tree(tree, features) for tree in trees), np.zeros(len(features))
    )


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 30,
    max_depth: int = 4,
    learning_rate: float = 0.4,
) -> list:
    trees, margins = [], np.zeros(len(labels))
    for _ in range(num_trees):
        probs = sigmoid(margins)
        trees.append(
            _grow_tree(
                features, probs - labels, probs * (1 - probs), max_depth, learning_rate
            )
        )
        margins += _predict_tree(trees[-1], features)
    return trees


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999) of margins to probabilities by Newton's method; return (slope, intercept)."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(design_matrix @ coefs)
        hessian = (
            design_matrix.T * probs * (1 - probs)
        ) @ design_matrix + 1e-3 * np.eye(2)
        coefs -= np.linalg.solve(hessian, design_matrix.T @ (probs - targets))
    return float(coefs[0]), float(coefs[1])


def margin_sql(trees: Sequence[Tree], features_col: str) -> str:
    """Return a Spark SQL expression that sums the tree predictions for a feature array column."""

    def tree_to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree!r}D"
        return f"IF({features_col}[{tree.feature}] <= {tree.threshold!r}D, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"

    return " + ".join(["0D", *map(tree_to_sql, trees)])
