"""Gradient-boosted trees over binary features (Friedman, 2001), trained on aggregated counts and scored in SQL.

Spark aggregates the training candidates into positive and negative counts per distinct feature set. These counts
are sufficient statistics for the logistic loss.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

NUM_TREES = 40
MAX_DEPTH = 4
LEARNING_RATE = 0.4
L2_REGULARIZATION = 1.0
MIN_SPLIT_GAIN = 0.05


class Split(NamedTuple):
    feature: int
    without: Tree
    with_it: Tree


Tree = Split | float


class FeatureSetCounts(NamedTuple):
    """Distinct feature bitmasks with their counts of positive (PII) and negative candidates."""

    features: np.ndarray
    true: np.ndarray
    false: np.ndarray


def fit_trees(
    counts: FeatureSetCounts, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH
) -> list[Tree]:
    """Fit a boosted ensemble in which each tree takes a Newton step on the residuals of the previous trees."""
    feature_matrix = (counts.features[:, None] >> np.arange(63)) & 1
    trees: list[Tree] = []
    margins = np.zeros(len(feature_matrix))
    for _ in range(num_trees):
        probs = sigmoid(margins)
        totals = counts.true + counts.false
        trees.append(
            _grow_tree(
                feature_matrix,
                counts.true - totals * probs,
                totals * probs * (1 - probs),
                max_depth,
            )
        )
        margins += predict_margins(trees[-1:], counts.features)
    return trees


def predict_margins(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    def predict_tree(tree: Tree) -> np.ndarray | float:
        if not isinstance(tree, Split):
            return tree
        return np.where(
            (features >> tree.feature) & 1,
            predict_tree(tree.with_it),
            predict_tree(tree.without),
        )

    return sum(map(predict_tree, trees), np.zeros(len(features)))


def build_margin_sql(trees: Sequence[Tree], features: str) -> str:
    """Build the SQL equivalent of ``predict_margins``, where ``features`` is a SQL expression for the bitmask."""

    def tree_to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree!r}D"
        return f"IF({features} & {1 << tree.feature}L = 0L, {tree_to_sql(tree.without)}, {tree_to_sql(tree.with_it)})"

    return f"aggregate(array({', '.join(map(tree_to_sql, trees))}), 0D, (total, leaf) -> total + leaf)"


def fit_calibration(
    margins: np.ndarray, counts: FeatureSetCounts
) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds (Platt, 1999)."""
    totals = counts.true + counts.false
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    smoothed_targets = counts.true * (
        1 - 1 / (counts.true.sum() + 2)
    ) + counts.false / (counts.false.sum() + 2)
    prior_coefs = np.array([1.0, 0.0])
    coefs = prior_coefs.copy()
    for _ in range(100):
        probs = sigmoid(design_matrix @ coefs)
        hessian = (
            design_matrix.T * totals * probs * (1 - probs)
        ) @ design_matrix + np.eye(2)
        step = np.linalg.solve(
            hessian,
            design_matrix.T @ (smoothed_targets - totals * probs)
            - (coefs - prior_coefs),
        )
        coefs += step / max(1, 10 * np.abs(step).max())
    return float(coefs[0]), float(coefs[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _grow_tree(
    feature_matrix: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
) -> Tree:
    total_residual = residuals.sum()
    total_hessian = hessians.sum()
    right_residual = residuals @ feature_matrix
    right_hessian = hessians @ feature_matrix
    gains = right_residual**2 / (right_hessian + L2_REGULARIZATION) + (
        total_residual - right_residual
    ) ** 2 / (total_hessian - right_hessian + L2_REGULARIZATION)
    best_feature = int(gains.argmax())
    if (
        not max_depth
        or gains[best_feature] - total_residual**2 / (total_hessian + L2_REGULARIZATION)
        < MIN_SPLIT_GAIN
    ):
        return round(
            float(LEARNING_RATE * total_residual / (total_hessian + L2_REGULARIZATION)),
            6,
        )
    child_masks = (
        feature_matrix[:, best_feature] == 0,
        feature_matrix[:, best_feature] == 1,
    )
    return Split(
        best_feature,
        *(
            _grow_tree(
                feature_matrix[mask], residuals[mask], hessians[mask], max_depth - 1
            )
            for mask in child_masks
        ),
    )
