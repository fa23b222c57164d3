"""Gradient-boosted trees compiled to a single SQL expression.

The expression scores each span within its own row, so spans never need to be regrouped.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillwatch.llm.attention import sigmoid


@dataclass(frozen=True)
class BoostedTrees:
    """Newton boosting with log loss.

    `penalty` is the L2 regularization on leaf values. A split's gain must exceed `min_gain`.
    """

    trees: int = 30
    depth: int = 5
    rate: float = 0.4
    penalty: float = 1.0
    min_gain: float = 1.0

    def margin_sql(self, features: np.ndarray, labels: np.ndarray) -> str:
        """Fit on a bounded sample and return SQL for the log odds of label 1 given a feature array `x`."""
        margins, tree_exprs = np.zeros(len(labels)), []

        def grow_tree(rows: np.ndarray, remaining_depth: int) -> str:
            probabilities = sigmoid(margins[rows])
            residuals = labels[rows] - probabilities
            hessians = probabilities * (1 - probabilities)
            if remaining_depth and (
                split := self._best_split(features[rows], residuals, hessians)
            ):
                feature, threshold = split
                left_mask = features[rows, feature] <= threshold
                left = grow_tree(rows[left_mask], remaining_depth - 1)
                right = grow_tree(rows[~left_mask], remaining_depth - 1)
                return f"if(x[{feature}] <= {threshold}D, {left}, {right})"
            leaf_value = self.rate * residuals.sum() / (hessians.sum() + self.penalty)
            margins[rows] += leaf_value
            return f"{leaf_value}D"

        for _ in range(self.trees):
            tree_exprs.append(grow_tree(np.arange(len(labels)), self.depth))
        return " + ".join(tree_exprs)

    def _best_split(
        self, features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
    ) -> tuple[int, float] | None:
        """Return the feature and threshold with the highest gain, or None if no gain exceeds `min_gain`."""
        if len(features) < 2:
            return None

        def leaf_score(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
            return residual_sum**2 / (hessian_sum + self.penalty)

        order = np.argsort(features, axis=0, kind="stable")
        values = np.take_along_axis(features, order, axis=0)
        cum_res = residuals[order].cumsum(axis=0)
        cum_hess = hessians[order].cumsum(axis=0)
        gains = (
            leaf_score(cum_res, cum_hess)
            + leaf_score(cum_res[-1] - cum_res, cum_hess[-1] - cum_hess)
            - leaf_score(cum_res[-1], cum_hess[-1])
        )
        gains = np.where(values[1:] > values[:-1], gains[:-1], 0)
        split_index, feature = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (feature, values[split_index : split_index + 2, feature].mean())
            if gains.max() > self.min_gain
            else None
        )
