"""Hyperparameter presets.

Each level of each tree requires one pass over the training data, so the defaults stop at the sizes
where held-out scores plateau. The `LONG_*` presets are much larger.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from tillwatch.models.learners import (
    GradientBoostingLearner,
    RandomForestLearner,
    LinearLearner,
)

AMOUNT_BOOSTING = GradientBoostingLearner(trees=15, depth=4, rate=0.3)
FRAUD_BOOSTING = GradientBoostingLearner(
    trees=20, depth=6, rate=0.5, feature_share=0.5, min_leaf_rows=10, bins=128
)
AMOUNT_FOREST = RandomForestLearner(trees=100, depth=8, min_leaf_rows=5)
FRAUD_FOREST = RandomForestLearner(
    trees=100, depth=30, row_share=0.75, min_leaf_rows=5, balanced=True
)
OUTLIER_CLASSIFIER = RandomForestLearner(trees=20, depth=7, min_leaf_rows=20)
LINEAR = LinearLearner()

# For searches of up to 1,000 trees at a low learning rate, where shallow trees are sufficient.
SLOW_AMOUNT_BOOSTING = GradientBoostingLearner(
    trees=1000, depth=3, rate=0.03, row_share=0.5, feature_share=0.5, bins=32
)
SLOW_FRAUD_BOOSTING = replace(
    FRAUD_BOOSTING, trees=1000, depth=2, rate=0.05, row_share=0.5, feature_share=0.3
)

# To avoid overfitting, deep trees need a split penalty and, for noisy amounts, large leaves.
LONG_AMOUNT_BOOSTING = GradientBoostingLearner(
    trees=250, depth=12, rate=0.0125, min_leaf_rows=100, bins=32, penalty=2.0
)
LONG_FRAUD_BOOSTING = GradientBoostingLearner(
    trees=600, depth=12, rate=0.03, feature_share=0.5, min_leaf_rows=10, penalty=2.0
)
LONG_AMOUNT_FOREST = RandomForestLearner(trees=500, depth=25, min_leaf_rows=20, bins=32)
LONG_FRAUD_FOREST = RandomForestLearner(
    trees=600, depth=30, row_share=0.75, min_leaf_rows=5, balanced=True
)

# Full-size configurations for model comparison.
AMOUNT_COMPARISON_LEARNERS = {
    "boost_long": replace(LONG_AMOUNT_BOOSTING, trees=500, rate=0.03),
    "boost_final": LONG_AMOUNT_BOOSTING,
    "boost_quick": replace(LONG_AMOUNT_BOOSTING, trees=400, rate=0.08),
    "forest": LONG_AMOUNT_FOREST,
}
FRAUD_COMPARISON_LEARNERS = {
    "boost_shallow": replace(LONG_FRAUD_BOOSTING, trees=450, depth=10, rate=0.05),
    "boost_deep": replace(LONG_FRAUD_BOOSTING, trees=400),
    "boost_balanced": replace(
        LONG_FRAUD_BOOSTING, trees=500, depth=11, rate=0.06, balanced=True
    ),
    "forest": LONG_FRAUD_FOREST,
}

# Cross-validation candidates, given as overrides of a shared base configuration.
AMOUNT_GRID = {
    "low": {"rate": 0.005, "depth": 8, "row_share": 0.6},
    "middle": {"rate": 0.01, "depth": 10, "row_share": 0.85},
    "high": {"rate": 0.03, "depth": 12, "row_share": 1.0},
    "final": {"rate": 0.0125, "depth": 12, "row_share": 0.85},
}
FRAUD_GRID = {
    "low": {"rate": 0.01, "depth": 8},
    "middle": {"rate": 0.03, "depth": 10},
    "high": {"rate": 0.05, "depth": 12},
    "final": {"rate": 0.03, "depth": 12},
}

AMOUNT_LEARNING_RATES = {"low": 0.005, "middle": 0.01, "high": 0.03}
FRAUD_LEARNING_RATES = {"low": 0.01, "middle": 0.03, "high": 0.05}
AMOUNT_PENALTIES = {"none": 0.0, "low": 0.5, "middle": 1.0, "high": 2.0}
FRAUD_PENALTIES = {"none": 0.0, "low": 1.0, "middle": 2.0, "high": 3.0}


def build_amount_candidates(n_trees: int = 30) -> dict[str, GradientBoostingLearner]:
    """Build a learner with `n_trees` trees for each entry in `AMOUNT_GRID`."""
    base_config = replace(LONG_AMOUNT_BOOSTING, trees=n_trees)
    return {
        name: replace(base_config, **overrides)
        for name, overrides in AMOUNT_GRID.items()
    }


def build_fraud_candidates(n_trees: int = 30) -> dict[str, GradientBoostingLearner]:
    """Build a learner with `n_trees` trees for each entry in `FRAUD_GRID`."""
    base_config = replace(LONG_FRAUD_BOOSTING, trees=n_trees)
    return {
        name: replace(base_config, **overrides)
        for name, overrides in FRAUD_GRID.items()
    }


def build_param_sweep(
    base_config: GradientBoostingLearner, param_name: str, values: Mapping[str, float]
) -> dict[str, GradientBoostingLearner]:
    """Build named candidates that vary a single hyperparameter."""
    return {
        name: replace(base_config, **{param_name: value})
        for name, value in values.items()
    }
