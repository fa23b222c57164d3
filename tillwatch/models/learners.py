"""Model configurations. Fitting one returns a `PipelineModel` that takes the feature vector as input."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame

from tillwatch.models.memory import MemoryBudget, get_training_memory_bytes
from tillwatch.models.tasks import LABEL_COL, Task, compute_label_stats
from tillwatch.models.vectors import SCALED_FEATURES_COL, Standardizer
from tillwatch.operators.balance import with_balanced_weights
from tillwatch.runtime import compute_aggregate

PENALTY_DESCRIPTION = (
    "a split must lower its node's mean squared residual by at least the penalty"
)
PENALTY_UNIT = "thousandths of the variance of the training targets"

_BINARY_ATTR_METADATA = {"ml_attr": {"type": "binary"}}

# Object overhead per row cached by MLlib, including the recent predictions and errors kept by boosting.
_ROW_OBJECT_BYTES = 230
_INT_BYTES, _DOUBLE_BYTES = 4, 8

# Trees up to this depth are cheap to send to every task and fast to traverse.
_SHALLOW_DEPTH_THRESHOLD = 10
# Number of passes for which MLlib retains cached node IDs.
_NODE_COPIES = 3

_cache_budget = MemoryBudget()


@dataclass(frozen=True, kw_only=True)
class Learner(ABC):
    """Hyperparameters for one model type. With `balanced`, both classes have equal total weight."""

    balanced: bool = False

    def fit(self, task: Task, train_df: DataFrame) -> PipelineModel:
        """Train on a DataFrame with `FEATURES_COL` and `LABEL_COL`."""
        return self.timed_fit(task, train_df)[0]

    def timed_fit(self, task: Task, train_df: DataFrame) -> tuple[PipelineModel, float]:
        """Wait for enough memory, then return the fitted model and its training time in seconds.

        The wait is not timed. Each model caches its own copy of the rows. With too many concurrent
        fits, the copies spill to disk and have to be deserialized on every pass.
        """
        with _cache_budget.taking(
            train_df.sparkSession, self._cached_bytes(task, train_df)
        ):
            start_time = time.monotonic()
            return self._fit(task, train_df), time.monotonic() - start_time

    def _cached_bytes(self, task: Task, train_df: DataFrame) -> int:
        return (
            compute_aggregate(train_df, "count(*)") * _DOUBLE_BYTES * len(task.features)
        )

    def _fit(self, task: Task, train_df: DataFrame) -> PipelineModel:
        estimator = self._estimator(task, train_df)
        if self.balanced:
            train_df = with_balanced_weights(
                train_df, LABEL_COL, compute_label_stats(train_df).sizes
            )
            estimator.setWeightCol("weight")
        return Pipeline(stages=[*self._preparation(train_df), estimator]).fit(
            self._declared(task, train_df)
        )

    def _declared(self, task: Task, train_df: DataFrame) -> DataFrame:
        return train_df

    def _preparation(self, train_df: DataFrame) -> list[Transformer]:
        return []

    @abstractmethod
    def _estimator(self, task: Task, train_df: DataFrame) -> Estimator:
        """Build the MLlib estimator with these hyperparameters."""


@dataclass(frozen=True, kw_only=True)
class TreeLearner(Learner):
    """Base class for tree ensembles. `bins` is the number of candidate splits per feature."""

    trees: int
    depth: int
    row_share: float
    min_leaf_rows: int
    bins: int = 64
    seed: int = 42

    def scaled(self, trees_factor: float, depth_factor: float) -> Self:
        """Return a copy with the tree count and depth multiplied by the given factors."""
        return replace(
            self,
            trees=max(1, round(self.trees * trees_factor)),
            depth=max(1, round(self.depth * depth_factor)),
        )

    def _cached_bytes(self, task: Task, train_df: DataFrame) -> int:
        return compute_aggregate(train_df, "count(*)") * self._row_bytes(task)

    def _row_bytes(self, task: Task) -> int:
        return _ROW_OBJECT_BYTES + _INT_BYTES * len(task.features)

    def _declared(self, task: Task, train_df: DataFrame) -> DataFrame:
        """Mark classification labels as binary in the metadata, since the data may contain only one class."""
        return (
            train_df.withMetadata(LABEL_COL, _BINARY_ATTR_METADATA)
            if task.classifies
            else train_df
        )

    def _tree_params(self) -> dict[str, float]:
        return {
            "maxDepth": self.depth,
            "subsamplingRate": self.row_share,
            "minInstancesPerNode": self.min_leaf_rows,
            "maxBins": self.bins,
            "seed": self.seed,
        }


@dataclass(frozen=True, kw_only=True)
class GradientBoostingLearner(TreeLearner):
    """Gradient-boosted trees, with squared loss for regression and log loss for classification.

    `penalty` sets the minimum gain for a split; see `PENALTY_DESCRIPTION` and `PENALTY_UNIT`.
    """

    rate: float
    row_share: float = 0.85
    feature_share: float = 0.85
    min_leaf_rows: int = 20
    penalty: float = 0.0

    def _estimator(self, task: Task, train_df: DataFrame) -> Estimator:
        estimator_cls = GBTClassifier if task.classifies else GBTRegressor
        return estimator_cls(
            maxIter=self.trees,
            stepSize=self.rate,
            featureSubsetStrategy=str(float(self.feature_share)),
            minInfoGain=self._least_gain(task, train_df),
            **self._tree_params(),
        )

    def _least_gain(self, task: Task, train_df: DataFrame) -> float:
        if not self.penalty:
            return 0.0
        # MLlib encodes the two classes as -1 and 1.
        scale = 2 if task.classifies else 1
        return self.penalty / 1000 * scale**2 * compute_label_stats(train_df).variance


@dataclass(frozen=True, kw_only=True)
class RandomForestLearner(TreeLearner):
    """A random forest that considers sqrt(n_features) features at each split.

    When memory allows, deep forests cache each row's node ID in every tree. Otherwise each pass
    sends all trees to every task and traverses them from the root. Both produce the same trees.
    """

    row_share: float = 0.8
    min_leaf_rows: int = 2

    def _row_bytes(self, task: Task) -> int:
        return super()._row_bytes(task) + _INT_BYTES * self.trees

    def _cached_bytes(self, task: Task, train_df: DataFrame) -> int:
        return super()._cached_bytes(task, train_df) + self._node_bytes(task, train_df)

    def _node_bytes(self, task: Task, train_df: DataFrame) -> int:
        """Estimate the node ID cache size; return 0 if the trees are too shallow to benefit or it won't fit."""
        if self.depth <= _SHALLOW_DEPTH_THRESHOLD:
            return 0
        n_rows = compute_aggregate(train_df, "count(*)")
        cache_bytes = n_rows * _NODE_COPIES * _INT_BYTES * self.trees
        return (
            cache_bytes
            if cache_bytes + n_rows * self._row_bytes(task)
            <= get_training_memory_bytes(train_df.sparkSession)
            else 0
        )

    def _estimator(self, task: Task, train_df: DataFrame) -> Estimator:
        estimator_cls = (
            RandomForestClassifier if task.classifies else RandomForestRegressor
        )
        cache_node_ids = self._node_bytes(task, train_df) > 0
        return estimator_cls(
            numTrees=self.trees,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=cache_node_ids,
            **self._tree_params(),
        )


@dataclass(frozen=True, kw_only=True)
class LinearLearner(Learner):
    """Linear or logistic regression on standardized features.

    Missing values are imputed with the training mean. The ridge `penalty` keeps the fit stable with
    constant or collinear features.
    """

    penalty: float = 1e-3
    iterations: int = 50

    def _preparation(self, train_df: DataFrame) -> list[Transformer]:
        return [Standardizer.of(train_df)]

    def _estimator(self, task: Task, train_df: DataFrame) -> Estimator:
        estimator_cls = LogisticRegression if task.classifies else LinearRegression
        return estimator_cls(
            featuresCol=SCALED_FEATURES_COL,
            regParam=self.penalty,
            maxIter=self.iterations,
        )


def get_feature_importances(task: Task, model: PipelineModel) -> dict[str, float]:
    """Return each feature's fraction of a tree model's total split gain."""
    return dict(
        zip(task.features, model.stages[-1].featureImportances.toArray().tolist())
    )


def compute_staged_losses(
    task: Task, model: PipelineModel, df: DataFrame
) -> list[float]:
    """Compute the mean squared error or log loss on `df` after each boosting iteration."""
    gbt_model = model.stages[-1]
    if task.classifies:
        # MLlib reports the deviance, which is twice the log loss.
        return [deviance / 2 for deviance in gbt_model.evaluateEachIteration(df)]
    return list(gbt_model.evaluateEachIteration(df, "squared"))


def set_prediction_col(column: str, model: PipelineModel) -> PipelineModel:
    """Set a regression model's prediction column so that it can be chained with other models."""
    model.stages[-1].setPredictionCol(column)
    return model
