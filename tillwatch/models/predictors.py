"""Predictors that fit a feature pipeline and a model together and apply them to raw transactions."""

from __future__ import annotations

import logging
from dataclasses import replace
from typing import ClassVar, Self

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expm1, lit, log1p, stddev_samp

from tillwatch.functions.numbers import clip, finite, flag, null_to_zero
from tillwatch.models import presets
from tillwatch.models.learners import (
    Learner,
    get_feature_importances,
    set_prediction_col,
)
from tillwatch.models.tasks import (
    AMOUNT_TASK,
    FRAUD_TASK,
    SIMILARITY_KEYS,
    LABEL_COL,
    TrainingSet,
    Task,
)
from tillwatch.operators.outliers import Z_THRESHOLD
from tillwatch.operators.repair import repair_estimates
from tillwatch.runtime import run_concurrently, materialize
from tillwatch.schema import AMOUNT, KEY, LABEL

log = logging.getLogger(__name__)

MIN_AMOUNT = 1.0
DEFAULT_THRESHOLD = 0.5


class NotTrainedError(RuntimeError):
    """Raised when a predictor is used before `train` or `load`."""


def positive_probability() -> Column:
    """Return the positive class probability from a classifier's output."""
    return vector_to_array(col("probability"))[1]


class Predictor:
    """Fits a feature pipeline and a model on training data, then applies both to new data without refitting."""

    task: ClassVar[Task]
    default_learner: ClassVar[Learner]

    def __init__(self, learner: Learner | None = None):
        self.learner = learner or self.default_learner
        self._pipeline: PipelineModel | None = None

    @property
    def pipeline(self) -> PipelineModel:
        """The fitted pipeline, from raw transactions to model output."""
        if self._pipeline is None:
            raise NotTrainedError(f"Train or load the {self.task.name} model first")
        return self._pipeline

    def train(self, train_df: DataFrame) -> Self:
        """Train on all rows with a valid target."""
        training_set = TrainingSet.prepare(self.task, train_df)
        self._pipeline = PipelineModel(
            [*training_set.featurizer.stages, *self._fit(training_set.table).stages]
        )
        log.info("Trained the %s model: %s", self.task.name, self.learner)
        return self

    def importances(self) -> dict[str, float]:
        """Return the feature importances of a tree model."""
        return get_feature_importances(self.task, self.pipeline)

    def save(self, path: str) -> None:
        """Save the statistics, vocabularies, feature order and model to a new directory."""
        self.pipeline.save(path)

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a trained predictor written by `save`."""
        predictor = cls()
        predictor._pipeline = PipelineModel.load(path)
        return predictor

    def _fit(self, train_df: DataFrame) -> PipelineModel:
        return self.learner.fit(self.task, train_df)


class FraudDetector(Predictor):
    """Classifies transactions as fraudulent or legitimate."""

    task = FRAUD_TASK
    default_learner = presets.FRAUD_BOOSTING

    def predict(self, df: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
        """Return each row's key, `fraud_probability` and predicted label, which is 1 above the threshold."""
        probability = col("fraud_probability")
        scored_df = self.pipeline.transform(df).select(
            KEY, positive_probability().alias("fraud_probability")
        )
        return scored_df.withColumn(LABEL, flag(probability > threshold))


class AmountPredictor(Predictor):
    """Predicts transaction amounts."""

    task = AMOUNT_TASK
    default_learner = presets.AMOUNT_BOOSTING

    def predict(self, df: DataFrame, repair: bool = True) -> DataFrame:
        """Return each row's key and predicted amount, clipped to at least `MIN_AMOUNT`.

        With `repair`, non-positive predictions are first replaced with the mean prediction of the
        most similar rows. Without it, each row is predicted independently.
        """
        scored_df = self.pipeline.transform(df).withColumn(
            AMOUNT, null_to_zero(finite("prediction"))
        )
        if not repair:
            return scored_df.select(
                KEY, clip(col(AMOUNT), low=MIN_AMOUNT).alias(AMOUNT)
            )
        materialized_df = materialize(scored_df.select(KEY, *SIMILARITY_KEYS, AMOUNT))
        return repair_estimates(
            materialized_df, AMOUNT, SIMILARITY_KEYS, floor=MIN_AMOUNT
        ).select(KEY, AMOUNT)


class LogAmountPredictor(Predictor):
    """Predicts ln(1 + amount) to keep the long tail from dominating. Refunds are excluded from training."""

    task = AMOUNT_TASK
    default_learner = presets.AMOUNT_BOOSTING

    def predict(self, df: DataFrame) -> DataFrame:
        """Return each row's key, predicted `log_amt` and back-transformed amount (at least `MIN_AMOUNT`)."""
        scored_df = self.pipeline.transform(df).select(
            KEY, col("prediction").alias("log_amt")
        )
        return scored_df.withColumn(AMOUNT, clip(expm1("log_amt"), low=MIN_AMOUNT))

    def _fit(self, train_df: DataFrame) -> PipelineModel:
        return super()._fit(
            train_df.filter(col(LABEL_COL) >= 0).withColumn(LABEL_COL, log1p(LABEL_COL))
        )


class TwoStagePredictor(Predictor):
    """Blends a regressor for inlier amounts with one for outliers far above the mean.

    A random forest predicts the probability that a row is an outlier. Weighting the two predictions
    by that probability gives the expected amount.
    """

    task = AMOUNT_TASK
    default_learner = presets.AMOUNT_BOOSTING

    def predict(self, df: DataFrame) -> DataFrame:
        """Return each row's key, `outlier_weight` and blended amount, clipped to at least `MIN_AMOUNT`."""
        weight = col("outlier_weight")
        blended_amount = (1 - weight) * col("ordinary") + weight * col("outlying")
        scored_df = self.pipeline.transform(df)
        if "probability" in scored_df.columns:
            scored_df = scored_df.withColumn("outlier_weight", positive_probability())
        else:
            scored_df = scored_df.withColumns(
                {"outlier_weight": lit(0.0), "outlying": lit(0.0)}
            )
        return scored_df.select(
            KEY, weight, clip(blended_amount, low=MIN_AMOUNT).alias(AMOUNT)
        )

    def _fit(self, train_df: DataFrame) -> PipelineModel:
        outlier_threshold = train_df.agg(
            avg(LABEL_COL) + Z_THRESHOLD * stddev_samp(LABEL_COL)
        ).first()[0]
        outlier_flag = flag(col(LABEL_COL) > lit(outlier_threshold))
        inliers_df, outliers_df = (
            train_df.filter(outlier_flag == value) for value in (0, 1)
        )
        if outliers_df.isEmpty() or inliers_df.isEmpty():
            return set_prediction_col("ordinary", self.learner.fit(self.task, train_df))
        classifier_train_df = train_df.withColumn(
            LABEL_COL, outlier_flag.cast("double")
        )
        stages = run_concurrently(
            train_df.sparkSession,
            lambda: set_prediction_col(
                "ordinary", self.learner.fit(self.task, inliers_df)
            ),
            lambda: set_prediction_col(
                "outlying", self.learner.fit(self.task, outliers_df)
            ),
            lambda: presets.OUTLIER_CLASSIFIER.fit(
                replace(self.task, classifies=True), classifier_train_df
            ),
        )
        return PipelineModel(stages)
