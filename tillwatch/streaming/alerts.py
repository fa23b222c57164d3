"""Streaming fraud scoring and outlier alerts, using models and statistics fitted on the training table."""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest

from tillwatch.features.scores import OUTLIER_FLAGS, with_amount_scores
from tillwatch.features.statistics import fit_amount_statistics
from tillwatch.models.learners import Learner
from tillwatch.models.predictors import FraudDetector
from tillwatch.operators.fitted import FittedStatistics
from tillwatch.schema import AMOUNT, FREE_TEXT_COLUMNS, KEY, LABEL
from tillwatch.sources.folders import (
    Folder,
    get_current_version,
    has_version,
    new_version,
)
from tillwatch.streaming.feed import FeedJob
from tillwatch.streaming.sinks import AppendTable

_PREDICTION_TYPES = {KEY: "string", "fraud_probability": "double", LABEL: "int"}
_ALERT_TYPES = {
    KEY: "string",
    **dict.fromkeys((AMOUNT, "amt_z", "amt_z_robust", "amt_z_cat"), "double"),
    **dict.fromkeys(OUTLIER_FLAGS, "int"),
}


class FraudScoring(FeedJob):
    """Appends a fraud probability and label per transaction, using the model saved in the job directory."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.detector = FraudDetector.load(
            get_current_version(self.folder.child("model")).path
        )
        self._labels = AppendTable(self.folder.child("labels"), _PREDICTION_TYPES)

    @classmethod
    def set_up(
        cls, train_df: DataFrame, job_dir: str, learner: Learner | None = None
    ) -> Self:
        """Create the job, first training and saving a model if `job_dir` has none."""
        spark = train_df.sparkSession
        store = Folder(spark, job_dir).child("model")
        if not has_version(store):
            with new_version(store) as version:
                FraudDetector(learner).train(train_df).save(version.path)
        return cls(spark, job_dir)

    def result(self) -> DataFrame:
        """Return the predictions for all transactions processed so far."""
        return self._labels.read()

    def _prepare(self, feed_df: DataFrame) -> DataFrame:
        return feed_df.drop(LABEL, *FREE_TEXT_COLUMNS)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._labels.add(self.detector.predict(batch_df), batch_id)


class OutlierAlerts(FeedJob):
    """Appends an alert for each amount that is an outlier by global, robust or per-category z-score."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.fitted = FittedStatistics.load(
            spark, get_current_version(self.folder.child("statistics")).path
        )
        self._alerts = AppendTable(self.folder.child("alerts"), _ALERT_TYPES)

    @classmethod
    def set_up(cls, train_df: DataFrame, job_dir: str) -> Self:
        """Create the job, first fitting and saving amount statistics if `job_dir` has none."""
        spark = train_df.sparkSession
        store = Folder(spark, job_dir).child("statistics")
        if not has_version(store):
            with new_version(store) as version:
                fit_amount_statistics(train_df, ["category"], medians=True).save(
                    spark, version.path
                )
        return cls(spark, job_dir)

    def result(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self._alerts.read()

    def _prepare(self, feed_df: DataFrame) -> DataFrame:
        return feed_df.select(KEY, AMOUNT, "category")

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = with_amount_scores(batch_df, self.fitted)
        self._alerts.add(scored_df.filter(greatest(*OUTLIER_FLAGS) == 1), batch_id)
