"""Definitions of the amount and fraud prediction tasks, and training set preparation."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import when

from tillwatch.features.amount import AMOUNT_FEATURES, AmountFeatures
from tillwatch.features.fraud import FRAUD_FEATURES, FraudFeatures
from tillwatch.functions.numbers import finite
from tillwatch.models.vectors import FEATURES_COL, FeatureVector
from tillwatch.operators.balance import CLASSES
from tillwatch.runtime import (
    run_concurrently,
    compute_aggregate,
    cleanup_shuffles,
    materialize,
)
from tillwatch.schema import AMOUNT, KEY, LABEL, require_columns

LABEL_COL = "label"

# Columns used to match similar transactions when repairing a prediction, in priority order.
SIMILARITY_KEYS = ("category", "merchant", "state", "city", "job", "zip", "city_pop")

# The partition count grows to the base count, then increases only once partitions reach their maximum size.
_MIN_ROWS_PER_PARTITION = 12_500
_BASE_PARTITION_COUNT = 8
_MAX_ROWS_PER_PARTITION = 500_000


@dataclass(frozen=True)
class Task:
    """The target and features of a prediction task."""

    name: str
    target: str
    features: tuple[str, ...]
    feature_estimator: type[Estimator]
    classifies: bool

    @property
    def repair_keys(self) -> tuple[str, ...]:
        """The grouping columns used to repair predictions; empty for classification, which needs no repair."""
        return () if self.classifies else SIMILARITY_KEYS

    def with_truth(self, df: DataFrame) -> DataFrame:
        """Add the target as `LABEL_COL`, with invalid values set to null."""
        label = finite(self.target)
        return df.withColumn(
            LABEL_COL, when(label.isin(*CLASSES), label) if self.classifies else label
        )

    def usable(self, df: DataFrame) -> DataFrame:
        """Add `LABEL_COL` and keep only rows whose label is valid for training or evaluation."""
        return self.with_truth(df).dropna(subset=LABEL_COL)


AMOUNT_TASK = Task("amount", AMOUNT, AMOUNT_FEATURES, AmountFeatures, classifies=False)
FRAUD_TASK = Task("fraud", LABEL, FRAUD_FEATURES, FraudFeatures, classifies=True)


@dataclass(frozen=True)
class TrainingSet:
    """A materialized `table` of key, `FEATURES_COL` and `LABEL_COL`, and the fitted `featurizer` for new data."""

    featurizer: PipelineModel
    table: DataFrame

    @classmethod
    def prepare(cls, task: Task, train_df: DataFrame) -> TrainingSet:
        """Fit the task's feature estimator on all of `train_df` and featurize the rows with a valid target."""
        require_columns(train_df, [task.target], "The training table")
        valid_df = task.usable(train_df)
        feature_model, n_rows = run_concurrently(
            train_df.sparkSession,
            lambda: task.feature_estimator().fit(train_df),
            valid_df.count,
        )
        if not n_rows:
            raise ValueError(
                f"The training table has no row with a usable {task.target}"
            )
        assembler = FeatureVector.of(task.features)
        features_df = assembler.transform(
            feature_model.transform_training(valid_df)
        ).select(KEY, FEATURES_COL, LABEL_COL)
        return cls(
            PipelineModel([feature_model, assembler]),
            repartition_deterministically(features_df, n_rows),
        )


def compute_label_stats(df: DataFrame) -> Row:
    """Compute the `mean`, `variance` and class counts (`sizes`) of `LABEL_COL` in a single scan."""
    class_counts_sql = ", ".join(
        f"{value}, count_if({LABEL_COL} = {value})" for value in CLASSES
    )
    return compute_aggregate(
        df,
        f"struct(avg({LABEL_COL}) AS mean, var_pop({LABEL_COL}) AS variance, map({class_counts_sql}) AS sizes)",
    )


def repartition_deterministically(
    df: DataFrame, n_rows: int, key_cols: tuple[str, ...] = (KEY,)
) -> DataFrame:
    """Hash-partition, sort and materialize `df` so that row order depends only on `key_cols`.

    Trees sample rows by position, so this makes seeded training reproducible on any cluster and for
    any input partitioning. Each level of each tree requires one pass, so partitions are few and large.
    """
    n_partitions = max(
        min(_BASE_PARTITION_COUNT, math.ceil(n_rows / _MIN_ROWS_PER_PARTITION)),
        math.ceil(n_rows / _MAX_ROWS_PER_PARTITION),
    )
    sorted_df = df.repartition(n_partitions, *key_cols).sortWithinPartitions(*key_cols)
    materialized_df = materialize(sorted_df, n_rows)
    cleanup_shuffles(sorted_df)
    return materialized_df
