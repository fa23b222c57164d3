"""Queries that correct the fraud class imbalance in the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.balance import oversample, with_balanced_weights
from tillwatch.schema import KEY, LABEL
from tillwatch.sources.tables import TRAIN, read_table


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each labelled row so that the fraud and legitimate classes have equal total weight."""
    weighted_df = with_balanced_weights(read_table(spark, data_dir, TRAIN), LABEL)
    return weighted_df.select(KEY, LABEL, "weight")


def oversample_fraud(
    spark: SparkSession, data_dir: str, ratio: float = 1.0
) -> DataFrame:
    """Return the labelled rows with fraud oversampled to about `ratio` times the legitimate count."""
    return oversample(read_table(spark, data_dir, TRAIN), LABEL, ratio)
