"""Feature selection queries for raw columns and derived features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.reports import studies
from tillwatch.runtime import new_shared_path
from tillwatch.schema import AMOUNT, LABEL
from tillwatch.sources.tables import TRAIN, read_table, write_table


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations to identify redundant numeric columns."""
    return studies.pearson_matrix(read_table(spark, data_dir, TRAIN))


def top_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten columns by absolute Pearson correlation for each target (amount and fraud)."""
    return studies.strongest_correlations(read_table(spark, data_dir, TRAIN))


def rank_amount_features(
    spark: SparkSession,
    data_dir: str,
    target: str = AMOUNT,
    method: str = "spearman",
    top_k: int | None = None,
) -> DataFrame:
    """Rank numeric columns and candidate features by correlation with the amount."""
    return studies.amount_study(
        read_table(spark, data_dir, TRAIN), target, method, top_k
    )


def rank_fraud_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = LABEL,
    method: str = "spearman",
) -> DataFrame:
    """Rank card behaviour features and amount scores by correlation with the fraud label.

    Also writes the feature values to the `behavioural_features` table.
    """
    study = studies.fraud_study(read_table(spark, data_dir, TRAIN), target, method)
    write_table(
        study.features,
        output_dir or new_shared_path(spark, "fraud-study"),
        "behavioural_features",
    )
    return study.ranking


def correlation_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen features for linear models by correlation with each target."""
    return studies.linear_screen(read_table(spark, data_dir, TRAIN))


def mutual_information_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen features for tree models by mutual information with each target."""
    return studies.tree_screen(read_table(spark, data_dir, TRAIN))


def prune_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which raw columns to keep or drop and why; write retained columns to the `pruned` table."""
    result = studies.prune_columns(read_table(spark, data_dir, TRAIN))
    write_table(result.table, output_dir or new_shared_path(spark, "pruning"), "pruned")
    return result.verdicts
