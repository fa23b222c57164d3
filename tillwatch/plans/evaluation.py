"""Queries that validate, repair and score the prediction files submitted for the test table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.reports import trials
from tillwatch.sources.tables import TEST, TRIAL_AMOUNTS, TRIAL_FLAGS, read_tables


def evaluate_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and score each trial's two prediction files, then check the acceptance thresholds."""
    return trials.evaluate(
        *read_tables(spark, data_dir, TRIAL_AMOUNTS, TRIAL_FLAGS, TEST)
    )


def validate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each file has exactly one valid row per test transaction and report violations."""
    return trials.validate_trials(
        *read_tables(spark, data_dir, TRIAL_AMOUNTS, TRIAL_FLAGS, TEST)
    )


def amount_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trials by the RMSE of their amount predictions."""
    return trials.amount_leaderboard(*read_tables(spark, data_dir, TRIAL_AMOUNTS, TEST))


def fraud_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trials by the macro F1 of their fraud predictions."""
    return trials.fraud_leaderboard(*read_tables(spark, data_dir, TRIAL_FLAGS, TEST))


def amount_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amount prediction errors by trial, category and month."""
    return trials.amount_error_breakdown(
        *read_tables(spark, data_dir, TRIAL_AMOUNTS, TEST)
    )


def repair_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each trial's non-positive amount predictions with its mean for similar transactions."""
    return trials.repair_amount_predictions(
        *read_tables(spark, data_dir, TRIAL_AMOUNTS, TEST)
    )
