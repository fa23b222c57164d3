"""Queries that profile the training table and show how its values are distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import profile, sketches
from tillwatch.operators.binned_ranks import approx_spearman_matrix
from tillwatch.operators.drift import compute_drift
from tillwatch.reports import distributions
from tillwatch.runtime import materialize, new_shared_path
from tillwatch.schema import AMOUNT, CARD, KEY, numeric_columns
from tillwatch.sources.csv_files import write_csv
from tillwatch.sources.tables import TEST, TRAIN, read_table, read_tables

LOOKUP_KEYS = (CARD, "merchant", "category", "job", "city", "state")


def profile_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each column's type, sample value and counts, and write them to the `column_profile` CSV."""
    profile_df = materialize(profile.column_profile(read_table(spark, data_dir, TRAIN)))
    write_csv(
        profile_df, output_dir or new_shared_path(spark, "profile"), "column_profile"
    )
    return profile_df


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    return profile.describe(read_table(spark, data_dir, TRAIN))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values of each string column."""
    return profile.top_values(read_table(spark, data_dir, TRAIN))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions for each distinct card, merchant, category, job, city and state."""
    return profile.distinct_values(read_table(spark, data_dir, TRAIN), LOOKUP_KEYS)


def unseen_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test keys unseen in training, including transaction IDs to detect train/test overlap."""
    train, test = read_tables(spark, data_dir, TRAIN, TEST)
    return profile.unseen_values(train, test, (*LOOKUP_KEYS, KEY))


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure train/test drift in each column's null rate and distribution."""
    train, test = read_tables(spark, data_dir, TRAIN, TEST)
    return compute_drift(
        train, test, [name for name in train.columns if name != KEY], identifiers=[CARD]
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of each numeric column."""
    return distributions.numeric_histograms(read_table(spark, data_dir, TRAIN))


def amount_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of all amounts (50 bins) and amounts below 500 (40 bins)."""
    return distributions.amount_histograms(read_table(spark, data_dir, TRAIN))


def amount_histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of clipped fraud and non-fraud amounts over 50 shared bins."""
    return distributions.amount_histogram_by_class(read_table(spark, data_dir, TRAIN))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 100-bin histogram of cardholder age at transaction time."""
    return distributions.age_histogram(read_table(spark, data_dir, TRAIN))


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density curves to overlay on the age and per-class amount histograms."""
    return distributions.smooth_curves(read_table(spark, data_dir, TRAIN))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count in a single scan."""
    return sketches.approx_distinct_counts(read_table(spark, data_dir, TRAIN))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the clipping bounds and quartiles of the amount, overall and per category."""
    train = read_table(spark, data_dir, TRAIN)
    return sketches.approx_quantiles(
        train, AMOUNT, "category", percents=(1, 25, 50, 75, 99)
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cards, merchants and other keys that appear in at least 1% of transactions."""
    return sketches.approx_frequent_values(
        read_table(spark, data_dir, TRAIN), LOOKUP_KEYS
    )


def approx_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Spearman correlation of each pair of numeric columns to within 0.01."""
    train = read_table(spark, data_dir, TRAIN)
    return approx_spearman_matrix(train, numeric_columns(train))
