"""Queries that compute per-transaction features, from single feature groups to full model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.features import behaviour, cards, habits
from tillwatch.features.amount import AMOUNT_FEATURES, AmountFeatures
from tillwatch.features.fraud import FRAUD_FEATURES, FraudFeatures
from tillwatch.functions import clock, people, places
from tillwatch.functions.numbers import finite
from tillwatch.runtime import new_shared_path
from tillwatch.schema import AMOUNT, CARD, KEY, TIME, alias_columns
from tillwatch.sources.folders import Folder, new_version
from tillwatch.sources.tables import TEST, TRAIN, read_table

_BEHAVIOURAL_INPUT_COLUMNS = (KEY, TIME, CARD, "category", "merchant")


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar fields, cyclic encodings, weekend and night flags, and time-of-day bins."""
    return read_table(spark, data_dir, TRAIN).select(
        KEY, *alias_columns(clock.time_columns(col(TIME)))
    )


def age_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cardholder's age under three definitions, each with its own bins."""
    birth_date, timestamp = col("dob"), col(TIME)
    ages = {
        "age_exact": people.age_exact(birth_date, timestamp),
        "age_whole_days": people.age_whole_days(birth_date, timestamp),
        "age_as_of": people.age_as_of(birth_date),
    }
    age_bins = {
        "age_bin": people.age_bin(col("age_exact")),
        "age_band": people.age_band(col("age_as_of")),
        "age_group": people.age_group(col("age_whole_days")),
    }
    return (
        read_table(spark, data_dir, TRAIN)
        .select(KEY, *alias_columns(ages))
        .withColumns(age_bins)
    )


def location_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cardholder-to-merchant distance in degrees and kilometres, and log city population."""
    return read_table(spark, data_dir, TRAIN).select(
        KEY, *alias_columns(places.location_columns())
    )


def card_trailing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each card's prior transactions over trailing 7-day and 30-day windows."""
    return _select_card_features(
        read_table(spark, data_dir, TRAIN), cards.trailing_counts
    )


def card_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-card sequence numbers, time and amount deltas, and first-in-category flags."""
    return _select_card_features(
        read_table(spark, data_dir, TRAIN), cards.sequence, cards.first_in_category
    )


def card_amount_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each amount against the card's full history and count the card's transactions that day."""
    return _select_card_features(
        read_table(spark, data_dir, TRAIN), cards.amount_scores, cards.daily_count
    )


def hourly_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions for each row's category, merchant and card at the same hour of day."""
    df = read_table(spark, data_dir, TRAIN).select(*_BEHAVIOURAL_INPUT_COLUMNS)
    return habits.with_hourly_popularity(df).select(KEY, *habits.POPULARITY_FEATURES)


def amount_candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 15 candidate features for the amount model."""
    df = read_table(spark, data_dir, TRAIN).select(
        *_BEHAVIOURAL_INPUT_COLUMNS, "dob", "gender"
    )
    return habits.with_amount_candidates(df).select(
        KEY, *habits.AMOUNT_CANDIDATE_FEATURES
    )


def behavioural_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 27 behavioural fraud features."""
    return behaviour.behavioural_features(read_table(spark, data_dir, TRAIN))


def amount_features_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the amount model's training table and save the fitted feature model for scoring."""
    train_df = read_table(spark, data_dir, TRAIN)
    model = AmountFeatures().fit(train_df)
    with new_version(
        Folder(spark, output_dir or new_shared_path(spark, "amount-features"))
    ) as version:
        model.write().session(spark).save(version.path)
    return model.transform_training(train_df).select(
        KEY, *AMOUNT_FEATURES, finite(AMOUNT).alias(AMOUNT)
    )


def amount_features_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount model's 24 features for the test rows."""
    model = AmountFeatures().fit(read_table(spark, data_dir, TRAIN))
    return model.transform(read_table(spark, data_dir, TEST)).select(
        KEY, *AMOUNT_FEATURES
    )


def fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud model's 44 features for the test rows."""
    model = FraudFeatures().fit(read_table(spark, data_dir, TRAIN))
    return model.transform(read_table(spark, data_dir, TEST)).select(
        KEY, *FRAUD_FEATURES
    )


def _select_card_features(df: DataFrame, *features: cards.CardFeature) -> DataFrame:
    input_columns = (CARD, TIME, AMOUNT, "category")
    return cards.with_card_features(df.select(KEY, *input_columns), *features).drop(
        *input_columns
    )
