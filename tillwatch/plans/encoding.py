"""Queries that fit imputers, encoders and amount statistics on the training table and apply them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.features import scores, statistics
from tillwatch.features.amount import CATEGORICAL_COLUMNS
from tillwatch.functions.clock import epoch_seconds
from tillwatch.functions.numbers import finite, assign_fold
from tillwatch.operators import encoders
from tillwatch.operators.fitted import FittedStatistics
from tillwatch.operators.imputers import impute_columns, fit_mean_imputer
from tillwatch.operators.quantiles import winsorize
from tillwatch.runtime import run_concurrently, new_shared_path
from tillwatch.schema import AMOUNT, CARD, KEY, TIME, alias_columns
from tillwatch.sources.folders import Folder, get_current_version, new_version
from tillwatch.sources.tables import TEST, TRAIN, read_table


def fit_amount_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the amount statistics used for scoring, then read them back as a table."""
    levels = ("category", "category_hour", "merchant", "job", "card")
    fitted = statistics.fit_amount_statistics(
        read_table(spark, data_dir, TRAIN), levels, medians=True
    )
    output_folder = Folder(spark, output_dir or new_shared_path(spark, "statistics"))
    with new_version(output_folder) as version:
        fitted.save(spark, version.path)
    return statistics.statistics_table(
        FittedStatistics.load(spark, get_current_version(output_folder).path)
    )


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing test coordinates, population, age and epoch time from training statistics."""
    train_df = read_table(spark, data_dir, TRAIN)
    imputers = run_concurrently(
        spark,
        lambda: fit_mean_imputer(train_df, statistics.MEAN_IMPUTED_COLUMNS),
        lambda: statistics.fit_age_fill(train_df),
        lambda: statistics.fit_time_fill(train_df),
    )
    derived = {
        "age": statistics.age_at_transaction(),
        "unix_time": epoch_seconds(col(TIME)),
    }
    columns = impute_columns(
        FittedStatistics.combine(*imputers),
        (*statistics.MEAN_IMPUTED_COLUMNS, *derived),
    )
    return (
        read_table(spark, data_dir, TEST)
        .withColumns(derived)
        .select(KEY, *alias_columns(columns))
    )


def ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the test rows' category, job, merchant and state using training vocabularies."""
    fitted = encoders.fit_vocabularies(
        read_table(spark, data_dir, TRAIN), CATEGORICAL_COLUMNS
    )
    encoded_df = fitted.attach_to(read_table(spark, data_dir, TEST))
    return encoded_df.select(KEY, *(f"{name}_code" for name in CATEGORICAL_COLUMNS))


def count_and_frequency_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the test rows' merchant, category and city using training counts and frequencies."""
    levels = {name: (name,) for name in ("merchant", "category", "city")}
    fitted = encoders.fit_counts(read_table(spark, data_dir, TRAIN), levels)
    encodings = {
        "merchant_txn_count": encoders.encode_count("merchant"),
        "category_txn_count": encoders.encode_count("category"),
        "merchant_cat_scale": encoders.encode_count_product("merchant", "category"),
        "city_freq": encoders.encode_frequency("city", fitted),
        "merchant_freq": encoders.encode_frequency("merchant", fitted),
    }
    return _apply_encodings(read_table(spark, data_dir, TEST), fitted, encodings)


def mean_amount_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the test rows' category, card, merchant, job and travel month by mean training amount."""
    levels = ("category", "card", "merchant", "job", "travel_month")
    fitted = statistics.fit_amount_statistics(
        read_table(spark, data_dir, TRAIN), levels
    )
    encodings = {
        "category_mean_amt": encoders.encode_mean("category", fallback=fitted),
        "category_std_amt": encoders.encode_std("category", fallback=fitted),
        "cust_mean_amt": encoders.encode_mean("card", fallback=fitted),
        "merchant_mean_amt": encoders.encode_mean("merchant"),
        "job_mean_amt": encoders.encode_mean("job"),
        "travel_month_mean": encoders.encode_mean("travel_month"),
    }
    return _apply_encodings(read_table(spark, data_dir, TEST), fitted, encodings)


def out_of_fold_card_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's fold and its card's mean amount over the other four folds."""
    train_df = read_table(spark, data_dir, TRAIN)
    fold = assign_fold(KEY)
    global_stats, card_fold_means = run_concurrently(
        spark,
        lambda: statistics.fit_amount_statistics(train_df, levels=()),
        lambda: encoders.fit_fold_means(train_df, CARD, AMOUNT, fold),
    )
    encodings = {
        "fold": fold,
        "cust_mean_amt": encoders.encode_out_of_fold_mean(CARD, fold, global_stats),
    }
    return _apply_encodings(train_df, card_fold_means, encodings)


def category_amount_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier scores for each test amount by category, and by category and time of day."""
    train_df = read_table(spark, data_dir, TRAIN)
    fitted = statistics.fit_amount_statistics(
        train_df, scores.SCORE_LEVELS, medians=True
    )
    scored_df = scores.with_amount_scores(read_table(spark, data_dir, TEST), fitted)
    return scored_df.select(KEY, *scores.CATEGORY_SCORES)


def global_amount_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test amount's standard and robust z-scores against all training amounts."""
    train_df = read_table(spark, data_dir, TRAIN)
    fitted = statistics.fit_amount_statistics(train_df, levels=(), medians=True)
    scored_df = scores.with_amount_scores(read_table(spark, data_dir, TEST), fitted)
    return scored_df.select(KEY, *scores.GLOBAL_SCORES)


def in_sample_amount_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount outlier scores for the training table against its own statistics."""
    return scores.with_in_sample_scores(read_table(spark, data_dir, TRAIN)).select(
        KEY,
        "amt_z",
        "amt_z_robust",
        "amt_z_cat",
        "amt_vs_cat_mean",
        "amt_vs_cat_median",
        "amt_vs_catHour_mean",
        "amt_vs_catHour_median",
        "amt_outlier",
        "amt_outlier_cat",
        "amt_outlier_robust",
    )


def winsorize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training amount alongside its value clipped to the 1st and 99th percentiles."""
    train_df = read_table(spark, data_dir, TRAIN)
    return train_df.select(
        KEY,
        *alias_columns(
            {AMOUNT: finite(AMOUNT), "amt_trim": winsorize(train_df, AMOUNT)}
        ),
    )


def _apply_encodings(
    df: DataFrame, fitted: FittedStatistics, encodings: Mapping[str, Column]
) -> DataFrame:
    return statistics.with_statistics(df, fitted).select(KEY, *alias_columns(encodings))
