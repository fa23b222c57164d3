"""The 24 features used to predict a transaction's amount."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillwatch.features.base import FeatureModel
from tillwatch.features.statistics import (
    MEAN_IMPUTED_COLUMNS,
    fit_time_fill,
    with_level_keys,
    with_statistics,
)
from tillwatch.functions import clock, people, places
from tillwatch.functions.numbers import assign_fold, ratio
from tillwatch.operators import encoders
from tillwatch.operators.fitted import FittedStatistics
from tillwatch.operators.imputers import impute_columns, mean_fill_aggregates
from tillwatch.operators.reshape import union_all
from tillwatch.operators.statistics import fit_moments
from tillwatch.runtime import run_concurrently
from tillwatch.schema import AMOUNT, CARD, KEY, TIME, require_columns

# The amount model's features, in feature vector order.
AMOUNT_FEATURES = (
    "trans_hour",
    "trans_month",
    "trans_year",
    "is_quarter",
    "travel_month_mean",
    "unix_time",
    "lat",
    "long",
    "merch_lat",
    "merch_long",
    "city_pop",
    "age",
    "age_bin",
    "distance_bin",
    "dist_age_ratio",
    "category_code",
    "job_code",
    "merchant_code",
    "state_code",
    "gender_num",
    "category_mean_amt",
    "category_std_amt",
    "merchant_cat_scale",
    "cust_mean_amt",
)

CATEGORICAL_COLUMNS = ("category", "job", "merchant", "state")

_INPUTS = (
    KEY,
    TIME,
    CARD,
    "gender",
    "dob",
    *CATEGORICAL_COLUMNS,
    *MEAN_IMPUTED_COLUMNS,
)


class AmountFeatures(Estimator):
    """Fits the statistics, vocabularies and imputation values for `AMOUNT_FEATURES`."""

    def _fit(self, dataset: DataFrame) -> AmountFeatureModel:
        require_columns(dataset, (*_INPUTS, AMOUNT), "The training table")
        stats = run_concurrently(
            dataset.sparkSession,
            lambda: _fit_by_key(dataset),
            lambda: fit_time_fill(dataset),
        )
        return AmountFeatureModel(FittedStatistics.combine(*stats))


class AmountFeatureModel(FeatureModel):
    """Adds `AMOUNT_FEATURES` without reading a row's own amount or label."""

    def transform_training(self, dataset: DataFrame) -> DataFrame:
        """Transform the data the model was fitted on, using out-of-fold card means."""
        card_mean = encoders.encode_out_of_fold_mean(
            CARD, assign_fold(KEY), self.fitted
        )
        return self._with_features(dataset, card_mean)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._with_features(dataset, encoders.encode_mean(CARD, self.fitted))

    def _with_features(self, df: DataFrame, card_mean: Column) -> DataFrame:
        require_columns(df, _INPUTS)
        timestamp = col(TIME)
        age = col("age")
        distance = col("_distance")
        base_features = {
            **clock.calendar_parts(timestamp),
            "is_quarter": clock.calendar_flags(timestamp)["is_quarter"],
            "unix_time": clock.epoch_seconds(timestamp),
            "age": people.age_exact(col("dob"), timestamp),
            "gender_num": people.encode_gender(col("gender")),
        }
        derived_features = {
            "age_bin": people.age_bin(age),
            "distance_bin": places.distance_bin(distance),
            "dist_age_ratio": ratio(distance, age + 1),
            "category_mean_amt": encoders.encode_mean("category", self.fitted),
            "category_std_amt": encoders.encode_std("category", self.fitted),
            "merchant_cat_scale": encoders.encode_count_product("merchant", "category"),
            "cust_mean_amt": card_mean,
        }
        return (
            with_statistics(df, self.fitted)
            .withColumns(base_features)
            .withColumns(
                impute_columns(self.fitted, (*MEAN_IMPUTED_COLUMNS, "unix_time"))
            )
            .withColumn(
                "_distance",
                places.degree_distance(*places.cardholder_and_merchant_positions()),
            )
            .withColumns(derived_features)
            .select(*dict.fromkeys((*df.columns, *AMOUNT_FEATURES)))
        )


def _fit_by_key(train_df: DataFrame) -> FittedStatistics:
    """Fit statistics and imputation values in one scan, then vocabularies and card means from its aggregates."""
    levels = {name: (name,) for name in (*CATEGORICAL_COLUMNS, "travel_month")} | {
        "fold": (CARD, "fold")
    }
    keyed_df = with_level_keys(train_df).withColumn("fold", assign_fold(KEY))
    moments = fit_moments(
        keyed_df, AMOUNT, levels, mean_fill_aggregates(MEAN_IMPUTED_COLUMNS)
    )
    categorical_df = union_all(
        moments.lookups[name].table.select(name) for name in CATEGORICAL_COLUMNS
    )
    fold_stats_df = moments.lookups["fold"].table
    encoder_stats = run_concurrently(
        train_df.sparkSession,
        lambda: encoders.fit_vocabularies(categorical_df, CATEGORICAL_COLUMNS),
        lambda: encoders.fit_fold_means(
            fold_stats_df, CARD, "fold_mean", col("fold"), weight="fold_n"
        ),
    )
    lookups = {
        level: moments.lookups[level]
        for level in ("category", "merchant", "travel_month")
    }
    return FittedStatistics.combine(
        FittedStatistics(moments.constants, lookups), *encoder_stats
    )
