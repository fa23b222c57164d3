"""The 44 features used to classify a transaction as fraudulent or legitimate."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tillwatch.features.base import FeatureModel
from tillwatch.features.scores import SCORE_LEVELS, with_amount_scores
from tillwatch.features.statistics import (
    MEAN_IMPUTED_COLUMNS,
    fit_age_fill,
    fit_amount_statistics,
    age_at_transaction,
)
from tillwatch.functions import clock, people, places
from tillwatch.operators.encoders import encode_frequency, encode_mean
from tillwatch.operators.fitted import FittedStatistics
from tillwatch.operators.reshape import nullify_non_finite
from tillwatch.runtime import run_concurrently
from tillwatch.schema import AMOUNT, CARD, KEY, TIME, require_columns

# The fraud model's features, in feature vector order.
FRAUD_FEATURES = (
    "amt_outlier_cat",
    "amt_outlier",
    "amt_outlier_robust",
    "is_fraud_time",
    "is_peak_fraud_22_23",
    "weekday_9pm_6am",
    "weekend_9pm_6am",
    "is_daytime_7_20",
    "trans_hour",
    "cos_hour",
    "is_weekend",
    "hour_bin_code",
    "amt_z",
    "amt_z_robust",
    "amt",
    "amt_vs_cat_mean",
    "amt_vs_cat_median",
    "amt_z_cat",
    "amt_vs_catHour_median",
    "amt_vs_catHour_mean",
    "city_freq",
    "is_fraud_time_amt_z",
    "amt_z_cat_peak",
    "merchant_mean_amt",
    "job_mean_amt",
    "trans_day",
    "trans_month",
    "trans_dayofweek",
    "hour_sin",
    "month_sin",
    "month_cos",
    "unix_time",
    "lat",
    "long",
    "merch_lat",
    "merch_long",
    "lat_diff",
    "long_diff",
    "distance_approx",
    "city_pop",
    "city_pop_log",
    "gender_num",
    "age",
    "cc_num",
)

UNKNOWN_GENDER = 0.5

_ENCODED = ("city", "merchant", "job")
_INPUTS = (
    KEY,
    TIME,
    CARD,
    AMOUNT,
    "unix_time",
    "category",
    *_ENCODED,
    "gender",
    "dob",
    *MEAN_IMPUTED_COLUMNS,
)


class FraudFeatures(Estimator):
    """Fits the statistics for `FRAUD_FEATURES` without reading the label."""

    def _fit(self, dataset: DataFrame) -> FraudFeatureModel:
        require_columns(dataset, _INPUTS, "The training table")
        stats = run_concurrently(
            dataset.sparkSession,
            lambda: fit_amount_statistics(
                dataset, (*SCORE_LEVELS, *_ENCODED), medians=True
            ),
            lambda: fit_age_fill(dataset),
        )
        return FraudFeatureModel(FittedStatistics.combine(*stats))


class FraudFeatureModel(FeatureModel):
    """Adds `FRAUD_FEATURES`, applying the same transformation to training and new data."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, _INPUTS)
        columns = {
            **clock.time_columns(col(TIME)),
            **places.location_columns(),
            "gender_num": people.encode_gender(col("gender"), UNKNOWN_GENDER),
            "age": coalesce(age_at_transaction(), self.fitted.constant("age_fill")),
            "city_freq": encode_frequency("city", self.fitted),
            "merchant_mean_amt": encode_mean("merchant"),
            "job_mean_amt": encode_mean("job"),
        }
        interactions = {
            "is_fraud_time_amt_z": col("is_fraud_time") * col("amt_z"),
            "amt_z_cat_peak": col("amt_z_cat") * col("is_peak_fraud_22_23"),
        }
        return (
            with_amount_scores(nullify_non_finite(dataset), self.fitted)
            .withColumns(columns)
            .withColumns(interactions)
            .select(*dict.fromkeys((*dataset.columns, *FRAUD_FEATURES)))
        )
