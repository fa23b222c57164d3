"""Hour-of-day transaction frequency features by category, merchant, age band and card."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, hour, isnotnull, when

from tillwatch.features import cards
from tillwatch.functions import clock, people
from tillwatch.operators.encoders import fit_counts, fit_vocabularies, encode_frequency
from tillwatch.operators.fitted import FittedStatistics
from tillwatch.runtime import run_concurrently
from tillwatch.schema import TIME

POPULARITY_FEATURES = (
    "category_hour_freq",
    "merchant_hour_freq",
    "user_hour_freq",
    "user_total_txn",
    "user_hour_share",
)

# Candidate features for the amount model, in output column order.
AMOUNT_CANDIDATE_FEATURES = (
    "trans_hour",
    "sin_hour",
    "gender_num",
    "age",
    "agebin_hour_freq",
    "agebin_hour_total",
    "agebin_hour_share",
    "category_code",
    "merchant_freq",
    *POPULARITY_FEATURES,
    "hour_bin_ord",
)

_HOURLY_LEVELS = {
    "category_hour": ("category", "trans_hour"),
    "merchant_hour": ("merchant", "trans_hour"),
}
_AGE_LEVELS = {"band_hour": ("age_band", "trans_hour"), "band": ("age_band",)}
_LEVELS = {**_HOURLY_LEVELS, **_AGE_LEVELS, "merchant": ("merchant",)}


def with_hourly_popularity(df: DataFrame) -> DataFrame:
    """Add `POPULARITY_FEATURES`, using counts computed from `df` itself."""
    keyed_df = df.withColumn("trans_hour", hour(TIME))
    card_features_df, counts = run_concurrently(
        df.sparkSession,
        lambda: cards.with_card_features(keyed_df, cards.hour_habits),
        lambda: fit_counts(keyed_df, _HOURLY_LEVELS),
    )
    features_df = counts.attach_to(card_features_df, keys_from=keyed_df).withColumns(
        _hourly_counts()
    )
    return features_df.select(*df.columns, *POPULARITY_FEATURES)


def with_amount_candidates(df: DataFrame, as_of: date = people.STUDY_DATE) -> DataFrame:
    """Add `AMOUNT_CANDIDATE_FEATURES`, computing ages at the `as_of` date."""
    timestamp = col(TIME)
    keyed_df = df.withColumns(
        {"trans_hour": hour(timestamp), "age": people.age_as_of(col("dob"), as_of)}
    ).withColumn("age_band", people.age_band(col("age")))
    card_features_df, *stats = run_concurrently(
        df.sparkSession,
        lambda: cards.with_card_features(keyed_df, cards.hour_habits),
        lambda: fit_counts(keyed_df, _LEVELS),
        lambda: fit_vocabularies(keyed_df, ["category"]),
    )
    fitted = FittedStatistics.combine(*stats)
    candidate_features = {
        "sin_hour": clock.cyclic_encodings(timestamp)["hour_sin"],
        "gender_num": people.encode_gender(col("gender")),
        "agebin_hour_freq": _group_size("band_hour"),
        "agebin_hour_total": _group_size("band"),
        "agebin_hour_share": _group_size("band_hour") / _group_size("band"),
        "merchant_freq": encode_frequency("merchant", fitted),
        "hour_bin_ord": clock.linear_hour_bin_code(timestamp),
        **_hourly_counts(),
    }
    enriched_df = fitted.attach_to(card_features_df, keys_from=keyed_df)
    return enriched_df.withColumns(candidate_features).select(
        *df.columns, *AMOUNT_CANDIDATE_FEATURES
    )


def _hourly_counts() -> dict[str, Column]:
    return {f"{level}_freq": _group_size(level) for level in _HOURLY_LEVELS}


def _group_size(level: str) -> Column:
    """Return the row count attached for `level`, or null if any of its grouping keys is null."""
    has_all_keys = reduce(and_, map(isnotnull, _LEVELS[level]))
    return when(has_all_keys, col(f"{level}_n_rows"))
