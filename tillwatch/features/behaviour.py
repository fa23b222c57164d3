"""Behavioural fraud features: card history, time of day and amount outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.features import cards
from tillwatch.features.scores import SCORE_LEVELS, with_amount_scores
from tillwatch.features.statistics import fit_amount_statistics
from tillwatch.functions import clock
from tillwatch.functions.numbers import finite
from tillwatch.operators.encoders import encode_frequency
from tillwatch.runtime import run_concurrently
from tillwatch.schema import AMOUNT, CARD, KEY, LABEL, TIME, require_columns

# The behavioural features, in output column order.
BEHAVIOURAL_FEATURES = (
    "trans_hour",
    "cos_hour",
    "time_since_last_transaction",
    "amt_zscore_user",
    "amt_diff_prev",
    "trans_count_day_user",
    "amt_vs_user_mean",
    "weekend_9pm_6am",
    "weekday_9pm_6am",
    "is_daytime_7_20",
    "is_peak_fraud_22_23",
    "is_fraud_time",
    "hour_bin_code",
    "hour_freq_for_card",
    "city_freq",
    "amt_vs_catHour_median",
    "amt_vs_catHour_mean",
    "category_first_time",
    "amt_vs_cat_mean",
    "amt_vs_cat_median",
    "amt_z_cat",
    "amt_z",
    "amt_outlier",
    "amt_z_robust",
    "amt_outlier_robust",
    "amt_outlier_cat",
    "amt",
)

_INPUTS = (KEY, TIME, CARD, "category", "city", AMOUNT)
# Compute daily counts before category features, while the rows are still sorted by time.
_HISTORY_FEATURES = (
    cards.sequence,
    cards.amount_scores,
    cards.daily_count,
    cards.first_in_category,
    cards.hour_habits,
)


def behavioural_features(df: DataFrame) -> DataFrame:
    """Return each row's key and `BEHAVIOURAL_FEATURES`, using statistics computed from `df` itself."""
    return _with_behaviour(df, _HISTORY_FEATURES).select(KEY, *BEHAVIOURAL_FEATURES)


def fraud_candidate_features(df: DataFrame) -> DataFrame:
    """Return `behavioural_features` plus the label and the fraud study's other candidate features."""
    calendar_features = clock.exploration_parts(col(TIME))
    extra_cols = (
        "count_7_days",
        "count_30_days",
        CARD,
        "dayofweek",
        "month",
        "trans_day",
        "is_weekend",
    )
    features_df = _with_behaviour(
        df, (cards.trailing_counts, *_HISTORY_FEATURES), carried=[LABEL]
    )
    return features_df.withColumns(calendar_features).select(
        KEY, *BEHAVIOURAL_FEATURES, *extra_cols, LABEL
    )


def _with_behaviour(
    df: DataFrame,
    history_features: Sequence[cards.CardFeature],
    carried: Sequence[str] = (),
) -> DataFrame:
    require_columns(df, [*_INPUTS, *carried])
    projected_df = df.select(*_INPUTS, *carried).withColumn(AMOUNT, finite(AMOUNT))
    card_features_df, fitted = run_concurrently(
        df.sparkSession,
        lambda: cards.with_card_features(projected_df, *history_features),
        lambda: fit_amount_statistics(
            projected_df, (*SCORE_LEVELS, "city"), medians=True
        ),
    )
    columns = {
        **clock.time_columns(col(TIME)),
        "hour_freq_for_card": col("user_hour_freq"),
        "city_freq": encode_frequency("city", fitted),
    }
    return with_amount_scores(card_features_df, fitted, zero_spread=None).withColumns(
        columns
    )
