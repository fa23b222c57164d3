"""Amount anomaly scores: global, per category, and per category and hour bin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.features.statistics import fit_amount_statistics, with_statistics
from tillwatch.functions.numbers import finite, ratio
from tillwatch.operators import outliers
from tillwatch.operators.fitted import FittedStatistics
from tillwatch.schema import AMOUNT

SCORE_LEVELS = ("category", "category_hour")

GLOBAL_SCORES = ("amt_z", "amt_outlier", "amt_z_robust", "amt_outlier_robust")
CATEGORY_SCORES = (
    "amt_vs_cat_mean",
    "amt_vs_cat_median",
    "amt_z_cat",
    "amt_outlier_cat",
    "amt_vs_catHour_mean",
    "amt_vs_catHour_median",
)

# Maps each outlier flag to its score column and threshold.
OUTLIER_FLAGS = {
    "amt_outlier": ("amt_z", outliers.Z_THRESHOLD),
    "amt_outlier_robust": ("amt_z_robust", outliers.ROBUST_Z_THRESHOLD),
    "amt_outlier_cat": ("amt_z_cat", outliers.Z_THRESHOLD),
}


def with_amount_scores(
    df: DataFrame, fitted: FittedStatistics, zero_spread: float | None = 1.0
) -> DataFrame:
    """Add the `GLOBAL_SCORES` columns, plus the `CATEGORY_SCORES` for each fitted level.

    `fitted` must come from `fit_amount_statistics` with `medians=True`. All its lookups are joined.
    """
    amount = col(AMOUNT)
    scores = {
        "amt_z": outliers.z_score(amount, fitted, zero_spread),
        "amt_z_robust": outliers.robust_z_score(amount, fitted, zero_spread),
    }
    if "category" in fitted.lookups:
        scores["amt_z_cat"] = outliers.group_z_score(amount, "category")
        scores["amt_vs_cat_mean"] = ratio(amount, "category_mean")
        scores["amt_vs_cat_median"] = ratio(amount, "category_median")
    if "category_hour" in fitted.lookups:
        scores["amt_vs_catHour_mean"] = ratio(amount, "category_hour_mean")
        scores["amt_vs_catHour_median"] = ratio(amount, "category_hour_median")
    flags = {
        name: outliers.flag_outlier(col(score), threshold)
        for name, (score, threshold) in OUTLIER_FLAGS.items()
        if score in scores
    }
    enriched_df = with_statistics(df, fitted).withColumn(AMOUNT, finite(amount))
    return enriched_df.withColumns(scores).withColumns(flags)


def with_in_sample_scores(df: DataFrame) -> DataFrame:
    """Add amount scores using statistics fitted on `df` itself. Z-scores are null if the spread is zero."""
    fitted = fit_amount_statistics(df, SCORE_LEVELS, medians=True)
    return with_amount_scores(df, fitted, zero_spread=None)
