"""Outlier scores based on the statistics from `fit_moments` and `fit_medians`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwatch.functions.numbers import double, flag, ratio
from tillwatch.operators.fitted import FittedStatistics

# Conventional thresholds for standard and modified z-scores, and the factor that scales the median
# absolute deviation to a normal distribution (Iglewicz and Hoaglin).
Z_THRESHOLD = 3.0
ROBUST_Z_THRESHOLD = 3.5
ROBUST_Z_FACTOR = 0.6745


def z_score(
    value: Column, stats: FittedStatistics, fallback_scale: float | None = 1.0
) -> Column:
    """Return the overall z-score, using `fallback_scale` if the standard deviation is 0."""
    deviation = value - stats.constant("overall_mean")
    return ratio(deviation, _get_scale(stats, "overall_std", fallback_scale))


def robust_z_score(
    value: Column, stats: FittedStatistics, fallback_scale: float | None = 1.0
) -> Column:
    """Return an outlier-robust `z_score` based on the median and median absolute deviation."""
    scaled_deviation = (value - stats.constant("overall_median")) * ROBUST_Z_FACTOR
    return ratio(scaled_deviation, _get_scale(stats, "overall_mad", fallback_scale))


def group_z_score(value: Column, level: str) -> Column:
    """Return the z-score within the row's group, or null if the group has zero variance."""
    return ratio(value - col(f"{level}_mean"), f"{level}_std")


def flag_outlier(score: Column, threshold: float) -> Column:
    """Return 1 if the absolute score exceeds `threshold`, otherwise 0 (including null scores)."""
    return flag(F.abs(score) > threshold)


def _get_scale(
    stats: FittedStatistics, name: str, fallback_scale: float | None
) -> Column:
    scale = stats.constants[name]
    return double(fallback_scale if scale == 0 else scale)
