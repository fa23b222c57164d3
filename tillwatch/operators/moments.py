"""Count, mean and sample standard deviation, corrected for floating-point error where it matters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from tillwatch.functions.numbers import finite, null_to_zero
from tillwatch.schema import alias_columns

MOMENTS = ("n", "mean", "std", "min", "max")

# A mean this small relative to the values is rounding error from a sum that cancels to zero.
_CANCELLATION_TOLERANCE = 1e-14


def moment_aggregates(value: Column | str) -> dict[str, Column]:
    """Return the raw `MOMENTS` aggregates, also usable over windows. Apply `settle` to their output."""
    finite_value = finite(value)
    agg_funcs = (count, avg, stddev_samp, F.min, F.max)
    return {name: agg_func(finite_value) for name, agg_func in zip(MOMENTS, agg_funcs)}


def settle(table: DataFrame) -> DataFrame:
    """Remove floating-point error from standard deviations and means that should be exactly zero.

    Scores divide by both. A residual such as 1e-15, caused by summation order, would produce huge
    scores that vary with partitioning instead of nulls.
    """
    n, mean, std, min_value, max_value = map(col, MOMENTS)
    is_constant = min_value == max_value
    is_near_zero = (
        F.abs(mean) < greatest(-min_value, max_value) * _CANCELLATION_TOLERANCE
    )
    return table.withColumns(
        {
            "mean": when(is_constant, min_value)
            .when(is_near_zero, 0.0)
            .otherwise(finite(mean)),
            "std": when(n > 1, when(is_constant, 0.0).otherwise(finite(std))),
        }
    )


def compute_group_moments(
    df: DataFrame, keys: Sequence[Column | str], value: Column | str
) -> DataFrame:
    """Return one row per group with the `MOMENTS` of its finite values."""
    return settle(df.groupBy(*keys).agg(*alias_columns(moment_aggregates(value))))


def merge_moments(left: Column, right: Column) -> dict[str, Column]:
    """Merge two nullable `MOMENTS` structs into the moments of the combined values.

    Uses the pairwise update of Chan, Golub and LeVeque, which avoids the catastrophic cancellation
    of the sum-of-squares formula. Apply `settle` to the output.
    """
    n_left = null_to_zero(left["n"])
    n_right = null_to_zero(right["n"])
    n = n_left + n_right
    delta = null_to_zero(right["mean"] - left["mean"])
    weighted_delta = delta * try_divide(n_right, n)
    sum_squared_deviations = (
        null_to_zero(left["std"] ** 2 * (n_left - 1))
        + null_to_zero(right["std"] ** 2 * (n_right - 1))
        + delta * weighted_delta * n_left
    )
    return {
        "n": n,
        "mean": coalesce(left["mean"], right["mean"]) + weighted_delta,
        "std": sqrt(try_divide(sum_squared_deviations, n - 1)),
        "min": least(left["min"], right["min"]),
        "max": greatest(left["max"], right["max"]),
    }
