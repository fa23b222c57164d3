"""Impute missing numeric values with means or exact medians from the training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce

from tillwatch.functions.numbers import finite
from tillwatch.operators.fitted import FittedStatistics
from tillwatch.operators.quantiles import Distribution, compute_column_quantiles
from tillwatch.schema import alias_columns


def fit_mean_imputer(df: DataFrame, columns: Sequence[str]) -> FittedStatistics:
    """Fit a `<column>_fill` constant for each column: its mean, or None if it has no values."""
    return FittedStatistics(
        df.agg(*alias_columns(mean_fill_aggregates(columns))).first().asDict()
    )


def mean_fill_aggregates(columns: Sequence[str]) -> dict[str, Column]:
    """Return the aggregates used by `fit_mean_imputer`, so they can share a scan with other aggregates."""
    return {f"{name}_fill": avg(finite(name)) for name in columns}


def fit_median_imputer(
    df: DataFrame, name: str, value: Column, nearly_unique: bool = False
) -> FittedStatistics:
    """Fit the `<name>_fill` constant: the exact median of `value`, or None if there are no values.

    Set `nearly_unique` when most values are distinct, as a second scan is then cheaper than counting each.
    """
    if nearly_unique:
        median = dict(
            compute_column_quantiles(df, {name: value}, {"median": 0.5}).collect()
        ).get(name)
    else:
        (median,) = Distribution.of(df, value).quantiles(0.5)
    return FittedStatistics({f"{name}_fill": median})


def impute_columns(
    fitted: FittedStatistics, columns: Sequence[str]
) -> dict[str, Column]:
    """Return each column as a double, with missing values replaced by its fitted fill value."""
    return {
        name: coalesce(finite(name), fitted.constant(f"{name}_fill"))
        for name in columns
    }
