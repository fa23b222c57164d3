"""Fit statistics for one value column, both overall and at multiple grouping levels.

Overall statistics become constants named `overall_<statistic>`, and each level becomes a lookup
table with columns named `<level>_<statistic>`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from tillwatch.operators.fitted import FittedStatistics
from tillwatch.operators.lookups import build_lookups_by_level
from tillwatch.operators.moments import moment_aggregates, settle
from tillwatch.operators.quantiles import Distribution
from tillwatch.operators.reshape import (
    LEVEL_COL,
    Levels,
    aggregate_by_level,
    level_keys,
    union_all,
)
from tillwatch.runtime import run_concurrently, materialize

OVERALL = "overall"


def fit_moments(
    df: DataFrame,
    value_col: str,
    levels: Levels,
    extra_aggs: Mapping[str, Column] | None = None,
) -> FittedStatistics:
    """Compute the row count `n_rows` and the column's `n`, `mean` and `std` in a single scan.

    Rows with a null key are counted as a group, but its `mean` and `std` are null. `extra_aggs` are
    additional aggregates over all rows, stored as constants under their own names.
    """
    extra_aggs = extra_aggs or {}
    agg_exprs = {"n_rows": count("*"), **moment_aggregates(value_col), **extra_aggs}
    moments_df = settle(aggregate_by_level(df, {OVERALL: (), **levels}, agg_exprs))
    has_keys = _has_non_null_keys(levels)
    masked_exprs = {name: when(has_keys, col(name)) for name in ("mean", "std")}
    materialized_df = materialize(
        moments_df.withColumns(masked_exprs).drop("min", "max")
    )
    overall_rows = materialized_df.filter(col(LEVEL_COL) == OVERALL).collect()
    constant_names = {
        name: f"{OVERALL}_{name}" for name in ("n_rows", "n", "mean", "std")
    } | dict(zip(extra_aggs, extra_aggs))
    constants = {
        constant_name: overall_rows[0][name] if overall_rows else None
        for name, constant_name in constant_names.items()
    }
    return FittedStatistics(
        constants,
        (
            build_lookups_by_level(materialized_df.drop(*extra_aggs), levels)
            if levels
            else {}
        ),
    )


def fit_medians(df: DataFrame, value_col: str, levels: Levels) -> FittedStatistics:
    """Compute the exact `median` overall and per level, and the overall median absolute deviation `mad`."""
    distribution = Distribution.of(df, value_col, level_keys(levels))

    def fit_overall() -> FittedStatistics:
        (median,) = distribution.quantiles(0.5)
        (mad,) = distribution.around(median or 0.0).quantiles(0.5)
        return FittedStatistics({f"{OVERALL}_median": median, f"{OVERALL}_mad": mad})

    def fit_by_level() -> FittedStatistics:
        counts_df = union_all(
            distribution.counts.select(
                lit(level).alias(LEVEL_COL), *keys, "value", "n"
            ).dropna()
            for level, keys in levels.items()
        )
        group_cols = [LEVEL_COL, *level_keys(levels)]
        medians_df = materialize(
            replace(distribution, counts=counts_df).quantiles_by(
                group_cols, {"median": 0.5}
            )
        )
        lookups = build_lookups_by_level(medians_df, levels)
        return FittedStatistics(
            lookups={f"{level}_median": lookup for level, lookup in lookups.items()}
        )

    if not levels:
        return fit_overall()
    return FittedStatistics.combine(
        *run_concurrently(df.sparkSession, fit_overall, fit_by_level)
    )


def _has_non_null_keys(levels: Levels) -> Column:
    condition = lit(True)
    for level, keys in levels.items():
        for key in keys:
            condition &= (col(LEVEL_COL) != level) | col(key).isNotNull()
    return condition
