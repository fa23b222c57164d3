"""Categorical encoders that map key columns to numeric features learned from training data.

The `fit_*` functions compute the statistics. The `encode_*` functions return the encoded column for a
DataFrame already joined to those statistics; most of them read a grouping level from `fit_moments`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    nullifzero,
    try_divide,
    when,
)

from tillwatch.functions.numbers import finite, null_to_zero
from tillwatch.operators.fitted import FittedStatistics
from tillwatch.operators.lookups import Lookup, build_lookups_by_level
from tillwatch.operators.ordering import with_running_totals
from tillwatch.operators.reshape import (
    LEVEL_COL,
    Levels,
    aggregate_by_level,
    with_slot_names,
    unpivot,
)
from tillwatch.runtime import materialize
from tillwatch.schema import alias_columns


def fit_vocabularies(df: DataFrame, columns: Sequence[str]) -> FittedStatistics:
    """Fit a `<column>_code` lookup per string column: the 0-based index into its sorted distinct values.

    A value gets the same code in every DataFrame. Null and unseen values are encoded as null.
    """
    vocab_df = with_slot_names(
        unpivot(df, columns, "string").dropna().distinct(), columns, LEVEL_COL
    )
    indexed_df = with_running_totals(
        vocab_df.withColumn("one", lit(1)), [LEVEL_COL], ["value"], ["one"]
    )
    keys = {name: when(col(LEVEL_COL) == name, col("value")) for name in columns}
    codes_df = indexed_df.select(
        LEVEL_COL, *alias_columns(keys), col("one_before").cast("int").alias("code")
    )
    lookups = build_lookups_by_level(
        materialize(codes_df), {name: (name,) for name in columns}
    )
    return FittedStatistics(
        lookups={f"{name}_vocabulary": lookup for name, lookup in lookups.items()}
    )


def fit_counts(df: DataFrame, levels: Levels) -> FittedStatistics:
    """Fit the `<level>_n_rows` lookups and the `overall_n_rows` constant. Null is treated as a valid key."""
    counts_df = materialize(aggregate_by_level(df, levels, {"n_rows": count("*")}))
    first_level_df = counts_df.filter(col(LEVEL_COL) == next(iter(levels)))
    total_rows = first_level_df.agg(F.sum("n_rows")).first()[0]
    return FittedStatistics(
        {"overall_n_rows": total_rows}, build_lookups_by_level(counts_df, levels)
    )


def fit_fold_means(
    df: DataFrame,
    key: str,
    value_col: str,
    fold: Column,
    num_folds: int = 5,
    weight: str | None = None,
) -> FittedStatistics:
    """Fit a lookup of each key's mean over all its rows and its out-of-fold mean for each fold.

    If the rows are pre-aggregated means, pass the name of their count column as `weight`.
    """

    def weighted_mean(condition: Column) -> Column:
        return try_divide(
            *(
                F.sum(when(condition, expr(term)))
                for term in ("value * weight", "weight")
            )
        )

    means = {f"{key}_mean": weighted_mean(lit(True))} | {
        _out_of_fold_col_name(key, index): weighted_mean(col("fold") != index)
        for index in range(num_folds)
    }
    columns = {
        "fold": fold,
        "value": finite(value_col),
        "weight": col(weight) if weight else lit(1),
    }
    means_df = (
        df.select(key, *alias_columns(columns))
        .dropna(subset=[key, "value"])
        .groupBy(key)
        .agg(*alias_columns(means))
    )
    return FittedStatistics(lookups={f"{key}_folds": Lookup.of(means_df, [key])})


def encode_count(level: str) -> Column:
    """Return the key's training row count, or 0 for an unseen key."""
    return null_to_zero(f"{level}_n_rows")


def encode_count_product(level: str, other_level: str) -> Column:
    """Return the product of two keys' individual counts, as a double to avoid overflow."""
    return encode_count(level).cast("double") * encode_count(other_level)


def encode_frequency(level: str, fitted: FittedStatistics) -> Column:
    """Return the key's relative frequency in the training data, or null for an unseen key."""
    return col(f"{level}_n_rows") / fitted.constant("overall_n_rows")


def encode_mean(level: str, fallback: FittedStatistics | None = None) -> Column:
    """Return the key's mean. If it is missing, use the overall mean from `fallback` if given, else null."""
    mean = col(f"{level}_mean")
    return coalesce(mean, fallback.constant("overall_mean")) if fallback else mean


def encode_std(level: str, fallback: FittedStatistics) -> Column:
    """Return the key's standard deviation, falling back to the overall value if it is null or 0."""
    return coalesce(nullifzero(f"{level}_std"), fallback.constant("overall_std"))


def encode_out_of_fold_mean(
    key: str, fold: Column, fallback: FittedStatistics, num_folds: int = 5
) -> Column:
    """Return the key's mean excluding the row's own fold, to prevent target leakage.

    Keys with no values in the other folds fall back to the overall mean.
    """
    means = array(*(_out_of_fold_col_name(key, index) for index in range(num_folds)))
    return coalesce(get(means, fold), fallback.constant("overall_mean"))


def _out_of_fold_col_name(key: str, fold: int) -> str:
    return f"{key}_mean_without_fold_{fold}"
