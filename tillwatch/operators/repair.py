"""Hierarchical group-mean imputation of non-positive estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from tillwatch.functions.numbers import clip
from tillwatch.operators.lookups import Lookup, join_lookups, build_lookups_by_level
from tillwatch.operators.reshape import LEVEL_COL, Levels, union_all
from tillwatch.runtime import materialize
from tillwatch.schema import KEY, as_column

_FALLBACK = "fallback"
_SUM_COLUMNS = ("total", "sound", "waiting")

# Pre-aggregate on this many hierarchy keys to find the groups that need finer-grained aggregation.
_NUM_PREFILTER_KEYS = 2


def repair_estimates(
    df: DataFrame,
    value_col: str,
    hierarchy: Sequence[str],
    within: Sequence[str] = (),
    floor: float = 1.0,
    row_id: str = KEY,
) -> DataFrame:
    """Impute non-positive estimates, then clip all estimates to a minimum of `floor`.

    Rows are grouped by all `hierarchy` keys, then by successively shorter prefixes down to the first
    key, with null-safe matching. An invalid estimate is imputed with the mean of the positive
    estimates in its finest group that has any, and counts as valid at coarser levels. Any that remain
    fall back to the mean of all originally positive estimates, or to `floor`. Each `within` group
    is imputed independently.

    `df` is scanned several times, so materialize it first if it is expensive to compute.
    """
    if not within:
        single_batch_df = df.withColumn("_batch", lit(0))
        return repair_estimates(
            single_batch_df, value_col, hierarchy, ["_batch"], floor, row_id
        ).drop("_batch")

    estimate = as_column(value_col)
    invalid_df = df.filter(estimate <= 0)
    if invalid_df.isEmpty():
        return df.withColumn(value_col, clip(estimate, low=floor))

    levels = {
        f"depth_{depth}": (*within, *hierarchy[:depth])
        for depth in range(len(hierarchy), 0, -1)
    }
    flagged_df = df.withColumns(
        {
            "total": when(estimate > 0, estimate),
            "sound": (estimate > 0).cast("bigint"),
            "waiting": (estimate <= 0).cast("bigint"),
        }
    )
    prefilter_keys = [*within, *hierarchy[:_NUM_PREFILTER_KEYS]]
    prefilter_sums_df = materialize(_sum_by_keys(flagged_df, prefilter_keys))
    is_mixed = (col("sound") > 0) & (col("waiting") > 0)
    mixed_lookup = Lookup.of(
        prefilter_sums_df.filter(is_mixed).select(
            *prefilter_keys, lit(True).alias("_mixed")
        ),
        prefilter_keys,
    )
    mixed_df = join_lookups(flagged_df, mixed_lookup, row_id=row_id).filter("_mixed")
    fills_by_level = _compute_fills_by_level(
        mixed_df, prefilter_sums_df.filter(~is_mixed), prefilter_keys, levels
    )

    mean = try_divide("total", "sound").alias("fill")
    fallback_df = _sum_by_keys(prefilter_sums_df, within).select(
        *within, lit(_FALLBACK).alias(LEVEL_COL), mean
    )
    fills_df = materialize(union_all([*fills_by_level, fallback_df]))
    lookups = build_lookups_by_level(fills_df, {**levels, _FALLBACK: within})
    non_empty_lookups = {
        f"{level}_fill": lookup
        for level, lookup in lookups.items()
        if lookup.size_bytes
    }
    imputed_df = join_lookups(invalid_df, *non_empty_lookups.values(), row_id=row_id)
    imputed_df = imputed_df.withColumn(
        value_col, coalesce(*non_empty_lookups, lit(floor))
    ).drop(*non_empty_lookups)
    valid_or_null_df = df.filter((estimate > 0) | estimate.isNull())
    return valid_or_null_df.unionByName(imputed_df).withColumn(
        value_col, clip(estimate, low=floor)
    )


def _sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))


def _compute_fills_by_level(
    df: DataFrame,
    unmixed_sums_df: DataFrame,
    prefilter_keys: Sequence[str],
    levels: Levels,
) -> list[DataFrame]:
    """For each level, compute the `fill` value of every group that imputes estimates at that level.

    Only rows whose prefilter group has both valid and invalid estimates are aggregated at the finer
    levels; `unmixed_sums_df` is unioned in at the prefilter level. Each coarser level rolls up the
    previous level's sums, in which every imputed estimate contributes its group's mean.
    """
    total, valid_count, invalid_count = map(col, _SUM_COLUMNS)
    mean = try_divide(total, valid_count)
    imputed_count = when(valid_count > 0, invalid_count).otherwise(0)
    updated_sums = {
        "total": total + imputed_count * mean,
        "sound": valid_count + imputed_count,
        "waiting": invalid_count - imputed_count,
    }
    fills_by_level = []
    for level, keys in levels.items():
        df = _sum_by_keys(df, keys)
        fills_by_level.append(
            df.filter(imputed_count > 0).select(
                *keys, lit(level).alias(LEVEL_COL), mean.alias("fill")
            )
        )
        df = df.withColumns(updated_sums)
        if len(keys) == len(prefilter_keys):
            df = df.unionByName(unmixed_sums_df)
    return fills_by_level
