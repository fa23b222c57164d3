"""Prefix sums in a seeded random order, for groups that may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor

from tillwatch.operators.lookups import Lookup, join_lookups
from tillwatch.runtime import get_shuffle_partitions

_SLICES_PER_TASK = 8


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_col: str,
    weight: Column,
    tiebreakers: Sequence[Column],
    share: Column,
) -> DataFrame:
    """Add `before`, the total weight of the preceding rows in the same group, ordered by `draw`.

    `draw` is uniform in [0, 1), so each group can be range-partitioned into even slices without
    sampling. `share` is the fraction of all rows in a row's group; it sets the number of slices
    and does not affect the result. Each slice is a separate window partition, and a lookup table
    with a few rows per task supplies the total weight of the preceding slices. The input is
    scanned twice and shuffled once.
    """
    num_slices = ceil(
        share * _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    )
    sliced_df = df.withColumns(
        {"slice": floor(col("draw") * num_slices), "weight": weight}
    )

    totals_df = sliced_df.groupBy(group_col, "slice").agg(
        F.sum("weight").alias("weight")
    )
    offsets_df = totals_df.select(
        group_col,
        "slice",
        _exclusive_prefix_sum([group_col], [col("slice")]).alias("earlier"),
    )
    joined_df = join_lookups(
        sliced_df, Lookup.of(offsets_df, [group_col, "slice"]), row_id="draw"
    )
    prefix_sum = col("earlier") + _exclusive_prefix_sum(
        [group_col, "slice"], [col("draw"), *tiebreakers]
    )
    return joined_df.withColumn("before", prefix_sum).drop("slice", "weight", "earlier")


def _exclusive_prefix_sum(
    partition_cols: Sequence[str], order_cols: Sequence[Column]
) -> Column:
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("weight").over(running_window) - col("weight")
