"""Approximate profiling with mergeable sketches: input rows are fully scanned but never shuffled.

Sketches are merged in two stages, first by the `relay` salt key and then by column or group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tillwatch.functions.numbers import finite, null_to_zero
from tillwatch.operators.quantiles import estimate_quantiles
from tillwatch.operators.reshape import (
    LEVEL_COL,
    SLOT_COL,
    fill_missing_keys,
    index_range,
    with_slot_names,
    nullify_non_finite,
    relay,
)
from tillwatch.operators.statistics import OVERALL
from tillwatch.schema import as_column


def approx_distinct_counts(df: DataFrame, log2_registers: int = 15) -> DataFrame:
    """Return each column's exact non-null count and a HyperLogLog estimate of its distinct count.

    The standard error is about 0.6% by default, and halves each time `log2_registers` increases by 2.
    """

    def build_hll_sketch(value: Column) -> Column:
        return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), log2_registers)

    sketches_df = _build_merged_sketches(
        nullify_non_finite(df), df.columns, build_hll_sketch, hll_union_agg
    )
    estimate = least(null_to_zero(hll_sketch_estimate("sketch")), "n_non_null")
    counts_df = sketches_df.select(
        SLOT_COL, "n_non_null", estimate.alias("approx_distinct")
    )
    filled_df = fill_missing_keys(
        counts_df, SLOT_COL, index_range(len(df.columns)), counts=counts_df.columns[1:]
    )
    return with_slot_names(filled_df, df.columns)


def approx_quantiles(
    df: DataFrame, value_col: str, group_col: str, percents: Sequence[int]
) -> DataFrame:
    """Estimate percentiles overall and per non-null `group_col` key, with rank error well below 0.001."""
    keys_by_level = create_map(
        lit(OVERALL), lit("all"), lit(group_col), as_column(group_col).cast("string")
    )
    values_df = df.select(
        finite(value_col).alias("value"),
        explode(keys_by_level).alias(LEVEL_COL, "group_key"),
    )
    estimates_df = estimate_quantiles(
        values_df.dropna(), [LEVEL_COL, "group_key"], [pct / 100 for pct in percents]
    )
    percentile_entries = explode(map_from_arrays(lit(list(percents)), "estimates"))
    percentiles_df = estimates_df.select(
        "*", percentile_entries.alias("pct", f"approx_{value_col}")
    )
    return percentiles_df.select(
        LEVEL_COL, "group_key", "pct", "n", f"approx_{value_col}"
    )


def approx_frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    min_support: float = 0.01,
    max_error: float = 0.0005,
) -> DataFrame:
    """Return the non-null values with a relative frequency of at least `min_support`, with estimated counts.

    Count error is at most `max_error` times the row count. There are no false negatives, and no
    reported value falls below `min_support` by more than twice `max_error`.
    """
    threshold = min_support - max_error
    # A frequent-items sketch with m counters has an error of at most 3.5 / m times the row count.
    top_k = lit(math.ceil(1 / (threshold - max_error)))
    num_counters = lit(math.ceil(3.5 / max_error))
    sketches_df = _build_merged_sketches(
        df,
        columns,
        lambda value: call_function(
            "approx_top_k_accumulate", value.cast("string"), num_counters
        ),
        lambda sketch: call_function("approx_top_k_combine", sketch, num_counters),
    )
    top_items = inline(call_function("approx_top_k_estimate", col("sketch"), top_k))
    counts_df = sketches_df.select(
        SLOT_COL, "n_rows", top_items.alias("value", "approx_count")
    )
    frequent_df = counts_df.filter(
        isnotnull("value") & (col("approx_count") >= col("n_rows") * threshold)
    )
    return with_slot_names(frequent_df.drop("n_rows"), columns)


def _build_merged_sketches(
    df: DataFrame,
    columns: Sequence[str],
    sketch_fn: Callable[[Column], Column],
    merge_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return `n_rows`, `n_non_null` and the merged `sketch` for each column's `slot`."""
    values_df = df.select(*map(as_column, columns)).toDF(*map(str, range(len(columns))))
    partial_exprs = (
        struct(count(name).alias("n"), sketch_fn(col(name)).alias("sketch"))
        for name in values_df.columns
    )
    grouped_by_salt = values_df.select("*", relay()).groupBy("relay")
    partial_df = grouped_by_salt.agg(
        count("*").alias("n_rows"), array(*partial_exprs).alias("parts")
    )
    grouped_by_column = partial_df.select(
        "n_rows", posexplode("parts").alias(SLOT_COL, "part")
    ).groupBy(SLOT_COL)
    return grouped_by_column.agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("part.n").alias("n_non_null"),
        merge_fn(col("part.sketch")).alias("sketch"),
    )
