"""Reshaping helpers: cleaning, unpivoting, per-column aggregates, grouping sets and filling missing keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode_outer,
    get,
    grouping_id,
    inline,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
)

from tillwatch.functions.numbers import finite, null_to_zero, translate
from tillwatch.schema import alias_columns, as_column, float_columns

LEVEL_COL = "level"
SLOT_COL = "slot"

Levels = Mapping[str, Sequence[str]]

_RELAYS = 1024


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {name: finite(name).cast(dtypes[name]) for name in float_columns(df)}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unpivot(df: DataFrame, value_cols: Iterable[Column | str], dtype: str) -> DataFrame:
    """Unpivot to long format: `slot` is each expression's 0-based index, and `value` is cast to `dtype`.

    This lets many columns share one scan and one shuffle. Grouping by index is faster than by name,
    so call `with_slot_names` last.
    """
    values_array = array(*(as_column(column).cast(dtype) for column in value_cols))
    return df.select(
        posexplode(values_array.cast(f"array<{dtype}>")).alias(SLOT_COL, "value")
    )


def literal_for_slot(constants: Iterable, dtype: str) -> Column:
    """Return the constant at the row's `slot` index, cast to `dtype`."""
    return get(lit(list(constants)), SLOT_COL).cast(dtype)


def with_slot_names(
    df: DataFrame, names: Iterable[str], output_col: str = "column_name"
) -> DataFrame:
    """Replace the `slot` index with a leading `output_col` column holding the corresponding name."""
    return df.select(literal_for_slot(names, "string").alias(output_col), "*").drop(
        SLOT_COL
    )


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], agg_fn: Callable[[str], Mapping[str, Column]]
) -> DataFrame:
    """Return one row of aggregates per `column_name`, even if the input is empty."""
    summaries = [
        struct(lit(name).alias("column_name"), *alias_columns(agg_fn(name)))
        for name in columns
    ]
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def relay() -> Column:
    """Return a salt key, derived from the partition ID, for two-stage sketch aggregation.

    The second stage then merges a bounded number of sketches, regardless of the number of input tasks.
    """
    return (spark_partition_id() % _RELAYS).alias("relay")


def level_keys(levels: Levels) -> list[str]:
    """Return the deduplicated key columns of all levels."""
    return list(dict.fromkeys(chain.from_iterable(levels.values())))


def aggregate_by_level(
    df: DataFrame, levels: Levels, agg_exprs: Mapping[str, Column]
) -> DataFrame:
    """Aggregate over multiple grouping sets in one pass, identifying each in the `level` column.

    Keys that a level does not use are null in its rows.
    """
    keys = level_keys(levels)
    if len(levels) == 1:
        (level_name,) = levels
        return df.groupBy(*keys).agg(
            lit(level_name).alias(LEVEL_COL), *alias_columns(agg_exprs)
        )

    # `grouping_id` has a bit set for each key excluded from the grouping set.
    key_bits = {key: 1 << position for position, key in enumerate(reversed(keys))}
    level_by_grouping_id = {
        sum(bit for key, bit in key_bits.items() if key not in group_cols): level
        for level, group_cols in levels.items()
    }
    grouped = df.groupingSets(
        [list(group_cols) for group_cols in levels.values()], *keys
    )
    return grouped.agg(
        translate(grouping_id(), level_by_grouping_id).alias(LEVEL_COL),
        *alias_columns(agg_exprs),
    )


def fill_missing_keys(
    df: DataFrame,
    key: str,
    domain: Column,
    group_cols: Sequence[str] = (),
    counts: Sequence[str] = (),
) -> DataFrame:
    """Densify an aggregate so that each group has a row for every value of `domain`.

    Added rows are 0 in the `counts` columns and null elsewhere. `key` must have a small, fixed set
    of non-null values, such as hours or bins. `domain` is an array, and may aggregate over the
    group, as in `sequence(min(key), max(key))`.
    """
    value_cols = [name for name in df.columns if name != key and name not in group_cols]
    rows_by_key = map_from_entries(collect_list(struct(key, struct(*value_cols))))
    # With a plain explode, Spark would infer a filter on `domain` and evaluate it on every input row.
    spine_df = (
        df.groupBy(*group_cols)
        .agg(rows_by_key.alias("_found"), domain.alias("_domain"))
        .select(*group_cols, "_found", explode_outer("_domain").alias(key))
    )
    row = col("_found")[as_column(key)]
    fill_exprs = {
        name: null_to_zero(row[name]) if name in counts else row[name]
        for name in value_cols
    }
    return spine_df.dropna(subset=key).select(
        *group_cols, key, *alias_columns(fill_exprs)
    )


def index_range(size: int) -> Column:
    """Return an array of the integers from 0 to `size - 1`."""
    return F.slice(sequence(lit(0), lit(size)), 1, size)
