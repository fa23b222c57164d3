"""Join per-key statistics to DataFrames, using broadcast or salted joins to handle any size or skew."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillwatch.functions.numbers import null_to_zero
from tillwatch.operators.reshape import LEVEL_COL, Levels, level_keys, union_all
from tillwatch.runtime import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    materialize,
    get_setting,
    get_shuffle_partitions,
)
from tillwatch.schema import KEY, as_column, columns_of_type, quoted, text_columns

_BYTES_PER_FIELD = 8
_BYTES_PER_HASH_ENTRY = 48

# Salts can hash to the same partition, so many small salt buckets balance better than a few large ones.
_SALTS_PER_SHARE = 8


@dataclass(frozen=True)
class Lookup:
    """A materialized table with at most one row per key, and its estimated in-memory size."""

    table: DataFrame
    keys: tuple[str, ...]
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Lookup:
        """Create a lookup by materializing `df` and estimating its size."""
        materialized_df = materialize(df)
        return cls(
            materialized_df,
            tuple(keys),
            materialized_df.agg(_estimate_size_bytes(materialized_df)).first()[0],
        )


def build_lookups_by_level(
    materialized_df: DataFrame, levels: Levels
) -> dict[str, Lookup]:
    """Split a materialized table into one lookup per level, renaming value columns to `<level>_<column>`."""
    bytes_by_level = dict(
        materialized_df.groupBy(LEVEL_COL)
        .agg(_estimate_size_bytes(materialized_df))
        .collect()
    )
    value_cols = [
        name
        for name in materialized_df.columns
        if name not in (LEVEL_COL, *level_keys(levels))
    ]

    def select_level(level: str) -> DataFrame:
        renames = {name: f"{level}_{name}" for name in value_cols}
        level_df = materialized_df.filter(col(LEVEL_COL) == level).select(
            *levels[level], *value_cols
        )
        return level_df.withColumnsRenamed(renames)

    return {
        level: Lookup(select_level(level), tuple(keys), bytes_by_level.get(level, 0))
        for level, keys in levels.items()
    }


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join using null-safe equality, keeping only the left side's join key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        as_column(key).eqNullSafe(as_column(alias))
        for key, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), conditions, how
    ).drop(*right_aliases.values())


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return keys whose row count exceeds both the mean partition size and `HOT_KEY_ROWS`, or None.

    `_shares` is the number of partitions each key would fill at that threshold. There are fewer hot keys
    than shuffle partitions, so the result is always small enough to broadcast.
    """
    spark, row_count = df.sparkSession, col("_rows")
    min_threshold = get_setting(spark, HOT_KEY_ROWS)
    key_counts_df = df.groupBy(*keys).agg(count("*").alias("_rows"))
    # Collapse all low-count keys into one group, so the total is available without a second scan.
    candidate_key = when(row_count > min_threshold, struct(*keys)).alias("_key")
    counts_df = materialize(
        key_counts_df.groupBy(candidate_key).agg(F.sum(row_count).alias("_rows"))
    )
    is_large = isnotnull("_key")
    total_rows, max_key_rows = counts_df.agg(
        F.sum(row_count), F.max(when(is_large, row_count))
    ).first()
    threshold = max((total_rows or 0) / get_shuffle_partitions(spark), min_threshold)
    if (max_key_rows or 0) <= threshold:
        return None
    return counts_df.filter(is_large & (row_count > threshold)).select(
        "_key.*", ceil(row_count / threshold).alias("_shares")
    )


def join_lookups(
    df: DataFrame,
    *lookups: Lookup,
    row_id: str = KEY,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left join each lookup to `df`. Every row appears exactly once, and unmatched keys get null values.

    Lookups within the broadcast threshold are broadcast. Larger ones use a shuffle join in which
    hot keys are salted with a hash of `row_id` to spread them across tasks. Detecting hot keys
    requires a scan of `df`, or of `keys_from`, a cheaper DataFrame with the same keys.
    """
    broadcast_threshold = get_setting(df.sparkSession, BROADCAST_BYTES)
    large_tables_by_keys = defaultdict(list)
    for lookup in lookups:
        if lookup.size_bytes > broadcast_threshold:
            large_tables_by_keys[lookup.keys].append(lookup.table)

    # Run the shuffle joins first, while the rows are still narrow.
    result_df = df
    for keys, lookup_dfs in large_tables_by_keys.items():
        hot_keys_df = find_hot_keys(df if keys_from is None else keys_from, keys)
        result_df = _salted_join(
            result_df, _merge_lookup_tables(lookup_dfs, keys), keys, hot_keys_df, row_id
        )
    for lookup in lookups:
        if lookup.size_bytes <= broadcast_threshold:
            result_df = join_null_safe(result_df, broadcast(lookup.table), lookup.keys)
    return result_df


def _estimate_size_bytes(df: DataFrame) -> Column:
    fixed_bytes = _BYTES_PER_HASH_ENTRY + _BYTES_PER_FIELD * len(df.columns)
    string_bytes = octet_length(concat_ws("", *map(as_column, text_columns(df))))
    num_elements = sum(
        null_to_zero(array_size(quoted(name)))
        for name in columns_of_type(df, ArrayType)
    )
    return null_to_zero(
        F.sum(string_bytes + fixed_bytes + _BYTES_PER_FIELD * num_elements)
    )


def _merge_lookup_tables(
    lookup_dfs: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Merge lookup tables that share join keys, so the input rows are shuffled only once."""
    if len(lookup_dfs) == 1:
        return lookup_dfs[0]
    union_df = union_all(lookup_dfs)
    value_cols = [name for name in union_df.columns if name not in keys]
    return union_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in value_cols)
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys_df: DataFrame | None,
    row_id: str,
) -> DataFrame:
    """Run a left sort-merge join, salting hot keys and replicating their lookup rows for every salt."""
    if hot_keys_df is None:
        return join_null_safe(df, lookup_df.hint("merge"), keys)
    num_salts = coalesce(col("_shares") * _SALTS_PER_SHARE, lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_null_safe(input_df, broadcast(hot_keys_df), keys)
            .withColumn("_salt", salt)
            .drop("_shares")
        )

    # Unlike a random salt, a hash sends rows to the same partitions when a task is retried.
    # Including the partition ID also distributes exact duplicates.
    salted_df = add_salt(
        df, pmod(xxhash64(as_column(row_id), spark_partition_id()), num_salts)
    )
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return join_null_safe(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"]
    ).drop("_salt")
