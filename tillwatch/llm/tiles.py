"""Salted join for skewed keys that may produce too many matches for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillwatch.operators.lookups import Lookup, join_lookups
from tillwatch.runtime import get_shuffle_partitions


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int
) -> DataFrame:
    """Inner join on `key`, adding the `tile_row` and `tile_column` in which each pair was matched.

    A join key with more than `tile_rows` rows on the right is split into a square grid of tiles.
    Each left row is replicated across one grid row and each right row across one grid column, so
    every pair matches exactly once. Spark's built-in skew join handling is not sufficient because
    it considers the size of the inputs, not the size of their product.
    """
    tile_counts_df = right.groupBy(key).agg(ceil(count("*") / tile_rows).alias("tiles"))
    skewed_keys = Lookup.of(tile_counts_df.filter("tiles > 1"), [key])
    grid_size = coalesce("tiles", lit(1))
    join_keys = [key, "tile_row", "tile_column"]

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_tile_counts_df = join_lookups(
            df.withColumn(salt_col, xxhash64(*df.columns)), skewed_keys, row_id=salt_col
        )
        replica_index = explode(sequence(lit(0), grid_size - 1))
        replicated_df = with_tile_counts_df.withColumn(
            salt_col, pmod(salt_col, grid_size)
        ).withColumn(replica_col, replica_index)
        return replicated_df.drop("tiles").repartition(
            get_shuffle_partitions(df.sparkSession), *join_keys
        )

    return salt_and_replicate(left, "tile_row", "tile_column").join(
        salt_and_replicate(right, "tile_column", "tile_row").hint("merge"), join_keys
    )
