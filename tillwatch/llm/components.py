"""Distributed connected components using iterative local contraction."""

from __future__ import annotations

import itertools
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillwatch.operators.lookups import Lookup, join_lookups
from tillwatch.runtime import materialize


def component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return each non-isolated `node` and its `component_id`, the minimum `first_id` in its component.

    `nodes_df` has one row per `node`, with the `first_id` of the rows it represents. `edges_df` has
    endpoints `a` and `b`. Each iteration merges every node into the lowest-hash node among itself
    and its neighbours. This contracts a clique in one iteration and roughly halves a path, so the
    iteration count is logarithmic in component size. No task holds an entire component or neighbourhood.
    """
    roots_df = None
    for iteration in itertools.count():
        canonical_edges_df = edges_df.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges_df = materialize(canonical_edges_df.filter("a != b").distinct())
        if edges_df.isEmpty():
            break
        leaders = _find_merge_targets(edges_df, iteration)
        edges_df = _relabel_nodes(
            _relabel_nodes(edges_df, leaders, "a", spread_by="b"),
            leaders,
            "b",
            spread_by="a",
        )
        if roots_df is None:
            roots_df = leaders.table.withColumnRenamed("leader", "root")
        else:
            roots_df = _relabel_nodes(roots_df, leaders, "root", spread_by="node")

    if roots_df is None:
        return nodes_df.select("node", col("first_id").alias("component_id")).limit(0)
    connected_df = materialize(
        roots_df.join(nodes_df.select("node", "first_id"), "node")
    )
    component_lookup = Lookup.of(
        connected_df.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
    return join_lookups(connected_df, component_lookup, row_id="node").select(
        "node", "component_id"
    )


def _find_merge_targets(edges_df: DataFrame, iteration: int) -> Lookup:
    """Map each node to its leader: the node with the lowest salted hash among itself and its neighbours."""
    salt = lit(iteration)
    min_hash_endpoint = when(
        xxhash64(salt, "a") < xxhash64(salt, "b"), col("a")
    ).otherwise(col("b"))
    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"), min_hash_endpoint.alias("offer")
    )
    leader = min_by("offer", xxhash64(salt, "offer"))
    return Lookup.of(
        candidates_df.groupBy("node").agg(leader.alias("leader")), ["node"]
    )


def _relabel_nodes(
    df: DataFrame, leaders: Lookup, column: str, spread_by: str
) -> DataFrame:
    """Replace each node in `column` with its leader.

    Roots of fully contracted components have no leader and are left unchanged.
    """
    rekeyed_leaders = replace(
        leaders, table=leaders.table.withColumnRenamed("node", column), keys=(column,)
    )
    joined_df = join_lookups(df, rekeyed_leaders, row_id=spread_by)
    return joined_df.withColumn(column, coalesce("leader", column)).drop("leader")
