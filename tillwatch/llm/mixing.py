"""Mix data sources to target weights using hierarchical token budgets."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    sequence,
    struct,
)

from tillwatch.llm.cluster import materialize_table
from tillwatch.llm.columns import (
    DOC_ID,
    ROW_STRUCT,
    map_lookup,
    seeded_uniform,
    unpack_row_struct,
)
from tillwatch.llm.seeded_order import with_exclusive_prefix_sum
from tillwatch.operators.lookups import Lookup, join_lookups
from tillwatch.runtime import materialize
from tillwatch.schema import as_column


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: a column and the weights of its values relative to their siblings.

    Values without an explicit weight, including null, use `default`. A weight of 0 excludes the branch.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.default)
        ):
            raise ValueError(
                f"The weights of {self.column} must be finite and not negative"
            )

    def weight_of(self, value: Column) -> Column:
        """Return the weight of the node with this value."""
        return map_lookup(
            value,
            {name: float(weight) for name, weight in self.weights.items()},
            float(self.default),
        )


@dataclass(frozen=True)
class Mixture:
    """Allocates a token budget across a hierarchy such as domain, language and source.

    The budget is `total_tokens` if set, otherwise `corpus_share` times the corpus token count. Each
    node splits its budget among its children by weight. No leaf is read more than `max_epochs`
    times; a node's excess budget is redistributed to its siblings, and to its parent's siblings
    only once those are also at capacity. If total capacity is below the budget, the mixture is smaller.

    Both methods require `doc_id`, `n_tokens` and the level columns. Each row is treated as a
    separate document, even if its id is null or duplicated. Rows without tokens are never selected,
    and empty input returns no rows.
    """

    levels: tuple[Level, ...]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or min(self.total_tokens or 0, self.corpus_share, self.max_epochs) < 0
        ):
            raise ValueError(
                "A mixture needs a level, and no negative budget or number of epochs"
            )

    def budgets(self, docs: DataFrame) -> DataFrame:
        """Return one row per leaf with its level values as strings, `documents`, `tokens` and `budget`."""
        level_cols = [
            col("path")[depth].alias(level.column)
            for depth, level in enumerate(self.levels)
        ]
        return self._leaf_budgets(self._in_tree(docs)).select(
            *level_cols, "documents", "tokens", "budget"
        )

    def select(self, docs: DataFrame) -> DataFrame:
        """Return each row once per `epoch` that samples it, with `tokens_taken` and `epoch_order`.

        Each epoch reads a leaf's documents in its own seeded order, by ascending `epoch_order`. The
        leaf takes exactly its budget from the start of that stream, so only its last document can have
        `tokens_taken` below `n_tokens`. Existing columns with the same names are overwritten.
        """
        paths_df = materialize_table(self._in_tree(docs))
        allocated_df = join_lookups(
            paths_df, Lookup.of(self._leaf_budgets(paths_df), ["path"]), row_id=DOC_ID
        ).filter("budget > 0")

        # Earlier epochs are included in full, so only the last epoch needs sorting.
        last_epoch = expr("int((budget - 1) div tokens)")
        keyed_df = allocated_df.withColumns(
            {"last_epoch": last_epoch, "draw": self._order(last_epoch)}
        )
        cumulative_df = with_exclusive_prefix_sum(
            keyed_df, "path", col("size"), [col(DOC_ID), col("size")], col("share")
        )

        epoch = explode(sequence(lit(0), "last_epoch"))
        tokens_taken = expr(
            "if(epoch < last_epoch, size, least(size, budget - last_epoch * tokens - before))"
        )
        epochs_df = cumulative_df.withColumn("epoch", epoch).withColumns(
            {"tokens_taken": tokens_taken, "epoch_order": self._order(col("epoch"))}
        )
        return unpack_row_struct(
            epochs_df.filter("tokens_taken > 0"), "epoch", "tokens_taken", "epoch_order"
        )

    def _order(self, epoch: Column) -> Column:
        return seeded_uniform(self.seed, epoch, DOC_ID)

    def _in_tree(self, docs: DataFrame) -> DataFrame:
        path = array(*(as_column(level.column).cast("string") for level in self.levels))
        n_tokens = col("n_tokens").cast("long")
        return docs.select(
            DOC_ID,
            path.alias("path"),
            n_tokens.alias("size"),
            struct("*").alias(ROW_STRUCT),
        ).filter("size > 0")

    def _leaf_budgets(self, paths_df: DataFrame) -> DataFrame:
        leaves_df = materialize(
            paths_df.groupBy("path").agg(
                count("*").alias("documents"), F.sum("size").alias("tokens")
            )
        )
        n_docs, n_tokens = leaves_df.agg(F.sum("documents"), F.sum("tokens")).first()
        total_budget = (
            round(self.corpus_share * (n_tokens or 0))
            if self.total_tokens is None
            else self.total_tokens
        )

        weights = [
            level.weight_of(col("path")[depth])
            for depth, level in enumerate(self.levels)
        ]
        eligible_df = leaves_df.filter(array_min(array(*weights)) > 0)
        capacity = F.sum(floor(col("tokens") * float(self.max_epochs))).alias(
            "capacity"
        )
        allocated_df = None
        for depth, weight in enumerate(weights):
            nodes_df = eligible_df.groupBy(
                F.slice("path", 1, depth + 1).alias("path")
            ).agg(capacity)
            nodes_df = nodes_df.withColumns(
                {"parent": F.slice("path", 1, depth), "weight": weight}
            )
            if allocated_df is None:
                allocated_df = _allocate_budget(
                    nodes_df.withColumn("offered", lit(total_budget))
                )
            else:
                allocated_df = _allocate_budget(
                    nodes_df.join(allocated_df.toDF("parent", "offered"), "parent")
                )
        budgets_df = leaves_df.join(allocated_df, "path", "left").fillna({"budget": 0})
        return budgets_df.withColumn("share", col("documents") / (n_docs or 1))


def _allocate_budget(nodes_df: DataFrame) -> DataFrame:
    """Compute each node's `budget` as its weighted share of the parent's (`offered`), capped at `capacity`.

    Uses water-filling: siblings saturate in order of capacity per unit weight. Each node's candidate
    rate assumes that earlier siblings are saturated and the rest split the remainder by weight. The
    true rate is the maximum of these candidates.
    """
    parent_window = Window.partitionBy("parent")
    ordered_window = parent_window.orderBy(col("capacity") / col("weight"), "path")
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    reverse_window = parent_window.orderBy(
        desc(col("capacity") / col("weight")), desc("path")
    )

    remaining_budget = col("offered") - (
        F.sum("capacity").over(cumulative_window) - col("capacity")
    )
    return (
        nodes_df.withColumn(
            "rate", remaining_budget / F.sum("weight").over(reverse_window)
        )
        .withColumn(
            "exact",
            least("capacity", col("weight") * F.max("rate").over(parent_window)),
        )
        # Round the running total rather than each share, so the parent's budget is preserved exactly.
        .withColumn(
            "through", F.round(F.sum("exact").over(cumulative_window)).cast("long")
        )
        .select(
            "path",
            (col("through") - lag("through", 1, 0).over(ordered_window)).alias(
                "budget"
            ),
        )
    )
