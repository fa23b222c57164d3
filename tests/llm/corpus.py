"""Synthetic text and small DataFrame builders for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.made_up import create_df
from tillwatch.sources.tables import table_path

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "a",
    "two words",
    "12 + 34",
    "no break \U0001f6d2 Café \x00",
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "node",
    "label",
    "Score",
    "spans",
    "size",
    "draw",
    "path",
    "count",
    "verdict",
    "weight",
    "a.b",
)


def prose(
    rng: random.Random,
    num_words: int,
    syllables: Sequence[str] = ("ba", "ne", "ku", "fi", "ga", "wen"),
) -> str:
    """Generate random words of one to four syllables, with occasional full stops."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        + rng.choice([""] * 9 + ["."])
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a multi-partition documents DataFrame with `CONFLICTING_COLUMNS`. IDs default to 0, 1, 2, etc."""
    rows = list(enumerate(texts) if ids is None else zip(ids, texts))
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows).repartition(3)
    )


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of (ID, vector) pairs with `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        create_df(spark, "vec_id bigint, embedding array<double>", rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in `CONFLICTING_COLUMNS`."""
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def read(data_dir: str, name: str) -> pd.DataFrame:
    """Read a Parquet table from `data_dir` into pandas."""
    return pd.read_parquet(table_path(data_dir, name))


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
