"""Mutual information between columns treated as categorical."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, when

from tillwatch.functions.numbers import clip
from tillwatch.operators.correlation import ColumnPair, unpivot_pairs, with_pair_names
from tillwatch.operators.reshape import LEVEL_COL, aggregate_by_level
from tillwatch.schema import as_column

_ENTROPY_GROUPING_SETS = {
    "both": ("pair", "a", "b"),
    "first": ("pair", "a"),
    "second": ("pair", "b"),
}


def mutual_information(df: DataFrame, pairs: Sequence[ColumnPair]) -> DataFrame:
    """Return `column_a`, `column_b`, `n` and `mutual_info` in nats, using rows where both are non-null.

    Computed as H(a) + H(b) - H(a, b). Each entropy is a simple sum over counts, so the
    contingency table is never joined to its marginals, regardless of cardinality.
    """
    categories_df = unpivot_pairs(
        df, pairs, lambda name: as_column(name).cast("string")
    )
    contingency_df = categories_df.groupBy("pair", "a", "b").count()
    counts_df = aggregate_by_level(
        contingency_df, _ENTROPY_GROUPING_SETS, {"n": F.sum("count")}
    )
    n = col("n")

    def sum_for_level(level: str, value: Column) -> Column:
        return F.sum(when(col(LEVEL_COL) == level, value))

    def entropy(level: str) -> Column:
        return log(sum_for_level(level, n)) - sum_for_level(
            level, n * log(n)
        ) / sum_for_level(level, n)

    mutual_info = clip(entropy("first") + entropy("second") - entropy("both"), low=0)
    result_df = counts_df.groupBy("pair").agg(
        sum_for_level("both", n).alias("n"), mutual_info.alias("mutual_info")
    )
    return with_pair_names(result_df, pairs)
