"""Exact Pearson and Spearman correlation with pairwise deletion of missing values.

A correlation is null if there are fewer than two complete rows or either column is constant. Spark's
`corr` raises in those cases in ANSI mode, and `ml.stat.Correlation` does not support pairwise deletion.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sqrt,
    struct,
    var_pop,
    when,
)

from tillwatch.functions.numbers import clip, finite, ratio, snap, translate
from tillwatch.operators.lookups import Lookup, join_lookups
from tillwatch.operators.ordering import with_running_totals
from tillwatch.operators.reshape import fill_missing_keys, index_range
from tillwatch.runtime import run_concurrently
from tillwatch.schema import KEY, alias_columns, as_column

ColumnPair = tuple[str, str]


def column_pairs(columns: Sequence[str]) -> list[ColumnPair]:
    """Pair each column with every earlier one, giving the lower triangle of a correlation matrix."""
    return [
        (name, earlier)
        for index, name in enumerate(columns)
        for earlier in columns[:index]
    ]


def correlation_from_sums(
    products: Column, squares_a: Column, squares_b: Column
) -> Column:
    """Compute the correlation from centred sums, or null if either column has zero variance."""
    return clip(ratio(products, sqrt(squares_a) * sqrt(squares_b)), -1, 1)


def unpivot_pairs(
    df: DataFrame, pairs: Sequence[ColumnPair], to_column: Callable[[str], Column]
) -> DataFrame:
    """Unpivot to a `pair` index and values `a` and `b` per row and column pair, dropping rows with a null."""
    columns = list(dict.fromkeys(chain.from_iterable(pairs)))
    values_df = df.select(array(*map(to_column, columns)).alias("values"))
    a, b = (
        get("values", get(lit([columns.index(name) for name in names]), "pair"))
        for names in zip(*pairs)
    )
    exploded_df = values_df.select(
        "values", explode(index_range(len(pairs))).alias("pair")
    )
    return exploded_df.select("pair", a.alias("a"), b.alias("b")).dropna()


def with_pair_names(df: DataFrame, pairs: Sequence[ColumnPair]) -> DataFrame:
    """Replace the `pair` index with `column_a` and `column_b`, adding missing pairs with `n` set to 0."""
    name_a, name_b = (get(lit(list(names)), "pair") for names in zip(*pairs))
    all_pairs_df = fill_missing_keys(df, "pair", index_range(len(pairs)), counts=["n"])
    return all_pairs_df.select(
        name_a.alias("column_a"), name_b.alias("column_b"), "*"
    ).drop("pair")


def pearson(df: DataFrame, pairs: Sequence[ColumnPair]) -> DataFrame:
    """Return `column_a`, `column_b`, row count `n` and Pearson correlation `r` per pair, in one scan."""
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    r = correlation_from_sums(covar_pop("a", "b"), var_pop("a"), var_pop("b"))
    by_pair = unpivot_pairs(df, pairs, finite).groupBy("pair")
    correlations_df = by_pair.agg(
        count("*").alias("n"), when(has_variance, r).alias("r")
    )
    return with_pair_names(correlations_df, pairs)


def spearman(
    df: DataFrame, pairs: Sequence[ColumnPair], row_id: str = KEY, snapped: bool = False
) -> DataFrame:
    """Like `pearson`, but on ranks, with ties assigned their mean rank. Scans `df` more than once.

    Each pair is (feature, target), and the number of targets should be small. Each target is ranked
    once per feature, because features are missing in different rows. The target ranks are joined to
    the rows and summed per feature value. As a result, only distinct values are sorted, once for all
    targets, and the feature ranks are never joined back.

    If `snapped` is true, feature values that differ only by floating-point error are treated as ties.
    """
    features, targets = (list(dict.fromkeys(names)) for names in zip(*pairs))
    xs = [f"x{index}" for index in range(len(features))]
    ys = [f"y{index}" for index in range(len(targets))]
    dtypes = dict(df.dtypes)
    value_exprs = [
        as_column(name) if dtypes[name] == "bigint" else finite(name)
        for name in features + targets
    ]
    values_df = df.select(as_column(row_id), *value_exprs).toDF("row_id", *xs, *ys)

    lookups = run_concurrently(
        df.sparkSession, *(partial(_compute_target_ranks, values_df, y, xs) for y in ys)
    )
    rank_sums_df = _aggregate_ranks_by_value(
        join_lookups(values_df, *lookups, row_id="row_id"), xs, ys, snapped
    )
    correlations_df = (
        with_running_totals(
            rank_sums_df, ["feature"], ["value", "whole"], [f"{y}_n" for y in ys]
        )
        .groupBy("feature")
        .agg(posexplode(array(*map(_rank_correlation, ys))).alias("target", "result"))
    )
    pair_indices = {
        features.index(a) * len(ys) + targets.index(b): index
        for index, (a, b) in enumerate(pairs)
    }
    pair_index = translate(col("feature") * len(ys) + col("target"), pair_indices)
    return with_pair_names(
        correlations_df.select(pair_index.alias("pair"), "result.*").dropna(
            subset="pair"
        ),
        pairs,
    )


def correlate(
    df: DataFrame, pairs: Sequence[ColumnPair], method: str, row_id: str = KEY
) -> DataFrame:
    """Correlate derived features with targets. `method` must be `pearson` or `spearman`."""
    if method == "pearson":
        return pearson(df, pairs)
    if method == "spearman":
        return spearman(df, pairs, row_id, snapped=True)
    raise ValueError(f"Unknown correlation method: {method}")


def _compute_target_ranks(table: DataFrame, y: str, xs: Sequence[str]) -> Lookup:
    """Build a lookup from target value to its centred rank among each feature's non-null rows."""
    counts_df = table.dropna(subset=y).groupBy(y).agg(*map(count, xs)).toDF(y, *xs)
    ranks = array(*map(_centred_rank, xs)).alias(f"{y}_ranks")
    return Lookup.of(with_running_totals(counts_df, [], [y], xs).select(y, ranks), [y])


def _aggregate_ranks_by_value(
    ranked_df: DataFrame, xs: Sequence[str], ys: Sequence[str], snapped: bool
) -> DataFrame:
    """Compute the count, sum and sum of squares of each target's ranks, grouped by feature and value."""
    dtypes = dict(ranked_df.dtypes)
    # Doubles cannot represent every 64-bit integer, so bigints also keep their exact value in `whole`.
    bigint_values = array(*(x if dtypes[x] == "bigint" else lit(0) for x in xs))
    value = col("value").cast("double")
    group_keys = {
        "value": snap(value) if snapped else value,
        "whole": get("wholes", "feature"),
    }
    aggregates = {}
    for y in ys:
        rank = get(f"{y}_ranks", "feature")
        aggregates |= {
            f"{y}_n": count(rank),
            f"{y}_sum": F.sum(rank),
            f"{y}_squares": F.sum(rank * rank),
        }
    return (
        ranked_df.withColumn("wholes", bigint_values)
        .select("*", posexplode(array(*xs)).alias("feature", "value"))
        .dropna(subset="value")
        .groupBy("feature", *alias_columns(group_keys))
        .agg(*alias_columns(aggregates))
    )


def _rank_correlation(y: str) -> Column:
    """Aggregate a feature's ranked `_aggregate_ranks_by_value` output into `n` and `r` for one target."""
    n = col(f"{y}_n")
    feature_rank = _centred_rank(f"{y}_n")
    r = correlation_from_sums(
        products=F.sum(feature_rank * col(f"{y}_sum")),
        squares_a=F.sum(feature_rank * feature_rank * n),
        squares_b=F.sum(f"{y}_squares"),
    )
    return struct(F.sum(n).alias("n"), r.alias("r"))


def _centred_rank(weight: str) -> Column:
    """Return the mean rank of the rows tied at a value, minus the mean rank of all rows."""
    return expr(f"{weight}_before + ({weight} - {weight}_total) / 2")
