"""Feature selection: ranking and screening features against a target, and pruning raw columns."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    min_by,
    row_number,
    when,
)

from tillwatch.functions.numbers import snap, translate
from tillwatch.operators.correlation import (
    ColumnPair,
    column_pairs,
    correlate,
    pearson,
    spearman,
)
from tillwatch.operators.information import mutual_information
from tillwatch.operators.profile import distinct_counts
from tillwatch.schema import KEY, as_column, to_ddl, numeric_columns, text_columns

# Two-sided critical values of t for large samples, at p = 0.01 and p = 0.05.
HIGHLY_SIGNIFICANT_T = 2.576
SIGNIFICANT_T = 1.96

FeaturesByTarget = Mapping[str, Sequence[str]]

_PAIR_COLUMN_ALIASES = {"column_a": "feature", "column_b": "target"}


def rank_features(
    df: DataFrame,
    target: str,
    method: str = "spearman",
    top_k: int | None = None,
    row_id: str = KEY,
) -> DataFrame:
    """Rank the other numeric columns by absolute correlation with the target, reporting signed scores.

    The result is empty if the target is missing or non-numeric.
    """
    score_col = f"{method}_corr_with_{target}"
    numeric_cols = numeric_columns(df)
    features = [name for name in numeric_cols if name != target]
    if target not in numeric_cols or not features:
        schema = to_ddl({"feature": "string", score_col: "double", "position": "int"})
        return df.sparkSession.createDataFrame([], schema)

    ranked_df = _rank_by_strength(
        correlate(df, _feature_target_pairs({target: features}), method, row_id), top_k
    )
    return ranked_df.select("feature", col("r").alias(score_col), "position")


def top_correlated(
    df: DataFrame, targets: Sequence[str], k: int | None = 10
) -> DataFrame:
    """Return the `k` numeric columns with the largest absolute Pearson correlation for each target."""
    numeric_cols = numeric_columns(df)
    pairs = _feature_target_pairs(
        {
            target: [name for name in numeric_cols if name != target]
            for target in targets
        }
    )
    ranked_df = _rank_by_strength(pearson(df, pairs), k)
    return ranked_df.select("target", "position", "feature", F.abs("r").alias("abs_r"))


def correlation_screen(
    df: DataFrame,
    features_by_target: FeaturesByTarget,
    min_r: float = 0.05,
    row_id: str = KEY,
) -> DataFrame:
    """Flag a feature to `keep` if its absolute Pearson r reaches `min_r` or its Spearman rho is significant."""
    spearman_df = spearman(
        df, _feature_target_pairs(features_by_target), row_id
    ).select(*_PAIR_COLUMN_ALIASES, col("r").alias("rho"))
    n = col("n")
    r, rho = (when(n > 2, col(name)) for name in ("r", "rho"))

    def t_stat_exceeds(critical_value: float) -> Column:
        return rho * rho * (n - 2) > (1 - rho * rho) * critical_value**2

    significance = (
        when(t_stat_exceeds(HIGHLY_SIGNIFICANT_T), "high")
        .when(t_stat_exceeds(SIGNIFICANT_T), "significant")
        .otherwise("none")
    )
    should_keep = coalesce(
        (F.abs(r) >= min_r) | t_stat_exceeds(SIGNIFICANT_T), lit(False)
    )
    correlations_df = (
        pearson(df, _feature_target_pairs(features_by_target))
        .join(spearman_df, list(_PAIR_COLUMN_ALIASES))
        .withColumnsRenamed(_PAIR_COLUMN_ALIASES)
    )
    return correlations_df.select(
        "target",
        "feature",
        n,
        r.alias("pearson_r"),
        rho.alias("spearman_rho"),
        significance.alias("significance"),
        should_keep.alias("keep"),
    )


def information_screen(
    df: DataFrame,
    features_by_target: FeaturesByTarget,
    high_cardinality_cols: Collection[str] = (),
    threshold: float = 0.01,
    high_cardinality_threshold: float = 0.002,
) -> DataFrame:
    """Flag features to `keep` by mutual information, with a lower threshold for `high_cardinality_cols`."""
    min_score = when(
        col("feature").isin(*high_cardinality_cols), high_cardinality_threshold
    ).otherwise(threshold)
    should_keep = coalesce(col("mutual_info") >= min_score, lit(False))
    scores_df = mutual_information(
        df, _feature_target_pairs(features_by_target)
    ).withColumnsRenamed(_PAIR_COLUMN_ALIASES)
    return scores_df.select(
        "target", "feature", "n", "mutual_info", should_keep.alias("keep")
    )


def classify_columns(
    df: DataFrame,
    targets: Collection[str],
    free_text_cols: Collection[str] = (),
    max_r: float = 0.95,
) -> DataFrame:
    """Assign each column a `verdict`: target, constant, free_text, identifier, redundant or keep.

    A numeric column is redundant with the first earlier column whose absolute correlation with it
    is at least `max_r`.
    """
    name = col("column_name")
    distinct_count = col("n_unique_non_na")
    classification = (
        when(name.isin(*targets), "target")
        .when(distinct_count <= 1, "constant")
        .when(name.isin(*free_text_cols), "free_text")
        .when(name.isin(*text_columns(df)) & (col("n_unique_dup") == 0), "identifier")
        .when(isnotnull("partner"), "redundant")
        .otherwise("keep")
    )
    numeric_cols = [column for column in numeric_columns(df) if column not in targets]
    return _with_first_correlated_column(
        distinct_counts(df), df, numeric_cols, max_r
    ).select(
        name,
        distinct_count.alias("n_distinct"),
        classification.alias("verdict"),
        when(classification == "redundant", col("partner")).alias("redundant_with"),
    )


def prune_columns(df: DataFrame, classifications_df: DataFrame) -> DataFrame:
    """Select only the columns that `classify_columns` marks as keep or target."""
    selected_rows = (
        classifications_df.filter(col("verdict").isin("keep", "target"))
        .select("column_name")
        .collect()
    )
    selected_cols = {row.column_name for row in selected_rows}
    return df.select(*(as_column(name) for name in df.columns if name in selected_cols))


def _feature_target_pairs(features_by_target: FeaturesByTarget) -> list[ColumnPair]:
    return [
        (feature, target)
        for target, features in features_by_target.items()
        for feature in features
    ]


def _rank_by_strength(correlations_df: DataFrame, top_k: int | None) -> DataFrame:
    rank_window = Window.partitionBy("target").orderBy(
        snap(F.abs("r")).desc_nulls_last(), "feature"
    )
    renamed_df = correlations_df.withColumnsRenamed(_PAIR_COLUMN_ALIASES)
    ranked_df = renamed_df.withColumn("position", row_number().over(rank_window))
    return ranked_df if top_k is None else ranked_df.filter(col("position") <= top_k)


def _with_first_correlated_column(
    profile_df: DataFrame, df: DataFrame, numeric_cols: Sequence[str], max_r: float
) -> DataFrame:
    if len(numeric_cols) < 2:
        return profile_df.withColumn("partner", lit(None).cast("string"))
    column_index = translate(
        "column_b", {name: index for index, name in enumerate(numeric_cols)}
    )
    correlated_df = (
        pearson(df, column_pairs(numeric_cols))
        .filter(F.abs("r") >= max_r)
        .groupBy(col("column_a").alias("column_name"))
        .agg(min_by("column_b", column_index).alias("partner"))
    )
    return profile_df.join(correlated_df, "column_name", "left")
