"""Tests for correlation, mutual information and feature ranking against hand-computed values."""

import math

import pytest

from tests.compare import as_tuples, assert_rows_equal
from tests.made_up import create_df
from tillwatch.operators.correlation import pearson, spearman
from tillwatch.operators.information import mutual_information
from tillwatch.operators.selection import rank_features
from tillwatch.sources.tables import TRAIN, read_table


def test_spearman_drops_nulls_pairwise_before_ranking(spark):
    points = [(1, 1, 10), (2, 2, 20), (3, 2, 30), (4, 4, 20), (5, None, 15)]
    df = create_df(spark, "id int, x double, y double", points)
    assert_rows_equal(spearman(df, [("x", "y")], "id"), [("x", "y", 4, 0.5)])


def test_spearman_preserves_order_of_integers_beyond_double_precision(spark):
    df = create_df(
        spark,
        "id int, x bigint, y bigint",
        [(i, 2**62 + i, 2**62 - i) for i in range(5)],
    )
    result_df = spearman(df, [("x", "y"), ("id", "y"), ("id", "x")], "id")
    assert_rows_equal(
        result_df, [("x", "y", 5, -1.0), ("id", "y", 5, -1.0), ("id", "x", 5, 1.0)]
    )


def test_correlation_is_null_for_constant_and_all_null_columns(spark):
    df = create_df(
        spark, "y int, flat double, none double", [(i, 0.1, None) for i in range(30)]
    )
    expected = [("flat", "y", 30, None), ("none", "y", 0, None)]
    pairs = [("flat", "y"), ("none", "y")]
    assert_rows_equal(pearson(df, pairs), expected)
    assert_rows_equal(spearman(df, pairs, "y"), expected)


def test_pearson_is_stable_with_large_offset_and_incomplete_pairs(spark):
    points = [(1e9 + x, float(y)) for x, y in [(1, 2), (2, 1), (3, 4), (4, 3)]] + [
        (-1e15, None)
    ]
    assert_rows_equal(
        pearson(create_df(spark, "x double, y double", points), [("x", "y")]),
        [("x", "y", 4, 0.6)],
    )


def test_mutual_information_of_duplicate_independent_and_all_null_columns(spark):
    points = [(a, str(a), b, None) for a in (0, 1) for b in (0, 1, 2)]
    df = create_df(spark, "y int, copy string, other int, none int", points)
    assert_rows_equal(
        mutual_information(df, [(name, "y") for name in ("copy", "other", "none")]),
        [("copy", "y", 6, math.log(2)), ("other", "y", 6, 0.0), ("none", "y", 0, None)],
    )


@pytest.fixture(scope="module")
def curves(spark):
    points = [(str(y), y, -(3.0**y), y + (-1) ** y, 7) for y in range(12)]
    return create_df(
        spark, "trans_num string, y int, bent double, noisy int, flat int", points
    )


@pytest.mark.parametrize(
    ("method", "top_k", "order"),
    [("spearman", None, ["bent", "noisy", "flat"]), ("pearson", 2, ["noisy", "bent"])],
)
def test_ranks_features_by_correlation_method(curves, method, top_k, order):
    ranking_df = rank_features(curves, "y", method, top_k)
    assert ranking_df.columns == ["feature", f"{method}_corr_with_y", "position"]
    assert [row[0] for row in as_tuples(ranking_df.orderBy("position"))] == order


def test_missing_target_returns_empty_ranking(curves):
    assert rank_features(curves, "absent").isEmpty()


def test_rejects_unknown_method(curves):
    with pytest.raises(ValueError, match="kendall"):
        rank_features(curves, "y", "kendall")
