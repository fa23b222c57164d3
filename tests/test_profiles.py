"""Tests for exact profiles of edge-case tables, and for sketch accuracy against exact pandas results."""

import math
import random
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.compare import as_tuples, assert_rows_equal
from tests.made_up import create_df
from tillwatch.operators import profile
from tillwatch.operators.binned_ranks import approx_spearman_matrix
from tillwatch.plans import profiling
from tillwatch.reports import distributions
from tillwatch.sources.csv_files import read_csv
from tillwatch.sources.tables import TRAIN, table_path


@pytest.fixture(scope="module")
def unusual(spark):
    """Return a DataFrame with types outside the transaction schema and names that collide with profile columns."""
    return create_df(
        spark,
        "`a.b c` string, value string, n double, column_name decimal(4,1), flag boolean, day date",
        [
            ("a", " 2020-02-29", 0.0, Decimal("1.5"), True, None),
            ("a", "x", -0.0, Decimal("2.5"), True, None),
            ("b", None, math.nan, None, False, None),
            ("c", None, 3.0, None, None, None),
            ("c", None, 3.0, None, None, None),
            (None, None, math.inf, None, None, None),
        ],
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def train(data_dir):
    return pd.read_parquet(table_path(data_dir, TRAIN)).replace(
        [math.inf, -math.inf], math.nan
    )


def exact_spearman(pdf, col_a, col_b):
    complete_pairs = pdf[[col_a, col_b]].dropna()
    return len(complete_pairs), complete_pairs[col_a].rank().corr(
        complete_pairs[col_b].rank()
    )


def test_column_profile_supports_arbitrary_flat_schema(unusual):
    assert_rows_equal(
        profile.column_profile(unusual),
        [
            ("a.b c", "string", "a", 3, 1, 2, False),
            ("value", "string", " 2020-02-29", 2, 4, 0, True),
            ("n", "double", "0.0", 2, 2, 2, None),
            ("column_name", "decimal(4,1)", "1.5", 2, 4, 0, None),
            ("flag", "boolean", "false", 2, 3, 1, None),
            ("day", "date", None, 0, 6, 0, None),
        ],
    )


def test_numeric_and_string_profiles_select_columns_by_type(unusual):
    assert_rows_equal(
        profile.describe(unusual).select("column_name", "n", "mean", "p25", "max"),
        [("n", 4, 1.5, 0.0, 3.0), ("column_name", 2, 2.0, 1.75, 2.5)],
    )
    assert_rows_equal(
        profile.top_values(unusual, k=1),
        [("a.b c", 1, "a", 2, 100 / 3, 3), ("value", 1, " 2020-02-29", 1, 100 / 6, 2)],
    )
    histogram_df = distributions.numeric_histograms(unusual, bins=2).where(
        "column_name = 'n'"
    )
    assert_rows_equal(histogram_df, [("n", 0, 0.0, 1.5, 2), ("n", 1, 1.5, 3.0, 2)])


@pytest.mark.parametrize(
    "report", [profile.describe, profile.top_values, distributions.numeric_histograms]
)
def test_report_is_empty_without_columns_of_matching_type(unusual, report):
    assert as_tuples(report(unusual.select("flag", "day"))) == []


def test_row_summary_counts_duplicates_excluding_first_occurrence(unusual):
    expected = {
        "total_rows": 6,
        "duplicate_rows": 1,
        "unique_rows": 5,
        "num_columns": 6,
    }
    assert_rows_equal(profile.row_summary(unusual), expected.items())


def test_column_profile_matches_pandas_and_is_saved(spark, data_dir, train, tmp_path):
    profile_df = profiling.profile_columns(spark, data_dir, str(tmp_path))
    parsers = {
        "double": float,
        "date": date.fromisoformat,
        "timestamp_ntz": pd.Timestamp,
        "string": str,
    }
    sorted_train = train.sort_values("trans_num")
    assert profile_df.count() == len(train.columns)
    for row in profile_df.collect():
        non_null = sorted_train[row.column_name].dropna()
        assert parsers.get(row.dtype, int)(row.example_value) == non_null.iloc[0]
        assert row.n_unique_non_na == non_null.nunique()
        assert row.is_na == len(train) - len(non_null)
        assert row.n_unique_dup == (non_null.value_counts() > 1).sum()
    saved_df = read_csv(spark, str(tmp_path / "column_profile"))
    assert saved_df.columns == profile_df.columns
    assert_rows_equal(
        saved_df.select("column_name"), [(name,) for name in train.columns]
    )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir, train):
    estimates = as_tuples(profiling.approx_distinct_counts(spark, data_dir))
    assert [name for name, _, _ in estimates] == list(train.columns)
    for name, n_non_null, estimate in estimates:
        assert estimate <= n_non_null == train[name].count()
        assert estimate == pytest.approx(train[name].nunique(), rel=0.05)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir, train):
    non_null = train.dropna(subset="amt")
    estimates = as_tuples(profiling.approx_amount_quantiles(spark, data_dir))
    assert len(estimates) == 5 * (non_null.category.nunique() + 1)
    for level, key, pct, n, estimate in estimates:
        amounts = (
            non_null.amt
            if level == "overall"
            else non_null.amt[non_null.category == key]
        )
        assert n == len(amounts)
        assert (amounts < estimate).sum() <= (pct / 100 + 0.001) * n + 1
        assert (amounts <= estimate).sum() >= (pct / 100 - 0.001) * n - 1


def test_approx_frequent_values_finds_all_heavy_hitters_and_excludes_rare_values(
    spark, data_dir
):
    table = pq.read_table(table_path(data_dir, TRAIN))
    estimates = {
        row[:2]: row[2]
        for row in as_tuples(profiling.approx_frequent_values(spark, data_dir))
    }
    exact_counts = {
        (name, str(entry["values"])): entry["counts"]
        for name in profiling.LOOKUP_KEYS
        for entry in table[name].drop_null().value_counts().to_pylist()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(table)
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.009 * len(table)
        assert abs(estimate - exact_counts[key]) <= 0.001 * len(table)


def test_approx_rank_correlation_is_within_tolerance(spark, data_dir, train):
    estimates = as_tuples(profiling.approx_rank_correlation(spark, data_dir))
    assert len(estimates) == 45
    for col_a, col_b, n, estimate in estimates:
        assert (n, estimate) == pytest.approx(
            exact_spearman(train, col_a, col_b), abs=0.01
        )


def test_approx_spearman_uses_exact_ranks_when_pair_falls_in_one_bin(spark):
    rng = random.Random(2)
    rows = [
        (index, float(index), rng.random() if 2001 < index < 2008 else None, 1.0, None)
        for index in range(6000)
    ]
    df = create_df(
        spark, "id int, x double, rare double, flat double, none double", rows
    )
    matrix_df = approx_spearman_matrix(df, df.columns[1:], row_id="id")
    n, rho = exact_spearman(
        pd.DataFrame(rows, columns=df.columns, dtype=np.float64), "rare", "x"
    )
    null_pairs = [("none", other, 0, None) for other in ("x", "rare", "flat")]
    constant_pairs = [("flat", "x", 6000, None), ("flat", "rare", 6, None)]
    assert_rows_equal(
        matrix_df, [("rare", "x", n, float(rho)), *constant_pairs, *null_pairs]
    )
