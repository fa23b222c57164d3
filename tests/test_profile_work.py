"""Tests that profiling optimizations avoid unnecessary work without changing results."""

import re

from tests.compare import assert_rows_equal
from tests.made_up import create_df
from tillwatch.operators import profile


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_summary_avoids_full_row_shuffle_without_duplicates(spark):
    summary_df = profile.row_summary(
        spark.range(100).selectExpr("id * 2 AS even", "string(id) AS text")
    )
    assert "hashpartitioning(field_" not in get_physical_plan(summary_df)
    assert dict(summary_df.collect()) == {
        "total_rows": 100,
        "duplicate_rows": 0,
        "unique_rows": 100,
        "num_columns": 2,
    }


def test_hash_collisions_are_not_counted_as_duplicates(either):
    # Nulls leave the hash unchanged, so the first three rows have the same hash.
    df = create_df(either, "a int, b int", [(1, None), (None, 1), (None, 1), (2, 3)])
    expected = {
        "total_rows": 4,
        "duplicate_rows": 1,
        "unique_rows": 3,
        "num_columns": 2,
    }
    assert dict(profile.row_summary(df).collect()) == expected


def test_numeric_distinct_counts_are_exact_without_string_cast(spark):
    df = spark.range(4).selectExpr(
        f"{2**62} + id AS large", "double(id div 2) AS half", "int(id % 3) AS small"
    )
    counts_df = profile.distinct_counts(df)
    assert not re.search(r"posexplode\(.* as string", get_physical_plan(counts_df))
    assert_rows_equal(
        counts_df, [("large", 4, 0, 0), ("half", 2, 0, 2), ("small", 3, 0, 1)]
    )


def test_example_values_can_come_from_rows_before_or_tied_with_first_complete_row(
    spark,
):
    rows = [
        (3, "a", "a", "a"),
        (2, "b", "b", "z"),
        (2, None, None, "y"),
        (1, "c", "x", None),
        (None, "w", None, None),
    ]
    profile_df = profile.column_profile(
        create_df(spark, "id int, p string, q string, r string", rows), "id"
    )
    assert_rows_equal(
        profile_df.select("column_name", "example_value"),
        [("id", "1"), ("p", "w"), ("q", "x"), ("r", "y")],
    )
