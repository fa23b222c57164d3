"""Tests for report parameters and estimate repair against hand-computed results."""

from datetime import date, datetime

import pytest

from tests.compare import as_tuples, assert_rows_equal, values
from tests.made_up import transactions
from tillwatch.models.tasks import SIMILARITY_KEYS
from tillwatch.operators.repair import repair_estimates
from tillwatch.reports import distributions, spending
from tillwatch.schema import TIME


def test_repair_includes_previously_imputed_values_in_later_means(spark):
    df = transactions(
        spark,
        category=["A", "A", "A", "A", "A", "B", "C", None, None],
        merchant=["m1", "m1", "m1", "m1", "m2", "m3", "m4", "m5", "m5"],
        state=["s1", "s1", "s2", "s3", "s1", "s1", "s1", "s1", "s1"],
        amt=[10, -1, 40, 0, -5, -2, 0.4, 9.6, -3],
    )
    repaired_df = repair_estimates(df, "amt", SIMILARITY_KEYS)
    assert repaired_df.columns == df.columns
    assert values(repaired_df, "amt") == pytest.approx(
        [10, 10, 40, 20, 20, 15, 1, 9.6, 9.6]
    )


@pytest.mark.parametrize(
    ("estimates", "repaired"), [([0, -4], [1, 1]), ([0.5, 7], [1, 7])]
)
def test_repair_with_all_invalid_or_all_positive_estimates(spark, estimates, repaired):
    df = transactions(spark, amt=estimates)
    assert values(repair_estimates(df, "amt", ["category"]), "amt") == repaired


def test_pivot_monthly_spend_by_category_for_given_year(spark):
    months = [(2019, 1), (2019, 3), (2019, 3), (2019, 3), (2020, 1)]
    df = transactions(
        spark,
        category=["travel", "travel", "travel", "TRAVEL", "fuel"],
        amt=[1, 2, 4, 8, 16],
        **{TIME: [datetime(year, month, 1) for year, month in months]},
    )
    pivot_df = spending.pivot_monthly_spend(df, 2019)
    assert pivot_df.columns == ["month_end", "TRAVEL", "travel (2)"]
    assert_rows_equal(
        pivot_df,
        [
            (date(2019, 1, 31), None, 1),
            (date(2019, 2, 28), None, None),
            (date(2019, 3, 31), 8, 3),
        ],
    )
    assert spending.pivot_monthly_spend(df, 2018).isEmpty()


def test_spend_by_age_with_custom_bin_edges_min_count_and_categories(spark):
    df = transactions(
        spark,
        category=["fuel", "fuel", "fuel", "travel"],
        dob=[date(year, 1, 1) for year in (2000, 2001, 1960, 2000)],
        amt=[2, 4, 9, 100],
    )
    assert_rows_equal(
        spending.spend_by_category_age(
            df, edges=[0, 30, 70, 90], min_n=2, categories=["fuel"]
        ),
        [
            ("fuel", "0-30", 2, 3, 2**0.5, 3),
            ("fuel", "30-70", 1, 9, None, 0),
            ("fuel", "70-90", 0, None, None, 0),
        ],
    )


def test_spend_by_age_uses_as_of_date_without_timestamp_column(spark):
    df = transactions(spark, dob=[date(2000, 1, 1)]).drop(TIME)
    spend_df = spending.spend_by_category_age(df, as_of=date(2042, 1, 1))
    assert_rows_equal(spend_df.filter("n > 0").select("age_group"), [("40-45",)])


def test_constant_values_produce_unit_range_histogram_and_no_smoothed_curve(spark):
    df = transactions(spark, amt=[7, 7], dob=[date(2016, 1, 6)] * 2)
    assert_rows_equal(
        distributions.age_histogram(df).filter("n > 0"), [(50, 4.0, 4.01, 2)]
    )
    assert_rows_equal(
        distributions.amount_histograms(df).filter("n > 0"),
        [("all", 25, 7.0, 7.02, 2), ("below_500", 20, 7.0, 7.025, 2)],
    )
    assert as_tuples(distributions.smooth_curves(df)) == []
