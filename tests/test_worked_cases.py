"""Check unseen values, drift and trial reports against hand-computed results rather than SQL."""

import math
from datetime import date, datetime

from tests.compare import assert_rows_equal
from tests.made_up import create_df, transactions
from tillwatch.operators.drift import compute_drift
from tillwatch.operators.profile import unseen_values
from tillwatch.reports import trials
from tillwatch.schema import TIME


def test_unseen_values_use_exact_matching_and_exclude_nulls(spark):
    train_df = transactions(spark, job=["Cook", "Cook", "Pilot", None])
    test_df = transactions(spark, job=["Cook", "cook", "cook", "Cook ", None])
    expected = [("job", 2, 3, 2, 3, 1, 3 / 5), ("trans_num", 4, 5, 1, 1, 0, 1 / 5)]
    assert_rows_equal(unseen_values(train_df, test_df, ["job", "trans_num"]), expected)


def test_drift_uses_total_variation_and_kolmogorov_smirnov(spark):
    days = [date(1980, 1, day) for day in (1, 2, 3, 4)]
    big_int = 2**60
    train_df = transactions(
        spark,
        job=["a", "a", "b", None],
        amt=[1, 2, 3, math.nan],
        dob=days,
        unix_time=[big_int] * 4,
    )
    test_df = transactions(
        spark,
        job=["a", "c"],
        amt=[3, 4],
        dob=days[1:3],
        unix_time=[big_int + 1] * 2,
        city=[None] * 2,
    )
    expected = [
        ("job", 3, 2, 0.25, 0.0, "total_variation", (1 / 6 + 1 / 3 + 1 / 2) / 2),
        ("city", 4, 0, 0.0, 1.0, "total_variation", None),
        ("cc_num", 4, 2, 0.0, 0.0, "total_variation", 0.0),
        ("amt", 3, 2, 0.25, 0.0, "kolmogorov_smirnov", 2 / 3),
        ("dob", 4, 2, 0.0, 0.0, "kolmogorov_smirnov", 1 / 4),
        ("unix_time", 4, 2, 0.0, 0.0, "kolmogorov_smirnov", 1.0),
    ]
    assert_rows_equal(
        compute_drift(
            train_df, test_df, [row[0] for row in expected], identifiers=["cc_num"]
        ),
        expected,
    )


def test_amount_leaderboard_and_error_breakdown(spark):
    timestamps = [
        datetime(2020, 1, 5),
        datetime(2021, 1, 9),
        datetime(2020, 2, 1),
        datetime(2020, 2, 1),
    ]
    test_df = transactions(
        spark,
        amt=[10, 20, 30, None],
        category=["x", "x", None, "x"],
        **{TIME: timestamps},
    )
    predictions = [
        ("a", "t0", 13),
        ("a", "t0", -1),
        ("a", "t1", 22),
        ("a", "t2", 34),
        ("a", "t3", 5),
        ("a", "T0", 5),
    ]
    predictions += [("b", "t0", 12), ("c", "t2", 28), ("d", "t0", math.nan)]
    predictions_df = create_df(
        spark, "trial string, trans_num string, amt double", predictions
    )
    expected_leaderboard = [
        ("a", 4, math.sqrt((9 + 121 + 4 + 16) / 4), 3),
        ("b", 1, 2.0, 1),
        ("c", 1, 2.0, 1),
        ("d", 0, None, 4),
    ]
    assert_rows_equal(
        trials.amount_leaderboard(predictions_df, test_df), expected_leaderboard
    )
    expected_breakdown = [
        ("a", "x", 1, 3, (3 - 11 + 2) / 3, math.sqrt((9 + 121 + 4) / 3), 1),
        ("b", "x", 1, 1, 2.0, 2.0, 0),
    ]
    assert_rows_equal(
        trials.amount_error_breakdown(predictions_df, test_df), expected_breakdown
    )


def test_fraud_leaderboard(spark):
    test_df = transactions(spark, is_fraud=[0, 0, 0, 1, 1, None])
    predictions = [
        ("a", f"t{index}", label) for index, label in enumerate([0, 0, 0, 0, 1, 1])
    ]
    predictions += [
        ("b", "t0", 0),
        ("b", "t0", 0),
        ("c", "t0", 1),
        ("c", "t3", 1),
        ("d", "t0", 2),
    ]
    expected = [
        ("a", 1, 0, 1, 3, 1.0, 0.5, 40.0, 20.0, (2 / 3 + 6 / 7) / 2, 2),
        ("b", 0, 0, 0, 2, None, None, 0.0, 0.0, 1.0, 1),
        ("c", 1, 1, 0, 0, 0.5, 1.0, 50.0, 100.0, (2 / 3 + 0) / 2, 3),
        ("d", 0, 0, 0, 0, None, None, None, None, None, 4),
    ]
    predictions_df = create_df(
        spark, "trial string, trans_num string, is_fraud int", predictions
    )
    assert_rows_equal(trials.fraud_leaderboard(predictions_df, test_df), expected)
