"""Boundary-value tests for column expressions: bins, flags and encodings."""

import hashlib
import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import values
from tests.made_up import transactions
from tillwatch.functions import clock, numbers, people, places
from tillwatch.schema import KEY, TIME

HOURS = [datetime(2020, 1, 6, hour) for hour in (0, 3, 4, 9, 10, 17, 18, 21, 22)] + [
    None
]


def evaluate_on_numbers(spark, function, inputs):
    return values(transactions(spark, amt=inputs), function(col("amt")))


def evaluate_on_times(spark, function, inputs):
    return values(transactions(spark, **{TIME: inputs}), function(col(TIME)))


def test_hour_bin_variants_differ_for_late_night_and_null_timestamps(spark):
    assert evaluate_on_times(spark, clock.hour_bin_code, HOURS) == [
        0,
        0,
        1,
        1,
        2,
        2,
        3,
        3,
        0,
        3,
    ]
    assert evaluate_on_times(spark, clock.linear_hour_bin_code, HOURS) == [
        0,
        0,
        1,
        1,
        2,
        2,
        3,
        3,
        3,
        None,
    ]


def test_night_flags_use_transaction_calendar_day(spark):
    friday_night = datetime(2020, 1, 10, 23)
    saturday_night = datetime(2020, 1, 11, 1)
    times = [friday_night, saturday_night, datetime(2020, 1, 11, 21), None]
    assert evaluate_on_times(
        spark, lambda t: clock.calendar_flags(t)["weekday_9pm_6am"], times
    ) == [1, 0, 0, 0]
    assert evaluate_on_times(
        spark, lambda t: clock.calendar_flags(t)["weekend_9pm_6am"], times
    ) == [0, 1, 0, 0]


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    dst_gap_time = datetime(2020, 3, 8, 2, 30)
    assert evaluate_on_times(spark, clock.hour_start, [dst_gap_time]) == [
        datetime(2020, 3, 8, 2)
    ]
    assert evaluate_on_times(spark, clock.epoch_seconds, [dst_gap_time]) == [1583634600]


def test_epoch_seconds_are_floored_before_1970(spark):
    assert evaluate_on_times(
        spark, clock.epoch_seconds, [datetime(1969, 12, 31, 23, 59, 59, 500_000)]
    ) == [-1]


@pytest.mark.parametrize(
    ("function", "inputs", "expected"),
    [
        (people.age_bin, [17.9, 18, 25, 65, 99.9, 100, None], [-1, 0, 1, 4, 4, -1, -1]),
        (
            people.age_band,
            [-3, 25, 26, 60, 61, None],
            ["<=25", "<=25", "26-35", "46-60", "60+", None],
        ),
        (
            people.age_group,
            [-0.1, 0, 15, 15.1, 100, 100.1],
            [None, "0-15", "0-15", "15-20", "95-100", None],
        ),
        (
            places.distance_bin,
            [0, 0.99, 1, 10, 200, 6000, None],
            [0, 0, 1, 2, 4, 6, -1],
        ),
        (numbers.finite, [1.5, math.nan, math.inf, -math.inf], [1.5, None, None, None]),
        (lambda x: numbers.clip(x, 1, 2), [0, 1.5, 3, None], [1, 1.5, 2, None]),
        (lambda x: numbers.ratio(lit(1e300), x), [0, 1e-300, 2], [None, None, 5e299]),
        (numbers.snap, [0.1 + 0.2, 1e300], [0.3, 1e300]),
    ],
)
def test_boundary_values(spark, function, inputs, expected):
    assert evaluate_on_numbers(spark, function, inputs) == expected


def test_age_variants_with_birth_date_after_transaction(spark):
    df = transactions(
        spark, dob=[date(2021, 1, 6)], **{TIME: [datetime(2020, 1, 6, 12)]}
    )
    dob, timestamp = col("dob"), col(TIME)
    assert values(df, people.age_exact(dob, timestamp)) == [0]
    assert values(df, people.age_whole_days(dob, timestamp)) == [-366 / 365.25]
    assert values(df, people.age_as_of(dob, date(2021, 1, 1))) == [-1]


def test_gender_encoding_requires_exact_match(spark):
    df = transactions(spark, gender=["F", "M", "f", None])
    assert values(df, people.encode_gender(col("gender"))) == [0, 1, None, None]
    assert values(df, people.encode_gender(col("gender"), 0.5)) == [0, 1, 0.5, 0.5]


def test_great_circle_distance_across_date_line_and_to_antipode(spark):
    df = transactions(
        spark,
        lat=[0, 0, 30, None],
        long=[10, 179.5, 20, 0],
        merch_lat=[0, 0, -30, 0],
        merch_long=[10, -179.5, -160, 0],
    )
    km_per_degree = places.EARTH_RADIUS_KM * math.pi / 180
    distances = values(
        df, places.great_circle_km(*places.cardholder_and_merchant_positions())
    )
    assert distances == pytest.approx([0, km_per_degree, 180 * km_per_degree, None])


def test_fold_assignment_uses_md5_of_seed_and_key(spark):
    expected = [
        int(hashlib.md5(f"42:t{i}".encode()).hexdigest()[:8], 16) % 5 for i in range(30)
    ]
    assert (
        values(transactions(spark, amt=[1.0] * 30), numbers.assign_fold(KEY))
        == expected
    )
