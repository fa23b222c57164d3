"""Cardholder demographics: three age definitions with their own bins, and gender encoding."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, datediff, floor, lit, when

from tillwatch.functions.clock import seconds_between
from tillwatch.functions.numbers import (
    bin_label,
    clip,
    double,
    left_closed_bin,
    right_closed_bin,
)

DAYS_PER_YEAR = 365.25

# Studies compute age as of a fixed reference date, so results do not depend on the run date.
STUDY_DATE = date(2021, 1, 1)

# Age edges in years: model bins, study bands and report groups.
AGE_BIN_EDGES = (18, 25, 35, 50, 65, 100)
AGE_BAND_EDGES = (-math.inf, 25, 35, 45, 60, math.inf)
AGE_BANDS = ("<=25", "26-35", "36-45", "46-60", "60+")
AGE_GROUP_EDGES = (
    0,
    15,
    20,
    25,
    30,
    35,
    40,
    45,
    50,
    55,
    60,
    65,
    70,
    75,
    80,
    85,
    90,
    95,
    100,
)


def age_exact(birth_date: Column, time: Column) -> Column:
    """Return fractional years from midnight on `birth_date` to `time`, clipping negative ages to 0."""
    seconds = seconds_between(birth_date.cast("timestamp_ntz"), time)
    return clip(seconds / (DAYS_PER_YEAR * 86_400), low=0)


def age_in_days(birth_date: Column, time: Column) -> Column:
    """Return the number of whole days from `birth_date` to the date of `time`."""
    return datediff(time.cast("date"), birth_date)


def age_whole_days(birth_date: Column, time: Column) -> Column:
    """Return `age_in_days` converted to years. The result is negative if `birth_date` is after `time`."""
    return age_in_days(birth_date, time) / DAYS_PER_YEAR


def age_as_of(birth_date: Column, as_of_date: date = STUDY_DATE) -> Column:
    """Return the age in completed 365-day years on `as_of_date`."""
    return floor(
        datediff(lit(as_of_date.isoformat()).cast("date"), birth_date) / 365
    ).cast("int")


def age_bin(age: Column) -> Column:
    """Return the amount model's age bin (0 to 4), or -1 if the age is null, under 18 or at least 100."""
    return coalesce(left_closed_bin(age, AGE_BIN_EDGES), lit(-1))


def age_band(age: Column) -> Column:
    """Return the label from `AGE_BANDS`. The bands cover all non-null ages."""
    return bin_label(right_closed_bin(age, AGE_BAND_EDGES), AGE_BANDS)


def age_group_labels(edges: Sequence[float] = AGE_GROUP_EDGES) -> list[str]:
    """Return a label such as `15-20` for each pair of adjacent edges."""
    return [f"{low:g}-{high:g}" for low, high in pairwise(edges)]


def age_group(age: Column, edges: Sequence[float] = AGE_GROUP_EDGES) -> Column:
    """Return the label of the age's right-closed bin, or null if out of range."""
    return bin_label(right_closed_bin(age, edges), age_group_labels(edges))


def encode_gender(gender: Column, default: float | None = None) -> Column:
    """Encode `F` as 0, `M` as 1 and any other value as `default`."""
    return when(gender == "F", 0.0).when(gender == "M", 1.0).otherwise(double(default))
