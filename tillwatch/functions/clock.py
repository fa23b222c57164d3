"""Calendar fields and time-of-day features derived from wall-clock timestamps.

Inputs are `timestamp_ntz`. To stay independent of the session time zone, these functions
subtract timestamps instead of calling `unix_timestamp` or `date_trunc`.
"""

from __future__ import annotations

import math
from bisect import bisect_left

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    cos,
    dayofmonth,
    expr,
    floor,
    get,
    lit,
    make_timestamp_ntz,
    month,
    sin,
    weekday,
    year,
)

from tillwatch.functions.numbers import bin_label, flag, right_closed_bin

MICROS_PER_DAY = 86_400_000_000

# Hour bin labels in code order, their right-closed edges, and the bounds for the calendar flags.
HOUR_BINS = ("night", "morning", "day", "evening")
HOUR_BIN_EDGES = (0, 3, 9, 17, 23)
NIGHT_FIRST_HOUR, NIGHT_LAST_HOUR = 22, 3
DAYTIME_FIRST_HOUR, DAYTIME_LAST_HOUR = 7, 20
SATURDAY = 5


def _exact_seconds(interval: Column) -> Column:
    return interval.cast("decimal(20,6)")


def _seconds_since_epoch(time: Column) -> Column:
    return _exact_seconds(time - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def _is_night(hour: Column | int) -> Column | bool:
    return (hour >= NIGHT_FIRST_HOUR) | (hour <= NIGHT_LAST_HOUR)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from `start` to `end`, including fractional seconds."""
    return _exact_seconds(end - start).cast("double")


def epoch_seconds(time: Column) -> Column:
    """Return whole wall-clock seconds since 1970-01-01."""
    return floor(_seconds_since_epoch(time)).cast("bigint")


def epoch_micros(time: Column) -> Column:
    """Return wall-clock microseconds since 1970-01-01."""
    return (_seconds_since_epoch(time) * 1_000_000).cast("bigint")


def hour_start(time: Column) -> Column:
    """Truncate the timestamp to the hour."""
    zero = lit(0)
    return make_timestamp_ntz(
        year(time), month(time), dayofmonth(time), F.hour(time), zero, zero
    )


def calendar_parts(time: Column) -> dict[str, Column]:
    """Extract the date, hour, day, month, year and weekday (Monday is 0)."""
    return {
        "trans_date": time.cast("date"),
        "trans_hour": F.hour(time),
        "trans_day": dayofmonth(time),
        "trans_month": month(time),
        "trans_year": year(time),
        "trans_dayofweek": weekday(time),
    }


def exploration_parts(time: Column) -> dict[str, Column]:
    """Extract the hour, weekday and month with the short column names used in exploratory analysis."""
    return {"hour": F.hour(time), "dayofweek": weekday(time), "month": month(time)}


def cyclic_encodings(time: Column) -> dict[str, Column]:
    """Encode hour and month as sine/cosine pairs, so that 23:00 is adjacent to midnight."""
    hour_angle = F.hour(time) * math.tau / 24
    month_angle = month(time) * math.tau / 12
    return {
        "hour_sin": sin(hour_angle),
        "cos_hour": cos(hour_angle),
        "month_sin": sin(month_angle),
        "month_cos": cos(month_angle),
    }


def calendar_flags(time: Column) -> dict[str, Column]:
    """Return quarter-end, weekend and time-of-day flags. All are 0 for a null timestamp.

    Despite their established names, the two `9pm_6am` flags cover 22:00 to 03:59.
    """
    hour = F.hour(time)
    is_night = _is_night(hour)
    is_weekend = weekday(time) >= SATURDAY
    return {
        "is_quarter": flag(month(time) % 3 == 0),
        "is_weekend": flag(is_weekend),
        "is_daytime_7_20": flag(hour.between(DAYTIME_FIRST_HOUR, DAYTIME_LAST_HOUR)),
        "is_peak_fraud_22_23": flag(hour >= NIGHT_FIRST_HOUR),
        "is_fraud_time": flag(is_night),
        "weekend_9pm_6am": flag(is_night & is_weekend),
        "weekday_9pm_6am": flag(is_night & ~is_weekend),
    }


def linear_hour_bin_code(time: Column) -> Column:
    """Return the hour bin code with evening ending at midnight, or null for a null timestamp."""
    return right_closed_bin(F.hour(time), HOUR_BIN_EDGES)


def hour_bin_code(time: Column) -> Column:
    """Return the hour bin code with night starting at 22:00. Null timestamps default to evening."""
    codes_by_hour = [
        0 if _is_night(hour) else bisect_left(HOUR_BIN_EDGES, hour) - 1
        for hour in range(24)
    ]
    return coalesce(
        get(lit(codes_by_hour), F.hour(time)), lit(HOUR_BINS.index("evening"))
    )


def hour_bin(time: Column) -> Column:
    """Return the label for `hour_bin_code`."""
    return bin_label(hour_bin_code(time), HOUR_BINS)


def time_columns(time: Column) -> dict[str, Column]:
    """Return all calendar fields, cyclic encodings, flags and hour bins for a timestamp."""
    bin_code = hour_bin_code(time)
    return {
        **calendar_parts(time),
        **cyclic_encodings(time),
        **calendar_flags(time),
        "hour_bin": bin_label(bin_code, HOUR_BINS),
        "hour_bin_code": bin_code,
    }
