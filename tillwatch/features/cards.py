"""Window features over each card's history. Any combination shares a single shuffle by card."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    hour,
    isnotnull,
    lit,
    struct,
    when,
)

from tillwatch.functions.clock import MICROS_PER_DAY, epoch_micros, seconds_between
from tillwatch.functions.numbers import finite, flag, null_to_zero, ratio
from tillwatch.operators.moments import MOMENTS, moment_aggregates, settle
from tillwatch.operators.windows import SkewAwareWindows
from tillwatch.schema import AMOUNT, CARD, KEY, TIME

TRAILING_DAYS = (7, 30)

CardFeature = Callable[[SkewAwareWindows], SkewAwareWindows]

_ORDER, _DAY, _HOUR = "_order", "_day", "_hour"
_NULL_TIME_SENTINEL = 2**62


def with_card_features(df: DataFrame, *features: CardFeature) -> DataFrame:
    """Add the columns produced by the given feature functions from this module.

    Each card's rows are ordered by timestamp (nulls last), then by key. A row with a null card
    has no history and is excluded from every other row's history.
    """
    timestamp = col(TIME)
    temp_cols = {
        _ORDER: coalesce(epoch_micros(timestamp), lit(_NULL_TIME_SENTINEL)),
        _DAY: timestamp.cast("date"),
        _HOUR: hour(timestamp),
    }
    cards = SkewAwareWindows.over(df.withColumns(temp_cols), CARD, KEY)
    return (
        reduce(lambda acc, add_feature: add_feature(acc), features, cards)
        .result()
        .drop(*temp_cols)
    )


def burst_count(prior_count: Column) -> Column:
    """Return the prior count minus one, floored at 0, since a single transaction is not a burst."""
    return greatest(prior_count - 1, lit(0))


def trailing_counts(cards: SkewAwareWindows) -> SkewAwareWindows:
    """Add `prior_<n>_days`, the number of earlier transactions within n days, and `count_<n>_days`.

    The latter is the `burst_count` of the former. Both are 0 when the timestamp is null.
    """
    window_micros = {
        f"prior_{days}_days": days * MICROS_PER_DAY for days in TRAILING_DAYS
    }
    prior_counts = {
        name: null_to_zero(_null_if_missing(col(name), TIME)) for name in window_micros
    }
    burst_counts = {
        f"count_{days}_days": burst_count(prior_counts[f"prior_{days}_days"])
        for days in TRAILING_DAYS
    }
    return cards.trailing_counts(_ORDER, window_micros).derive(
        prior_counts | burst_counts
    )


def sequence(cards: SkewAwareWindows) -> SkewAwareWindows:
    """Add `card_seq`, plus the elapsed seconds and change in amount since the previous transaction."""
    previous = col("previous")
    elapsed_seconds = seconds_between(previous[TIME], col(TIME))
    columns = {
        "card_seq": _null_if_missing(col("position")),
        "time_since_last_transaction": null_to_zero(_null_if_missing(elapsed_seconds)),
        "amt_diff_prev": _null_if_missing(finite(AMOUNT) - finite(previous[AMOUNT])),
    }
    return cards.sequence(_ORDER, [TIME, AMOUNT]).derive(
        columns, drop=["position", "previous"]
    )


def first_in_category(cards: SkewAwareWindows) -> SkewAwareWindows:
    """Add `category_first_time`, which is 1 for the card's first transaction in each category."""
    sort_key = struct(_ORDER, KEY)
    is_first = flag(_null_if_missing(sort_key == col("_first_place"), "category"))
    aggregated = cards.aggregate({"_first_place": F.min(sort_key)}, by=["category"])
    return aggregated.derive({"category_first_time": is_first}, drop=["_first_place"])


def amount_scores(cards: SkewAwareWindows) -> SkewAwareWindows:
    """Add `amt_zscore_user` and `amt_vs_user_mean`, relative to all the card's amounts, including later ones."""
    amount = finite(AMOUNT)
    columns = {
        "amt_zscore_user": _null_if_missing(ratio(amount - col("mean"), "std")),
        "amt_vs_user_mean": _null_if_missing(ratio(amount, "mean")),
    }
    return (
        cards.aggregate(moment_aggregates(AMOUNT))
        .transform(settle)
        .derive(columns, drop=MOMENTS)
    )


def daily_count(cards: SkewAwareWindows) -> SkewAwareWindows:
    """Add `trans_count_day_user`, the card's total transaction count for the same calendar day."""
    output_col = "trans_count_day_user"
    aggregated = cards.aggregate({output_col: count("*")}, by=[_DAY])
    return aggregated.derive({output_col: _null_if_missing(col(output_col), TIME)})


def hour_habits(cards: SkewAwareWindows) -> SkewAwareWindows:
    """Add the card's transaction count for this hour of day, its total count, and their ratio."""
    hour_count = _null_if_missing(col("user_hour_freq"), TIME)
    total = _null_if_missing(col("user_total_txn"))
    return (
        cards.aggregate({"user_hour_freq": count("*")}, by=[_HOUR])
        .aggregate({"user_total_txn": count("*")})
        .derive(
            {
                "user_hour_freq": hour_count,
                "user_total_txn": total,
                "user_hour_share": hour_count / total,
            }
        )
    )


def _null_if_missing(value: Column, required_col: str = CARD) -> Column:
    return when(isnotnull(CARD) & isnotnull(required_col), value)
