"""Per-card spending velocity features, updated incrementally from the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    inline,
    isnull,
    row_number,
    struct,
    when,
)

from tillwatch.features.cards import TRAILING_DAYS, burst_count
from tillwatch.functions.clock import seconds_between
from tillwatch.functions.numbers import finite, null_to_zero
from tillwatch.operators.lookups import Lookup, join_lookups
from tillwatch.runtime import materialize
from tillwatch.schema import AMOUNT, CARD, KEY, TIME, alias_columns
from tillwatch.streaming.feed import FeedJob
from tillwatch.streaming.sinks import AppendTable, UpsertTable

_DAYS_BY_COUNT_COLUMN = {f"count_{days}_days": days for days in TRAILING_DAYS}
_TRANSACTION_STRUCT_TYPE = (
    f"struct<{TIME}: timestamp_ntz, {KEY}: string, {AMOUNT}: double>"
)
_CARD_TYPES = {
    CARD: "bigint",
    "latest": _TRANSACTION_STRUCT_TYPE,
    "previous": _TRANSACTION_STRUCT_TYPE,
    **dict.fromkeys(_DAYS_BY_COUNT_COLUMN, "bigint"),
}
_ACTIVITY_TYPES = {CARD: "bigint", TIME: "timestamp_ntz", "n": "bigint"}


class CardVelocity(FeedJob):
    """Maintains trailing counts, time delta and amount delta for each card's latest transaction.

    Keyed streaming state would load a hot card's entire month into one task, so state is stored in
    two tables instead: each card's last two transactions, and its transaction count per timestamp.
    A card's latest timestamp never decreases, so activity outside its longest window is evicted.
    """

    def __init__(self, spark: SparkSession, folder: str, max_parts: int = 20):
        super().__init__(spark, folder)
        self._cards = UpsertTable(
            self.folder.child("cards"), _CARD_TYPES, [CARD], max_parts
        )
        self._activity = AppendTable(
            self.folder.child("activity"), _ACTIVITY_TYPES, [CARD], max_parts
        )

    def result(self) -> DataFrame:
        """Return one row per card with the velocity features of its latest transaction."""
        latest = col("latest")
        previous = col("previous")
        deltas = {
            "time_since_last_transaction": null_to_zero(
                seconds_between(previous[TIME], latest[TIME])
            ),
            "amt_diff_prev": latest[AMOUNT] - previous[AMOUNT],
        }
        latest_cols = (f"latest.{KEY}", f"latest.{TIME}")
        return self._cards.read().select(
            CARD, *latest_cols, *_DAYS_BY_COUNT_COLUMN, *alias_columns(deltas)
        )

    def _prepare(self, feed_df: DataFrame) -> DataFrame:
        return feed_df.select(CARD, TIME, KEY, finite(AMOUNT).alias(AMOUNT)).dropna(
            subset=[CARD, TIME]
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._cards.has(batch_id):
            return
        counts_df = batch_df.groupBy(CARD, TIME).agg(count("*").alias("n"))
        self._activity.add(
            counts_df,
            batch_id,
            lambda df: _drop_expired_activity(df, self._cards.read_keys(df)),
        )

        updates_df = materialize(
            _get_last_two_transactions(batch_df, self._cards.read_keys(batch_df))
        )
        count_aggs = {
            name: burst_count(F.sum(when(_is_in_trailing_window(days), col("n"))) - 1)
            for name, days in _DAYS_BY_COUNT_COLUMN.items()
        }
        activity_df = self._activity.read_keys(updates_df)
        recent_df = _with_latest_time(activity_df, updates_df).filter(
            _is_in_trailing_window(max(TRAILING_DAYS))
        )
        self._cards.upsert(
            updates_df.join(
                recent_df.groupBy(CARD).agg(*alias_columns(count_aggs)), CARD
            ),
            batch_id,
        )


def _get_last_two_transactions(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return the `latest` and `previous` transaction for each card in the batch, given its stored state.

    The rank filter is applied before the shuffle, so a hot card shuffles at most two rows per task.
    """
    history_df = state_df.select(CARD, inline(array("latest", "previous"))).dropna(
        subset=KEY
    )
    newest_first = Window.partitionBy(CARD).orderBy(desc(TIME), desc(KEY))
    rank = col("place")
    transaction = struct(TIME, KEY, AMOUNT)
    aggs = {
        "latest": F.max(transaction),
        "previous": F.max(when(rank == 2, transaction)),
    }
    ranked_df = batch_df.unionByName(history_df).withColumn(
        "place", row_number().over(newest_first)
    )
    return ranked_df.filter(rank <= 2).groupBy(CARD).agg(*alias_columns(aggs))


def _with_latest_time(activity_df: DataFrame, cards_df: DataFrame) -> DataFrame:
    latest_df = cards_df.select(CARD, col(f"latest.{TIME}").alias("latest_time"))
    return join_lookups(activity_df, Lookup.of(latest_df, [CARD]), row_id=TIME)


def _is_in_trailing_window(days: int) -> Column:
    return col(TIME) >= col("latest_time") - expr(f"INTERVAL {days} DAYS")


def _drop_expired_activity(activity_df: DataFrame, cards_df: DataFrame) -> DataFrame:
    should_retain = isnull("latest_time") | _is_in_trailing_window(max(TRAILING_DAYS))
    return (
        _with_latest_time(activity_df, cards_df)
        .filter(should_retain)
        .drop("latest_time")
    )
