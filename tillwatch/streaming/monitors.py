"""Running aggregates over the feed: hourly fraud counts and amount statistics per key."""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct

from tillwatch.functions.clock import hour_start
from tillwatch.operators.moments import (
    MOMENTS,
    merge_moments,
    moment_aggregates,
    settle,
)
from tillwatch.operators.reshape import LEVEL_COL, aggregate_by_level, level_keys
from tillwatch.reports.activity import fraud_count_aggregates, with_fraud_rate
from tillwatch.runtime import materialize
from tillwatch.schema import AMOUNT, CARD, TIME
from tillwatch.sources.folders import IncompleteStoreError
from tillwatch.streaming.feed import FeedJob
from tillwatch.streaming.sinks import NO_BATCH_ID, UpsertTable

_HOURLY_COUNT_TYPES = {
    "hour_start": "timestamp_ntz",
    "fraud_count": "bigint",
    "total_count": "bigint",
}

_KEYS_BY_LEVEL = {
    "card": (CARD,),
    "merchant": ("merchant",),
    "category": ("category",),
    "job": ("job",),
}
_GROUP_COLUMNS = [LEVEL_COL, "group_key"]
_STATISTICS_TYPES = {
    **dict.fromkeys(_GROUP_COLUMNS, "string"),
    **dict.fromkeys(MOMENTS, "double"),
    "n": "bigint",
}


class HourlyFraud(FeedJob):
    """Maintains transaction and fraud counts per event-time hour; late transactions update their hour's row."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._hours = UpsertTable(
            self.folder.child("hours"), _HOURLY_COUNT_TYPES, ["hour_start"]
        )

    def result(self) -> DataFrame:
        """Return the counts and fraud rate for each hour with at least one transaction."""
        return with_fraud_rate(self._hours.read())

    def _prepare(self, feed_df: DataFrame) -> DataFrame:
        timestamped_df = feed_df.dropna(subset=TIME)
        return timestamped_df.groupBy(hour_start(col(TIME)).alias("hour_start")).agg(
            *fraud_count_aggregates()
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._hours.upsert(batch_df, batch_id)


class StatisticsRefresh(FeedJob):
    """Merges each batch into the stored amount statistics per card, merchant, category and job."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._statistics = UpsertTable(
            self.folder.child("statistics"), _STATISTICS_TYPES, _GROUP_COLUMNS
        )

    @classmethod
    def set_up(cls, train_df: DataFrame, job_dir: str) -> Self:
        """Create the job and seed its statistics from the training table, unless already seeded."""
        job = cls(train_df.sparkSession, job_dir)
        job._statistics.upsert(_compute_group_statistics(train_df), NO_BATCH_ID)
        return job

    def result(self) -> DataFrame:
        """Return the count, mean and standard deviation per `level` and `group_key`."""
        aliases = {"n": "n", "mean": "mean_amt", "std": "std_amt"}
        return (
            self._statistics.read()
            .select(*_GROUP_COLUMNS, *aliases)
            .withColumnsRenamed(aliases)
        )

    def _prepare(self, feed_df: DataFrame) -> DataFrame:
        if not self._statistics.has(NO_BATCH_ID):
            raise IncompleteStoreError(
                f"{self.folder.path} holds no training statistics"
            )
        return feed_df.select(AMOUNT, *level_keys(_KEYS_BY_LEVEL))

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_stats_df = materialize(_compute_group_statistics(batch_df))
        new_df, stored_df = (
            df.select(*_GROUP_COLUMNS, struct(*MOMENTS).alias(name))
            for name, df in (
                ("new", batch_stats_df),
                ("stored", self._statistics.read_keys(batch_stats_df)),
            )
        )
        merged_cols = merge_moments(col("stored"), col("new"))
        self._statistics.upsert(
            settle(
                new_df.join(stored_df, _GROUP_COLUMNS, "left").withColumns(merged_cols)
            ),
            batch_id,
        )


def _compute_group_statistics(df: DataFrame) -> DataFrame:
    group_key = coalesce(
        *(col(name).cast("string") for name in level_keys(_KEYS_BY_LEVEL))
    )
    moments_df = settle(
        aggregate_by_level(df, _KEYS_BY_LEVEL, moment_aggregates(AMOUNT))
    )
    return moments_df.select(LEVEL_COL, group_key.alias("group_key"), *MOMENTS).dropna(
        subset="group_key"
    )
