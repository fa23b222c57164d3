"""Ingestion of the feed into a deduplicated transaction table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwatch.operators.lookups import Lookup, join_lookups
from tillwatch.schema import FEED_TYPES, KEY, RECEIVED_AT, to_ddl
from tillwatch.sources.folders import Folder
from tillwatch.streaming.feed import FeedJob

RECEIVED_DAY = "received_day"


class FeedIngestion(FeedJob):
    """Merges each batch by key into `transactions`, a Parquet table partitioned by received date.

    Batches are deduplicated against the table itself, so there is no streaming state, and neither
    a replayed batch nor a lost checkpoint creates duplicates. A redelivery is an exact copy, including
    `received_at`, so only the date partitions present in a batch are scanned, each filtered to the
    batch's timestamp range for that date.
    """

    merges_by_key = True

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.table = self.folder.child("transactions")

    def result(self) -> DataFrame:
        """Return all ingested transactions."""
        return self._read([self.table] if self.table.exists() else [])

    def _prepare(self, feed_df: DataFrame) -> DataFrame:
        return feed_df.withColumn(
            RECEIVED_DAY, col(RECEIVED_AT).cast("date").cast("string")
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        bounds_df = batch_df.groupBy(RECEIVED_DAY).agg(
            F.min(RECEIVED_AT).cast("string"), F.max(RECEIVED_AT).cast("string")
        )
        filters_by_partition = {
            partition_dir: col(RECEIVED_AT).between(
                *(lit(bound).cast("timestamp_ntz") for bound in bounds)
            )
            for day, *bounds in bounds_df.collect()
            if (partition_dir := self.table.child(f"{RECEIVED_DAY}={day}")).exists()
        }
        new_df = batch_df.dropDuplicates([KEY])
        if filters_by_partition:
            # Use the smaller batch as the lookup side of the join to avoid shuffling the table.
            batch_keys = Lookup.of(
                new_df.select(KEY, lit(True).alias("delivered")), [KEY]
            )
            existing_df = self._read(filters_by_partition).filter(
                _any_of(list(filters_by_partition.values()))
            )
            new_df = new_df.join(
                join_lookups(existing_df.select(KEY), batch_keys).filter("delivered"),
                KEY,
                "left_anti",
            )
        sorted_df = new_df.hint("rebalance", RECEIVED_DAY).sortWithinPartitions(
            RECEIVED_DAY, RECEIVED_AT
        )
        sorted_df.write.partitionBy(RECEIVED_DAY).mode("append").parquet(
            self.table.path
        )

    def _read(self, folders: Iterable[Folder]) -> DataFrame:
        paths = (folder.path for folder in folders)
        return (
            self.spark.read.schema(to_ddl(FEED_TYPES))
            .parquet(*paths)
            .select(*FEED_TYPES)
        )


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, keeping the expression shallow in multi-year backfills."""
    middle = len(conditions) // 2
    return (
        _any_of(conditions[:middle]) | _any_of(conditions[middle:])
        if middle
        else conditions[0]
    )
