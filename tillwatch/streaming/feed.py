"""The transaction feed reader and the base class for streaming jobs."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.runtime import cached
from tillwatch.schema import FEED_TYPES, KEY, to_ddl
from tillwatch.sources.folders import Folder

# Deduplication state is unbounded, so keep it on disk in RocksDB and use changelog checkpointing.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


def read_feed(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream existing and new Parquet files from `path`, which may be a directory or a single file."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    # The file source accepts a single file only if its path is a glob pattern.
    glob_pattern = f"{parent}{separator}{{{name}}}"
    reader = spark.readStream.schema(to_ddl(FEED_TYPES)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(glob_pattern, recursiveFileLookup=True)


class FeedJob(ABC):
    """A streaming job that stores its checkpoint and tables in one directory; reuse the directory to resume."""

    # Whether `_process` deduplicates redelivered transactions itself.
    merges_by_key: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = Folder(spark, job_dir)

    def start(
        self, feed_df: DataFrame, every: str | None = None, distinct: bool = False
    ) -> StreamingQuery:
        """Start the query with the trigger interval `every` (e.g. `1 minute`), or `availableNow` if omitted.

        Deduplication keeps every key in the state store. Set `distinct` to avoid that state when
        the feed is already deduplicated, such as the table written by `FeedIngestion`.
        """
        input_df = (
            feed_df if distinct or self.merges_by_key else feed_df.dropDuplicates([KEY])
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self._prepare(input_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.folder.child("checkpoint").path)
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
        )
        with _query_start_lock, _use_rocksdb_state_store(self.spark):
            return writer.start()

    def catch_up(self, feed_df: DataFrame, distinct: bool = False) -> DataFrame:
        """Process all currently available data and return the job's `result`."""
        self.start(feed_df, distinct=distinct).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Cache a micro-batch and process it in the job's own session.

        The stream's session has adaptive query execution disabled, so it would write one file per partition.
        """
        empty_df = self.spark.range(0).limit(0).drop("id")
        with cached(batch_df):
            self._process(
                empty_df.unionByName(batch_df, allowMissingColumns=True), batch_id
            )

    @abstractmethod
    def _prepare(self, feed_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that produce each micro-batch."""

    @abstractmethod
    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, because the batch is replayed after a failure."""


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `_ROCKSDB_STATE_CONF` while a query starts, without overriding existing settings."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
