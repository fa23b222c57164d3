"""Limit concurrent training to what fits in executor memory."""

from __future__ import annotations

import statistics
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillwatch.runtime import TRAINING_BYTES, get_setting

# Leave the remaining storage memory for joins and sorts that run concurrently with training.
_STORAGE_MEMORY_FRACTION = 0.75


def get_training_memory_bytes(spark: SparkSession) -> int:
    """Return the configured memory budget for training data, defaulting to most of the storage memory."""
    if configured_bytes := get_setting(spark, TRAINING_BYTES):
        return configured_bytes
    storage_sizes = [
        info.totalOnHeapStorageMemory()
        for info in spark._jsc.sc().statusTracker().getExecutorInfos()
    ]
    # The list includes the driver, which caches rows only when there are no other executors.
    return int(
        _STORAGE_MEMORY_FRACTION
        * statistics.median_low(storage_sizes or [0])
        * max(1, len(storage_sizes) - 1)
    )


class MemoryBudget:
    """Tracks memory reservations across threads against the `get_training_memory_bytes` limit."""

    def __init__(self) -> None:
        self._taken: list[int] = []
        self._returned = threading.Condition()

    @contextmanager
    def taking(self, spark: SparkSession, n_bytes: int) -> Iterator[None]:
        """Reserve `n_bytes` for the context, blocking until available. A request over the total budget runs alone."""
        limit = get_training_memory_bytes(spark)
        with self._returned:
            self._returned.wait_for(
                lambda: not self._taken or sum(self._taken) + n_bytes <= limit
            )
            self._taken.append(n_bytes)
        try:
            yield
        finally:
            with self._returned:
                self._taken.remove(n_bytes)
                self._returned.notify_all()
