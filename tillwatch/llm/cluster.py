"""Helpers for running Arrow code on executors and persisting results to survive executor loss."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

import tillwatch
from tillwatch.runtime import materialize
from tillwatch.sources.folders import create_scratch_folder

CHUNK_BYTES = 3 * 1024 * 1024

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE = "tillwatch-tasks.zip"
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def iter_chunks[Batch: (pa.Array, pa.RecordBatch)](
    batch: Batch, max_bytes: int = CHUNK_BYTES
) -> Iterator[Batch]:
    """Yield consecutive chunks of at most `max_bytes`. An oversized row is yielded as its own chunk."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        midpoint = len(batch) // 2
        yield from iter_chunks(batch.slice(0, midpoint), max_bytes)
        yield from iter_chunks(batch.slice(midpoint), max_bytes)
    elif len(batch):
        yield batch


def apply_chunked_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column,
) -> Column:
    """Apply `func` to `column` as an Arrow UDF, using size-limited chunks to bound task memory."""
    prepare_workers(spark)

    def chunked_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _process_batches(func, batches)

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter on its result.
    return arrow_udf(chunked_udf, return_type).asNondeterministic()(column)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to size-limited chunks of `df` using `mapInArrow`."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(lambda batches: _process_batches(func, batches), schema)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers and cap the Arrow batch size unless already configured.

    With Spark's default limit, a document batch can reach tens of megabytes and is held twice off-heap.
    """
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, CHUNK_BYTES * 5 // 3)


def materialize_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in shared scratch storage. Unlike a checkpoint, this allows column pruning."""
    path = create_scratch_folder(df.sparkSession).child("rows").path
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and immediately delete its upstream shuffle files to free disk space."""
    checkpointed_df = materialize(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def _process_batches(func: Callable, batches: Iterator) -> Iterator:
    for batch in batches:
        yield from map(func, iter_chunks(batch))
        pa.default_memory_pool().release_unused()


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    package_dir = Path(tillwatch.__file__).parent
    with _ship_lock:
        # If the package is not a directory, it was already submitted as an archive.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for file in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
                )
        scratch_folder = create_scratch_folder(spark)
        scratch_folder.write_bytes(_ARCHIVE, zip_buffer.getvalue())
        sc.addPyFile(scratch_folder.child(_ARCHIVE).path)
        _shipped_app_ids.add(sc.applicationId)
