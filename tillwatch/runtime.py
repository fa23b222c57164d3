"""Spark runtime utilities: session setup, shared storage, size limits and concurrency."""

from __future__ import annotations

import functools
import re
import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

CHECKPOINT_DIR = "spark.checkpoint.dir"
FILES_ARE_SHARED = "spark.tillwatch.filesAreShared"
BROADCAST_BYTES = "spark.tillwatch.broadcastBytes"
HOT_KEY_ROWS = "spark.tillwatch.hotKeyRows"
PERCENTILE_VALUES = "spark.tillwatch.percentileValues"
BUCKET_ROWS = "spark.tillwatch.bucketRows"
CONCURRENT_JOBS = "spark.tillwatch.concurrentJobs"
TRAINING_BYTES = "spark.tillwatch.trainingBytes"

_DEFAULT_LIMITS = {
    BROADCAST_BYTES: 32 * 1024 * 1024,
    HOT_KEY_ROWS: 20_000,
    PERCENTILE_VALUES: 1_000_000,
    BUCKET_ROWS: 100_000,
    CONCURRENT_JOBS: 6,
    TRAINING_BYTES: 0,
}

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_UNBOUNDED_PARTITIONS = 2**31 - 1

_SINGLE_NODE_MASTER_PATTERN = re.compile(r"local|spark://(localhost|127\.0\.0\.1):")

_checkpoint_dir_lock = threading.Lock()
_owned_checkpoints = weakref.WeakKeyDictionary()
_aggregate_cache = weakref.WeakKeyDictionary()


def build_session(
    app_name: str = "tillwatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults; the caller configures the master and resources.

    Local sessions default to one shuffle partition per core.
    """
    conf = {**_SESSION_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    if _is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS, get_parallelism(spark))
    return spark


def get_setting(spark: SparkSession, key: str) -> int:
    """Return a `spark.tillwatch.*` limit from the session config, or its default."""
    return int(spark.conf.get(key, str(_DEFAULT_LIMITS[key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a session on one machine falls back to a temporary folder, which goes when the program ends.
    On a cluster such a folder would be private to each machine, so a missing setting is an error
    there, and so is a `file:` path unless `spark.tillwatch.filesAreShared` vouches for it.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    with _checkpoint_dir_lock:
        active_dir = sc.getCheckpointDir()
        shared_dir = configured_dir or active_dir
        is_node_local = not shared_dir or (active_dir or shared_dir).startswith("file:")
        declared_shared = (
            shared_dir and spark.conf.get(FILES_ARE_SHARED, None) == "true"
        )
        if (
            is_node_local
            and not declared_shared
            and not _SINGLE_NODE_MASTER_PATTERN.match(sc.master)
        ):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share, not {shared_dir}"
            )
        if active_dir is None:
            sc.setCheckpointDir(shared_dir or _create_temp_dir().name)
        return shared_dir or sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the data survives executor loss.

    The checkpoint is deleted once it is no longer referenced, or when the application exits,
    regardless of the session's checkpoint cleanup setting. Pass `n_rows`, if known, so that
    `compute_aggregate` does not count the rows again.
    """
    spark = rows.sparkSession
    get_shared_dir(spark)
    checkpointed_df = rows.checkpoint()
    jvm_sc = spark._jsc.sc()
    jvm_rdd = checkpointed_df._jdf.queryExecution().logical().rdd()
    if jvm_sc.cleaner().isDefined():
        jvm_sc.cleaner().get().registerRDDCheckpointDataForCleanup(
            jvm_rdd, jvm_rdd.id()
        )
    if jvm_rdd.getCheckpointFile().isDefined():
        path = spark._jvm.org.apache.hadoop.fs.Path(jvm_rdd.getCheckpointFile().get())
        path.getFileSystem(jvm_sc.hadoopConfiguration()).deleteOnExit(path)
        _owned_checkpoints[checkpointed_df] = path
    if n_rows is not None:
        _aggregate_cache[checkpointed_df] = threading.Lock(), {"count(*)": n_rows}
    return checkpointed_df


def compute_aggregate(rows: DataFrame, agg_expr: str) -> float | None:
    """Evaluate a SQL aggregate over all rows. Results are cached for `materialize` outputs, which are immutable."""
    if rows not in _owned_checkpoints:
        return rows.selectExpr(agg_expr).first()[0]
    lock, cache = _aggregate_cache.setdefault(rows, (threading.Lock(), {}))
    with lock:
        if agg_expr not in cache:
            cache[agg_expr] = rows.selectExpr(agg_expr).first()[0]
        return cache[agg_expr]


def release_checkpoint(df: DataFrame) -> None:
    """Immediately delete a checkpoint created by `materialize`; a no-op for any other DataFrame."""
    if (path := _owned_checkpoints.pop(df, None)) is not None:
        path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(
            path, True
        )


def cleanup_shuffles(rows: DataFrame) -> None:
    """Delete the shuffle files used to compute `rows`. Call this after the result has been stored."""
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[int]:
    """Eagerly cache `rows` for the duration of the block and yield the row count."""
    rows.persist()
    try:
        yield rows.count()
    finally:
        rows.unpersist()


def add_codegen_barrier(rows: DataFrame) -> DataFrame:
    """Split whole-stage code generation at this point, keeping the same rows in the same tasks.

    Many joins followed by a wide projection fuse into one method of over 8,000 bytes. The JVM
    never JIT-compiles such a method, and interpreting it is several times slower.
    """
    return rows.coalesce(_UNBOUNDED_PARTITIONS)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps in a thread pool, so that short stages do not leave cores idle."""
    with ThreadPoolExecutor(get_setting(spark, CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@functools.cache
def _create_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillwatch-", ignore_cleanup_errors=True)
