"""Tests for checkpointing, shared storage and concurrent execution."""

import gc
import time
from pathlib import Path
from unittest.mock import Mock

import pytest

from tillwatch import runtime


def mock_session(master, checkpoint_dir=None, files_are_shared=None):
    session = Mock()
    session.conf = {
        runtime.CHECKPOINT_DIR: checkpoint_dir,
        runtime.FILES_ARE_SHARED: files_are_shared,
    }
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_materialize_checkpoints_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get(runtime.CHECKPOINT_DIR))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = runtime.materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3
    assert Path(runtime.new_shared_path(spark, "output")).parent == checkpoint_dir


def test_cluster_never_falls_back_to_local_directory():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(mock_session("yarn"))
    assert (
        runtime.get_shared_dir(mock_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )


def test_cluster_rejects_file_uri_unless_declared_shared():
    with pytest.raises(RuntimeError, match="not file:/scratch"):
        runtime.get_shared_dir(mock_session("yarn", "file:/scratch"))
    assert (
        runtime.get_shared_dir(mock_session("yarn", "file:/mounted", "true"))
        == "file:/mounted"
    )
    assert (
        runtime.get_shared_dir(mock_session("local-cluster[2,1,1024]", "file:/scratch"))
        == "file:/scratch"
    )


def test_unreferenced_checkpoint_is_deleted_without_clean_checkpoints_setting(spark):
    assert (
        spark.conf.get("spark.cleaner.referenceTracking.cleanCheckpoints", None) is None
    )
    checkpoint_dir = Path(spark.conf.get(runtime.CHECKPOINT_DIR))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    derived_df = runtime.materialize(spark.range(3)).filter("id > 0")
    (checkpoint_path,) = set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints

    def is_deleted_after_gc():
        gc.collect()
        spark._jvm.System.gc()
        time.sleep(1)
        return not checkpoint_path.exists()

    assert not is_deleted_after_gc()
    del derived_df
    assert any(is_deleted_after_gc() for _ in range(60))


def test_local_session_creates_checkpoint_directory_when_unset():
    session = mock_session("local[2]")
    runtime.get_shared_dir(session)
    assert Path(*session.sparkContext.setCheckpointDir.call_args.args).is_dir()


def test_run_concurrently_preserves_order_and_propagates_local_properties_and_errors(
    spark,
):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "test")
    assert runtime.run_concurrently(
        spark, lambda: 1, lambda: sc.getLocalProperty("owner")
    ) == [1, "test"]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)
