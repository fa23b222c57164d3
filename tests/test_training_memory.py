"""Concurrent training stays within its memory budget, and the budget does not affect the models."""

import threading
import time
from functools import partial
from pathlib import Path

import pytest
from tests.made_up import transactions
from tillwatch import runtime
from tillwatch.models.learners import GradientBoostingLearner, RandomForestLearner
from tillwatch.models.memory import MemoryBudget, get_training_memory_bytes
from tillwatch.models.tasks import AMOUNT_TASK
from tillwatch.models.vectors import FeatureVector

STUMP = GradientBoostingLearner(trees=1, depth=1, rate=0.1)


def mock_session_with_limit(spark, limit_bytes):
    session = spark.newSession()
    session.conf.set(runtime.TRAINING_BYTES, limit_bytes)
    return session


def test_default_memory_budget_is_fraction_of_heap(spark):
    heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    assert heap_bytes / 4 < get_training_memory_bytes(spark) < heap_bytes * 0.6


def test_models_over_budget_train_sequentially_and_timing_excludes_wait(
    spark, monkeypatch
):
    events = []

    def fake_fit(*_):
        events.append("start")
        time.sleep(1)
        events.append("end")

    monkeypatch.setattr("pyspark.ml.Pipeline.fit", fake_fit)
    results = runtime.run_concurrently(
        spark,
        *[
            partial(
                STUMP.timed_fit,
                AMOUNT_TASK,
                mock_session_with_limit(spark, 1).range(10),
            )
        ]
        * 3
    )
    assert events == ["start", "end"] * 3
    assert max(seconds for _, seconds in results) < 2


def test_models_within_budget_train_concurrently(spark, monkeypatch):
    barrier = threading.Barrier(3, timeout=60)
    monkeypatch.setattr("pyspark.ml.Pipeline.fit", lambda *_: barrier.wait())
    assert sorted(
        runtime.run_concurrently(
            spark, *[partial(STUMP.fit, AMOUNT_TASK, spark.range(10))] * 3
        )
    ) == [0, 1, 2]


def test_failure_releases_memory_reservation(spark):
    budget = MemoryBudget()
    session = mock_session_with_limit(spark, 1)
    for _ in range(2):
        with pytest.raises(ZeroDivisionError), budget.taking(session, 5):
            raise ZeroDivisionError


def test_deep_forest_caches_node_ids_only_within_budget_without_changing_predictions(
    spark,
):
    def fit_and_predict(session):
        df = session.range(300, numPartitions=2).selectExpr(
            "id % 17 AS x", "id % 23 AS y", "double(id) AS label"
        )
        train_df = FeatureVector.of(["x", "y"]).transform(df)
        model = RandomForestLearner(trees=3, depth=14).fit(AMOUNT_TASK, train_df)
        return (
            model.stages[-1].getCacheNodeIds(),
            model.transform(train_df).select("prediction").collect(),
        )

    (cached_by_default, expected), (cached_with_limit, actual) = fit_and_predict(
        spark
    ), fit_and_predict(mock_session_with_limit(spark, 1))
    assert cached_by_default and not cached_with_limit
    assert expected == actual


def test_caller_owned_checkpoint_is_not_released(spark):
    runtime.get_shared_dir(spark)
    checkpointed_df = spark.range(3).checkpoint()
    runtime.release_checkpoint(checkpointed_df)
    assert checkpointed_df.count() == 3
