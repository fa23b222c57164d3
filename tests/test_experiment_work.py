"""Tests that experiments avoid unnecessary scans and caching of training data."""

from dataclasses import replace
from pathlib import Path

import pytest
from tests.made_up import transactions
from tests.measure import measured
from tillwatch.models.learners import GradientBoostingLearner, RandomForestLearner
from tillwatch.models.tasks import AMOUNT_TASK, TrainingSet
from tillwatch.runtime import compute_aggregate

STUMP = GradientBoostingLearner(trees=1, depth=1, rate=0.1, min_leaf_rows=1)


@pytest.fixture(scope="module")
def rows(spark):
    return transactions(
        spark, amt=[10.0] * 31 + [900.0] * 9, is_fraud=[0] * 31 + [1] * 9
    )


@pytest.fixture
def no_training(monkeypatch):
    """Stub `Pipeline.fit` to return the final estimator and the input DataFrame without training."""
    monkeypatch.setattr(
        "pyspark.ml.Pipeline.fit", lambda pipeline, df: (pipeline.getStages()[-1], df)
    )


def test_fit_does_not_recount_training_rows(spark, no_training):
    train_df = TrainingSet.prepare(
        AMOUNT_TASK, transactions(spark, amt=[1.0, None, 3.0, float("inf"), 5.0])
    ).table
    with measured(spark) as metrics:
        RandomForestLearner(trees=2, depth=2).fit(AMOUNT_TASK, train_df)
    assert metrics.read == []
    assert compute_aggregate(train_df, "count(*)") == train_df.count() == 3
