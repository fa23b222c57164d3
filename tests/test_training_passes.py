"""Training scans a materialized table only once per required aggregate."""

import pytest

from tests.measure import measured
from tillwatch import runtime
from tillwatch.models.learners import GradientBoostingLearner, RandomForestLearner
from tillwatch.models.tasks import AMOUNT_TASK


def stored(spark):
    return runtime.materialize(spark.range(4).selectExpr("double(id) AS label"))


@pytest.fixture
def stages_before_training(spark, monkeypatch):
    monkeypatch.setattr("pyspark.ml.Pipeline.fit", lambda *_: None)

    def count_stages(*learners):
        train_df = stored(spark)
        with measured(spark) as metrics:
            for learner in learners:
                learner.fit(AMOUNT_TASK, train_df)
        return len(metrics.read)

    return count_stages


def test_candidates_reuse_cached_row_count_and_variance(stages_before_training):
    candidates = [
        GradientBoostingLearner(trees=1, depth=1, rate=rate, penalty=2.0)
        for rate in (0.1, 0.2, 0.3, 0.4)
    ]
    assert stages_before_training(*candidates) == stages_before_training(candidates[0])


def test_aggregate_is_recomputed_for_unmaterialized_table(spark):
    df = spark.range(4).selectExpr("double(id) AS label")
    for _ in range(2):
        with measured(spark) as metrics:
            assert runtime.compute_aggregate(df, "var_pop(label)") == pytest.approx(
                1.25
            )
        assert metrics.read


def test_deep_forest_needs_no_more_scans_than_shallow_forest(stages_before_training):
    assert stages_before_training(
        RandomForestLearner(trees=2, depth=30)
    ) == stages_before_training(RandomForestLearner(trees=2, depth=2))
