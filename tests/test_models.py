"""Tests for model training and prediction: regularization, reproducibility and degenerate inputs."""

import hashlib
import inspect
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tests import accuracy
from tests.compare import as_tuples, assert_rows_equal, values
from tests.made_up import transactions
from tillwatch.features.fraud import FRAUD_FEATURES
from tillwatch.models.learners import (
    GradientBoostingLearner,
    RandomForestLearner,
    LinearLearner,
)
from tillwatch.models.predictors import (
    AmountPredictor,
    FraudDetector,
    LogAmountPredictor,
    NotTrainedError,
    TwoStagePredictor,
)
from tillwatch.models.tasks import AMOUNT_TASK, FRAUD_TASK, TrainingSet
from tillwatch.models.vectors import FeatureVector
from tillwatch.runtime import get_parallelism
from tillwatch.sources.csv_files import read_csv
from tillwatch.sources.tables import FEED, TEST, TRAIN, read_table, read_tables

SMALL_BOOSTING = GradientBoostingLearner(trees=3, depth=4, rate=0.3, min_leaf_rows=5)
CANDIDATES = {
    "stump": GradientBoostingLearner(trees=1, depth=1, rate=0.1),
    "tree": GradientBoostingLearner(trees=1, depth=4, rate=0.1),
}


def out_of_fold_mean(target):
    folds = target.index.map(
        lambda key: int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % 5
    )
    return pd.Series(
        folds.map({fold: target[folds != fold].mean() for fold in range(5)}),
        target.index,
    )


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def train(learnable_dir):
    return accuracy.read(learnable_dir, TRAIN)


@pytest.fixture(scope="module")
def truth(learnable_dir):
    return accuracy.read(learnable_dir, TEST)


def test_tree_splits_only_when_relative_variance_reduction_exceeds_penalty(spark):
    # The only candidate split reduces the variance from 10 to 9: 100 thousandths, the unit of `penalty`.
    df = spark.range(200).selectExpr(
        "id % 2 AS x", "double(2 * (id % 2) + 6 * (id div 100)) AS label"
    )
    features_df = FeatureVector.of(["x"]).transform(df)
    stumps = (
        GradientBoostingLearner(
            trees=1, depth=1, rate=1.0, row_share=1.0, penalty=penalty
        )
        for penalty in (99, 101)
    )
    assert [
        stump.fit(AMOUNT_TASK, features_df).stages[-1].totalNumNodes for stump in stumps
    ] == [3, 1]


def test_predictions_are_independent_of_parallelism(spark, sample_dir):
    conf = spark.sparkContext._conf
    large_sample_dir = sample_dir.replace("sf0.01", "sf0.1")

    def train_and_predict(parallelism):
        conf.set("spark.default.parallelism", str(parallelism))
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", parallelism)
        train_df, test_df = (
            df.repartition(parallelism)
            for df in read_tables(session, large_sample_dir, TRAIN, TEST)
        )
        assert get_parallelism(session) == parallelism
        return sorted(
            as_tuples(FraudDetector(SMALL_BOOSTING).train(train_df).predict(test_df))
        )

    try:
        assert train_and_predict(2) == train_and_predict(12)
    finally:
        conf._jconf.remove("spark.default.parallelism")


def test_amount_predictions_ignore_fraud_labels_test_amounts_and_row_order(
    spark, awkward_dir
):
    train_df, test_df = read_tables(spark, awkward_dir, TRAIN, TEST)
    expected = as_tuples(
        AmountPredictor(SMALL_BOOSTING).train(train_df).predict(test_df)
    )
    shuffled_df = train_df.drop("is_fraud").repartition(3, "street")
    assert_rows_equal(
        AmountPredictor(SMALL_BOOSTING)
        .train(shuffled_df)
        .predict(test_df.drop("amt", "is_fraud")),
        expected,
    )
    assert len(expected) == test_df.count()
    assert min(amount for _, amount in expected) >= 1


def test_single_class_with_constant_features_predicts_no_fraud(spark):
    training_set = TrainingSet.prepare(
        FRAUD_TASK, transactions(spark, is_fraud=[0] * 5, job=[None] * 5)
    )
    for learner in (
        SMALL_BOOSTING,
        RandomForestLearner(trees=2, depth=2, balanced=True),
        LinearLearner(),
    ):
        model = learner.fit(FRAUD_TASK, training_set.table)
        assert values(model.transform(training_set.table), "prediction") == [0] * 5


def test_two_stage_predictor_uses_only_general_model_without_outliers(spark):
    df = transactions(spark, amt=[20.0] * 30)
    assert_rows_equal(
        TwoStagePredictor(SMALL_BOOSTING).train(df).predict(df.limit(1)),
        [("t0", 0.0, 20.0)],
    )


def test_training_requires_valid_target(spark):
    with pytest.raises(ValueError, match="no row with a usable amt"):
        TrainingSet.prepare(AMOUNT_TASK, transactions(spark, amt=[None, float("nan")]))


@pytest.mark.parametrize(
    "kind", [AmountPredictor, FraudDetector, LogAmountPredictor, TwoStagePredictor]
)
def test_predict_before_training_raises(spark, kind):
    with pytest.raises(NotTrainedError):
        kind().predict(transactions(spark, amt=[1]))
