"""Queries that train models on the training table, and apply or compare them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number

from tillwatch.jobs.scoring import Models, publish
from tillwatch.models import comparison, presets, tuning
from tillwatch.models.holdout import leaderboard
from tillwatch.models.learners import (
    RandomForestLearner,
    Learner,
    LinearLearner,
    TreeLearner,
)
from tillwatch.models.predictors import (
    AmountPredictor,
    FraudDetector,
    LogAmountPredictor,
    TwoStagePredictor,
)
from tillwatch.models.tasks import AMOUNT_TASK, FRAUD_TASK, Task
from tillwatch.reports import trials
from tillwatch.runtime import materialize, new_shared_path
from tillwatch.schema import AMOUNT, KEY, LABEL
from tillwatch.sources.csv_files import write_csv
from tillwatch.sources.tables import FEED, TEST, TRAIN, read_table, read_tables


def predict_amounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = presets.AMOUNT_BOOSTING,
) -> DataFrame:
    """Predict test amounts with boosted trees, correct invalid predictions and write the results."""
    train, test = read_tables(spark, data_dir, TRAIN, TEST)
    predictions = AmountPredictor(learner).train(train).predict(test)
    return publish(
        predictions, AMOUNT, output_dir or new_shared_path(spark, "predictions")
    )


def detect_fraud(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = presets.FRAUD_BOOSTING,
) -> DataFrame:
    """Classify test transactions with boosted trees and write the results."""
    train, test = read_tables(spark, data_dir, TRAIN, TEST)
    predictions = FraudDetector(learner).train(train).predict(test)
    return publish(
        predictions, LABEL, output_dir or new_shared_path(spark, "predictions")
    )


def score_with_saved_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save both models, then reload them to batch-score the deduplicated feed."""
    output_dir = output_dir or new_shared_path(spark, "scoring")
    model_dir = f"{output_dir}/models"
    Models.train(read_table(spark, data_dir, TRAIN)).save(spark, model_dir)
    transactions = materialize(read_table(spark, data_dir, FEED).dropDuplicates([KEY]))
    return Models.load(spark, model_dir).score(transactions, output_dir)


def model_acceptance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train both default models and run the trial acceptance checks on their test predictions."""
    train, test = read_tables(spark, data_dir, TRAIN, TEST)
    predictions = Models.train(train).score(
        test, output_dir or new_shared_path(spark, "predictions")
    )
    submission = predictions.withColumn(trials.TRIAL, lit("default_models"))
    return trials.evaluate(submission, submission, test)


def forest_amount_model(
    spark: SparkSession,
    data_dir: str,
    learner: RandomForestLearner = presets.AMOUNT_FOREST,
) -> DataFrame:
    """Predict test amounts with a random forest."""
    train, test = read_tables(spark, data_dir, TRAIN, TEST)
    return AmountPredictor(learner).train(train).predict(test, repair=False)


def forest_fraud_model(
    spark: SparkSession,
    data_dir: str,
    learner: RandomForestLearner = presets.FRAUD_FOREST,
) -> DataFrame:
    """Classify test transactions with a random forest using balanced class weights."""
    train, test = read_tables(spark, data_dir, TRAIN, TEST)
    return FraudDetector(learner).train(train).predict(test)


def linear_amount_baseline(
    spark: SparkSession, data_dir: str, learner: LinearLearner = presets.LINEAR
) -> DataFrame:
    """Predict test amounts with linear regression as a baseline for the tree models."""
    train, test = read_tables(spark, data_dir, TRAIN, TEST)
    return AmountPredictor(learner).train(train).predict(test, repair=False)


def logistic_fraud_baseline(
    spark: SparkSession, data_dir: str, learner: LinearLearner = presets.LINEAR
) -> DataFrame:
    """Classify test transactions with logistic regression as a baseline for the tree models."""
    train, test = read_tables(spark, data_dir, TRAIN, TEST)
    return FraudDetector(learner).train(train).predict(test)


def log_amount_model(
    spark: SparkSession, data_dir: str, learner: Learner = presets.AMOUNT_BOOSTING
) -> DataFrame:
    """Predict test amounts with boosted trees trained on a log-transformed target."""
    train, test = read_tables(spark, data_dir, TRAIN, TEST)
    return LogAmountPredictor(learner).train(train).predict(test)


def two_stage_amount_model(
    spark: SparkSession, data_dir: str, learner: Learner = presets.AMOUNT_BOOSTING
) -> DataFrame:
    """Predict test amounts by blending a general model with one trained on outliers."""
    train, test = read_tables(spark, data_dir, TRAIN, TEST)
    return TwoStagePredictor(learner).train(train).predict(test)


def compare_amount_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tree_scale: float = 1.0,
    depth_scale: float = 1.0,
) -> DataFrame:
    """Rank four optionally scaled tree models by test RMSE; write settings and timings to `training`."""
    learners = _scale_learners(
        presets.AMOUNT_COMPARISON_LEARNERS, tree_scale, depth_scale
    )
    scores = _run_comparison(spark, data_dir, output_dir, AMOUNT_TASK, learners)
    return leaderboard(scores, "model", "rmse", "baseline_rmse")


def compare_fraud_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tree_scale: float = 1.0,
    depth_scale: float = 1.0,
) -> DataFrame:
    """Rank four optionally scaled tree models by macro F1; write settings and timings to `training`."""
    learners = _scale_learners(
        presets.FRAUD_COMPARISON_LEARNERS, tree_scale, depth_scale
    )
    scores = _run_comparison(spark, data_dir, output_dir, FRAUD_TASK, learners)
    return leaderboard(scores, "model", "macro_f1", "baseline_f1")


def compare_imbalance_handling(
    spark: SparkSession, data_dir: str, learner: Learner = presets.FRAUD_BOOSTING
) -> DataFrame:
    """Compare the effects of class weighting and upsampling on the fraud model."""
    train, test = read_tables(spark, data_dir, TRAIN, TEST)
    scores = comparison.compare_imbalance_handling(train, test, learner)
    metrics = scores.select(
        "name", "n_train", "n_scored", "recall", "score", "baseline_score"
    )
    return metrics.toDF(
        "strategy", "n_train", "n_scored", "fraud_recall", "macro_f1", "baseline_f1"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's features by importance."""
    models = Models.train(read_table(spark, data_dir, TRAIN))
    importances = [
        (model.task.name, feature, importance)
        for model in (models.amount, models.fraud)
        for feature, importance in model.importances().items()
    ]
    rank_window = Window.partitionBy("task").orderBy(desc("importance"), "feature")
    importance_df = spark.createDataFrame(
        importances, "task string, feature string, importance double"
    )
    return importance_df.withColumn("position", row_number().over(rank_window))


def backward_elimination(
    spark: SparkSession,
    data_dir: str,
    learner: TreeLearner = presets.FRAUD_BOOSTING,
    step: int = 11,
    min_features: int = 11,
) -> DataFrame:
    """Return the fraud model's features in backward elimination order, with holdout macro F1."""
    train = read_table(spark, data_dir, TRAIN)
    elimination_results = tuning.eliminate_features(
        FRAUD_TASK, train, learner, step, min_features
    )
    return elimination_results.withColumnRenamed("score", "macro_f1")


def amount_backward_elimination(
    spark: SparkSession,
    data_dir: str,
    learner: TreeLearner = presets.AMOUNT_BOOSTING,
    step: int = 8,
    min_features: int = 8,
) -> DataFrame:
    """Return the amount model's features in backward elimination order, with holdout RMSE."""
    train = read_table(spark, data_dir, TRAIN)
    elimination_results = tuning.eliminate_features(
        AMOUNT_TASK, train, learner, step, min_features
    )
    return elimination_results.withColumnRenamed("score", "rmse")


def _scale_learners(
    learners: Mapping[str, TreeLearner], tree_scale: float, depth_scale: float
) -> dict[str, Learner]:
    return {
        name: learner.scaled(tree_scale, depth_scale)
        for name, learner in learners.items()
    }


def _run_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    task: Task,
    learners: Mapping[str, Learner],
) -> DataFrame:
    result = comparison.compare_models(
        task, *read_tables(spark, data_dir, TRAIN, TEST), learners
    )
    write_csv(
        result.training, output_dir or new_shared_path(spark, "comparison"), "training"
    )
    return result.scores
