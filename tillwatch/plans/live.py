"""Queries that run a streaming job over the currently available feed and return its saved output.

Reusing an `output_dir` resumes the job from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.runtime import new_shared_path
from tillwatch.sources.tables import FEED, TRAIN, read_table, table_path
from tillwatch.streaming.alerts import FraudScoring, OutlierAlerts
from tillwatch.streaming.feed import FeedJob, read_feed
from tillwatch.streaming.landing import FeedIngestion
from tillwatch.streaming.monitors import HourlyFraud, StatisticsRefresh
from tillwatch.streaming.velocity import CardVelocity


def stream_land_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the feed into a deduplicated transactions table."""
    return _process_available_feed(
        FeedIngestion(spark, output_dir or new_shared_path(spark, "landing")), data_dir
    )


def stream_fraud_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a fraud probability and label for each streamed transaction using a pretrained model."""
    train_df = read_table(spark, data_dir, TRAIN)
    return _process_available_feed(
        FraudScoring.set_up(train_df, output_dir or new_shared_path(spark, "labels")),
        data_dir,
    )


def stream_amount_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each streamed transaction whose amount is an outlier against training data."""
    train_df = read_table(spark, data_dir, TRAIN)
    return _process_available_feed(
        OutlierAlerts.set_up(train_df, output_dir or new_shared_path(spark, "alerts")),
        data_dir,
    )


def stream_card_velocity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute trailing counts and time and amount deltas for each card's latest transaction."""
    return _process_available_feed(
        CardVelocity(spark, output_dir or new_shared_path(spark, "velocity")), data_dir
    )


def stream_fraud_by_hour(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate volume, fraud count and fraud rate per hourly window, updating as late data arrives."""
    return _process_available_feed(
        HourlyFraud(spark, output_dir or new_shared_path(spark, "hours")), data_dir
    )


def stream_refresh_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the training table's amount statistics with streamed transactions."""
    train_df = read_table(spark, data_dir, TRAIN)
    job = StatisticsRefresh.set_up(
        train_df, output_dir or new_shared_path(spark, "statistics")
    )
    return _process_available_feed(job, data_dir)


def _process_available_feed(job: FeedJob, data_dir: str) -> DataFrame:
    return job.catch_up(read_feed(job.spark, table_path(data_dir, FEED)))
