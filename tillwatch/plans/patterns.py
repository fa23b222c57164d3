"""Queries on the patterns of fraud and spending in the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.exploration import write_exploration
from tillwatch.reports import activity, spending
from tillwatch.runtime import new_shared_path
from tillwatch.schema import CARD
from tillwatch.sources.tables import TRAIN, read_table

REPORT_YEARS = (2019, 2020)


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the profile, distribution, correlation, seasonal and hourly tables; return their index."""
    train = read_table(spark, data_dir, TRAIN)
    return write_exploration(
        train, output_dir or new_shared_path(spark, "exploration"), REPORT_YEARS
    )


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count, fraud count and fraud rate by hour of day."""
    return activity.fraud_by_hour(read_table(spark, data_dir, TRAIN))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by hour of day, omitting empty hours."""
    return activity.hourly_volume(read_table(spark, data_dir, TRAIN))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of fraudulent and legitimate transactions."""
    return activity.class_balance(read_table(spark, data_dir, TRAIN))


def age_hour_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each age band's transactions by hour of day."""
    return activity.age_hour_share(read_table(spark, data_dir, TRAIN))


def card_spend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation and count of amounts per card."""
    return spending.spend_stats(read_table(spark, data_dir, TRAIN), CARD, "cust")


def merchant_spend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation and count of amounts per merchant."""
    return spending.spend_stats(
        read_table(spark, data_dir, TRAIN), "merchant", "merchant"
    )


def card_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize `card_spend_stats` across cards and correlate each statistic with the amount."""
    return spending.spend_summary(read_table(spark, data_dir, TRAIN), CARD, "cust")


def merchant_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize `merchant_spend_stats` across merchants and correlate each statistic with the amount."""
    return spending.spend_summary(
        read_table(spark, data_dir, TRAIN), "merchant", "merchant"
    )


def monthly_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean amount per category and month for `REPORT_YEARS`."""
    return spending.monthly_category_spend(
        read_table(spark, data_dir, TRAIN), REPORT_YEARS
    )


def monthly_spend_grid(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEARS[0]
) -> DataFrame:
    """Pivot one year of `monthly_category_spend` to one row per month and one column per category."""
    return spending.pivot_monthly_spend(read_table(spark, data_dir, TRAIN), year)


def spend_by_category_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spending by category and age group, suppressing the displayed mean of small groups."""
    return spending.spend_by_category_age(read_table(spark, data_dir, TRAIN))


def travel_spend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean travel amount by month of year to show seasonality."""
    return spending.spend_by_month(read_table(spark, data_dir, TRAIN))
