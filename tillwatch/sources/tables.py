"""Readers and writers for Parquet tables, stored as `<name>.parquet` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRAIN = "txn_train"
TEST = "txn_test"
FEED = "txn_feed"
RAW = "txn_raw"
CSV_LINES = "txn_csv_lines"
TRIAL_AMOUNTS = "trial_amounts"
TRIAL_FLAGS = "trial_flags"

TABLES = (TRAIN, TEST, FEED, RAW, CSV_LINES, TRIAL_AMOUNTS, TRIAL_FLAGS)


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table lazily."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables lazily."""
    return [read_table(spark, data_dir, name) for name in names]


def write_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads the written data."""
    path = table_path(data_dir, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
