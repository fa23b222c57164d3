"""Readers and writers for CSV files with headers: transactions, predictions and reports."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.parsing import parse
from tillwatch.schema import (
    KEY,
    TRANSACTION_TYPES,
    SchemaError,
    alias_columns,
    require_columns,
)
from tillwatch.sources.records import require_whole_records

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Validate every file's header. The null marker never occurs, so only unquoted empty fields are null.
_READ_OPTIONS = {"enforceSchema": False, "nullValue": "\0"}


def read_csv(spark: SparkSession, path: str, **options: str | bool) -> DataFrame:
    """Read CSV files, taking column names from the header, which must be the same in every file.

    All columns are strings unless the Spark reader `options` include `inferSchema=True`.
    """
    return spark.read.options(**{**_CSV_OPTIONS, **_READ_OPTIONS, **options}).csv(path)


def write_csv(df: DataFrame, output_dir: str, name: str) -> str:
    """Overwrite `<output_dir>/<name>` with CSV part files, including headers, and return the path."""
    path = f"{output_dir.rstrip('/')}/{name}"
    df.write.options(**_CSV_OPTIONS).mode("overwrite").csv(path)
    return path


def read_transactions(
    spark: SparkSession,
    path: str,
    optional: Collection[str] = (),
    multiline: bool = False,
    skip_spaces: bool = False,
) -> DataFrame:
    """Read transactions with their schema types, matching columns by name and ignoring extra ones.

    Only `optional` columns may be missing, and any malformed record raises an error. Set `multiline`
    if quoted fields contain line breaks, at the cost of reading each file in a single task. Set
    `skip_spaces` to trim leading whitespace from fields.
    """
    raw_df = read_csv(
        spark, path, multiLine=multiline, ignoreLeadingWhiteSpace=skip_spaces
    )
    require_columns(
        raw_df, [name for name in TRANSACTION_TYPES if name not in optional], path
    )
    require_whole_records(spark, path, len(raw_df.columns), multiline, skip_spaces)
    existing_cols = [name for name in TRANSACTION_TYPES if name in raw_df.columns]
    parsed_cols = {
        name: parse(col(name), TRANSACTION_TYPES[name]) for name in existing_cols
    }
    return raw_df.select(alias_columns({**parsed_cols, KEY: col(KEY)}))


def read_predictions(
    spark: SparkSession, path: str, value_col: str, multiline: bool = False
) -> DataFrame:
    """Read a prediction file; its header and rows must have exactly the key and `value_col`, in that order."""
    raw_df = read_csv(spark, path, multiLine=multiline)
    if raw_df.columns != [KEY, value_col]:
        raise SchemaError(
            f"{path} has the columns {','.join(raw_df.columns)}, not {KEY},{value_col}"
        )
    require_whole_records(spark, path, len(raw_df.columns), multiline)
    return raw_df.withColumn(
        value_col, parse(col(value_col), TRANSACTION_TYPES[value_col])
    )
