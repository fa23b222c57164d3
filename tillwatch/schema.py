"""The transaction schema, and helpers for selecting and validating columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

KEY = "trans_num"
TIME = "trans_date_trans_time"
CARD = "cc_num"
AMOUNT = "amt"
LABEL = "is_fraud"
RECEIVED_AT = "received_at"

# Transaction columns and their types, in CSV export order.
TRANSACTION_TYPES = {
    TIME: "timestamp_ntz",
    CARD: "bigint",
    "merchant": "string",
    "category": "string",
    AMOUNT: "double",
    "first": "string",
    "last": "string",
    "gender": "string",
    "street": "string",
    "city": "string",
    "state": "string",
    "zip": "int",
    "lat": "double",
    "long": "double",
    "city_pop": "bigint",
    "job": "string",
    "dob": "date",
    KEY: "string",
    "unix_time": "bigint",
    "merch_lat": "double",
    "merch_long": "double",
    LABEL: "int",
}

# The streaming feed puts the key first and adds the timestamp of first delivery.
FEED_TYPES = {KEY: "string", **TRANSACTION_TYPES, RECEIVED_AT: "timestamp_ntz"}

# Personally identifying columns that are too specific to be useful as model features.
FREE_TEXT_COLUMNS = ("first", "last", "street")


class SchemaError(ValueError):
    """Raised when an input does not match the schema that a job requires."""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so it can contain dots, spaces or keywords."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: Column | str) -> Column:
    """Convert a literal top-level column name to a Column; return a Column unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in column_types.items())


def require_columns(
    df: DataFrame, required_cols: Iterable[str], source: str = "The input"
) -> None:
    """Fail fast with a `SchemaError` listing any missing columns."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise SchemaError(f"{source} lacks the columns: {', '.join(missing_cols)}")


def columns_of_type(df: DataFrame, *dtypes: type[DataType]) -> list[str]:
    """Return the names of columns with any of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, dtypes)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of integer, decimal and floating-point columns."""
    return columns_of_type(df, NumericType)


def float_columns(df: DataFrame) -> list[str]:
    """Return the names of floating-point columns, which can contain NaN or infinity."""
    return columns_of_type(df, FloatType, DoubleType)


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of string columns."""
    return columns_of_type(df, StringType)
