"""Parsing of raw transaction string fields into their schema types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, isnull, lit, raise_error, struct, when

from tillwatch.functions.parsing import claims_value, parse
from tillwatch.schema import (
    KEY,
    TIME,
    TRANSACTION_TYPES,
    alias_columns,
    require_columns,
)

DATE_COLUMNS = (TIME, "dob")
NUMBER_COLUMNS = tuple(
    name
    for name, dtype in TRANSACTION_TYPES.items()
    if dtype in ("int", "bigint", "double")
)


def parse_fields(
    raw_df: DataFrame, strict: bool = False, passthrough_cols: Sequence[str] = (KEY,)
) -> DataFrame:
    """Return `passthrough_cols`, the parsed date and numeric columns, and `n_unreadable`.

    Unparseable fields become null and are counted per row in `n_unreadable`. In `strict` mode, an
    unparseable transaction timestamp fails the job instead.
    """
    cols_to_parse = (*DATE_COLUMNS, *NUMBER_COLUMNS)
    require_columns(raw_df, (*passthrough_cols, *cols_to_parse))
    parsed_cols = {
        name: parse(col(name), TRANSACTION_TYPES[name]) for name in cols_to_parse
    }
    parsed_df = raw_df.select(
        *passthrough_cols,
        *alias_columns(parsed_cols),
        struct(*cols_to_parse).alias("text"),
    )
    parse_failures = {
        name: isnull(name) & claims_value(col(f"text.{name}")) for name in cols_to_parse
    }
    columns = {
        "n_unreadable": sum(failure.cast("int") for failure in parse_failures.values())
    }
    if strict:
        message = concat(lit("Unreadable transaction time: "), col(f"text.{TIME}"))
        columns[TIME] = when(parse_failures[TIME], raise_error(message)).otherwise(
            col(TIME)
        )
    return parsed_df.withColumns(columns).drop("text")
