"""Column names and expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    try_element_at,
    xxhash64,
)

from tillwatch.schema import alias_columns

DOC_ID = "doc_id"
TEXT = "text"
VEC_ID = "vec_id"
EMBEDDING = "embedding"
LABEL = "label"

# Input columns are packed into one struct to avoid name collisions with an operator's internal columns.
ROW_STRUCT = "row"
CONTENT_KEY = ("id_hash", "text_hash")


def sanitized_text() -> Column:
    """Return the text, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(col(TEXT).cast("string"), lit("")))


def content_key() -> list[Column]:
    """Return the `CONTENT_KEY` hash columns, which identify a document even if its ID is null or duplicated."""
    return alias_columns(dict(zip(CONTENT_KEY, (xxhash64(DOC_ID), xxhash64(TEXT)))))


def seeded_uniform(seed: int, *cols: Column | str) -> Column:
    """Hash `cols` to a pseudorandom number in [0, 1) that is deterministic across runs and task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *cols), 11) / 2.0**53


def map_lookup(key: Column, mapping: Mapping, default: object = None) -> Column:
    """Look up `key` in a small literal map, falling back to `default`."""
    if not mapping:
        return lit(default)
    map_col = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return coalesce(try_element_at(map_col, key), lit(default))


def unpack_row_struct(df: DataFrame, *added_cols: str) -> DataFrame:
    """Select the fields of `ROW_STRUCT`, followed by `added_cols`, which replace fields of the same name."""
    passthrough_cols = [
        name
        for name in df.schema[ROW_STRUCT].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(col(ROW_STRUCT)[name].alias(name) for name in passthrough_cols), *added_cols
    )
