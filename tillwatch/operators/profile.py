"""Exact data profiling for any flat table: row counts, column statistics and most frequent values."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    trim,
    try_divide,
    when,
    xxhash64,
)

from tillwatch.functions.numbers import finite, null_to_zero, translate
from tillwatch.functions.parsing import (
    VALUE_CLASSES,
    claims_value,
    is_date_or_time,
    value_class,
)
from tillwatch.operators.lookups import Lookup
from tillwatch.operators.moments import compute_group_moments
from tillwatch.operators.quantiles import compute_column_quantiles
from tillwatch.operators.reshape import (
    SLOT_COL,
    fill_missing_keys,
    index_range,
    with_slot_names,
    nullify_non_finite,
    aggregate_per_column,
    literal_for_slot,
    unpivot,
    union_all,
)
from tillwatch.runtime import BROADCAST_BYTES, get_setting
from tillwatch.schema import (
    KEY,
    alias_columns,
    as_column,
    float_columns,
    numeric_columns,
    text_columns,
)

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# For these types, value equality matches string equality, so counting needs no cast to string.
_COMPARISON_TYPES = {
    **dict.fromkeys(("tinyint", "smallint", "int", "bigint"), "bigint"),
    **dict.fromkeys(("float", "double"), "double"),
    "date": "date",
    "timestamp_ntz": "timestamp_ntz",
}


def row_summary(rows: DataFrame) -> DataFrame:
    """Return total, duplicate and unique row counts and the column count as (`metric`, `count`) rows."""
    fields = [f"field_{index}" for index in range(len(rows.columns))]
    counts_df = (
        _find_duplicate_candidates(rows.toDF(*fields))
        .groupBy(*fields)
        .agg(count("*").alias("copies"))
    )
    total_count = lit(rows.count()).cast("bigint")
    duplicate_count = null_to_zero(F.sum(col("copies") - 1))
    metrics = {
        "total_rows": total_count,
        "duplicate_rows": duplicate_count,
        "unique_rows": total_count - duplicate_count,
        "num_columns": lit(len(fields)).cast("bigint"),
    }
    return counts_df.agg(*alias_columns(metrics)).unpivot([], None, "metric", "count")


def distinct_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct non-null `value` per `column_name` as a string, with its row count `n`."""
    return with_slot_names(_count_column_values(rows, columns).dropna(), columns)


def distinct_counts(rows: DataFrame) -> DataFrame:
    """Return exact counts of distinct values, nulls and duplicated values for each column."""
    n, is_not_null = col("n"), isnotnull("value")
    columns_by_type = defaultdict(dict)
    for slot, (name, dtype) in enumerate(rows.dtypes):
        columns_by_type[_COMPARISON_TYPES.get(dtype, "string")][slot] = name
    count_exprs = {
        "n_unique_non_na": count_if(is_not_null),
        "is_na": F.sum(when(~is_not_null, n)),
        "n_unique_dup": count_if(is_not_null & (n > 1)),
    }
    counts_df = union_all(
        _count_column_values(rows, list(names_by_slot.values()), dtype)
        .groupBy(SLOT_COL)
        .agg(*alias_columns(count_exprs))
        .withColumn(SLOT_COL, literal_for_slot(names_by_slot, "int"))
        for dtype, names_by_slot in columns_by_type.items()
    )
    return _reindex_by_column(rows.columns, counts_df, list(count_exprs))


def column_profile(rows: DataFrame, order_by: str | None = None) -> DataFrame:
    """Profile each column: type, example, `distinct_counts`, and whether a string example is a date.

    The example is the first non-null value ordered by `order_by`, which defaults to the
    transaction key. If the table has no such key, the example is the column's minimum.
    """
    order_by = order_by or (KEY if KEY in rows.columns else None)

    def build_example_agg(name: str) -> dict[str, Column]:
        value = as_column(name)
        return {
            "example_value": _first_valid_value(
                value, value.isNotNull(), order_by or name
            ).cast("string")
        }

    dtype = translate("column_name", dict(rows.dtypes))
    example_value = col("example_value")
    is_parseable_date = when(
        (dtype == "string") & example_value.isNotNull(), is_date_or_time(example_value)
    )
    cleaned_df = nullify_non_finite(rows)
    examples_df = aggregate_per_column(
        (
            _filter_through_first_complete_row(cleaned_df, order_by)
            if order_by
            else cleaned_df
        ),
        rows.columns,
        build_example_agg,
    )
    return (
        examples_df.select("column_name", dtype.alias("dtype"), example_value)
        .join(distinct_counts(rows), "column_name")
        .withColumn("parseable_date_pos", is_parseable_date)
    )


def infer_types(rows: DataFrame, order_by: str | None = KEY) -> DataFrame:
    """Infer a type that fits all values of each string column, and count the values in each class.

    For columns that remain strings, `parseable_date_pos` indicates whether the first value is a date.
    """
    columns = text_columns(rows)
    count_exprs = {
        f"n_{class_name}": F.sum(when(col("kind") == class_name, col("count")))
        for class_name in VALUE_CLASSES
    }
    class_counts_df = (
        unpivot(rows, columns, "string")
        .groupBy(SLOT_COL, value_class(col("value")).alias("kind"))
        .count()
        .groupBy(SLOT_COL)
        .agg(*alias_columns(count_exprs))
    )

    def build_example_agg(name: str) -> dict[str, Column]:
        text = as_column(name)
        return {
            "example": _first_valid_value(
                trim(text), claims_value(text), order_by or name
            )
        }

    is_string = col("n_datetime") + col("n_other") > 0
    is_integer = (col("n_decimal") == 0) & (col("n_integer") > 0)
    inferred_type = (
        when(is_string, "string").when(is_integer, "bigint").otherwise("double")
    )
    is_parseable_date = when(is_string, is_date_or_time(col("example"))).alias(
        "parseable_date_pos"
    )
    return (
        _reindex_by_column(columns, class_counts_df, list(count_exprs))
        .join(aggregate_per_column(rows, columns, build_example_agg), "column_name")
        .select(
            "column_name",
            inferred_type.alias("inferred_type"),
            *count_exprs,
            is_parseable_date,
        )
    )


def describe(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    numeric_cols = {name: as_column(name) for name in columns or numeric_columns(rows)}
    moments_df = compute_group_moments(
        unpivot(rows, numeric_cols.values(), "double"), [SLOT_COL], "value"
    )
    return (
        _reindex_by_column(list(numeric_cols), moments_df, ["n"])
        .join(
            compute_column_quantiles(rows, numeric_cols, QUARTILES),
            "column_name",
            "left",
        )
        .select("column_name", "n", "mean", "std", "min", *QUARTILES, "max")
    )


def top_values(rows: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` most frequent values of each string column, with their percentage of all rows.

    Spark applies the rank filter within each task first, so at most `k` values per task and
    column reach the window.
    """
    columns = text_columns(rows)
    counts_df = _count_column_values(rows, columns)
    totals_df = counts_df.groupBy(SLOT_COL).agg(
        F.sum("n").alias("n_rows"), count("value").alias("n_distinct")
    )
    rank_window = Window.partitionBy(SLOT_COL).orderBy(
        isnull("value"), desc("n"), "value"
    )
    top_df = counts_df.withColumn("position", row_number().over(rank_window)).filter(
        col("position") <= k
    )
    pct = (col("n") * 100 / col("n_rows")).alias("pct")
    report_df = top_df.dropna(subset="value").join(totals_df, SLOT_COL)
    return with_slot_names(
        report_df.select(SLOT_COL, "position", "value", "n", pct, "n_distinct"), columns
    )


def unseen_values(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """For each column, count the test values absent from the training set and the rows affected."""
    combined_df = union_all(
        _unpivot_for_comparison(rows, columns).withColumn("in_test", lit(in_test))
        for rows, in_test in ((train_df, False), (test_df, True))
    )
    per_value_df = combined_df.groupBy(SLOT_COL, "value").agg(
        bool_or(~col("in_test")).alias("trained"), count_if("in_test").alias("tested")
    )
    is_not_null = isnotnull("value")
    in_train = col("trained")
    test_count = col("tested")
    count_exprs = {
        "train_values": count_if(is_not_null & in_train),
        "test_values": count_if(is_not_null & (test_count > 0)),
        "unseen_values": count_if(is_not_null & ~in_train),
        "unseen_rows": null_to_zero(F.sum(when(is_not_null & ~in_train, test_count))),
        "null_rows": F.sum(when(~is_not_null, test_count)),
    }
    unseen_share = try_divide(count_exprs["unseen_rows"], F.sum(test_count)).alias(
        "unseen_share"
    )
    return _reindex_by_column(
        columns,
        per_value_df.groupBy(SLOT_COL).agg(*alias_columns(count_exprs), unseen_share),
        list(count_exprs),
    )


def _find_duplicate_candidates(rows: DataFrame) -> DataFrame:
    """Return a superset of the duplicate rows. A row with a unique hash cannot be a duplicate."""
    row_hash = xxhash64(*rows.columns)
    duplicate_hashes_df = (
        rows.groupBy(row_hash.alias("digest")).count().filter("count > 1")
    )
    hash_lookup = Lookup.of(duplicate_hashes_df.select("digest"), ["digest"])
    if not hash_lookup.size_bytes:
        return rows.limit(0)
    if hash_lookup.size_bytes > get_setting(rows.sparkSession, BROADCAST_BYTES):
        return rows
    return rows.join(
        broadcast(hash_lookup.table), row_hash == col("digest"), "left_semi"
    )


def _filter_through_first_complete_row(rows: DataFrame, order_by: str) -> DataFrame:
    """Drop rows that sort after the first null-free row, as they cannot hold a column's first value."""
    sort_key = as_column(order_by)
    upper_bound = rows.dropna().agg(F.min(sort_key)).scalar()
    return rows.filter(coalesce(sort_key <= upper_bound, lit(True)))


def _unpivot_for_comparison(
    rows: DataFrame, columns: Sequence[str], dtype: str = "string"
) -> DataFrame:
    """Unpivot to long format, normalizing floats so that value equality matches string equality."""
    float_cols = float_columns(rows)
    # Adding 0 normalizes -0.0 to 0.0.
    value_exprs = (
        finite(name) + 0.0 if name in float_cols else name for name in columns
    )
    return unpivot(rows, value_exprs, dtype)


def _count_column_values(
    rows: DataFrame, columns: Sequence[str], dtype: str = "string"
) -> DataFrame:
    return (
        _unpivot_for_comparison(rows, columns, dtype)
        .groupBy(SLOT_COL, "value")
        .agg(count("*").alias("n"))
    )


def _reindex_by_column(
    columns: Sequence[str], per_slot_df: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Return one row per column, labelled by name, even if the source table is empty."""
    return with_slot_names(
        fill_missing_keys(
            per_slot_df, SLOT_COL, index_range(len(columns)), counts=count_cols
        ),
        columns,
    )


def _first_valid_value(value: Column, is_valid: Column, order_by: str) -> Column:
    """Return the first valid value ordered by `order_by`, breaking ties by value."""
    sort_struct = struct(as_column(order_by).alias("place"), value.alias("value"))
    return F.min(when(is_valid, sort_struct))["value"]
