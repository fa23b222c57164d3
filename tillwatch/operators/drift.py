"""Exact per-column drift in null rate and distribution between two DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    isnotnull,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
)

from tillwatch.functions.clock import epoch_micros
from tillwatch.functions.numbers import finite
from tillwatch.operators.ordering import with_running_totals
from tillwatch.operators.reshape import (
    SLOT_COL,
    fill_missing_keys,
    index_range,
    with_slot_names,
    literal_for_slot,
    union_all,
)
from tillwatch.runtime import materialize
from tillwatch.schema import alias_columns, as_column, require_columns

_SPLITS = ("train", "test")
_UNORDERED = "total_variation"
_ORDERED = "kolmogorov_smirnov"


def compute_drift(
    train_df: DataFrame,
    test_df: DataFrame,
    columns: Sequence[str],
    identifiers: Collection[str] = (),
) -> DataFrame:
    """Return each column's non-null count and null rate per split, with a drift `measure` and `distance`.

    String columns and numeric `identifiers` use total variation distance: half the sum of absolute
    differences in relative frequency. Other numeric, timestamp and date columns use the
    Kolmogorov-Smirnov distance: the maximum difference between the empirical CDFs. Both range from
    0 to 1, ignore nulls, and are null if either split has no non-null values.
    """
    require_columns(test_df, columns, "The test table")
    dtypes = dict(train_df.dtypes) | dict.fromkeys(identifiers, "string")
    measure = literal_for_slot(
        (_UNORDERED if dtypes[name] == "string" else _ORDERED for name in columns),
        "string",
    )
    cells = posexplode(
        array(*(_to_typed_struct(name, dtypes[name]) for name in columns))
    ).alias(SLOT_COL, "cell")
    union_df = union_all(
        df.select(cells, lit(split).alias("side"))
        for split, df in zip(_SPLITS, (train_df, test_df))
    )
    by_value = union_df.select(SLOT_COL, "side", "cell.*").groupBy(
        SLOT_COL, "text", "fraction", "whole"
    )
    counts_df = materialize(
        by_value.agg(
            *(count_if(col("side") == split).alias(split) for split in _SPLITS)
        )
    )

    is_not_null = isnotnull("text") | isnotnull("fraction") | isnotnull("whole")
    sizes = {
        f"n_{split}": F.sum(col(split) * is_not_null.cast("int")) for split in _SPLITS
    }
    null_rates = {
        f"{split}_null_share": try_divide(
            F.sum(split) - sizes[f"n_{split}"], F.sum(split)
        )
        for split in _SPLITS
    }
    totals_df = materialize(
        counts_df.groupBy(SLOT_COL).agg(*alias_columns(sizes | null_rates))
    )

    non_null_df = counts_df.filter(is_not_null)
    distances_df = union_all(
        [
            _total_variation_distance(
                non_null_df.filter(measure == _UNORDERED), totals_df
            ),
            _kolmogorov_smirnov_distance(non_null_df.filter(measure == _ORDERED)),
        ]
    )
    metrics_df = totals_df.join(distances_df, SLOT_COL, "left")
    report_df = fill_missing_keys(
        metrics_df, SLOT_COL, index_range(len(columns)), counts=list(sizes)
    )
    return with_slot_names(
        report_df.select(
            SLOT_COL, *sizes, *null_rates, measure.alias("measure"), "distance"
        ),
        columns,
    )


def _to_typed_struct(name: str, dtype: str) -> Column:
    """Wrap a column in a three-field struct, populating the field that preserves its value and sort order."""
    value = as_column(name)
    if dtype == "string":
        populated = {"text": value}
    elif dtype in ("date", "timestamp_ntz"):
        populated = {"whole": epoch_micros(value.cast("timestamp_ntz"))}
    else:
        populated = (
            {"whole": value} if dtype.endswith("int") else {"fraction": finite(value)}
        )
    schema = {"text": "string", "fraction": "double", "whole": "bigint"}
    return struct(
        *(
            populated.get(field, lit(None)).cast(sql_type).alias(field)
            for field, sql_type in schema.items()
        )
    )


def _total_variation_distance(counts_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Compute each column's total variation distance. `totals_df` has one row per column, so it is broadcast."""
    train_freq, test_freq = (try_divide(split, f"n_{split}") for split in _SPLITS)
    distance = least(F.sum(F.abs(train_freq - test_freq)) / 2, lit(1.0))
    joined_df = counts_df.join(broadcast(totals_df), SLOT_COL).filter(
        isnotnull(train_freq - test_freq)
    )
    return joined_df.groupBy(SLOT_COL).agg(distance.alias("distance"))


def _kolmogorov_smirnov_distance(counts_df: DataFrame) -> DataFrame:
    cumulative_df = with_running_totals(
        counts_df, [SLOT_COL], ["fraction", "whole"], _SPLITS
    )
    train_cdf, test_cdf = (
        try_divide(col(f"{split}_before") + col(split), f"{split}_total")
        for split in _SPLITS
    )
    return cumulative_df.groupBy(SLOT_COL).agg(
        F.max(F.abs(train_cdf - test_cdf)).alias("distance")
    )
