"""Handle class imbalance with class weights or oversampling."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, explode, least, lit, sequence

from tillwatch.functions.numbers import translate
from tillwatch.runtime import get_shuffle_partitions
from tillwatch.schema import KEY, as_column

CLASSES = (0, 1)


def filter_labelled(df: DataFrame, label_col: str) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return df.filter(as_column(label_col).isin(*CLASSES))


def count_by_class(df: DataFrame, label_col: str) -> dict[int, int]:
    """Return the row counts for classes 0 and 1."""
    class_counts = df.agg(
        *(count_if(as_column(label_col) == label) for label in CLASSES)
    ).first()
    return dict(zip(CLASSES, class_counts))


def balanced_weight(label_col: str, class_counts: Mapping[int, int]) -> Column:
    """Return a sample weight that averages 1 and gives every non-empty class the same total weight."""
    total = sum(class_counts.values())
    num_classes = sum(count > 0 for count in class_counts.values())
    weights = {
        label: total / (num_classes * count) if count else 0.0
        for label, count in class_counts.items()
    }
    return translate(as_column(label_col).cast("int"), weights)


def with_balanced_weights(
    df: DataFrame, label_col: str, class_counts: Mapping[int, int] | None = None
) -> DataFrame:
    """Return the labelled rows with `balanced_weight` as `weight`. Pass `class_counts` to avoid a scan."""
    weight = balanced_weight(label_col, class_counts or count_by_class(df, label_col))
    return filter_labelled(df, label_col).withColumn("weight", weight)


def get_oversampling_factor(class_counts: Mapping[int, int], ratio: float = 1.0) -> int:
    """Return the number of copies of each class 1 row that `oversample` produces."""
    return (
        max(1, math.floor(ratio * class_counts[0] / class_counts[1]))
        if class_counts[1]
        else 1
    )


def oversample(
    df: DataFrame,
    label_col: str,
    ratio: float = 1.0,
    row_id: str = KEY,
    class_counts: Mapping[int, int] | None = None,
) -> DataFrame:
    """Return the labelled rows, replicating class 1 up to `ratio` times the size of class 0.

    `copy_no` numbers each row's copies from 1. Rows are exploded in two stages with a shuffle between,
    so even a single minority row is replicated across many tasks. Pass `class_counts` to avoid a scan.
    """
    num_copies = get_oversampling_factor(
        class_counts or count_by_class(df, label_col), ratio
    )
    block_size = math.isqrt(num_copies)
    first_copy = lit(1).cast("bigint")
    last_copy = lit(num_copies)
    block_start = col("_first_copy")
    oversampled_df = (
        df.filter(as_column(label_col) == 1)
        .withColumn(
            "_first_copy", explode(sequence(first_copy, last_copy, lit(block_size)))
        )
        .repartition(
            get_shuffle_partitions(df.sparkSession), as_column(row_id), block_start
        )
        .withColumn(
            "copy_no",
            explode(
                sequence(block_start, least(block_start + block_size - 1, last_copy))
            ),
        )
        .drop("_first_copy")
    )
    return (
        df.filter(as_column(label_col) == 0)
        .withColumn("copy_no", first_copy)
        .unionByName(oversampled_df)
    )
