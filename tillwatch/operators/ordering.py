"""Running totals and lag over ordered groups that may be far too large for one task.

A window function sends an entire group to one task. To handle skew, rows are instead range
partitioned into similarly sized buckets using sampled boundaries. The window runs per bucket, and
a small carryover table supplies the contribution of the group's earlier buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    from_json,
    get,
    lag,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)

from tillwatch.functions.numbers import null_to_zero
from tillwatch.operators.lookups import join_null_safe
from tillwatch.runtime import (
    HOT_KEY_ROWS,
    materialize,
    get_setting,
    get_shuffle_partitions,
)
from tillwatch.schema import alias_columns, as_column, quoted

_RANGE_BUCKET_COL = "_slice"
_SAMPLES_PER_BUCKET = 50


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add `<weight>_before` and `<weight>_total` for each weight column.

    These are the sums over the group's preceding rows and over the entire group. `order_cols`
    must uniquely identify rows within a group, and weights must not be null.
    """
    if not group_cols:
        single_group_df = df.withColumn("_group", lit(0))
        return with_running_totals(
            single_group_df, ["_group"], order_cols, weight_cols
        ).drop("_group")

    bucketed_df, num_buckets = _assign_range_buckets(df, group_cols, order_cols)
    window_exprs = _running_total_exprs(
        [_RANGE_BUCKET_COL, *group_cols], order_cols, weight_cols
    )
    if num_buckets == 1:
        return bucketed_df.selectExpr("*", *window_exprs).drop(_RANGE_BUCKET_COL)

    windowed_df = bucketed_df.repartitionById(
        num_buckets, _RANGE_BUCKET_COL
    ).selectExpr("*", *window_exprs)
    sum_exprs = {f"_{weight}": F.sum(weight) for weight in weight_cols}
    bucket_totals_df = bucketed_df.groupBy(_RANGE_BUCKET_COL, *group_cols).agg(
        *alias_columns(sum_exprs)
    )
    carryover_df = bucket_totals_df.selectExpr(
        "*", *_running_total_exprs(group_cols, [_RANGE_BUCKET_COL], list(sum_exprs))
    ).drop(*sum_exprs)
    return _join_bucket_carryover(windowed_df, carryover_df, group_cols).selectExpr(
        *map(quoted, df.columns),
        *(
            f"{name}_before + coalesce(_{name}_before, 0) AS {name}_before"
            for name in weight_cols
        ),
        *(
            f"coalesce(_{name}_total, {name}_total) AS {name}_total"
            for name in weight_cols
        ),
    )


def with_row_number_and_lag(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    lag_cols: Sequence[str],
) -> DataFrame:
    """Add `position`, the 1-based row number within the group, and `previous`, the preceding row.

    `previous` is a struct of `lag_cols` and is null for a group's first row. `order_cols` must
    uniquely identify rows within a group.
    """
    bucketed_df, num_buckets = _assign_range_buckets(df, group_cols, order_cols)
    lag_struct = struct(*lag_cols)
    bucket_window = Window.partitionBy(_RANGE_BUCKET_COL, *group_cols).orderBy(
        *order_cols
    )
    windowed_df = bucketed_df.repartitionById(
        num_buckets, _RANGE_BUCKET_COL
    ).withColumns(
        {
            "position": row_number().over(bucket_window),
            "previous": lag(lag_struct).over(bucket_window),
        }
    )

    group_window = Window.partitionBy(*group_cols).orderBy(_RANGE_BUCKET_COL)
    carryover_df = bucketed_df.groupBy(_RANGE_BUCKET_COL, *group_cols).agg(
        (F.sum(count("*")).over(group_window) - count("*")).alias("_offset"),
        lag(max_by(lag_struct, struct(*order_cols)))
        .over(group_window)
        .alias("_handed_over"),
    )
    return _join_bucket_carryover(windowed_df, carryover_df, group_cols).select(
        *map(quoted, df.columns),
        (col("position") + null_to_zero("_offset")).alias("position"),
        coalesce("previous", "_handed_over").alias("previous"),
    )


def _assign_range_buckets(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the materialized DataFrame with a range bucket column, and the number of buckets.

    Boundaries are computed once from a bounded sample, and each row is assigned a bucket by
    binary search. This avoids an extra shuffle before repartitioning by bucket.
    """
    spark = df.sparkSession
    materialized_df = materialize(df)
    num_rows = materialized_df.count()
    num_buckets = min(
        get_shuffle_partitions(spark),
        math.ceil(num_rows / max(1, get_setting(spark, HOT_KEY_ROWS))),
    )
    bucketed_df = materialized_df.withColumn(_RANGE_BUCKET_COL, lit(0))
    if num_buckets <= 1:
        return bucketed_df, 1

    sort_key = struct(*map(as_column, (*group_cols, *order_cols)))
    sample_size = num_buckets * _SAMPLES_PER_BUCKET
    sort_keys_df = materialized_df.select(sort_key.alias("place"))
    sample_df = sort_keys_df.sample(min(1.0, sample_size / num_rows), seed=0).limit(
        2 * sample_size
    )
    sorted_df = sample_df.agg(sort_array(collect_list("place")).alias("ordered"))
    boundaries_expr = expr(
        f"transform(sequence(1L, {num_buckets - 1}), i -> get(ordered, int(i * size(ordered) div {num_buckets})))"
    )
    boundaries = from_json(
        lit(sorted_df.select(to_json(boundaries_expr)).first()[0]),
        sorted_df.schema[0].dataType,
    )
    for power in reversed(range((num_buckets - 1).bit_length())):
        candidate_bucket = col(_RANGE_BUCKET_COL) + 2**power
        meets_lower_bound = get(boundaries, candidate_bucket - 1) <= sort_key
        bucketed_df = bucketed_df.withColumn(
            _RANGE_BUCKET_COL,
            when(meets_lower_bound, candidate_bucket).otherwise(col(_RANGE_BUCKET_COL)),
        )
    return bucketed_df, num_buckets


def _running_total_exprs(
    group_cols: Sequence[str], order_cols: Sequence[str], weight_cols: Sequence[str]
) -> list[str]:
    partition_sql, order_sql = (
        ", ".join(map(quoted, names)) for names in (group_cols, order_cols)
    )
    window_prefix = f"PARTITION BY {partition_sql} ORDER BY {order_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return [
        *(
            f"sum({name}) OVER ({window_prefix} CURRENT ROW) - {name} AS {name}_before"
            for name in weight_cols
        ),
        *(
            f"sum({name}) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS {name}_total"
            for name in weight_cols
        ),
    ]


def _join_bucket_carryover(
    windowed_df: DataFrame, carryover_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join `carryover_df` on bucket and group, for groups that span multiple buckets.

    Each bucket boundary splits at most one group, so the broadcast table has fewer than two
    rows per bucket.
    """
    spans_buckets = count("*").over(Window.partitionBy(*group_cols)) > 1
    split_groups_df = (
        carryover_df.withColumn("_is_cut", spans_buckets)
        .filter("_is_cut")
        .drop("_is_cut")
    )
    return join_null_safe(
        windowed_df, broadcast(split_groups_df), [_RANGE_BUCKET_COL, *group_cols]
    )
