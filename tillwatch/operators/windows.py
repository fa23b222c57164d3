"""Window functions partitioned by a key, with exact results even under heavy data skew."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from tillwatch.operators.lookups import (
    Lookup,
    join_lookups,
    find_hot_keys,
    join_null_safe,
)
from tillwatch.operators.ordering import with_row_number_and_lag, with_running_totals
from tillwatch.runtime import materialize
from tillwatch.schema import alias_columns


@dataclass(frozen=True)
class SkewAwareWindows:
    """Builder that adds window columns partitioned by `key`; `result` returns the DataFrame.

    Non-skewed keys use standard window functions, which all share one shuffle. Rows with hot keys
    are split off and get equivalent values from aggregations and range-partitioned windows, so no
    single task processes an entire hot key. Null is treated as a regular key. `row_id` must be unique.
    """

    key: str
    row_id: str
    ordinary: DataFrame
    hot: DataFrame | None = None
    hot_input: DataFrame | None = None

    @classmethod
    def over(cls, df: DataFrame, key: str, row_id: str) -> SkewAwareWindows:
        """Detect hot keys and materialize their rows separately; prune unused columns from `df` first."""
        hot_keys = find_hot_keys(df, [key])
        if hot_keys is None:
            return cls(key, row_id, df.repartition(key))
        ordinary_df = join_null_safe(df, broadcast(hot_keys), [key], "left_anti")
        hot_df = materialize(
            join_null_safe(df, broadcast(hot_keys), [key], "left_semi")
        )
        return cls(key, row_id, ordinary_df.repartition(key), hot_df, hot_df)

    def aggregate(
        self, aggregates: Mapping[str, Column], by: Sequence[str] = ()
    ) -> SkewAwareWindows:
        """Add window aggregates partitioned by the key and the `by` columns."""
        partition_columns = [self.key, *by]
        window = Window.partitionBy(*partition_columns)
        window_exprs = {
            name: aggregate.over(window) for name, aggregate in aggregates.items()
        }

        def join_aggregates(hot_df: DataFrame) -> DataFrame:
            aggregated_df = self.hot_input.groupBy(*partition_columns).agg(
                *alias_columns(aggregates)
            )
            return join_lookups(
                hot_df, Lookup.of(aggregated_df, partition_columns), row_id=self.row_id
            )

        return self._extended(window_exprs, join_aggregates)

    def sequence(self, order_by: str, lag_columns: Sequence[str]) -> SkewAwareWindows:
        """Add `position` and `previous` (see `with_row_number_and_lag`), breaking ties by `row_id`."""
        window = Window.partitionBy(self.key).orderBy(order_by, self.row_id)
        window_exprs = {
            "position": row_number().over(window).cast("bigint"),
            "previous": lag(struct(*lag_columns)).over(window),
        }
        return self._extended(
            window_exprs,
            lambda hot_df: with_row_number_and_lag(
                hot_df, [self.key], [order_by, self.row_id], lag_columns
            ),
        )

    def trailing_counts(
        self, order_by: str, spans: Mapping[str, int]
    ) -> SkewAwareWindows:
        """Add the count of preceding rows within each inclusive lookback span of integer `order_by`.

        Ties are broken by ascending `row_id`. Each count is the difference of two running
        counts, so its cost does not depend on the number of rows in the window frame.
        """
        key_window = Window.partitionBy(self.key)
        preceding_count = (
            row_number().over(key_window.orderBy(order_by, self.row_id)) - 1
        )

        def count_before_span(span: int) -> Column:
            frame = key_window.orderBy(order_by).rangeBetween(
                Window.unboundedPreceding, -span - 1
            )
            return count("*").over(frame)

        return self._extended(
            {
                name: preceding_count - count_before_span(span)
                for name, span in spans.items()
            },
            lambda hot_df: hot_df.join(
                self._counts_from_marks(order_by, spans), self.row_id
            ),
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> SkewAwareWindows:
        """Apply a row-wise transformation; `func` must process each row independently."""
        hot_df = None if self.hot is None else func(self.hot)
        return replace(self, ordinary=func(self.ordinary), hot=hot_df)

    def derive(
        self, columns: Mapping[str, Column], drop: Sequence[str] = ()
    ) -> SkewAwareWindows:
        """Add row-wise derived columns, then drop the columns listed in `drop`."""
        return self.transform(lambda df: df.withColumns(dict(columns)).drop(*drop))

    def result(self) -> DataFrame:
        """Return all rows with the columns added so far."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def _extended(
        self,
        window_exprs: Mapping[str, Column],
        transform_hot: Callable[[DataFrame], DataFrame],
    ) -> SkewAwareWindows:
        hot_df = None if self.hot is None else transform_hot(self.hot)
        return replace(
            self, ordinary=self.ordinary.withColumns(dict(window_exprs)), hot=hot_df
        )

    def _counts_from_marks(self, order_by: str, spans: Mapping[str, int]) -> DataFrame:
        """Compute hot-key trailing counts by sorting rows with zero-weight markers at each span start."""

        def make_marker(span: int, weight: int) -> Column:
            fields = {
                "at": col(order_by) - span,
                "weight": lit(weight),
                "span": lit(span),
            }
            return struct(*alias_columns(fields))

        markers = array(
            make_marker(0, 1), *(make_marker(span, 0) for span in set(spans.values()))
        )
        markers_df = self.hot_input.select(self.key, self.row_id, inline(markers))
        totals_df = with_running_totals(
            markers_df, [self.key], ["at", "weight", self.row_id], ["weight"]
        )
        preceding_count = col("weight_before")
        counts = {
            name: F.max(preceding_count)
            - F.min(when(col("span") == span, preceding_count))
            for name, span in spans.items()
        }
        return totals_df.groupBy(self.row_id).agg(*alias_columns(counts))
