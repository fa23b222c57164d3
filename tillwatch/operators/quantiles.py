"""Exact, linearly interpolated quantiles for datasets of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile,
    when,
)

from tillwatch.functions.numbers import clip, finite
from tillwatch.operators.ordering import with_running_totals
from tillwatch.operators.reshape import SLOT_COL, with_slot_names, relay, unpivot
from tillwatch.runtime import PERCENTILE_VALUES, materialize, get_setting
from tillwatch.schema import alias_columns

# A KLL sketch of this size has a rank error below 0.0002, with 99% confidence.
_SKETCH_SIZE = 16_384

# Fraction of values on each side of a quantile that `compute_column_quantiles` preserves exactly;
# ten times the rank error of its sketch.
_BRACKET_MARGIN = 0.002


def count_values(
    df: DataFrame, value_col: Column | str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct finite `value` per group, with its row count `n`."""
    values_df = df.select(*group_cols, finite(value_col).alias("value")).dropna(
        subset="value"
    )
    return values_df.groupBy(*group_cols, "value").agg(count("*").alias("n"))


@dataclass(frozen=True)
class Distribution:
    """Materialized `count_values` output for computing quantiles without rescanning the input.

    Spark's `percentile` holds all distinct values of a group in one task, so it is used only when
    cardinality is known to be low, as with amounts in cents. Otherwise the target ranks are located
    with distributed running totals.
    """

    counts: DataFrame
    n_values: int

    @classmethod
    def of(
        cls, df: DataFrame, value_col: Column | str, group_cols: Sequence[str] = ()
    ) -> Distribution:
        """Build a distribution by materializing the value counts and recording their cardinality."""
        counts_df = materialize(count_values(df, value_col, group_cols))
        return cls(counts_df, counts_df.count())

    def quantiles_by(
        self, group_cols: Sequence[str], probabilities: Mapping[str, float]
    ) -> DataFrame:
        """Return one row per group, with a quantile column for each named probability."""
        if self.n_values > get_setting(self.counts.sparkSession, PERCENTILE_VALUES):
            return _quantiles_by_position(self.counts, group_cols, probabilities)
        percentiles = percentile("value", list(probabilities.values()), col("n"))
        quantile_exprs = {
            name: percentiles[index] for index, name in enumerate(probabilities)
        }
        return self.counts.groupBy(*group_cols).agg(*alias_columns(quantile_exprs))

    def quantiles(self, *probabilities: float) -> tuple[float | None, ...]:
        """Return quantiles across all groups; each is None if there are no values."""
        named_probabilities = {
            f"q{index}": probability for index, probability in enumerate(probabilities)
        }
        return tuple(self.quantiles_by([], named_probabilities).first())

    def around(self, centre: float) -> Distribution:
        """Return the distribution of absolute deviations from `centre`."""
        return replace(
            self, counts=self.counts.withColumn("value", F.abs(col("value") - centre))
        )


def estimate_quantiles(
    df: DataFrame, group_cols: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return the non-null count `n` and quantile `estimates` of the double column `value`, per group."""
    salted_df = (
        df.dropna(subset="value").select("*", relay()).groupBy(*group_cols, "relay")
    )
    partial_df = salted_df.agg(
        count("*").alias("n"),
        kll_sketch_agg_double("value", _SKETCH_SIZE).alias("part"),
    )
    merged_sketch = kll_merge_agg_double("part", _SKETCH_SIZE)
    estimates = kll_sketch_get_quantile_double(
        merged_sketch, lit([float(probability) for probability in probabilities])
    )
    return partial_df.groupBy(*group_cols).agg(
        F.sum("n").alias("n"), estimates.alias("estimates")
    )


def compute_column_quantiles(
    df: DataFrame, columns: Mapping[str, Column], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per non-empty `column_name`, with a quantile column for each named probability.

    Counting values directly would shuffle all of a high-cardinality column. Instead, a first pass
    brackets each quantile using a sketch with bounded rank error, and a second pass collapses the
    values between adjacent brackets into one. This preserves the values at the target ranks and
    keeps the shuffle small.
    """
    numeric_df = df.select(*map(finite, columns.values())).toDF(
        *map(str, range(len(columns)))
    )
    bound_probabilities = [
        min(max(probability + sign * _BRACKET_MARGIN, 0.0), 1.0)
        for probability in sorted(probabilities.values())
        for sign in (-1, 1)
    ]
    estimates_df = estimate_quantiles(
        unpivot(numeric_df, numeric_df.columns, "double"),
        [SLOT_COL],
        bound_probabilities,
    )
    # With few values, a bracket may be too narrow to contain both values needed for interpolation.
    brackets = {
        slot: estimates
        for slot, n, estimates in estimates_df.collect()
        if n * _BRACKET_MARGIN > 4
    }
    snapped_exprs = (
        _snap_to_brackets(col(name), brackets.get(slot))
        for slot, name in enumerate(numeric_df.columns)
    )
    distribution = Distribution.of(
        unpivot(numeric_df, snapped_exprs, "double"), "value", [SLOT_COL]
    )
    return with_slot_names(
        distribution.quantiles_by([SLOT_COL], probabilities), columns
    )


def winsorize(
    df: DataFrame,
    value_col: str,
    lower_quantile: float = 0.01,
    upper_quantile: float = 0.99,
) -> Column:
    """Clip the column to its lower and upper quantiles in `df`."""
    return clip(
        finite(value_col),
        *Distribution.of(df, value_col).quantiles(lower_quantile, upper_quantile),
    )


def rank_bucket(df: DataFrame, value_col: str, num_buckets: int = 10) -> Column:
    """Return the quantile bucket: `num_buckets` times the fraction of strictly smaller values, floored.

    Ties always share a bucket. Only each bucket's minimum in `df` is collected to the driver.
    """
    ranked_df = with_running_totals(count_values(df, value_col), [], ["value"], ["n"])
    bucket = expr(f"CAST({num_buckets} * n_before DIV n_total AS INT)")
    lower_bounds = ranked_df.groupBy(bucket).agg(F.min("value")).collect()
    value = finite(value_col)
    result = lit(None).cast("int")
    for index, lower_bound in sorted(lower_bounds):
        result = when(value >= lower_bound, index).otherwise(result)
    return result


def _snap_to_brackets(value: Column, bounds: Sequence[float] | None) -> Column:
    """Snap values outside the brackets to an adjacent bracket's bound, preserving sort order."""
    if not bounds:
        return value
    snapped = when(value < bounds[0], bounds[0]).when(value > bounds[-1], bounds[-1])
    for end, next_start in zip(bounds[1::2], bounds[2::2]):
        snapped = snapped.when((value > end) & (value < next_start), end)
    return snapped.otherwise(value)


def _quantiles_by_position(
    counts_df: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    value = col("value")
    n_before = col("n_before")
    last_index = col("n_total") - 1

    def interpolate_quantile(probability: float) -> Column:
        position = last_index * probability
        lower = F.max(when(n_before <= floor(position), value))
        upper = F.max(when(n_before <= ceil(position), value))
        return lower + (upper - lower) * F.max(position % 1)

    distinct_df = counts_df.groupBy(*group_cols, "value").agg(F.sum("n").alias("n"))
    ranked_df = with_running_totals(distinct_df, group_cols, ["value"], ["n"])
    return ranked_df.groupBy(*group_cols).agg(
        *(interpolate_quantile(q).alias(name) for name, q in probabilities.items())
    )
