"""Equal-width histograms and Gaussian kernel density estimates for multiple series in one scan."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    floor,
    least,
    lit,
    sequence,
    try_divide,
)

from tillwatch.functions.numbers import finite
from tillwatch.operators.moments import compute_group_moments
from tillwatch.operators.quantiles import count_values
from tillwatch.operators.reshape import (
    SLOT_COL,
    fill_missing_keys,
    index_range,
    with_slot_names,
    literal_for_slot,
    unpivot,
)
from tillwatch.runtime import get_parallelism


@dataclass(frozen=True)
class HistogramSpec:
    """A column to count in `bins` equal-width bins from `low` to `high`, excluding nulls."""

    value: Column
    low: float
    high: float
    bins: int

    @classmethod
    def spanning(
        cls,
        value: Column,
        low: float | None,
        high: float | None,
        bins: int,
        margin: float = 0.5,
    ) -> HistogramSpec:
        """Create a spec for an observed range, padding both ends by `margin` if it has zero width."""
        low, high = float(low or 0), float(high or 0)
        padding = margin if low == high else 0.0
        return cls(value, low - padding, high + padding, bins)


def compute_value_ranges(
    df: DataFrame, exprs: Mapping[str, Column]
) -> dict[str, tuple]:
    """Return the (min, max) of each expression's finite values, or (None, None) if there are none."""
    ranges_df = (
        _unpivot_finite_values(df, exprs.values())
        .groupBy(SLOT_COL)
        .agg(F.min("value"), F.max("value"))
    )
    ranges_by_slot = {slot: (low, high) for slot, low, high in ranges_df.collect()}
    return {
        name: ranges_by_slot.get(slot, (None, None)) for slot, name in enumerate(exprs)
    }


def compute_histograms(
    df: DataFrame, specs: Mapping[str, HistogramSpec], name_col: str
) -> DataFrame:
    """Return `bin`, `bin_start`, `bin_end` and count `n` for every bin of each non-empty series.

    The last bin includes its upper edge. The series name is stored in `name_col`.
    """
    low, high, bins = _get_bin_params(specs)
    unclipped_bin = floor(try_divide(bins * (col("value") - low), high - low))
    counts_df = (
        _unpivot_finite_values(df, (spec.value for spec in specs.values()))
        .groupBy(SLOT_COL, least(unclipped_bin, bins - 1).cast("int").alias("bin"))
        .agg(count("*").alias("n"))
    )
    bin_index = col("bin")
    all_bins_df = fill_missing_keys(
        counts_df, "bin", sequence(lit(0), bins - 1), [SLOT_COL], ["n"]
    ).select(
        SLOT_COL,
        bin_index,
        (low + bin_index * (high - low) / bins).alias("bin_start"),
        (low + (bin_index + 1) * (high - low) / bins).alias("bin_end"),
        "n",
    )
    return with_slot_names(all_bins_df, specs, name_col)


def density_curves(
    df: DataFrame,
    specs: Mapping[str, HistogramSpec],
    name_col: str,
    num_points: int = 200,
) -> DataFrame:
    """Evaluate each series' kernel density as `height` at `num_points` positions `x` across its range.

    Heights are scaled to match the histogram counts, and the bandwidth follows Scott's rule.
    No sampling is used; duplicate values are counted first and evaluated once. Series with
    fewer than two distinct values are omitted.
    """
    values_df = _unpivot_finite_values(df, (spec.value for spec in specs.values()))
    bandwidths = [0.0] * len(specs)
    for row in compute_group_moments(values_df, [SLOT_COL], "value").collect():
        bandwidths[row[SLOT_COL]] = (row["std"] or 0.0) * row["n"] ** -0.2
    bandwidth = literal_for_slot(bandwidths, "double")
    low, high, bins = _get_bin_params(specs)

    value_counts_df = count_values(values_df, "value", [SLOT_COL]).filter(bandwidth > 0)
    # Even a few distinct values are expensive to evaluate, so prevent coalescing into a single task.
    repartitioned_df = value_counts_df.repartition(
        get_parallelism(df.sparkSession), "value"
    )
    grid_df = repartitioned_df.withColumn("point", explode(index_range(num_points)))
    x = low + col("point") * (high - low) / (num_points - 1)
    distance = (x - col("value")) / bandwidth
    kernel_sum = F.sum(col("n") * exp(distance * distance / -2)) / math.sqrt(math.tau)
    height = (high - low) / bins / bandwidth * kernel_sum
    curves_df = grid_df.groupBy(SLOT_COL, "point").agg(
        x.alias("x"), height.alias("height")
    )
    return with_slot_names(curves_df, specs, name_col)


def _unpivot_finite_values(df: DataFrame, exprs: Iterable[Column]) -> DataFrame:
    return unpivot(df, exprs, "double").filter(finite("value").isNotNull())


def _get_bin_params(
    specs: Mapping[str, HistogramSpec],
) -> tuple[Column, Column, Column]:
    """Return the `low`, `high` and `bins` expressions for each row's series."""
    return (
        literal_for_slot((spec.low for spec in specs.values()), "double"),
        literal_for_slot((spec.high for spec in specs.values()), "double"),
        literal_for_slot((spec.bins for spec in specs.values()), "int"),
    )
