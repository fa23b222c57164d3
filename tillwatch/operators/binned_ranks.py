"""Approximate a full Spearman matrix with bounded error, in three scans and without sorting the rows.

Each column is binned at approximate quantiles and every value is assigned the mean rank of its bin.
The bin counts give an upper bound on each estimate's error. Pairs whose bound exceeds the tolerance,
for example because all their non-null rows fall in one bin, fall back to exact ranking.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    from_json,
    get,
    inline,
    lit,
    struct,
)

from tillwatch.functions.numbers import finite
from tillwatch.operators.correlation import (
    ColumnPair,
    column_pairs,
    correlation_from_sums,
    spearman,
)
from tillwatch.operators.reshape import union_all
from tillwatch.schema import KEY, alias_columns


@dataclass(frozen=True)
class _BinRanks:
    """Binned ranks of one column over the rows where the paired column is non-null."""

    n: int
    centred: np.ndarray
    squares: float
    lost_squares: float

    @classmethod
    def of(cls, counts: np.ndarray, has_multiple_values: np.ndarray) -> _BinRanks:
        centred_ranks = np.cumsum(counts) - counts / 2 - counts.sum() / 2
        within_bin_squares = ((counts**3 - counts) / 12)[has_multiple_values].sum()
        return cls(
            int(counts.sum()),
            centred_ranks,
            float(counts @ centred_ranks**2),
            float(within_bin_squares),
        )

    @property
    def error(self) -> float:
        """Upper bound on the angle between the binned and exact rank vectors.

        A correlation is the cosine of the angle between two rank vectors, so its error is at most
        the sum of the two columns' bounds.
        """
        return math.atan2(math.sqrt(self.lost_squares), math.sqrt(self.squares))


def approx_spearman_matrix(
    df: DataFrame, columns: Sequence[str], tolerance: float = 0.01, row_id: str = KEY
) -> DataFrame:
    """Return `column_a`, `column_b`, the exact row count `n` and `approx_rho` for every column pair."""
    binned_df = _assign_bins(df, columns, cuts=math.ceil(3 / tolerance))
    ranks = _compute_bin_ranks(binned_df, columns)
    pairs = column_pairs(columns)
    approx_pairs = [
        (a, b) for a, b in pairs if ranks[a, b].error + ranks[b, a].error <= tolerance
    ]

    result_dfs = (
        [_estimate_correlations(binned_df, columns, approx_pairs, ranks)]
        if approx_pairs
        else []
    )
    if exact_pairs := [pair for pair in pairs if pair not in approx_pairs]:
        result_dfs.append(spearman(df, exact_pairs, row_id))
    return union_all(result_dfs).withColumnRenamed("r", "approx_rho")


def _assign_bins(df: DataFrame, columns: Sequence[str], cuts: int) -> DataFrame:
    """Return `value_<i>` and `bin_<i>` for each column. Each cut point gets its own bin to isolate ties."""
    value_cols = [f"value_{index}" for index in range(len(columns))]
    bin_cols = [f"bin_{index}" for index in range(len(columns))]
    values_df = df.select(*map(finite, columns)).toDF(*value_cols)
    quantiles_by_column = values_df.approxQuantile(
        value_cols, np.linspace(0, 1, cuts + 1).tolist(), 0.25 / cuts
    )
    splits = [
        sorted(
            {
                -math.inf,
                0.0,
                math.inf,
                *quantiles,
                *(math.nextafter(cut, math.inf) for cut in quantiles),
            }
        )
        for quantiles in quantiles_by_column
    ]
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=value_cols,
        outputCols=bin_cols,
        handleInvalid="keep",
    )
    return bucketizer.transform(values_df).withColumns(
        {name: col(name).cast("int") for name in bin_cols}
    )


def _compute_bin_ranks(
    binned_df: DataFrame, columns: Sequence[str]
) -> dict[ColumnPair, _BinRanks]:
    """Compute binned ranks for every ordered column pair, collecting one row of counts per column and bin."""
    col_indices = range(len(columns))
    bin_structs = [
        expr(f"struct({i} AS place, bin_{i} AS bin, value_{i} AS value)")
        for i in col_indices
    ]
    bin_stats: list[Row] = (
        binned_df.select("*", inline(array(*bin_structs)))
        .dropna(subset="value")
        .groupBy("place", "bin")
        .agg(
            (F.min("value") < F.max("value")).alias("mixed"),
            array(*(count(f"value_{i}") for i in col_indices)).alias("counts"),
        )
        .collect()
    )
    num_bins = max((row.bin for row in bin_stats), default=0) + 1
    counts = np.zeros((len(columns), num_bins, len(columns)))
    has_multiple_values = np.zeros((len(columns), num_bins), dtype=bool)
    for row in bin_stats:
        counts[row.place, row.bin], has_multiple_values[row.place, row.bin] = (
            row.counts,
            row.mixed,
        )
    return {
        (columns[i], columns[j]): _BinRanks.of(counts[i, :, j], has_multiple_values[i])
        for i in col_indices
        for j in col_indices
    }


def _estimate_correlations(
    binned_df: DataFrame,
    columns: Sequence[str],
    pairs: Sequence[ColumnPair],
    ranks: dict[ColumnPair, _BinRanks],
) -> DataFrame:
    def get_rank(name: str, paired_name: str) -> Column:
        ranks_by_bin = from_json(
            lit(str(ranks[name, paired_name].centred.tolist())), "array<double>"
        )
        return get(ranks_by_bin, f"bin_{columns.index(name)}")

    def build_pair_struct(a: str, b: str) -> Column:
        fields = {
            "column_a": lit(a),
            "column_b": lit(b),
            "n": lit(ranks[a, b].n).cast("bigint"),
            "products": F.sum(get_rank(a, b) * get_rank(b, a)),
            "squares_a": lit(ranks[a, b].squares),
            "squares_b": lit(ranks[b, a].squares),
        }
        return struct(*alias_columns(fields))

    sums_df = binned_df.agg(
        array(*(build_pair_struct(a, b) for a, b in pairs)).alias("pairs")
    )
    r = correlation_from_sums(col("products"), col("squares_a"), col("squares_b"))
    return sums_df.select(inline("pairs")).select(
        "column_a", "column_b", "n", r.alias("r")
    )
