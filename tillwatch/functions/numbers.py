"""Safe arithmetic (undefined results become null), flags, binning and hash-based fold assignment."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    create_map,
    get,
    lit,
    md5,
    rint,
    substring,
    try_divide,
    when,
)

from tillwatch.schema import as_column

# Scores and fractional features that are equal to this many decimal places count as ties.
TIE_DECIMALS = 9


def double(value: float | None) -> Column:
    """Return a double literal, or a typed null for `None`."""
    return lit(None).cast("double") if value is None else lit(float(value))


def finite(value: Column | str) -> Column:
    """Cast to double, converting NaN, infinities and non-numeric strings to null."""
    number = as_column(value).try_cast("double")
    return when(F.abs(number) < math.inf, number)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null on division by zero or overflow."""
    return finite(try_divide(as_column(numerator), as_column(denominator)))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def null_to_zero(count: Column | str) -> Column:
    """Replace a null count with 0."""
    return coalesce(as_column(count), lit(0))


def clip(value: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clip the value to the given bounds. Unlike `greatest` and `least`, this preserves nulls."""
    lower_bound = double(low)
    upper_bound = double(high)
    return (
        when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )


def snap(value: Column) -> Column:
    """Round to `TIE_DECIMALS` places so that floating-point summation error cannot break ties."""
    scale = 10.0**TIE_DECIMALS
    return when(F.abs(value) < 2**53 / scale, rint(value * scale) / scale).otherwise(
        value
    )


def translate(value: Column | str, mapping: Mapping) -> Column:
    """Look up the value in a small literal map, returning null if there is no match."""
    return create_map(*map(lit, chain.from_iterable(mapping.items())))[as_column(value)]


def left_closed_bin(value: Column, edges: Sequence[float]) -> Column:
    """Return the 0-based index of the value's `[lower, upper)` bin, or null if out of range."""
    bin_index = when(value < edges[0], None)
    for i, upper in enumerate(edges[1:]):
        bin_index = bin_index.when(value < upper, i)
    return bin_index


def right_closed_bin(value: Column, edges: Sequence[float]) -> Column:
    """Return the 0-based index of the value's `(lower, upper]` bin, or null if out of range.

    The first bin also includes its lower edge.
    """
    bin_index = when(value < edges[0], None)
    for i, upper in enumerate(edges[1:]):
        bin_index = bin_index.when(value <= upper, i)
    return bin_index


def bin_label(bin_index: Column, labels: Sequence[str]) -> Column:
    """Return the label for a 0-based bin index."""
    return get(lit(list(labels)), bin_index)


def assign_fold(key: Column | str, n_folds: int = 5, seed: int = 42) -> Column:
    """Hash the key to a deterministic fold from 0 to `n_folds - 1`, independent of row order."""
    digest = md5(concat(lit(f"{seed}:"), as_column(key).cast("string")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % n_folds).cast("int")
