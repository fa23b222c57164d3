"""Array expressions that scale near-linearly with the number of spans in a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it at every use."""
    return transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a numeric array in a logarithmic number of passes.

    `combine` must be associative and have 0 as its identity element.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def run_scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return let(values, run_scan)
