"""Histograms and density curves of amounts, ages and other numeric columns."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillwatch.functions.numbers import clip, finite
from tillwatch.functions.people import DAYS_PER_YEAR, age_in_days
from tillwatch.operators.histograms import (
    HistogramSpec,
    density_curves,
    compute_histograms,
    compute_value_ranges,
)
from tillwatch.operators.quantiles import Distribution
from tillwatch.runtime import run_concurrently
from tillwatch.schema import AMOUNT, LABEL, TIME, as_column, numeric_columns


def numeric_histograms(rows: DataFrame, bins: int = 30) -> DataFrame:
    """Compute a histogram of each numeric column over its own range."""
    columns = {name: as_column(name) for name in numeric_columns(rows)}
    ranges = compute_value_ranges(rows, columns)
    specs = {
        name: HistogramSpec.spanning(column, *ranges[name], bins)
        for name, column in columns.items()
    }
    return compute_histograms(rows, specs, "column_name")


def amount_histograms(
    rows: DataFrame, bins: int = 50, cutoff: float = 500, bins_below: int = 40
) -> DataFrame:
    """Compute histograms of all amounts and of those below `cutoff`, whose detail the long tail hides."""
    amount = col(AMOUNT)
    below_scope = f"below_{cutoff:g}"
    columns = {"all": amount, below_scope: when(amount < cutoff, amount)}
    ranges = compute_value_ranges(rows, columns)
    specs = {
        scope: HistogramSpec.spanning(columns[scope], *ranges[scope], num_bins)
        for scope, num_bins in (("all", bins), (below_scope, bins_below))
    }
    return compute_histograms(rows, specs, "scope")


def amount_histogram_by_class(rows: DataFrame, bins: int = 50) -> DataFrame:
    """Compute per-class amount histograms with shared bins, clipped to the 1st and 99th percentiles."""
    return compute_histograms(rows, _amount_series_by_class(rows, bins), "fraud_label")


def age_histogram(rows: DataFrame, bins: int = 100) -> DataFrame:
    """Compute a histogram of cardholder age at transaction time, with bin edges in years."""
    histogram_in_days = compute_histograms(
        rows, {"age": _age_series_in_days(rows, bins)}, "series"
    ).drop("series")
    return histogram_in_days.withColumns(
        {edge: col(edge) / DAYS_PER_YEAR for edge in ("bin_start", "bin_end")}
    )


def smooth_curves(
    rows: DataFrame, amount_bins: int = 50, age_bins: int = 100
) -> DataFrame:
    """Compute kernel density curves to overlay on `amount_histogram_by_class` and `age_histogram`."""
    amount_specs, age_spec = run_concurrently(
        rows.sparkSession,
        lambda: _amount_series_by_class(rows, amount_bins),
        lambda: _age_series_in_days(rows, age_bins),
    )
    fields_in_years = {
        field: getattr(age_spec, field) / DAYS_PER_YEAR
        for field in ("value", "low", "high")
    }
    return density_curves(
        rows, {**amount_specs, "age": replace(age_spec, **fields_in_years)}, "curve"
    )


def _amount_series_by_class(rows: DataFrame, bins: int) -> dict[str, HistogramSpec]:
    low, high = Distribution.of(rows, AMOUNT).quantiles(0.01, 0.99)
    clipped_amount = clip(finite(AMOUNT), low, high)
    is_fraud = col(LABEL).eqNullSafe(1)
    return {
        label: HistogramSpec.spanning(when(condition, clipped_amount), low, high, bins)
        for label, condition in (("Fraud", is_fraud), ("Non-Fraud", ~is_fraud))
    }


def _age_series_in_days(rows: DataFrame, bins: int) -> HistogramSpec:
    """Build the age histogram spec in whole days; fractional years risk rounding errors at bin edges."""
    age_days = age_in_days(col("dob"), col(TIME))
    low, high = compute_value_ranges(rows, {"days": age_days})["days"]
    return HistogramSpec.spanning(age_days, low, high, bins, margin=DAYS_PER_YEAR / 2)
