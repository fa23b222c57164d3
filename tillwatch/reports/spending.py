"""Spending reports by card, merchant, month and age group."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    format_string,
    isnotnull,
    last_day,
    lit,
    lower,
    make_date,
    month,
    sequence,
    when,
)

from tillwatch.features.statistics import TRAVEL
from tillwatch.functions import people
from tillwatch.functions.numbers import null_to_zero
from tillwatch.operators.correlation import spearman
from tillwatch.operators.lookups import Lookup, join_lookups
from tillwatch.operators.moments import compute_group_moments
from tillwatch.operators.profile import describe
from tillwatch.operators.reshape import fill_missing_keys
from tillwatch.runtime import run_concurrently, materialize
from tillwatch.schema import AMOUNT, KEY, TIME

_AMOUNT_STAT_ALIASES = {"mean": "mean_amt", "std": "std_amt"}


def spend_stats(rows: DataFrame, key: str, prefix: str) -> DataFrame:
    """Compute `<prefix>_mean_amt`, `<prefix>_std_amt` and `<prefix>_txn_count` per non-null key."""
    aliases = {
        "mean": f"{prefix}_mean_amt",
        "std": f"{prefix}_std_amt",
        "n": f"{prefix}_txn_count",
    }
    moments_df = compute_group_moments(rows.filter(isnotnull(key)), [key], AMOUNT)
    return moments_df.select(key, *aliases).withColumnsRenamed(aliases)


def spend_summary(rows: DataFrame, key: str, prefix: str) -> DataFrame:
    """Summarise each `spend_stats` column across keys, with its Spearman correlation to transaction amounts."""
    stats_lookup = Lookup.of(spend_stats(rows, key, prefix), [key])
    stat_cols = stats_lookup.table.columns[1:]
    enriched_df = join_lookups(rows, stats_lookup).select(KEY, AMOUNT, *stat_cols)
    distribution_df, correlation_df = run_concurrently(
        rows.sparkSession,
        lambda: describe(stats_lookup.table, stat_cols),
        lambda: spearman(
            materialize(enriched_df),
            [(name, AMOUNT) for name in stat_cols],
            snapped=True,
        ),
    )
    spearman_df = correlation_df.select("column_a", "r").toDF(
        "statistic", f"spearman_corr_with_{AMOUNT}"
    )
    return distribution_df.withColumnRenamed("column_name", "statistic").join(
        spearman_df, "statistic"
    )


def in_years(timestamp: Column, years: Sequence[int]) -> Column:
    """Build a filter for the given years, using range predicates that Parquet scans can push down."""

    def year_start(year: int) -> Column:
        return lit(f"{year:04d}-01-01").cast("timestamp_ntz")

    return reduce(
        or_,
        (
            (timestamp >= year_start(year)) & (timestamp < year_start(year + 1))
            for year in years
        ),
    )


def monthly_category_spend(
    rows: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Compute each category's monthly mean amount, filling gaps between its first and last month per year."""
    timestamp = col(TIME)
    filtered_df = rows.filter(
        in_years(timestamp, years) if years else timestamp.isNotNull()
    )
    group_keys = [
        F.year(timestamp).alias("year"),
        "category",
        month(timestamp).alias("month"),
    ]
    monthly_df = (
        compute_group_moments(
            filtered_df.filter(isnotnull("category")), group_keys, AMOUNT
        )
        .filter(col("n") > 0)
        .select("year", "category", "month", "n", "mean")
    )
    month_range = sequence(F.min("month"), F.max("month"))
    month_end = last_day(make_date("year", "month", lit(1)))
    return fill_missing_keys(
        monthly_df, "month", month_range, ["year", "category"], ["n"]
    ).select(
        "year",
        "category",
        month_end.alias("month_end"),
        "n",
        col("mean").alias("mean_amt"),
    )


def pivot_monthly_spend(rows: DataFrame, year: int) -> DataFrame:
    """Pivot one year of `monthly_category_spend` to one row per month and one column per category.

    Categories that differ only in case would collide as column names, so all but the first in code
    point order get a numeric suffix, e.g. `travel (2)`. Spark's `pivotMaxValues` limits the column count.
    """
    monthly_df = materialize(monthly_category_spend(rows, [year]))
    case_rank = dense_rank().over(
        Window.partitionBy(lower("category")).orderBy("category")
    )
    suffixed_name = when(case_rank > 1, format_string("%s (%d)", "category", case_rank))
    renamed_df = monthly_df.withColumn("category", coalesce(suffixed_name, "category"))
    return renamed_df.groupBy("month_end").pivot("category").max("mean_amt")


def spend_by_category_age(
    rows: DataFrame,
    edges: Sequence[float] = people.AGE_GROUP_EDGES,
    min_n: int = 50,
    categories: Sequence[str] | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Compute amount statistics for every category and age group.

    `shown_mean` is 0 for groups with fewer than `min_n` amounts. Age is calculated on the `as_of`
    date if given, otherwise on the transaction date.
    """
    age = people.age_whole_days(
        col("dob"), lit(as_of.isoformat()) if as_of else col(TIME)
    )
    category = col("category")
    filtered_df = rows.filter(
        category.isNotNull() if categories is None else category.isin(*categories)
    )
    # Rows outside every age group are kept only so that their category appears in the output.
    age_group = coalesce(people.age_group(age, edges), lit("none"))
    stats_df = compute_group_moments(
        filtered_df, [category, age_group.alias("age_group")], AMOUNT
    ).drop("min", "max")
    labels = lit(people.age_group_labels(edges))
    return (
        fill_missing_keys(stats_df, "age_group", labels, ["category"], ["n"])
        .withColumn("shown_mean", null_to_zero(when(col("n") >= min_n, col("mean"))))
        .withColumnsRenamed(_AMOUNT_STAT_ALIASES)
    )


def spend_by_month(rows: DataFrame, category: str = TRAVEL) -> DataFrame:
    """Compute one category's mean amount per calendar month, across all years."""
    filtered_df = rows.filter((col("category") == category) & isnotnull(TIME))
    monthly_df = compute_group_moments(
        filtered_df, [month(TIME).alias("trans_month")], AMOUNT
    )
    return monthly_df.select("trans_month", "n", "mean").withColumnsRenamed(
        _AMOUNT_STAT_ALIASES
    )
