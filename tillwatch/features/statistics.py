"""Training-set statistics used to build transaction features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, month, when

from tillwatch.functions import clock, people
from tillwatch.operators.fitted import FittedStatistics
from tillwatch.operators.imputers import fit_median_imputer
from tillwatch.operators.reshape import union_all
from tillwatch.operators.statistics import OVERALL, fit_medians, fit_moments
from tillwatch.runtime import run_concurrently, add_codegen_barrier
from tillwatch.schema import AMOUNT, CARD, TIME, alias_columns

TRAVEL = "travel"

# Grouping keys for each aggregation level, and the levels that also support medians.
LEVELS = {
    "category": ("category",),
    "category_hour": ("category", "hour_bin"),
    "merchant": ("merchant",),
    "job": ("job",),
    "city": ("city",),
    "card": (CARD,),
    "travel_month": ("travel_month",),
}
MEDIAN_LEVELS = ("category", "category_hour")

# Columns imputed with their training mean, and fallbacks for a zero or missing median.
MEAN_IMPUTED_COLUMNS = ("lat", "long", "merch_lat", "merch_long", "city_pop")
FALLBACK_AGE = 40.0
FALLBACK_UNIX_TIME = 0.0

_STATISTIC_ALIASES = {
    "n": "n",
    **{name: f"{name}_amt" for name in ("mean", "std", "median", "mad")},
}


def with_level_keys(train_df: DataFrame) -> DataFrame:
    """Add the derived grouping keys used by `LEVELS` to the training data."""
    time = col(TIME)
    travel_month = when(col("category") == TRAVEL, month(time))
    return train_df.withColumns(
        {"hour_bin": clock.hour_bin(time), "travel_month": travel_month}
    )


def fit_amount_statistics(
    train_df: DataFrame, levels: Sequence[str], medians: bool = False
) -> FittedStatistics:
    """Fit amount moments, and optionally medians, overall and for the selected `LEVELS`."""
    keyed_df = with_level_keys(train_df)
    level_keys = {level: LEVELS[level] for level in levels}
    if not medians:
        return fit_moments(keyed_df, AMOUNT, level_keys)
    median_level_keys = {
        level: keys for level, keys in level_keys.items() if level in MEDIAN_LEVELS
    }
    results = run_concurrently(
        train_df.sparkSession,
        lambda: fit_medians(keyed_df, AMOUNT, median_level_keys),
        lambda: fit_moments(keyed_df, AMOUNT, level_keys),
    )
    return FittedStatistics.combine(*results)


def with_statistics(df: DataFrame, fitted: FittedStatistics) -> DataFrame:
    """Join all fitted lookups to `df`.

    Monthly travel statistics are fitted on travel rows only, but joined to all rows by month.
    """
    time = col(TIME)
    if "category_hour" in fitted.lookups:
        df = df.withColumn("hour_bin", clock.hour_bin(time))
    if "travel_month" in fitted.lookups:
        df = df.withColumn("travel_month", month(time))
    return add_codegen_barrier(fitted.attach_to(df))


def age_at_transaction() -> Column:
    """Return the cardholder's age in years on the transaction date."""
    return people.age_whole_days(col("dob"), col(TIME))


def fit_age_fill(train_df: DataFrame) -> FittedStatistics:
    """Fit the `age_fill` imputation value as the median of `age_at_transaction`."""
    fitted = fit_median_imputer(train_df, "age", age_at_transaction())
    return (
        FittedStatistics({"age_fill": FALLBACK_AGE})
        if fitted.constants["age_fill"] == 0
        else fitted
    )


def fit_time_fill(train_df: DataFrame) -> FittedStatistics:
    """Fit the `unix_time_fill` imputation value as the median transaction time in epoch seconds."""
    fitted = fit_median_imputer(
        train_df, "unix_time", clock.epoch_seconds(col(TIME)), nearly_unique=True
    )
    return FittedStatistics(
        {"unix_time_fill": fitted.constants["unix_time_fill"] or FALLBACK_UNIX_TIME}
    )


def statistics_table(fitted: FittedStatistics) -> DataFrame:
    """Return amount statistics, including medians, with one row per `level`, `group_key` and `hour_bin`."""
    all_label = lit("all")

    def build_level_table(level: str) -> DataFrame:
        stats_df = fitted.lookups[level].table
        keys = LEVELS[level]
        if level in MEDIAN_LEVELS:
            stats_df = stats_df.join(
                fitted.lookups[f"{level}_median"].table, list(keys), "left"
            )
        group_cols = {
            "level": lit(level),
            "group_key": col(keys[0]).cast("string"),
            "hour_bin": col("hour_bin") if "hour_bin" in keys else all_label,
        }
        renamed_df = stats_df.withColumnsRenamed(
            {f"{level}_{name}": alias for name, alias in _STATISTIC_ALIASES.items()}
        )
        return renamed_df.select(
            *alias_columns(group_cols),
            *(
                name
                for name in renamed_df.columns
                if name in _STATISTIC_ALIASES.values()
            ),
        )

    group_stats_df = union_all(
        build_level_table(level) for level in LEVELS if level in fitted.lookups
    )
    overall_cols = {
        "level": lit(OVERALL),
        "group_key": all_label,
        "hour_bin": all_label,
        **{
            alias: fitted.constant(f"{OVERALL}_{name}")
            for name, alias in _STATISTIC_ALIASES.items()
        },
        "n": fitted.constant("overall_n").cast("bigint"),
    }
    overall_df = group_stats_df.sparkSession.range(1, numPartitions=1).select(
        alias_columns(overall_cols)
    )
    return union_all([overall_df, group_stats_df]).dropna(subset=["group_key", "n"])
