"""Reports on hourly transaction volume, fraud rates and class balance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, isnotnull, try_divide

from tillwatch.functions import people
from tillwatch.functions.numbers import null_to_zero
from tillwatch.operators.reshape import fill_missing_keys, index_range
from tillwatch.schema import LABEL, TIME


def fraud_count_aggregates(label: str = LABEL) -> list[Column]:
    """Return the `fraud_count` and `total_count` aggregates; the total includes unlabelled rows."""
    return [
        count_if(col(label) == 1).alias("fraud_count"),
        count("*").alias("total_count"),
    ]


def with_fraud_rate(counts: DataFrame) -> DataFrame:
    """Add `fraud_rate_pct` from the `fraud_count_aggregates` columns, using 0 for empty groups."""
    rate = try_divide(col("fraud_count") * 100, "total_count")
    return counts.withColumn("fraud_rate_pct", null_to_zero(rate))


def fraud_by_hour(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Return the transaction count, fraud count and fraud rate for each of the 24 hours of the day."""
    counts = _group_by_hour(rows).agg(*fraud_count_aggregates(label))
    all_hours = fill_missing_keys(
        counts, "trans_hour", index_range(24), counts=["fraud_count", "total_count"]
    )
    return with_fraud_rate(all_hours)


def hourly_volume(rows: DataFrame) -> DataFrame:
    """Return the transaction count `n` by hour of day, omitting empty hours."""
    return _group_by_hour(rows).agg(count("*").alias("n"))


def class_balance(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Return each label's row count `n` and its `share` of all labelled rows."""
    counts = rows.dropna(subset=label).groupBy(label).agg(count("*").alias("n"))
    return counts.withColumn("share", col("n") / counts.agg(F.sum("n")).scalar())


def age_hour_share(rows: DataFrame, as_of: date = people.STUDY_DATE) -> DataFrame:
    """Return the transaction count per age band and hour of day, and its share of the band total."""
    age_band = people.age_band(people.age_as_of(col("dob"), as_of))
    hourly_count = col("agebin_hour_freq")
    band_total = F.sum(hourly_count).over(Window.partitionBy("age_band"))
    return (
        rows.dropna(subset="dob")
        .groupBy(age_band.alias("age_band"), hour(TIME).alias("trans_hour"))
        .agg(count("*").alias("agebin_hour_freq"))
        .withColumns(
            {
                "agebin_hour_total": band_total,
                "agebin_hour_share": hourly_count / band_total,
            }
        )
        .dropna(subset="trans_hour")
    )


def _group_by_hour(rows: DataFrame) -> GroupedData:
    return rows.filter(isnotnull(TIME)).groupBy(hour(TIME).alias("trans_hour"))
