"""DuckDB reference queries for `encoding`."""

from __future__ import annotations

from tillwatch.plans.shared_sql import (
    AGE,
    EPOCH,
    FOLD,
    HOUR_BIN,
    TEST,
    TRAIN,
    TS,
    amount_scores,
    code,
    group_mean,
    group_share,
    group_size,
    std,
    union_all,
)

_OVERALL_MEAN = f"(SELECT avg(amt) FROM {TRAIN})"


def _level_stats_sql(
    level: str, key: str, hour_bin: str = "'all'", median: bool = False
) -> str:
    mad = (
        f"median(abs(amt - (SELECT median(amt) FROM {TRAIN})))"
        if level == "overall"
        else "NULL"
    )
    return f"""
    SELECT '{level}' AS level, group_key, hour_bin, count(amt) AS n, avg(amt) AS mean_amt,
        {std("amt")} AS std_amt, {"median(amt)" if median else "NULL"} AS median_amt,
        {mad} AS mad_amt
    FROM (SELECT {key}::VARCHAR AS group_key, {hour_bin} AS hour_bin, amt FROM {TRAIN})
    WHERE group_key IS NOT NULL GROUP BY group_key, hour_bin"""


FIT_AMOUNT_STATISTICS = "SELECT * FROM " + union_all(
    [
        _level_stats_sql("overall", "'all'", median=True),
        _level_stats_sql("category", "category", median=True),
        _level_stats_sql("category_hour", "category", HOUR_BIN, median=True),
        _level_stats_sql("merchant", "merchant"),
        _level_stats_sql("job", "job"),
        _level_stats_sql("card", "cc_num"),
    ]
)


def impute_missing_sql(relation: str) -> str:
    """Build the query that imputes missing values in `relation`."""
    mean_imputed_columns = ", ".join(
        f"coalesce({name}::DOUBLE, (SELECT avg({name}) FROM {TRAIN})) AS {name}"
        for name in ("lat", '"long"', "merch_lat", "merch_long", "city_pop")
    )
    return f"""
    SELECT trans_num, {mean_imputed_columns},
        coalesce({AGE}, (SELECT if(median({AGE}) = 0, 40, median({AGE})) FROM txn_train)) AS age,
        coalesce({EPOCH}, (SELECT median({EPOCH}) FROM txn_train), 0) AS unix_time
    FROM {relation}"""


def ordinal_codes_sql(relation: str) -> str:
    """Build the ordinal encoding query for `relation`."""
    encodings = ", ".join(
        f"{code(name)} AS {name}_code"
        for name in ("category", "job", "merchant", "state")
    )
    return f"SELECT trans_num, {encodings} FROM {relation} t"


def count_codes_sql(relation: str) -> str:
    """Build the count and frequency encoding query for `relation`."""
    return f"""
    SELECT trans_num, {group_size("merchant")} AS merchant_txn_count,
        {group_size("category")} AS category_txn_count,
        {group_size("merchant")}::DOUBLE * {group_size("category")} AS merchant_cat_scale,
        {group_share("city")} AS city_freq, {group_share("merchant")} AS merchant_freq
    FROM {relation} t"""


def mean_codes_sql(relation: str) -> str:
    """Build the mean amount encoding query for `relation`."""
    return f"""
    SELECT trans_num, coalesce({group_mean("category")}, {_OVERALL_MEAN}) AS category_mean_amt,
        coalesce(
            (SELECT nullif({std("amt")}, 0) FROM {TRAIN} g WHERE g.category = t.category),
            (SELECT {std("amt")} FROM {TRAIN})) AS category_std_amt,
        coalesce({group_mean("cc_num")}, {_OVERALL_MEAN}) AS cust_mean_amt,
        {group_mean("merchant")} AS merchant_mean_amt, {group_mean("job")} AS job_mean_amt,
        (SELECT avg(amt) FROM {TRAIN} g WHERE g.category = 'travel' AND month(g.{TS}) = t.m)
            AS travel_month_mean
    FROM (SELECT *, month({TS}) AS m FROM {relation}) t"""


IMPUTE_MISSING = impute_missing_sql(TEST)
ORDINAL_CODES = ordinal_codes_sql(TEST)
COUNT_AND_FREQUENCY_CODES = count_codes_sql(TEST)
MEAN_AMOUNT_CODES = mean_codes_sql(TEST)

OUT_OF_FOLD_CARD_MEAN = f"""
WITH folded AS (SELECT trans_num, cc_num, amt, {FOLD} AS fold FROM {TRAIN})
SELECT trans_num, fold,
    coalesce((SELECT avg(amt) FROM folded g WHERE g.cc_num = t.cc_num AND g.fold <> t.fold),
        {_OVERALL_MEAN}) AS cust_mean_amt
FROM folded t"""

CATEGORY_AMOUNT_SCORES = f"""
SELECT trans_num, amt_vs_cat_mean, amt_vs_cat_median, amt_z_cat, amt_outlier_cat,
    amt_vs_catHour_mean, amt_vs_catHour_median
FROM {amount_scores(TEST, zero_spread="1")}"""

GLOBAL_AMOUNT_SCORES = f"""
SELECT trans_num, amt_z, amt_outlier, amt_z_robust, amt_outlier_robust
FROM {amount_scores(TEST, zero_spread="1")}"""

IN_SAMPLE_AMOUNT_SCORES = (
    f"SELECT * EXCLUDE (amt) FROM {amount_scores(TRAIN, zero_spread='NULL')}"
)

WINSORIZE_AMOUNTS = f"""
SELECT trans_num, amt, CASE WHEN amt < low THEN low WHEN amt > high THEN high ELSE amt END AS amt_trim
FROM (SELECT *, quantile_cont(amt, 0.01) OVER () AS low, quantile_cont(amt, 0.99) OVER () AS high
    FROM {TRAIN})"""
