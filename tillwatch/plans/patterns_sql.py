"""DuckDB SQL equivalents of the queries in `patterns`."""

from __future__ import annotations

from tillwatch.plans.shared_sql import (
    AGE_BAND,
    AGE_GROUP,
    TRAIN,
    TS,
    correlations,
    summary_stats,
    std,
)

FRAUD_BY_HOUR = f"""
SELECT h::INT AS trans_hour, count(*) FILTER (is_fraud = 1) AS fraud_count,
    count(trans_num) AS total_count,
    coalesce(100 * fraud_count / nullif(total_count, 0), 0) AS fraud_rate_pct
FROM range(24) hours(h) LEFT JOIN txn_train ON hour({TS}) = h GROUP BY h"""

HOURLY_VOLUME = f"""
SELECT hour({TS})::INT AS trans_hour, count(*) AS n FROM txn_train WHERE {TS} IS NOT NULL GROUP BY ALL"""

CLASS_BALANCE = """
SELECT is_fraud, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM txn_train WHERE is_fraud IS NOT NULL GROUP BY is_fraud"""

AGE_HOUR_SHARE = f"""
SELECT DISTINCT age_band, trans_hour,
    count(*) OVER (PARTITION BY age_band, trans_hour) AS agebin_hour_freq,
    count(*) OVER (PARTITION BY age_band) AS agebin_hour_total,
    agebin_hour_freq / agebin_hour_total AS agebin_hour_share
FROM (SELECT {AGE_BAND} AS age_band, hour({TS})::INT AS trans_hour FROM txn_train)
QUALIFY age_band IS NOT NULL AND trans_hour IS NOT NULL"""


def _spend_stats_sql(key: str, prefix: str) -> str:
    return f"""
    SELECT {key}, avg(amt) AS {prefix}_mean_amt, {std("amt")} AS {prefix}_std_amt,
        count(amt) AS {prefix}_txn_count
    FROM {TRAIN} WHERE {key} IS NOT NULL GROUP BY {key}"""


def _spend_summary_sql(key: str, prefix: str) -> str:
    stat_columns = [f"{prefix}_mean_amt", f"{prefix}_std_amt", f"{prefix}_txn_count"]
    correlations_sql = correlations(
        f"{TRAIN} JOIN stats USING ({key})", {"amt": stat_columns}, rounded=True
    )
    return f"""
    WITH stats AS ({_spend_stats_sql(key, prefix)})
    SELECT column_name AS statistic, d.* EXCLUDE (column_name), rho AS spearman_corr_with_amt
    FROM {summary_stats("stats", stat_columns)} d JOIN {correlations_sql} ON feature = column_name"""


CARD_SPEND_STATS = _spend_stats_sql("cc_num", "cust")
MERCHANT_SPEND_STATS = _spend_stats_sql("merchant", "merchant")
CARD_SPEND_SUMMARY = _spend_summary_sql("cc_num", "cust")
MERCHANT_SPEND_SUMMARY = _spend_summary_sql("merchant", "merchant")

MONTHLY_CATEGORY_SPEND = f"""
WITH months AS (
    SELECT year({TS}) AS y, category, month({TS}) AS m, count(*) AS n, avg(amt) AS mean_amt
    FROM {TRAIN} WHERE year({TS}) IN (2019, 2020) AND category IS NOT NULL AND amt IS NOT NULL
    GROUP BY ALL
), spine AS (
    SELECT y, category, unnest(generate_series(min(m), max(m))) AS m FROM months GROUP BY y, category
)
SELECT y::INT AS year, category, last_day(make_date(y, m, 1)) AS month_end, coalesce(n, 0) AS n,
    mean_amt
FROM spine LEFT JOIN months USING (y, category, m)"""

SPEND_BY_CATEGORY_AGE = f"""
WITH spine AS (
    SELECT category, unnest(['0-15'] || [edge || '-' || (edge + 5) FOR edge IN range(15, 100, 5)])
        AS age_group
    FROM (SELECT DISTINCT category FROM txn_train WHERE category IS NOT NULL)
)
SELECT category, age_group, count(amt) AS n, avg(amt) AS mean_amt, {std("amt")} AS std_amt,
    CASE WHEN n >= 50 THEN mean_amt ELSE 0 END AS shown_mean
FROM spine LEFT JOIN (SELECT *, {AGE_GROUP} AS age_group FROM {TRAIN}) USING (category, age_group)
GROUP BY category, age_group"""

TRAVEL_SPEND_BY_MONTH = f"""
SELECT month({TS})::INT AS trans_month, count(amt) AS n, avg(amt) AS mean_amt
FROM {TRAIN} WHERE category = 'travel' AND {TS} IS NOT NULL GROUP BY ALL"""
