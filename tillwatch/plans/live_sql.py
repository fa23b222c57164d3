"""DuckDB reference queries for the final output of the streaming jobs in `live`."""

from __future__ import annotations

from tillwatch.plans.shared_sql import FEED, TRAIN, TS, amount_scores, std, union_all

STREAM_LAND_TRANSACTIONS = "SELECT DISTINCT * FROM txn_feed"

STREAM_AMOUNT_OUTLIERS = f"""
SELECT trans_num, amt, amt_z, amt_z_robust, amt_z_cat, amt_outlier, amt_outlier_robust,
    amt_outlier_cat
FROM {amount_scores(FEED, zero_spread="1")}
WHERE amt_outlier + amt_outlier_robust + amt_outlier_cat > 0"""

STREAM_CARD_VELOCITY = f"""
SELECT cc_num, trans_num, {TS},
    greatest(count(*) OVER (by_time RANGE INTERVAL 7 DAYS PRECEDING) - 2, 0) AS count_7_days,
    greatest(count(*) OVER (by_time RANGE INTERVAL 30 DAYS PRECEDING) - 2, 0) AS count_30_days,
    coalesce(epoch({TS} - lag({TS}) OVER card), 0) AS time_since_last_transaction,
    amt - lag(amt) OVER card AS amt_diff_prev
FROM {FEED} WHERE cc_num IS NOT NULL AND {TS} IS NOT NULL
WINDOW by_time AS (PARTITION BY cc_num ORDER BY {TS}),
    card AS (PARTITION BY cc_num ORDER BY {TS}, trans_num)
QUALIFY lead(trans_num) OVER card IS NULL"""

STREAM_FRAUD_BY_HOUR = f"""
SELECT date_trunc('hour', {TS}) AS hour_start, count(*) FILTER (is_fraud = 1) AS fraud_count,
    count(*) AS total_count, 100 * fraud_count / total_count AS fraud_rate_pct
FROM {FEED} WHERE {TS} IS NOT NULL GROUP BY hour_start"""

_LEVELS = {
    "card": "cc_num",
    "merchant": "merchant",
    "category": "category",
    "job": "job",
}
_STATS_BY_LEVEL = union_all(
    f"""SELECT '{level}' AS level, {key}::VARCHAR AS group_key, count(amt) AS n,
        avg(amt) AS mean_amt, {std("amt")} AS std_amt
    FROM together WHERE {key} IS NOT NULL GROUP BY {key}"""
    for level, key in _LEVELS.items()
)
STREAM_REFRESH_STATISTICS = f"""
WITH together AS (SELECT * FROM {TRAIN} UNION ALL BY NAME SELECT * FROM {FEED})
SELECT * FROM {_STATS_BY_LEVEL}"""
