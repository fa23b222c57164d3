"""DuckDB reference queries for `balancing`."""

BALANCED_CLASS_WEIGHTS = """
SELECT trans_num, is_fraud,
    count(*) OVER () / (count(DISTINCT is_fraud) OVER () * count(*) OVER (PARTITION BY is_fraud))
        AS weight
FROM txn_train WHERE is_fraud IN (0, 1)"""

OVERSAMPLE_FRAUD = """
SELECT * EXCLUDE (k), unnest(generate_series(1, if(is_fraud = 1, k, 1))) AS copy_no
FROM (
    SELECT *, greatest(
        count(*) FILTER (is_fraud = 0) OVER () // nullif(count(*) FILTER (is_fraud = 1) OVER (), 0), 1
    ) AS k
    FROM txn_train WHERE is_fraud IN (0, 1))"""
