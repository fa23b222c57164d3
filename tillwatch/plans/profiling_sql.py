"""DuckDB SQL equivalents of the exact (non-approximate) queries in `profiling`."""

from __future__ import annotations

from tillwatch.plans.shared_sql import (
    AGE,
    NUMERIC_COLUMNS,
    TEST,
    STRING_COLUMNS,
    TRAIN,
    TS,
    COLUMN_TYPES,
    summary_stats,
    unpivot,
    union_all,
)

_LOOKUP_KEYS = ("cc_num", "merchant", "category", "job", "city", "state")

DESCRIBE_NUMERIC = f"SELECT * FROM {summary_stats(TRAIN, NUMERIC_COLUMNS)}"

TOP_VALUES = f"""
SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value))::INT AS position,
    value, count(*) AS n, 100 * count(*) / (SELECT count(*) FROM txn_train) AS pct,
    count(*) OVER (PARTITION BY column_name) AS n_distinct
FROM {unpivot("txn_train", STRING_COLUMNS, "VARCHAR")}
WHERE value IS NOT NULL GROUP BY column_name, value QUALIFY position <= 5"""

DISTINCT_VALUES = f"""
SELECT column_name, value, count(*) AS n FROM {unpivot("txn_train", _LOOKUP_KEYS, "VARCHAR")}
WHERE value IS NOT NULL GROUP BY ALL"""

UNSEEN_KEY_REPORT = "SELECT * FROM " + union_all(
    f"""
    SELECT '{name}' AS column_name,
        (SELECT count(DISTINCT {name}) FROM txn_train) AS train_values,
        count(DISTINCT {name}) AS test_values,
        count(DISTINCT {name}) FILTER (seen IS NULL) AS unseen_values,
        count({name}) FILTER (seen IS NULL) AS unseen_rows,
        count(*) - count({name}) AS null_rows,
        unseen_rows / nullif(count(*), 0) AS unseen_share
    FROM txn_test LEFT JOIN (SELECT DISTINCT {name} AS seen FROM txn_train) ON {name} = seen"""
    for name in (*_LOOKUP_KEYS, "trans_num")
)


def _drift_sql(column: str) -> str:
    if column in (*STRING_COLUMNS, "cc_num"):
        measure = "total_variation"
        distance_expr = "sum(abs(gap)) / 2"
    else:
        measure = "kolmogorov_smirnov"
        distance_expr = "max(abs(gap_so_far))"
    return f"""
    WITH sides AS (
        SELECT "{column}" AS value, true AS trained FROM {TRAIN} UNION ALL SELECT "{column}", false FROM {TEST}
    ), sizes AS (
        SELECT count(value) FILTER (trained) AS n_train, count(value) FILTER (NOT trained) AS n_test,
            avg((value IS NULL)::INT) FILTER (trained) AS train_null_share,
            avg((value IS NULL)::INT) FILTER (NOT trained) AS test_null_share
        FROM sides
    ), gaps AS (
        SELECT count(*) FILTER (trained) / nullif(n_train, 0)
                - count(*) FILTER (NOT trained) / nullif(n_test, 0) AS gap,
            sum(gap) OVER (ORDER BY value) AS gap_so_far
        FROM sides, sizes WHERE value IS NOT NULL GROUP BY value, n_train, n_test
    )
    SELECT '{column}' AS column_name, *, '{measure}' AS measure, (SELECT {distance_expr} FROM gaps) AS distance
    FROM sizes"""


TRAIN_TEST_DRIFT = "SELECT * FROM " + union_all(
    _drift_sql(name) for name in COLUMN_TYPES if name != "trans_num"
)


def _histograms(source_sql: str, series_column: str) -> str:
    """Build histogram SQL; `source_sql` must select `series_column`, `value`, `low`, `high` and `bins`."""
    return f"""
    WITH placed AS (
        SELECT {series_column}, bins, low - (low = high)::INT / 2 AS lo, high + (low = high)::INT / 2 AS hi,
            least(floor(bins * (value - lo) / (hi - lo)), bins - 1) AS bin
        FROM ({source_sql}) WHERE value IS NOT NULL
    ), spine AS (
        SELECT *, unnest(range(bins)) AS bin FROM (SELECT DISTINCT {series_column}, bins, lo, hi FROM placed)
    )
    SELECT {series_column}, bin::INT AS bin, lo + bin * (hi - lo) / bins AS bin_start,
        lo + (bin + 1) * (hi - lo) / bins AS bin_end, coalesce(n, 0) AS n
    FROM spine
    LEFT JOIN (SELECT {series_column}, bin, count(*) AS n FROM placed GROUP BY ALL) USING ({series_column}, bin)"""


NUMERIC_HISTOGRAMS = _histograms(
    f"""SELECT *, min(value) OVER own AS low, max(value) OVER own AS high, 30 AS bins
    FROM {unpivot(TRAIN, NUMERIC_COLUMNS, "DOUBLE")} WINDOW own AS (PARTITION BY column_name)""",
    "column_name",
)

AMOUNT_HISTOGRAMS = _histograms(
    f"""SELECT *, min(value) OVER own AS low, max(value) OVER own AS high
    FROM (SELECT 'all' AS scope, amt AS value, 50 AS bins FROM {TRAIN}
        UNION ALL SELECT 'below_500', amt, 40 FROM {TRAIN} WHERE amt < 500)
    WINDOW own AS (PARTITION BY scope)""",
    "scope",
)

_CLIPPED_AMOUNTS = f"""
    SELECT CASE WHEN is_fraud = 1 THEN 'Fraud' ELSE 'Non-Fraud' END AS fraud_label,
        least(greatest(amt, low), high) AS value, low, high, 50 AS bins
    FROM (SELECT *, quantile_cont(amt, 0.01) OVER () AS low, quantile_cont(amt, 0.99) OVER () AS high
        FROM {TRAIN} WHERE amt IS NOT NULL)"""

AMOUNT_HISTOGRAM_BY_CLASS = _histograms(_CLIPPED_AMOUNTS, "fraud_label")

AGE_HISTOGRAM = f"""
WITH days AS (
    SELECT d, min(d) OVER () AS lo, max(d) OVER () AS hi
    FROM (SELECT date_diff('day', dob, {TS}::DATE) AS d FROM txn_train) WHERE d IS NOT NULL
), counts AS (
    SELECT CASE WHEN lo = hi THEN 50 ELSE least(100 * (d - lo) // (hi - lo), 99) END AS bin,
        count(*) AS n
    FROM days GROUP BY ALL
), spine AS (
    SELECT unnest(range(100)) AS bin, lo / 365.25 - (lo = hi)::INT / 2 AS youngest,
        hi / 365.25 + (lo = hi)::INT / 2 AS oldest
    FROM (SELECT DISTINCT lo, hi FROM days)
)
SELECT bin::INT AS bin, youngest + bin * (oldest - youngest) / 100 AS bin_start,
    youngest + (bin + 1) * (oldest - youngest) / 100 AS bin_end, coalesce(n, 0) AS n
FROM spine LEFT JOIN counts USING (bin)"""

DENSITY_CURVES = f"""
WITH series(curve, value, low, high, bins) AS (
    {_CLIPPED_AMOUNTS}
    UNION ALL
    SELECT 'age', {AGE}, min({AGE}) OVER (), max({AGE}) OVER (), 100
    FROM txn_train WHERE {AGE} IS NOT NULL
), curves AS (
    SELECT curve, low, high, (high - low) / bins AS w, stddev_samp(value) * pow(count(*), -0.2) AS h
    FROM series GROUP BY curve, low, high, bins HAVING min(value) < max(value)
), grid AS (
    SELECT curve, w, h, point::INT AS point, low + point * (high - low) / 199 AS x
    FROM (SELECT *, unnest(range(200)) AS point FROM curves)
)
SELECT curve, point, x, w / h * sum(exp(-pow((x - value) / h, 2) / 2) / sqrt(2 * pi())) AS height
FROM grid JOIN series USING (curve) GROUP BY curve, point, x, w, h"""
