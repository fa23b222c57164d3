"""DuckDB SQL fragments shared across query definitions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from tillwatch.schema import KEY, TRANSACTION_TYPES

TS = "trans_date_trans_time"
COLUMN_TYPES = {KEY: "string", **TRANSACTION_TYPES}
NUMERIC_COLUMNS = [
    name for name, dtype in COLUMN_TYPES.items() if dtype in ("int", "bigint", "double")
]
STRING_COLUMNS = [name for name, dtype in COLUMN_TYPES.items() if dtype == "string"]

AGE = f"(date_diff('day', dob, {TS}::DATE) / 365.25::DOUBLE)"
AGE_AS_OF = "floor(date_diff('day', dob, DATE '2021-01-01') / 365)::INT"
AGE_BAND = f"""CASE WHEN {AGE_AS_OF} <= 25 THEN '<=25' WHEN {AGE_AS_OF} <= 35 THEN '26-35'
    WHEN {AGE_AS_OF} <= 45 THEN '36-45' WHEN {AGE_AS_OF} <= 60 THEN '46-60'
    WHEN {AGE_AS_OF} > 60 THEN '60+' END"""
AGE_GROUP = f"""CASE WHEN {AGE} BETWEEN 0 AND 15 THEN '0-15' WHEN {AGE} BETWEEN 15 AND 100
    THEN (ceil({AGE} / 5) * 5 - 5)::INT || '-' || (ceil({AGE} / 5) * 5)::INT END"""
CALENDAR = f"hour({TS})::INT AS hour, (isodow({TS}) - 1)::INT AS dayofweek, month({TS})::INT AS month"
DISTANCE = 'sqrt(pow(lat - merch_lat, 2) + pow("long" - merch_long, 2))'
EPOCH = f"floor(epoch({TS}))"
FOLD = "(('0x' || md5('42:' || trans_num)[:8])::BIGINT % 5)::INT"
HOUR_BIN = f"""CASE WHEN hour({TS}) >= 22 OR hour({TS}) <= 3 THEN 'night'
    WHEN hour({TS}) <= 9 THEN 'morning' WHEN hour({TS}) <= 17 THEN 'day' ELSE 'evening' END"""


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def flag(condition: str) -> str:
    """Return SQL that evaluates to 1 if the condition is true, otherwise 0."""
    return f"CASE WHEN {condition} THEN 1 ELSE 0 END"


def std(expr: str, over_clause: str = "") -> str:
    """Return SQL for the sample standard deviation, exactly 0 for two or more values that are all equal."""
    return f"""CASE WHEN count({expr}) {over_clause} > 1 AND min({expr}) {over_clause} = max({expr}) {over_clause}
        THEN 0 ELSE stddev_samp({expr}) {over_clause} END"""


def cleaned(table: str) -> str:
    """Return a subquery that replaces NaN and infinite values in a transaction table with null."""
    float_columns = [
        f'"{name}"' for name, dtype in COLUMN_TYPES.items() if dtype == "double"
    ]
    return f"(SELECT * REPLACE ({', '.join(f'{finite_or_null(c)} AS {c}' for c in float_columns)}) FROM {table})"


TRAIN = cleaned("txn_train")
TEST = cleaned("txn_test")
FEED = cleaned("(SELECT DISTINCT * FROM txn_feed)")


def union_all(queries: Iterable[str]) -> str:
    """Combine queries into a single UNION ALL subquery."""
    return "(" + "\nUNION ALL\n".join(f"({query})" for query in queries) + ")"


def unpivot(table: str, columns: Iterable[str], dtype: str) -> str:
    """Return a subquery that unpivots `columns` into (`column_name`, `value`) rows."""
    structs = ", ".join(
        f"{{column_name: '{name}', value: \"{name}\"::{dtype}}}" for name in columns
    )
    return f"(SELECT unnest([{structs}], recursive := true) FROM {table})"


def correlations(
    table: str, features_by_target: Mapping[str, Iterable[str]], rounded: bool = False
) -> str:
    """Return a subquery with `n`, Pearson's `r` and Spearman's `rho` per (`target`, `feature`) pair."""
    pairs = [
        (target, name) for target, names in features_by_target.items() for name in names
    ]
    structs = ", ".join(
        f"{{target: '{target}', feature: '{name}', x: \"{name}\"::DOUBLE, y: \"{target}\"::DOUBLE}}"
        for target, name in pairs
    )
    x_expr = "CASE WHEN x = floor(x) THEN x ELSE round(x, 9) END" if rounded else "x"
    return f"""(
    WITH points AS (
        SELECT target, feature, {x_expr} AS x, y
        FROM (SELECT unnest([{structs}], recursive := true) FROM {table})
        WHERE x IS NOT NULL AND y IS NOT NULL
    ), ranks AS (
        SELECT *,
            rank() OVER (PARTITION BY target, feature ORDER BY x)
                + count(*) OVER (PARTITION BY target, feature, x) / 2 AS rank_x,
            rank() OVER (PARTITION BY target, feature ORDER BY y)
                + count(*) OVER (PARTITION BY target, feature, y) / 2 AS rank_y
        FROM points
    )
    SELECT target, feature, count(x) AS n,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rank_x, rank_y) END AS rho
    FROM (VALUES {', '.join(map(str, pairs))}) pairs(target, feature)
    LEFT JOIN ranks USING (target, feature)
    GROUP BY target, feature)"""


def summary_stats(table: str, columns: Iterable[str]) -> str:
    """Return a subquery with each column's count, mean, standard deviation, min, max and quartiles."""
    return union_all(
        f"""SELECT '{name}' AS column_name, count(v) AS n, avg(v) AS mean, {std("v")} AS std,
            min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
            quantile_cont(v, 0.75) AS p75, max(v) AS max
        FROM (SELECT "{name}"::DOUBLE AS v FROM {table})"""
        for name in columns
    )


def amount_scores(table: str, zero_spread: str) -> str:
    """Return a subquery with `trans_num`, `amt` and all amount scores, based on training statistics."""
    return f"""(
    WITH train AS (SELECT category, {HOUR_BIN} AS part, amt FROM {TRAIN}),
    overall AS (
        SELECT avg(amt) AS mean, {std("amt")} AS std, median(amt) AS median,
            median(abs(amt - (SELECT median(amt) FROM train))) AS mad
        FROM train
    ), by_category AS (
        SELECT category, avg(amt) AS mean, {std("amt")} AS std, median(amt) AS median
        FROM train GROUP BY category
    ), by_part AS (
        SELECT category, part, avg(amt) AS mean, median(amt) AS median
        FROM train GROUP BY category, part
    )
    SELECT trans_num, amt,
        (amt - o.mean) / CASE WHEN o.std = 0 THEN {zero_spread} ELSE o.std END AS amt_z,
        0.6745 * (amt - o.median) / CASE WHEN o.mad = 0 THEN {zero_spread} ELSE o.mad END
            AS amt_z_robust,
        (amt - c.mean) / nullif(c.std, 0) AS amt_z_cat,
        amt / nullif(c.mean, 0) AS amt_vs_cat_mean,
        amt / nullif(c.median, 0) AS amt_vs_cat_median,
        amt / nullif(p.mean, 0) AS amt_vs_catHour_mean,
        amt / nullif(p.median, 0) AS amt_vs_catHour_median,
        {flag("abs(amt_z) > 3")} AS amt_outlier,
        {flag("abs(amt_z_cat) > 3")} AS amt_outlier_cat,
        {flag("abs(amt_z_robust) > 3.5")} AS amt_outlier_robust
    FROM (SELECT *, {HOUR_BIN} AS part FROM {table})
    LEFT JOIN by_category c USING (category)
    LEFT JOIN by_part p USING (category, part)
    LEFT JOIN overall o ON true)"""


def group_mean(key: str) -> str:
    """Return a subquery for the mean amount of training rows matching outer row `t` on `key`."""
    return f"(SELECT avg(amt) FROM {TRAIN} g WHERE g.{key} = t.{key})"


def group_size(key: str) -> str:
    """Return a subquery counting training rows matching outer row `t` on `key` (null-safe)."""
    return (
        f"(SELECT count(*) FROM txn_train g WHERE g.{key} IS NOT DISTINCT FROM t.{key})"
    )


def group_share(key: str) -> str:
    """Return SQL for `group_size` as a share of all training rows; null for an unseen key."""
    return f"nullif({group_size(key)}, 0) / (SELECT count(*) FROM txn_train)"


def code(key: str) -> str:
    """Return SQL that ordinal-encodes `key` of outer row `t` using the sorted training values."""
    return f"""(SELECT CASE WHEN bool_or(word = t.{key}) THEN count(*) - 1 END
        FROM (SELECT DISTINCT {key} AS word FROM txn_train) WHERE word <= t.{key})::INT"""
