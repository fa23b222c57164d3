"""DuckDB reference queries for `feature_tables`."""

from __future__ import annotations

from tillwatch.features.amount import AMOUNT_FEATURES as _AMOUNT_COLUMNS
from tillwatch.features.behaviour import BEHAVIOURAL_FEATURES as _BEHAVIOURAL_COLUMNS
from tillwatch.features.fraud import FRAUD_FEATURES as _FRAUD_COLUMNS
from tillwatch.plans import encoding_sql
from tillwatch.plans.shared_sql import (
    AGE,
    AGE_AS_OF,
    AGE_BAND,
    AGE_GROUP,
    DISTANCE,
    HOUR_BIN,
    TEST,
    TRAIN,
    TS,
    amount_scores,
    code,
    flag,
    group_mean,
    group_share,
    std,
)

_EXACT_AGE = f"if({TS} < dob, 0, epoch({TS} - dob::TIMESTAMP) / 31557600)"
_GENDER = "(CASE gender WHEN 'F' THEN 0 WHEN 'M' THEN 1 END)::DOUBLE"
_CARD_ORDER = f"ORDER BY {TS} NULLS LAST, trans_num"
_HOUR = f"hour({TS})"


def _bin_sql(expr: str, *edges: object) -> str:
    cases = " ".join(
        f"WHEN {expr} < {edge} THEN {index - 1}" for index, edge in enumerate(edges)
    )
    return f"CASE {cases} ELSE -1 END"


def _group_count_sql(*keys: str) -> str:
    """Build a window count partitioned by `keys` that evaluates to null if any key is null."""
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return f"CASE WHEN {keys_not_null} THEN count(*) OVER (PARTITION BY {', '.join(keys)}) END"


def _join_queries_sql(columns: tuple[str, ...], *queries: str) -> str:
    base_query, *other_queries = queries
    joins = " ".join(f"JOIN ({query}) USING (trans_num)" for query in other_queries)
    select_list = ", ".join(f'"{name}"' for name in columns)
    return f"SELECT trans_num, {select_list} FROM ({base_query}) {joins}"


_AGE_BIN = _bin_sql(_EXACT_AGE, 18, 25, 35, 50, 65, 100)
_DISTANCE_BIN = _bin_sql(DISTANCE, 0, 1, 10, 50, 200, 1000, 5000, "'inf'::DOUBLE")


def _time_features_sql(relation: str) -> str:
    return f"""
    SELECT trans_num, {TS}::DATE AS trans_date, {_HOUR}::INT AS trans_hour,
        day({TS})::INT AS trans_day, month({TS})::INT AS trans_month, year({TS})::INT AS trans_year,
        (isodow({TS}) - 1)::INT AS trans_dayofweek,
        sin(2 * pi() * trans_hour / 24) AS hour_sin, cos(2 * pi() * trans_hour / 24) AS cos_hour,
        sin(2 * pi() * trans_month / 12) AS month_sin, cos(2 * pi() * trans_month / 12) AS month_cos,
        {flag("trans_month % 3 = 0")} AS is_quarter,
        {flag("trans_dayofweek >= 5")} AS is_weekend,
        {flag("trans_hour BETWEEN 7 AND 20")} AS is_daytime_7_20,
        {flag("trans_hour >= 22")} AS is_peak_fraud_22_23,
        {flag("trans_hour >= 22 OR trans_hour <= 3")} AS is_fraud_time,
        is_fraud_time * is_weekend AS weekend_9pm_6am,
        is_fraud_time * (1 - is_weekend) AS weekday_9pm_6am,
        {HOUR_BIN} AS hour_bin,
        list_position(['night', 'morning', 'day', 'evening'], hour_bin) - 1 AS hour_bin_code
    FROM {relation}"""


def _location_features_sql(relation: str) -> str:
    haversine = """pow(sin(radians(lat_diff) / 2), 2)
        + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin(radians(long_diff) / 2), 2)"""
    return f"""
    SELECT trans_num, lat - merch_lat AS lat_diff, "long" - merch_long AS long_diff,
        {DISTANCE} AS distance_approx, {_DISTANCE_BIN} AS distance_bin,
        CASE WHEN distance_approx IS NOT NULL
            THEN 2 * 6371 * asin(sqrt(least(greatest({haversine}, 0), 1))) END AS distance_km,
        CASE WHEN city_pop >= 0 THEN ln(1 + city_pop::DOUBLE) END AS city_pop_log
    FROM {relation}"""


TIME_FEATURES = _time_features_sql("txn_train")
LOCATION_FEATURES = _location_features_sql(TRAIN)

AGE_FEATURES = f"""
SELECT trans_num, {_EXACT_AGE} AS age_exact, {AGE} AS age_whole_days, {AGE_AS_OF} AS age_as_of,
    {_AGE_BIN} AS age_bin, {AGE_BAND} AS age_band, {AGE_GROUP} AS age_group
FROM txn_train"""


def _trailing_count_sql(days: int) -> str:
    """Build a per-card count over the trailing `days` days, excluding the current row and later ties."""
    return f"""CASE WHEN cc_num IS NULL OR {TS} IS NULL THEN 0 ELSE
        count(*) OVER (PARTITION BY cc_num ORDER BY {TS} RANGE INTERVAL {days} DAYS PRECEDING)
        - row_number() OVER (PARTITION BY cc_num, {TS} ORDER BY trans_num DESC) END"""


CARD_TRAILING_COUNTS = f"""
SELECT trans_num, {_trailing_count_sql(7)} AS prior_7_days, {_trailing_count_sql(30)} AS prior_30_days,
    greatest(prior_7_days - 1, 0) AS count_7_days, greatest(prior_30_days - 1, 0) AS count_30_days
FROM txn_train"""

CARD_SEQUENCE = f"""
SELECT trans_num, row_number() OVER card AS card_seq,
    coalesce(epoch({TS} - lag({TS}) OVER card), 0) AS time_since_last_transaction,
    amt - lag(amt) OVER card AS amt_diff_prev,
    {flag(f"category IS NOT NULL AND row_number() OVER (PARTITION BY cc_num, category {_CARD_ORDER}) = 1")}
        AS category_first_time
FROM {TRAIN} WHERE cc_num IS NOT NULL WINDOW card AS (PARTITION BY cc_num {_CARD_ORDER})
UNION ALL SELECT trans_num, NULL, 0, NULL, 0 FROM txn_train WHERE cc_num IS NULL"""

CARD_AMOUNT_SCORES = f"""
SELECT trans_num, (amt - mean) / nullif(spread, 0) AS amt_zscore_user,
    amt / nullif(mean, 0) AS amt_vs_user_mean, {_group_count_sql("cc_num", f"{TS}::DATE")} AS trans_count_day_user
FROM {TRAIN}
LEFT JOIN (SELECT cc_num, avg(amt) AS mean, {std("amt")} AS spread FROM {TRAIN} GROUP BY cc_num)
USING (cc_num)"""

HOURLY_POPULARITY = f"""
SELECT trans_num, {_group_count_sql("category", _HOUR)} AS category_hour_freq,
    {_group_count_sql("merchant", _HOUR)} AS merchant_hour_freq, {_group_count_sql("cc_num", _HOUR)} AS user_hour_freq,
    {_group_count_sql("cc_num")} AS user_total_txn, user_hour_freq / user_total_txn AS user_hour_share
FROM txn_train"""

AMOUNT_CANDIDATE_FEATURES = f"""
SELECT trans_num, {_HOUR}::INT AS trans_hour, sin(2 * pi() * {_HOUR} / 24) AS sin_hour,
    {_GENDER} AS gender_num, {AGE_AS_OF} AS age, {_group_count_sql(AGE_BAND, _HOUR)} AS agebin_hour_freq,
    {_group_count_sql(AGE_BAND)} AS agebin_hour_total, agebin_hour_freq / agebin_hour_total AS agebin_hour_share,
    {code("category")} AS category_code, {group_share("merchant")} AS merchant_freq,
    popular.* EXCLUDE (trans_num), nullif({_bin_sql(_HOUR, 0, 4, 10, 18, 24)}, -1) AS hour_bin_ord
FROM txn_train t JOIN ({HOURLY_POPULARITY}) popular USING (trans_num)"""

BEHAVIOURAL_FEATURES = _join_queries_sql(
    _BEHAVIOURAL_COLUMNS,
    f"""SELECT trans_num, amt, {_group_count_sql("cc_num", _HOUR)} AS hour_freq_for_card,
        {group_share("city")} AS city_freq FROM {TRAIN} t""",
    TIME_FEATURES,
    CARD_SEQUENCE,
    CARD_AMOUNT_SCORES,
    encoding_sql.IN_SAMPLE_AMOUNT_SCORES,
)


def _amount_features_sql(
    relation: str, card_means_sql: str, *label_columns: str
) -> str:
    return _join_queries_sql(
        (*_AMOUNT_COLUMNS, *label_columns),
        f"""SELECT filled.* EXCLUDE (age), amt, {_EXACT_AGE} AS age, {_AGE_BIN} AS age_bin,
            {_DISTANCE_BIN} AS distance_bin, {DISTANCE} / ({_EXACT_AGE} + 1) AS dist_age_ratio,
            {_GENDER} AS gender_num
        FROM ({encoding_sql.impute_missing_sql(relation)}) filled
        JOIN (SELECT trans_num, {TS}, dob, gender, amt FROM {relation}) USING (trans_num)""",
        _time_features_sql(relation),
        encoding_sql.ordinal_codes_sql(relation),
        encoding_sql.count_codes_sql(relation),
        f"SELECT * EXCLUDE (cust_mean_amt) FROM ({encoding_sql.mean_codes_sql(relation)})",
        f"SELECT trans_num, cust_mean_amt FROM ({card_means_sql})",
    )


AMOUNT_FEATURES_TRAIN = _amount_features_sql(
    TRAIN, encoding_sql.OUT_OF_FOLD_CARD_MEAN, "amt"
)
AMOUNT_FEATURES_SCORE = _amount_features_sql(TEST, encoding_sql.MEAN_AMOUNT_CODES)

FRAUD_FEATURES = _join_queries_sql(
    _FRAUD_COLUMNS,
    f"""SELECT * EXCLUDE (amt), coalesce({_GENDER}, 0.5) AS gender_num,
        {group_share("city")} AS city_freq, {group_mean("merchant")} AS merchant_mean_amt,
        {group_mean("job")} AS job_mean_amt FROM {TEST} t""",
    f"""SELECT *, is_fraud_time * amt_z AS is_fraud_time_amt_z,
        amt_z_cat * is_peak_fraud_22_23 AS amt_z_cat_peak
    FROM ({_time_features_sql(TEST)}) JOIN {amount_scores(TEST, zero_spread="1")} USING (trans_num)""",
    _location_features_sql(TEST),
    f"SELECT trans_num, age FROM ({encoding_sql.IMPUTE_MISSING})",
)
