"""DuckDB SQL equivalents of the queries in `selection`."""

from __future__ import annotations

from collections.abc import Sequence

from tillwatch.features.behaviour import BEHAVIOURAL_FEATURES
from tillwatch.features.habits import AMOUNT_CANDIDATE_FEATURES
from tillwatch.plans import feature_tables_sql
from tillwatch.plans.shared_sql import (
    AGE,
    CALENDAR,
    DISTANCE,
    NUMERIC_COLUMNS,
    TRAIN,
    TS,
    COLUMN_TYPES,
    correlations,
    flag,
    union_all,
)

_TARGETS = ("amt", "is_fraud")
_CALENDAR_PARTS = ("hour", "dayofweek", "month")
_TRAIN_WITH_CALENDAR = f"(SELECT *, {CALENDAR} FROM {TRAIN})"
_LOCATION_COLUMNS = ("zip", "lat", "long", "city_pop", "merch_lat", "merch_long")
_CORRELATION_COLUMNS = (
    *_LOCATION_COLUMNS,
    "amt",
    "cc_num",
    "unix_time",
    "is_fraud",
    *_CALENDAR_PARTS,
)


def _pairwise_correlations(table: str, columns: Sequence[str]) -> str:
    return correlations(
        table, {name: columns[index + 1 :] for index, name in enumerate(columns)}
    )


def _rank_by_abs_score(score: str) -> str:
    return f"""(row_number() OVER (
        PARTITION BY target ORDER BY round(abs({score}), 9) DESC NULLS LAST, feature))::INT"""


def _spearman_ranking(table: str, target: str, *features: str) -> str:
    return f"""
    SELECT feature, rho AS spearman_corr_with_{target}, {_rank_by_abs_score("rho")} AS position
    FROM {correlations(table, {target: features}, rounded=True)}"""


PEARSON_MATRIX = f"""
SELECT feature AS column_a, target AS column_b, n, r FROM {_pairwise_correlations(_TRAIN_WITH_CALENDAR, _CORRELATION_COLUMNS)}"""

_FEATURES_BY_TARGET = {
    target: [name for name in _CORRELATION_COLUMNS if name != target]
    for target in _TARGETS
}
TOP_CORRELATED = f"""
SELECT target, {_rank_by_abs_score("r")} AS position, feature, abs(r) AS abs_r
FROM {correlations(_TRAIN_WITH_CALENDAR, _FEATURES_BY_TARGET)} QUALIFY position <= 10"""

RANK_AMOUNT_FEATURES = _spearman_ranking(
    f"{_TRAIN_WITH_CALENDAR} JOIN ({feature_tables_sql.AMOUNT_CANDIDATE_FEATURES}) USING (trans_num)",
    "amt",
    *(name for name in NUMERIC_COLUMNS if name != "amt"),
    *("dayofweek", "month", *AMOUNT_CANDIDATE_FEATURES),
)

RANK_FRAUD_FEATURES = _spearman_ranking(
    f"""(SELECT trans_num, cc_num, is_fraud, {CALENDAR}, day({TS}) AS trans_day,
        {flag(f"isodow({TS}) > 5")} AS is_weekend FROM txn_train)
    JOIN ({feature_tables_sql.BEHAVIOURAL_FEATURES}) USING (trans_num)
    JOIN ({feature_tables_sql.CARD_TRAILING_COUNTS}) USING (trans_num)""",
    "is_fraud",
    *BEHAVIOURAL_FEATURES,
    *(
        "count_7_days",
        "count_30_days",
        "cc_num",
        "dayofweek",
        "month",
        "trans_day",
        "is_weekend",
    ),
)

_CONTINUOUS_FEATURES = (
    "lat",
    "long",
    "merch_lat",
    "merch_long",
    "city_pop",
    "unix_time",
    "age",
    "distance",
)
_SCREEN_CORRELATIONS = correlations(
    f"(SELECT *, {AGE} AS age, {DISTANCE} AS distance FROM {_TRAIN_WITH_CALENDAR})",
    {
        "amt": (*_CONTINUOUS_FEATURES, *_CALENDAR_PARTS),
        "is_fraud": (*_CONTINUOUS_FEATURES, *_CALENDAR_PARTS, "amt"),
    },
)
CORRELATION_SCREEN = f"""
SELECT target, feature, n, pearson_r, spearman_rho,
    CASE WHEN t > 2.576 THEN 'high' WHEN t > 1.96 THEN 'significant' ELSE 'none' END AS significance,
    coalesce(abs(pearson_r) >= 0.05, false) OR significance <> 'none' AS keep
FROM (
    SELECT *, if(n > 2, r, NULL) AS pearson_r, if(n > 2, rho, NULL) AS spearman_rho,
        CASE WHEN n <= 2 THEN NULL WHEN abs(rho) >= 1 THEN 'inf'::DOUBLE
            ELSE abs(rho) * sqrt((n - 2) / (1 - rho * rho)) END AS t
    FROM {_SCREEN_CORRELATIONS})"""

_CATEGORICAL_FEATURES = (
    "category",
    "gender",
    "state",
    "city",
    "job",
    "merchant",
    *_CALENDAR_PARTS,
)
_MUTUAL_INFORMATION = union_all(
    f"""
    SELECT '{target}' AS target, '{feature}' AS feature, count(*) AS n, avg(surprise) AS mutual_info
    FROM (
        SELECT ln(count(*) OVER (PARTITION BY {feature}, {target}) * count(*) OVER ()
            / count(*) OVER (PARTITION BY {feature}) / count(*) OVER (PARTITION BY {target}))
            AS surprise
        FROM classes WHERE {feature} IS NOT NULL AND {target} IS NOT NULL)"""
    for target, features in (
        ("amt", _CATEGORICAL_FEATURES),
        ("is_fraud", (*_CATEGORICAL_FEATURES, "amt")),
    )
    for feature in features
)
MUTUAL_INFORMATION_SCREEN = f"""
WITH classes AS (
    SELECT * REPLACE (CASE WHEN amt IS NOT NULL
        THEN 10 * (rank() OVER (ORDER BY amt NULLS LAST) - 1) // count(amt) OVER () END AS amt)
    FROM {_TRAIN_WITH_CALENDAR}
)
SELECT *, coalesce(mutual_info >= if(feature IN ('city', 'job', 'merchant'), 0.002, 0.01), false)
    AS keep
FROM {_MUTUAL_INFORMATION}"""

_NUMERIC_FEATURES = [name for name in NUMERIC_COLUMNS if name not in _TARGETS]
_COLUMN_COUNTS = union_all(
    f"""SELECT '{name}' AS column_name, {dtype == "string"} AS is_text,
        count(DISTINCT "{name}") AS n_distinct, count("{name}") AS n_values FROM {TRAIN}"""
    for name, dtype in COLUMN_TYPES.items()
)
PRUNE_COLUMNS = f"""
WITH partners AS (
    SELECT feature AS column_name, arg_min(target, list_position({_NUMERIC_FEATURES}, target)) AS partner
    FROM {_pairwise_correlations(TRAIN, _NUMERIC_FEATURES)} WHERE abs(r) >= 0.95 GROUP BY feature
)
SELECT column_name, n_distinct,
    CASE WHEN column_name IN {_TARGETS} THEN 'target'
        WHEN n_distinct <= 1 THEN 'constant'
        WHEN column_name IN ('first', 'last', 'street') THEN 'free_text'
        WHEN is_text AND n_distinct = n_values THEN 'identifier'
        WHEN partner IS NOT NULL THEN 'redundant' ELSE 'keep' END AS verdict,
    CASE WHEN verdict = 'redundant' THEN partner END AS redundant_with
FROM {_COLUMN_COUNTS} LEFT JOIN partners USING (column_name)"""
