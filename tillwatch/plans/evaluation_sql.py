"""DuckDB reference queries for `evaluation`."""

from __future__ import annotations

from tillwatch.plans.shared_sql import TEST, TS, finite_or_null

_AMOUNT_PREDICTIONS = (
    f"(SELECT trial, trans_num, {finite_or_null('amt')} AS claim FROM trial_amounts)"
)
_FRAUD_PREDICTIONS = "(SELECT trial, trans_num, if(is_fraud IN (0, 1), is_fraud, NULL) AS claim FROM trial_flags)"
_SIMILARITY_KEYS = ("category", "merchant", "state", "city", "job", "zip", "city_pop")


def _validation_sql(task: str, predictions: str) -> str:
    return f"""
    SELECT *, n_missing + n_unknown + n_surplus + n_bad_values = 0 AS is_valid FROM (
        SELECT '{task}' AS task, trial, count(*) AS n_rows,
            (SELECT count(*) FROM txn_test) - count(DISTINCT t.trans_num) AS n_missing,
            count(*) - count(t.trans_num) AS n_unknown,
            count(t.trans_num) - count(DISTINCT t.trans_num) AS n_surplus,
            count(*) - count(claim) AS n_bad_values
        FROM {predictions} c LEFT JOIN txn_test t ON c.trans_num = t.trans_num GROUP BY trial)"""


VALIDATE_PREDICTIONS = f"{_validation_sql('amount', _AMOUNT_PREDICTIONS)} UNION ALL {_validation_sql('fraud', _FRAUD_PREDICTIONS)}"

AMOUNT_LEADERBOARD = f"""
SELECT *, (rank() OVER (ORDER BY round(rmse, 9) NULLS LAST))::INT AS position FROM (
    SELECT trial, count(claim - amt) AS n_scored, sqrt(avg(pow(claim - amt, 2))) AS rmse
    FROM {_AMOUNT_PREDICTIONS} LEFT JOIN {TEST} USING (trans_num) GROUP BY trial)"""

FRAUD_LEADERBOARD = f"""
WITH counts AS (
    SELECT trial,
        count(*) FILTER (claim = 1 AND is_fraud = 1) AS tp,
        count(*) FILTER (claim = 1 AND is_fraud = 0) AS fp,
        count(*) FILTER (claim = 0 AND is_fraud = 1) AS fn,
        count(*) FILTER (claim = 0 AND is_fraud = 0) AS tn
    FROM {_FRAUD_PREDICTIONS} LEFT JOIN txn_test USING (trans_num) GROUP BY trial
), scores AS (
    SELECT *, tp / nullif(tp + fp, 0) AS fraud_precision, tp / nullif(tp + fn, 0) AS fraud_recall,
        100 * (tp + fn) / nullif(tp + fp + fn + tn, 0) AS actual_fraud_pct,
        100 * (tp + fp) / nullif(tp + fp + fn + tn, 0) AS predicted_fraud_pct,
        list_avg([2 * tp / nullif(2 * tp + fp + fn, 0), 2 * tn / nullif(2 * tn + fp + fn, 0)])
            AS macro_f1
    FROM counts
)
SELECT *, (rank() OVER (ORDER BY round(macro_f1, 9) DESC NULLS LAST))::INT AS position FROM scores"""

AMOUNT_ERROR_BREAKDOWN = f"""
SELECT trial, category, month({TS})::INT AS trans_month, count(*) AS n,
    avg(claim - amt) AS mean_error, sqrt(avg(pow(claim - amt, 2))) AS rmse,
    count(*) FILTER (claim <= 0) AS n_non_positive
FROM {_AMOUNT_PREDICTIONS} JOIN {TEST} USING (trans_num)
WHERE claim - amt IS NOT NULL AND category IS NOT NULL AND {TS} IS NOT NULL GROUP BY ALL"""

EVALUATE_TRIALS = f"""
WITH valid AS (
    SELECT trial,
        coalesce(bool_or(is_valid) FILTER (task = 'amount'), NOT EXISTS (FROM txn_test))
            AS amounts_valid,
        coalesce(bool_or(is_valid) FILTER (task = 'fraud'), NOT EXISTS (FROM txn_test))
            AS flags_valid
    FROM ({VALIDATE_PREDICTIONS}) GROUP BY trial
), scored AS (
    SELECT valid.*, if(amounts_valid, rmse, NULL) AS rmse, if(flags_valid, macro_f1, NULL) AS macro_f1
    FROM valid
    LEFT JOIN ({AMOUNT_LEADERBOARD}) USING (trial) LEFT JOIN ({FRAUD_LEADERBOARD}) USING (trial)
)
SELECT *, coalesce(rmse <= 140, false) AS rmse_met, coalesce(macro_f1 >= 0.97, false) AS f1_met
FROM scored"""

_REPAIRS = ", ".join(f"""depth_{depth} AS (
        SELECT * REPLACE (if(value > 0, value, coalesce(
            avg(value) FILTER (value > 0) OVER (PARTITION BY trial, {", ".join(_SIMILARITY_KEYS[:depth])}),
            value)) AS value)
        FROM depth_{depth + 1})""" for depth in range(7, 0, -1))
REPAIR_PREDICTIONS = f"""
WITH depth_8 AS (
    SELECT trial, trans_num, claim, claim AS value, {", ".join(_SIMILARITY_KEYS)}
    FROM {_AMOUNT_PREDICTIONS} JOIN txn_test USING (trans_num) WHERE claim IS NOT NULL
), {_REPAIRS}
SELECT trial, trans_num, claim AS raw_amt,
    greatest(if(value > 0, value, avg(claim) FILTER (claim > 0) OVER (PARTITION BY trial)), 1) AS amt
FROM depth_1"""
