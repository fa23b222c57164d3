"""Validation and scoring of prediction files from multiple trials against one test table.

Predictions contain `trial`, the transaction key and a value. Every report pre-aggregates them to
one row per trial and key, so null or heavily duplicated keys cannot skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    month,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tillwatch.functions.numbers import finite, null_to_zero, snap
from tillwatch.models.tasks import SIMILARITY_KEYS
from tillwatch.operators.metrics import Confusion, with_position
from tillwatch.operators.repair import repair_estimates
from tillwatch.operators.reshape import union_all
from tillwatch.runtime import materialize
from tillwatch.schema import AMOUNT, KEY, LABEL, TIME, alias_columns

TRIAL = "trial"

# Acceptance thresholds for amount RMSE and fraud macro F1.
MAX_RMSE = 140.0
MIN_MACRO_F1 = 0.97


def validate_trials(
    amounts_df: DataFrame, flags_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Count missing, unknown, duplicate and invalid rows per task and trial, and derive `is_valid`."""
    checks = alias_columns(_validation_aggregates(test_df.count()))
    by_task = {
        "amount": _join_amounts_with_test(amounts_df, test_df),
        "fraud": _join_flags_with_test(flags_df, test_df),
    }
    return union_all(
        df.groupBy(lit(task).alias("task"), TRIAL).agg(*checks)
        for task, df in by_task.items()
    )


def amount_leaderboard(amounts_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Rank trials by ascending RMSE over the rows that can be scored."""
    scores_df = (
        _join_amounts_with_test(amounts_df, test_df)
        .groupBy(TRIAL)
        .agg(null_to_zero(F.sum("n_scored")).alias("n_scored"), _rmse().alias("rmse"))
    )
    return with_position(scores_df, snap(col("rmse")).asc_nulls_last())


def fraud_leaderboard(flags_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Rank trials by macro F1, with confusion matrix counts and actual and predicted fraud rates."""
    confusion = _confusion_matrix()
    metrics = {
        **confusion._asdict(),
        "fraud_precision": confusion.precision,
        "fraud_recall": confusion.recall,
        "actual_fraud_pct": confusion.actual_pct,
        "predicted_fraud_pct": confusion.predicted_pct,
        "macro_f1": confusion.macro_f1,
    }
    scores_df = (
        _join_flags_with_test(flags_df, test_df)
        .groupBy(TRIAL)
        .agg(*alias_columns(metrics))
    )
    return with_position(scores_df, snap(col("macro_f1")).desc_nulls_last())


def amount_error_breakdown(amounts_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Compute mean error, RMSE and non-positive prediction counts per trial, category and calendar month."""
    metrics = {
        "n": F.sum("n_scored"),
        "mean_error": F.sum("errors") / F.sum("n_scored"),
        "rmse": _rmse(),
        "n_non_positive": F.sum("n_non_positive"),
    }
    return (
        _join_amounts_with_test(amounts_df, test_df)
        .filter(isnotnull("category") & isnotnull(TIME) & (col("n_scored") > 0))
        .groupBy(TRIAL, "category", month(TIME).alias("trans_month"))
        .agg(*alias_columns(metrics))
    )


def evaluate(
    amounts_df: DataFrame,
    flags_df: DataFrame,
    test_df: DataFrame,
    max_rmse: float = MAX_RMSE,
    min_macro_f1: float = MIN_MACRO_F1,
) -> DataFrame:
    """Report whether each trial's two files are valid and meet their thresholds; invalid files score null."""
    n_test = test_df.count()
    is_valid = _validation_aggregates(n_test)["is_valid"]

    def score_trials(
        joined_df: DataFrame, valid_col: str, metric_col: str, metric: Column
    ) -> DataFrame:
        return joined_df.groupBy(TRIAL).agg(
            is_valid.alias(valid_col), when(is_valid, metric).alias(metric_col)
        )

    rmse_df = score_trials(
        _join_amounts_with_test(amounts_df, test_df), "amounts_valid", "rmse", _rmse()
    )
    f1_df = score_trials(
        _join_flags_with_test(flags_df, test_df),
        "flags_valid",
        "macro_f1",
        _confusion_matrix().macro_f1,
    )
    threshold_checks = {
        "rmse_met": col("rmse") <= max_rmse,
        "f1_met": col("macro_f1") >= min_macro_f1,
    }
    return (
        rmse_df.join(f1_df, TRIAL, "full")
        .fillna(n_test == 0)
        .select(
            TRIAL,
            "amounts_valid",
            "flags_valid",
            "rmse",
            "macro_f1",
            *alias_columns(threshold_checks),
        )
        .fillna(False)
    )


def repair_amount_predictions(amounts_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return each trial's finite predictions as `raw_amt`, alongside the repaired `amt`."""
    predictions_df = amounts_df.select(
        TRIAL, KEY, finite(AMOUNT).alias("raw_amt")
    ).dropna()
    # This join is the last operator in its stage, so adaptive query execution can split skewed keys.
    joined_df = materialize(
        predictions_df.join(test_df.select(KEY, *SIMILARITY_KEYS), KEY)
    )
    repaired_df = repair_estimates(
        joined_df.withColumn(AMOUNT, col("raw_amt")),
        AMOUNT,
        SIMILARITY_KEYS,
        within=[TRIAL],
    )
    return repaired_df.select(TRIAL, KEY, "raw_amt", AMOUNT)


def _join_with_test(
    predictions_df: DataFrame, test_df: DataFrame, aggregates: dict[str, Column]
) -> DataFrame:
    """Compute `n_rows` and `aggregates` per trial and key, then left join the test table; `known` marks matches."""
    per_key_df = predictions_df.groupBy(TRIAL, KEY).agg(
        count("*").alias("n_rows"), *alias_columns(aggregates)
    )
    return per_key_df.join(test_df.withColumn("known", lit(True)), KEY, "left")


def _join_amounts_with_test(amounts_df: DataFrame, test_df: DataFrame) -> DataFrame:
    prediction = finite(AMOUNT)
    aggregates = {
        "n_usable": count(prediction),
        "n_non_positive": count_if(prediction <= 0),
        "mean": avg(prediction),
        "spread": var_pop(prediction),
    }
    bias = col("mean") - finite(AMOUNT)
    n = col("n_usable")
    return _join_with_test(amounts_df, test_df, aggregates).withColumns(
        {
            "n_scored": when(bias.isNotNull(), n),
            "errors": n * bias,
            "squared_errors": n * (bias * bias + col("spread")),
        }
    )


def _join_flags_with_test(flags_df: DataFrame, test_df: DataFrame) -> DataFrame:
    n_pos, n_neg = (count_if(col(LABEL) == label) for label in (1, 0))
    return _join_with_test(
        flags_df, test_df, {"ones": n_pos, "zeros": n_neg, "n_usable": n_pos + n_neg}
    )


def _validation_aggregates(n_test: int) -> dict[str, Column]:
    n_rows = F.sum("n_rows")
    n_matched_keys = count("known")
    n_matched_rows = null_to_zero(F.sum(when(col("known"), col("n_rows"))))
    error_counts = {
        "n_missing": n_test - n_matched_keys,
        "n_unknown": n_rows - n_matched_rows,
        "n_surplus": n_matched_rows - n_matched_keys,
        "n_bad_values": n_rows - F.sum("n_usable"),
    }
    return {
        "n_rows": n_rows,
        **error_counts,
        "is_valid": sum(error_counts.values()) == 0,
    }


def _rmse() -> Column:
    return sqrt(try_divide(F.sum("squared_errors"), F.sum("n_scored")))


def _confusion_matrix() -> Confusion:
    return Confusion.of_counts(col(LABEL), col("ones"), col("zeros"))
