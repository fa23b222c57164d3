"""Evaluate predictions in pandas, independently of the library's own metrics."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from tillwatch.sources.tables import TRAIN, table_path


def read(data_dir: str, name: str) -> pd.DataFrame:
    """Read deduplicated transactions indexed by key, setting infinities and non-binary labels to NaN."""
    pdf = pd.read_parquet(table_path(data_dir, name)).drop_duplicates("trans_num")
    pdf = pdf.assign(is_fraud=pdf.is_fraud.where(pdf.is_fraud.isin([0, 1])))
    return (
        pdf.set_index("trans_num").sort_index().replace([math.inf, -math.inf], math.nan)
    )


def align_predictions(
    predictions: pd.DataFrame, ground_truth: pd.DataFrame
) -> pd.DataFrame:
    """Align predictions with `ground_truth`, asserting exactly one row of finite values per key."""
    aligned = predictions.set_index("trans_num").sort_index()
    assert aligned.index.equals(ground_truth.index)
    assert np.isfinite(aligned).all(axis=None)
    return aligned


def rmse(y_true: pd.Series, y_pred: pd.Series | float) -> float:
    """Compute the root mean squared error, ignoring missing targets."""
    return ((y_true - y_pred) ** 2).mean() ** 0.5


def macro_f1(y_true: pd.Series, y_pred: pd.Series | int) -> float:
    """Compute the mean F1 score of both classes over the labelled rows."""
    labelled = pd.DataFrame({"truth": y_true, "claim": y_pred})[y_true.isin([0, 1])]
    return np.mean(
        [
            2 * (labelled == c).all(axis=1).sum() / (labelled == c).sum().sum()
            for c in (0, 1)
        ]
    )


def assert_amounts_beat_baseline(
    predictions: pd.DataFrame, data_dir: str, table: str
) -> None:
    """Assert that every row has a prediction of at least 1 and RMSE clearly beats the training-mean baseline."""
    ground_truth = read(data_dir, table)
    y_pred = align_predictions(predictions, ground_truth).amt
    assert y_pred.min() >= 1
    assert rmse(ground_truth.amt, y_pred) < 0.9 * rmse(
        ground_truth.amt, read(data_dir, TRAIN).amt.mean()
    )


def assert_labels_beat_baseline(
    predictions: pd.DataFrame, data_dir: str, table: str
) -> None:
    """Assert that every row has a binary prediction and macro F1 clearly beats the all-zero baseline."""
    ground_truth = read(data_dir, table)
    y_pred = align_predictions(predictions, ground_truth).is_fraud
    assert set(y_pred) == {0, 1}
    assert (
        macro_f1(ground_truth.is_fraud, y_pred)
        > macro_f1(ground_truth.is_fraud, 0) + 0.1
    )
