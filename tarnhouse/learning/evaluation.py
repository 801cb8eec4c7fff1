"""Shared helpers for cross-validation folds and evaluation metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.runtime import materialize_with_metrics

NUM_FOLDS = 4


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions and their evaluation metrics, computed on the labelled rows."""

    predictions: DataFrame
    quality: dict[str, float | None]


def assign_fold(key_col: str) -> Column:
    """Assign a deterministic ``fold`` by key hash, independent of labels and partitioning."""
    return F.expr(f"int(pmod(xxhash64({key_col}), {NUM_FOLDS})) AS fold")


def score_accuracy(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> EvaluationResult:
    """Materialize the predictions and compute accuracy on the labelled rows in the same pass."""
    return EvaluationResult(
        *materialize_with_metrics(
            predictions,
            labelled=f"count({label_col})",
            accuracy=f"try_divide(count_if({label_col} = {prediction_col}), count({label_col}))",
        )
    )
