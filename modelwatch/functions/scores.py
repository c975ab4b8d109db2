"""Expressions for class predictions, confusion matrix counts and classification metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from modelwatch.columns import LABEL, PREDICTION
from modelwatch.functions.values import ratio_or_zero

# (label, prediction) for each confusion matrix cell; fraud is the positive class.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def settled(probability: Column) -> Column:
    """Round a probability to nine decimals so the summation order of trees cannot change a prediction."""
    return F.round(probability, 9)


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability exceeds 0.5, otherwise 0. Null input returns null."""
    return (probability > 0.5).cast("int")


def confusion_counts(
    prediction_col: str = PREDICTION, prefix: str = ""
) -> list[Column]:
    """Build ``tp``, ``fp``, ``fn`` and ``tn`` count aggregates, ignoring null or non-binary values."""
    return [
        count_if((col(LABEL) == actual) & (col(prediction_col) == predicted)).alias(
            prefix + name
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def confusion_total(prefix: str = "") -> Column:
    tp, fp, fn, tn = _confusion_columns(prefix)
    return tp + fp + fn + tn


def class_metrics(pos_label: int, prefix: str = "") -> dict[str, Column]:
    """Compute precision, recall and F1 for one class. A metric is 0 if its denominator is zero."""
    tp, fp, fn, tn = _confusion_columns(prefix)
    class_tp, class_fp, class_fn = (tp, fp, fn) if pos_label == 1 else (tn, fn, fp)
    return {
        "precision": ratio_or_zero(class_tp, class_tp + class_fp),
        "recall": ratio_or_zero(class_tp, class_tp + class_fn),
        "f1_score": ratio_or_zero(2 * class_tp, 2 * class_tp + class_fp + class_fn),
    }


def class_support(pos_label: int) -> Column:
    """Return the number of rows whose true label is the given class."""
    tp, fp, fn, tn = _confusion_columns()
    return tp + fn if pos_label == 1 else tn + fp


def core_metrics(prefix: str = "") -> dict[str, Column]:
    """Compute overall accuracy, plus precision, recall and F1 for the fraud class."""
    tp, _, _, tn = _confusion_columns(prefix)
    return {
        "accuracy": ratio_or_zero(tp + tn, confusion_total(prefix)),
        **class_metrics(1, prefix),
    }


def _confusion_columns(prefix: str = "") -> list[Column]:
    return [col(prefix + name) for name in CONFUSION_CELLS]
