"""Probabilities, predictions and metrics for binary classification. Class 1 is positive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_THRESHOLD = 0.5

# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def logit(probability: Column) -> Column:
    """Convert a probability strictly between 0 and 1 to log-odds."""
    return F.log(probability / (1.0 - probability))


def predict_label(probability: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1 if the probability is strictly above the threshold, else 0. Nulls propagate."""
    return (probability > threshold).cast("int")


def logistic_loss(log_odds: Column, label: Column) -> Column:
    """Compute the negative log-likelihood of the label without overflow."""
    negative_margin = F.when(label == 1, -log_odds).otherwise(log_odds)
    return F.greatest(negative_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))


def confusion_counts(label: Column, pred: Column) -> list[Column]:
    """Return ``tn``, ``fp``, ``fn`` and ``tp`` aggregates, ignoring null labels and predictions."""
    return [
        F.count_if((label == actual) & (pred == predicted)).alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def rates(*names: str) -> list[Column]:
    """Compute the named metrics from columns ``tn``, ``fp``, ``fn`` and ``tp``; null if undefined.

    Supported metrics are precision, recall, fpr (false positive rate), accuracy and f1.
    """
    tn, fp, fn, tp = (F.col(cell) for cell in CONFUSION_CELLS)
    metrics = {
        "precision": F.try_divide(tp, tp + fp),
        "recall": F.try_divide(tp, tp + fn),
        "fpr": F.try_divide(fp, fp + tn),
        "accuracy": F.try_divide(tp + tn, tn + fp + fn + tp),
        "f1": F.when(tp > 0, 2 * tp / (2 * tp + fp + fn)),
    }
    return [metrics[name].alias(name) for name in names]
