"""Sequential, in-memory reference implementations of features, model fitting and grid search."""

import math
from itertools import product

import numpy as np
import pandas as pd

from tests.support.compare import run_reference_sql, to_pandas
from wearcast.layout import MODEL_INPUTS, SENSORS

PRESETS = ["preset_1", "preset_2"]


def load_history(data_dir: str) -> pd.DataFrame:
    """Return deduplicated readings with their labels and rolling features, sorted by key."""
    return to_pandas(run_reference_sql("reading_history", data_dir), "asset_id", "seq")


def examples(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the standardised features and the labels of all usable readings, sorted by key."""
    df = to_pandas(run_reference_sql("model_inputs", data_dir), "asset_id", "seq")
    features = df[list(MODEL_INPUTS)].to_numpy()
    return standardise(features, features), df["label"].to_numpy()


def inputs(df: pd.DataFrame, train_df: pd.DataFrame) -> np.ndarray:
    """Build the feature matrix for ``df`` using baselines computed from ``train_df``."""
    sensor_sum = df["sum_of_variables"]
    sensors = list(SENSORS)
    global_median = train_df["sum_of_variables"].median()
    medians = train_df.groupby(PRESETS)["sum_of_variables"].median().to_dict()
    regime_median = [
        medians.get(key, global_median) for key in zip(df["preset_1"], df["preset_2"])
    ]
    columns = [
        sensor_sum,
        df["sum_of_variables_ma"].fillna(-1),
        (df[sensors] >= train_df[sensors].quantile(0.85)).sum(axis=1),
        df["max_value_among_feat"],
        df["sum_of_variables_std"].fillna(-1),
        sensor_sum - regime_median,
        sensor_sum - global_median,
    ]
    return np.column_stack(columns)


def standardise(x: np.ndarray, x_train: np.ndarray) -> np.ndarray:
    return (x - x_train.mean(axis=0)) / np.where(
        np.ptp(x_train, axis=0), x_train.std(axis=0), 1
    )


def fit(
    x, y, c=1.0, weights=(0.25, 0.75), penalize_intercept=False, centre=0.0
) -> np.ndarray:
    """Fit a logistic regression by damped iteratively reweighted least squares to convergence."""
    design = np.column_stack([np.ones(len(x)), x])
    sample_weight = c * np.where(y == 1, weights[1], weights[0])
    ridge = np.diag([float(penalize_intercept)] + [1.0] * x.shape[1])
    coefficients = np.zeros(design.shape[1])
    for _ in range(2000):
        probs = probability(design @ coefficients)
        gradient = design.T @ (sample_weight * (probs - y)) + ridge @ (
            coefficients - centre
        )
        hessian = design.T * (sample_weight * probs * (1 - probs)) @ design + ridge
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            return coefficients
    raise AssertionError("The plain solver did not converge")


def log_odds(coefficients: np.ndarray, x: np.ndarray) -> np.ndarray:
    return coefficients[0] + (x * coefficients[1:]).sum(axis=1)


def probability(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def log_loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.logaddexp(0, np.where(y == 1, -logits, logits)).mean())


def auc(scores: np.ndarray, y: np.ndarray) -> float | None:
    score_diffs = np.subtract.outer(scores[y == 1], scores[y == 0])
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


def f1(y_pred: np.ndarray, y: np.ndarray) -> float | None:
    true_positives = (y_pred & (y == 1)).sum()
    return (
        float(2 * true_positives / (y_pred.sum() + y.sum())) if true_positives else None
    )


def first_fold_mask(y: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(y), dtype=bool)
    for label in (0, 1):
        indices = np.flatnonzero(y == label)
        mask[indices[: math.ceil(len(indices) / 2)]] = True
    return mask


def predict(x, y, x_test, c, weights, penalize_intercept) -> np.ndarray:
    if weights[0] == 0 and not penalize_intercept:
        return np.ones(len(x_test), dtype=bool)
    return log_odds(fit(x, y, c, weights, penalize_intercept), x_test) > 0


def two_fold_accuracy(x, y, *params) -> float:
    fold_masks = first_fold_mask(y), ~first_fold_mask(y)
    accuracies = [
        (predict(x[train], y[train], x[~train], *params) == y[~train]).mean()
        for train in fold_masks
    ]
    return round(float(np.mean(accuracies)), 12)


def search(x: np.ndarray, y: np.ndarray) -> list[float]:
    """Return the nested two-fold cross-validation F1 score for each of the 24 candidates."""
    scores = []
    for grid_size, weight_0, penalize_intercept in product(
        (1, 10, 100), (0, 0.25, 0.5, 0.75), (True, False)
    ):
        params, fold_scores = ((weight_0, 1 - weight_0), penalize_intercept), []
        for train in (first_fold_mask(y), ~first_fold_mask(y)):
            grid = np.logspace(-4, 4, grid_size)
            best_c = grid[
                np.argmax(
                    [two_fold_accuracy(x[train], y[train], c, *params) for c in grid]
                )
            ]
            fold_scores.append(
                f1(predict(x[train], y[train], x[~train], best_c, *params), y[~train])
                or 0
            )
        scores.append(float(np.mean(fold_scores)))
    return scores
