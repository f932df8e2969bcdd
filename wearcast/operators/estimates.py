"""Approximate evaluation metrics with known error bounds."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.functions.columns import count_leading_true, typed_literal
from wearcast.functions.metrics import rates
from wearcast.operators.evaluation import TARGET
from wearcast.operators.quantiles import SKETCH_ACCURACY
from wearcast.operators.scoring import PROBABILITY

# Number of evenly spaced score quantiles per class. For any score distribution, the error in a
# class proportion is at most 1 / (2 * SUMMARY_POINTS) + 1 / SKETCH_ACCURACY, which is 0.0006.
SUMMARY_POINTS = 1000

# Below this confusion matrix cell count, the bootstrap is too discrete for a reliable interval.
MIN_CELL_FOR_INTERVAL = 20


def summarise_classes(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the count ``n`` and score quantiles ``points`` per group and class in one pass."""
    fractions = [(i + 0.5) / SUMMARY_POINTS for i in range(SUMMARY_POINTS)]
    quantiles = F.percentile_approx(
        PROBABILITY, typed_literal(fractions, "array<double>"), SKETCH_ACCURACY
    )
    return scored.groupBy(*by, TARGET).agg(
        F.count("*").alias("n"), quantiles.alias("points")
    )


def estimate_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the exact class counts and an estimate of ROC AUC accurate to within 0.0012."""
    negatives = F.col("_negatives")

    def count_concordant(score: Column) -> Column:
        n_below = count_leading_true(
            lambda n: F.get(negatives, n - 1) < score, SUMMARY_POINTS
        )
        return (n_below + _count_at_or_below(negatives, score)) / 2

    n_concordant = F.aggregate(
        "_positives", F.lit(0.0), lambda acc, x: acc + count_concordant(x)
    )
    auc = F.when(negatives.isNotNull(), n_concordant / SUMMARY_POINTS**2)
    return _pivot_class_summaries(scored, by).select(
        *by, "n_positive", "n_negative", auc.alias("auc")
    )


def estimate_roc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate the ROC curve for plotting, as the maximum TPR at each whole-percent FPR.

    Both rates are within 0.0006 of the exact curve. Groups missing either class are omitted.
    """
    max_fp = (F.col("fpr_percent") * SUMMARY_POINTS / 100).cast("int")
    threshold = F.get("_negatives", SUMMARY_POINTS - 1 - max_fp)
    tp = SUMMARY_POINTS - _count_at_or_below(F.col("_positives"), threshold)
    return (
        _pivot_class_summaries(scored, by)
        .filter("n_positive > 0 AND n_negative > 0")
        .withColumn("fpr_percent", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .select(*by, "fpr_percent", (tp / SUMMARY_POINTS).alias("tpr"))
    )


def compute_bootstrap_intervals(
    counts: DataFrame, by: Sequence[str], level: float = 0.95
) -> DataFrame:
    """Compute precision, recall and F1 with bootstrap percentile intervals from confusion counts.

    Resampling the examples only redraws the four counts, and each metric increases monotonically
    with the proportion of true positives in a subset of the cells. That proportion is binomial, so
    its percentiles are computed analytically, without resampling or another pass over the data.
    """
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    z = NormalDist().inv_cdf((1 + level) / 2)
    has_min_count = F.least(tp, fp, fn) >= MIN_CELL_FOR_INTERVAL
    metric_specs = {
        "precision": (tp + fp, lambda p: p),
        "recall": (tp + fn, lambda p: p),
        "f1": (tp + fp + fn, lambda p: 2 - 2 / (1 + p)),
    }
    metrics = (
        F.struct(
            F.lit(name).alias("metric"),
            F.col(name).alias("value"),
            F.when(
                has_min_count, to_metric(_binomial_percentile(tp, trials, -z))
            ).alias("low"),
            F.when(has_min_count, to_metric(_binomial_percentile(tp, trials, z))).alias(
                "high"
            ),
        )
        for name, (trials, to_metric) in metric_specs.items()
    )
    return counts.select("*", *rates(*metric_specs)).select(
        *by, F.inline(F.array(*metrics))
    )


def _binomial_percentile(successes: Column, trials: Column, z: float) -> Column:
    """Approximate a binomial proportion's percentile, with a Cornish-Fisher skewness correction."""
    p = successes / trials
    std_error = F.sqrt(p * (1 - p) / trials)
    return p + z * std_error + (z * z - 1) * (1 - 2 * p) / (6 * trials)


def _pivot_class_summaries(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    def get_class_value(label: int, name: str) -> Column:
        return F.first(F.when(F.col(TARGET) == label, F.col(name)), ignorenulls=True)

    return (
        summarise_classes(scored, by)
        .groupBy(*by)
        .agg(
            F.coalesce(get_class_value(1, "n"), F.lit(0)).alias("n_positive"),
            F.coalesce(get_class_value(0, "n"), F.lit(0)).alias("n_negative"),
            get_class_value(1, "points").alias("_positives"),
            get_class_value(0, "points").alias("_negatives"),
        )
    )


def _count_at_or_below(quantiles: Column, score: Column) -> Column:
    return count_leading_true(
        lambda n: F.get(quantiles, n - 1) <= score, SUMMARY_POINTS
    )
