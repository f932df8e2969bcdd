"""Exact evaluation metrics for scored examples, for any number of classifiers at once.

Functions take rows with a ``probability`` in [0, 1] and a ``target`` of 0 or 1, plus the grouping
columns ``by`` that identify each classifier or segment. Functions that sort by score scan their
input more than once.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wearcast.functions.columns import count_leading_true
from wearcast.functions.metrics import (
    CONFUSION_CELLS,
    confusion_counts,
    predict_label,
    rates,
)
from wearcast.operators.lookups import stage_lookup
from wearcast.operators.scoring import PROBABILITY
from wearcast.operators.slicing import SLICE, Slicing, total

TARGET = "target"
CLASS_SIZES = ("n_positive", "n_negative")
HISTOGRAM_BINS = 25

_WEIGHT = "_weight"


class ClassLabels(NamedTuple):
    """Display names for class 1 and class 0 in reports."""

    positive: str = "Positives"
    negative: str = "Negatives"

    def of(self, target: int) -> str:
        return self.positive if target else self.negative


DEFAULT_CLASS_LABELS = ClassLabels()


def count_outcomes(
    scored: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``tn``, ``fp``, ``fn`` and ``tp`` at the decision threshold, plus ``aggregates``."""
    counts = confusion_counts(F.col(TARGET), predict_label(F.col(PROBABILITY)))
    return scored.groupBy(*by).agg(*counts, *aggregates)


def label_outcomes(
    counts: DataFrame,
    by: Sequence[str],
    class_labels: ClassLabels = DEFAULT_CLASS_LABELS,
) -> DataFrame:
    """Unpivot each group's confusion counts into four labelled rows."""
    cells = (
        F.struct(
            F.lit(actual).alias(TARGET),
            F.lit(predicted).alias("pred"),
            F.lit(f"{actual == predicted} {class_labels.of(predicted)}").alias("cell"),
            F.col(name).alias("n"),
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return counts.select(*by, F.inline(F.array(*cells)))


def summarise_scores(
    scored: DataFrame, by: Sequence[str], extra_sums: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute ``n``, class counts, confusion counts, ``auc`` and ``extra_sums`` for each group.

    ROC AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with
    ties counting half. Pairs are never materialised: concordant pairs are counted within each score
    slice, and cross-slice pairs are derived from the slices' class counts.
    """
    extra_sums = extra_sums or {}
    slicing = Slicing.plan(scored, by, PROBABILITY)
    df = slicing.assign(scored.withColumns(extra_sums))
    if slicing.crowded:
        df = slicing.tally(_with_class_sizes(df), *_sums(*CLASS_SIZES, *extra_sums))
    else:
        df = _with_class_sizes(slicing.deal(df))

    # A pair contributes +1 if the positive scores higher, -1 if the negative does, and 0 for a tie.
    def net_concordance(window: WindowSpec) -> Column:
        # Casting inside the sums would add a column to every row in the sort.
        cum_positives, cum_negatives = (
            F.sum(name).over(window) for name in CLASS_SIZES
        )
        return positives * cum_negatives - negatives * cum_positives

    positives, negatives = (F.col(name).cast("double") for name in CLASS_SIZES)
    pred = predict_label(F.col(PROBABILITY))
    outcomes = {"tp": F.col("n_positive") * pred, "fp": F.col("n_negative") * pred}
    totals = _sums(*CLASS_SIZES, *outcomes, "_balance", *extra_sums)
    cross_slice_concordance = net_concordance(slicing.across_slices.orderBy(SLICE))
    group_totals = (
        df.withColumn("_balance", net_concordance(slicing.window))
        .withColumns(outcomes)
        .groupBy(*by, SLICE)
        .agg(*totals)
        .withColumn("_balance", F.col("_balance") + cross_slice_concordance)
        .groupBy(*by)
        .agg(*totals)
    )
    return group_totals.withColumns(
        {
            "n": F.expr("n_positive + n_negative"),
            "tn": F.expr("n_negative - fp"),
            "fn": F.expr("n_positive - tp"),
            "auc": (1 + F.try_divide("_balance", positives * negatives)) / 2,
        }
    ).drop("_balance")


def score_steps(
    scored: DataFrame, by: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Return the class counts for each distinct score, and the ``tp`` and ``fp`` at or above it."""

    def mark_corners(scores: DataFrame, window: WindowSpec) -> DataFrame:
        step = F.struct(*CLASS_SIZES)
        return scores.withColumn("_corner", ~F.lag(step).over(window).eqNullSafe(step))

    df = _with_class_sizes(scored)
    slicing = Slicing.plan(scored, by, PROBABILITY, before=1, n_rows=n_rows)
    return _with_cumulative_counts(
        slicing.windowed(df, mark_corners, merge=_sums(*CLASS_SIZES)), slicing, df
    )


def summarise_steps(steps: DataFrame) -> DataFrame:
    """Aggregate one group's ``score_steps`` into a row of ``n``, confusion counts and ``auc``."""
    pred = predict_label(F.col(PROBABILITY))
    sizes = (F.col("n_negative"), F.col("n_positive"))
    counts = (
        F.coalesce(F.sum(F.when(pred == predicted, sizes[actual])), F.lit(0)).alias(
            cell
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    trapezoid_area = F.sum(F.expr("n_negative * (tp - n_positive / 2)"))
    auc = F.try_divide(
        trapezoid_area, F.sum("n_positive").cast("double") * F.sum("n_negative")
    )
    return steps.agg(*counts, auc.alias("auc")).withColumn(
        "n", F.expr("tn + fp + fn + tp")
    )


def weighted_scores(steps: DataFrame) -> DataFrame:
    """Unpivot ``score_steps`` to one row per score and class, weighted by its example count."""
    classes = F.expr(f"stack(2, 1, n_positive, 0, n_negative) AS ({TARGET}, {_WEIGHT})")
    return steps.select(PROBABILITY, classes).filter(F.col(_WEIGHT) > 0)


def roc_points(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build the ROC curve from ``score_steps``: the origin plus one point per distinct score.

    An intermediate point is dropped if the steps before and after it are identical.
    """
    is_max_score = F.expr("tp = n_positive AND fp = n_negative")
    point = F.struct("fp", "tp", F.col(PROBABILITY).alias("threshold"))
    origin = F.expr(
        "named_struct('fp', 0L, 'tp', 0L, 'threshold', CAST(NULL AS double))"
    )
    with_origin = F.when(is_max_score, F.array(origin, point)).otherwise(F.array(point))
    return (
        steps.filter(F.col("_corner") | is_max_score)
        .select(*by, "_positives", "_negatives", F.inline(with_origin))
        .withColumns(
            {
                "fpr": F.try_divide("fp", "_negatives"),
                "tpr": F.try_divide("tp", "_positives"),
            }
        )
        .drop("_positives", "_negatives")
    )


def precision_recall_points(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision and recall at each positive's score, and average precision per group."""
    df = _with_class_sizes(scored)
    slicing = Slicing.plan(scored, by, PROBABILITY)
    scores = slicing.tally(slicing.assign(df), *_sums(*CLASS_SIZES))
    points = (
        _with_cumulative_counts(scores, slicing, df)
        .filter("n_positive > 0")
        .select(
            "*",
            *rates("precision"),
            (F.col("tp") / F.col("_positives")).alias("recall"),
        )
    )
    area = F.expr("precision * n_positive / _positives")
    return slicing.running(points, overall={"average_precision": total(area)}).select(
        *by,
        "tp",
        "fp",
        F.col(PROBABILITY).alias("threshold"),
        "precision",
        "recall",
        "average_precision",
    )


def score_densities(
    scored: DataFrame, by: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a score density histogram per true class, with equal-width bins over its own range.

    Empty bins are included and the last bin includes its upper edge. A zero-width range is padded
    by 0.5 on each side.
    """
    keys = [*by, TARGET]
    min_score = F.min(PROBABILITY)
    max_score = F.max(PROBABILITY)
    padding = F.when(min_score == max_score, 0.5).otherwise(0.0)
    ranges = scored.groupBy(*keys).agg(
        (min_score - padding).alias("_low"), (max_score + padding).alias("_high")
    )
    width = (F.col("_high") - F.col("_low")) / bins

    def bin_edge(index: Column) -> Column:
        return F.when(index == bins, F.col("_high")).otherwise(
            F.col("_low") + index * width
        )

    # Compare with the edges directly so that boundary scores agree with the reported bin edges.
    bin_index = count_leading_true(
        lambda index: bin_edge(index) <= F.col(PROBABILITY), bins - 1
    )
    with_ranges = stage_lookup(ranges, keys).attach(scored)
    counts = _count_in_bins(with_ranges, [*keys, "_low", "_high"], bin_index, bins)
    count = F.col("n_positive") + F.col("n_negative")
    return counts.select(
        *keys,
        "bin",
        bin_edge(F.col("bin")).alias("bin_low"),
        bin_edge(F.col("bin") + 1).alias("bin_high"),
        count.alias("n"),
        F.try_divide(count, F.sum(count).over(Window.partitionBy(*keys)) * width).alias(
            "density"
        ),
    )


def sweep_thresholds(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and F1 at each whole-percent threshold.

    ``best`` flags the lowest threshold that maximises F1.
    """
    score = F.col(PROBABILITY)
    nearest_percent = F.rint(score * 100)
    thresholds_exceeded = nearest_percent.cast("int") + (
        score > nearest_percent / 100
    ).cast("int")
    counts = _count_in_bins(scored, by, thresholds_exceeded, 101)

    window = Window.partitionBy(*by)
    tn, fn = (
        F.sum(name).over(window.orderBy("bin")) for name in ("n_negative", "n_positive")
    )
    metrics = counts.select(
        *by,
        F.col("bin").alias("cut_percent"),
        tn.alias("tn"),
        (F.sum("n_negative").over(window) - tn).alias("fp"),
        fn.alias("fn"),
        (F.sum("n_positive").over(window) - fn).alias("tp"),
    ).select("*", *rates("f1"))
    f1_rank = F.row_number().over(
        window.orderBy(F.desc_nulls_last("f1"), "cut_percent")
    )
    return metrics.withColumn("best", (f1_rank == 1) & F.col("f1").isNotNull())


def calibration_bands(
    scored: DataFrame, by: Sequence[str], bands: int = 10
) -> DataFrame:
    """Compute the mean score, observed failure rate and Brier score per equal-width score band."""
    score, target = F.col(PROBABILITY), F.col(TARGET)
    band = F.least(F.floor(score * bands), F.lit(bands - 1)).cast("int")
    return scored.groupBy(*by, band.alias("band")).agg(
        F.count("*").alias("n"),
        F.avg(score).alias("mean_score"),
        F.avg(target).alias("failure_rate"),
        F.avg(F.pow(score - target, 2)).alias("brier"),
    )


def _with_class_sizes(scored: DataFrame) -> DataFrame:
    """Add per-row class counts for aggregation, using the row's weight or 1 if unweighted."""
    target = F.col(TARGET).cast("bigint")
    weight = F.col(_WEIGHT) if _WEIGHT in scored.columns else 1
    return scored.withColumns(
        dict(zip(CLASS_SIZES, (target * weight, (1 - target) * weight)))
    )


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _with_cumulative_counts(
    scores: DataFrame, slicing: Slicing, source: DataFrame
) -> DataFrame:
    """Add the cumulative class counts at or above each distinct score, and the group totals."""
    positives = total(F.col("n_positive"))
    negatives = total(F.col("n_negative"))
    return slicing.running(
        scores,
        onward={"tp": positives, "fp": negatives},
        overall={"_positives": positives, "_negatives": negatives},
        source=source,
    )


def _count_in_bins(
    scored: DataFrame, by: Sequence[str], bin_index: Column, bins: int
) -> DataFrame:
    """Return the class counts per group and bin, including empty bins."""
    binned = (
        _with_class_sizes(scored)
        .groupBy(*by, bin_index.alias("bin"))
        .agg(*_sums(*CLASS_SIZES))
    )
    counts_by_bin = F.map_from_entries(
        F.collect_list(F.struct("bin", F.struct(*CLASS_SIZES)))
    )
    counts = F.col("_by_bin")[F.col("bin")]
    return (
        binned.groupBy(*by)
        .agg(counts_by_bin.alias("_by_bin"))
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .select(
            *by,
            "bin",
            *(F.ifnull(counts[name], F.lit(0)).alias(name) for name in CLASS_SIZES),
        )
    )
