"""Deduplicate late-arriving corrections to readings and rescore the affected predictions."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wearcast.functions.columns import with_leading_true_count
from wearcast.layout import MODEL_INPUTS, Layout
from wearcast.operators.features import slice_series, with_sensor_summary, with_trend
from wearcast.operators.lookups import stage_lookup
from wearcast.operators.scoring import MODEL_ID, PRED, PROBABILITY, Scorer
from wearcast.operators.slicing import SLICE, Slicing
from wearcast.settings import MAX_GROUP_ROWS
from wearcast.sources.staging import stage_with_metrics, stage

# The non-key columns of a stored prediction.
PREDICTION_COLUMNS = (MODEL_ID, *MODEL_INPUTS, PROBABILITY, PRED)

# Input differences within this absolute tolerance are not reported as changes.
INPUT_TOLERANCE = 1e-6


def correction_precedence() -> Column:
    """Return the ordering key for corrections to the same reading; the highest takes precedence."""
    return F.struct("issued_at", "correction_id")


def deduplicate_corrections(corrections: DataFrame, layout: Layout) -> DataFrame:
    """Return the latest correction for each reading, which may be a withdrawal."""
    values = F.struct(*(name for name in corrections.columns if name not in layout.key))
    latest = corrections.groupBy(*layout.key).agg(
        F.max_by(values, correction_precedence()).alias("winner")
    )
    return latest.select(*layout.key, "winner.*")


def find_unapplied_corrections(
    corrections: DataFrame, applied: DataFrame | None, layout: Layout
) -> DataFrame:
    """Return each reading's latest correction, unless ``applied`` already has it or a newer one."""
    latest = deduplicate_corrections(corrections, layout)
    if applied is None:
        return latest
    corrected = applied.filter("correction_id IS NOT NULL")
    corrected = corrected.select(*layout.key, correction_precedence().alias("_applied"))
    return (
        latest.join(corrected, list(layout.key), "left")
        .filter(
            F.col("_applied").isNull() | (correction_precedence() > F.col("_applied"))
        )
        .drop("_applied")
    )


def rescore(
    predictions: DataFrame, corrections: DataFrame, scorer: Scorer
) -> DataFrame:
    """Return the predictions changed by ``corrections``, as ``old`` and ``new`` structs.

    ``old`` is null for an added reading and ``new`` for a removed one. Only corrected readings and
    those whose windows include them are rescored. Raw readings are not needed, because a stored
    prediction holds all the inputs that depend only on its own reading. ``corrections`` must
    supersede any corrections already applied to the predictions.
    """
    layout, key = scorer.layout, scorer.layout.key
    latest = scorer.measure(
        with_sensor_summary(deduplicate_corrections(corrections, layout), layout)
    )
    row_inputs = [name for name in MODEL_INPUTS if name in latest.columns]
    edit = F.struct("withdrawn", *row_inputs).alias("edit")
    edits, n_edits = stage_with_metrics(latest.select(*key, edit))
    stored = predictions.select(*key, F.struct(*PREDICTION_COLUMNS).alias("old"))
    nearby = stage(
        _mark_affected_readings(
            _select_readings_near_edits(stored, edits, n_edits, layout), edits, layout
        )
    )

    is_withdrawn = F.expr("edit.withdrawn <=> true")
    inputs = {
        name: F.expr(f"if(edit IS NULL, old.{name}, edit.{name})")
        for name in row_inputs
    }
    remaining = nearby.filter(~is_withdrawn).withColumns(inputs)
    add_trend = partial(with_trend, settings=layout.features)
    rescored = scorer.predict(
        slice_series(remaining, layout).windowed(remaining, add_trend)
    )
    new = F.struct(*PREDICTION_COLUMNS).alias("new")
    upserts = stage(rescored.filter("reached").select(*key, "old", new))
    deletes = nearby.filter(is_withdrawn).select(*key, "old")
    return upserts.unionByName(deletes, allowMissingColumns=True).filter(
        "NOT old <=> new"
    )


def _select_readings_near_edits(
    stored: DataFrame, edits: DataFrame, n_edits: int, layout: Layout
) -> DataFrame:
    """Return a superset of the stored readings that the edits affect or depend on.

    A small set of edits splits each series into segments, of which only the first and last rows
    are needed. Spark selects those within each task, so the history is scanned but not shuffled.
    If the edits do not fit in one task, every edited series is returned in full.
    """
    if n_edits > MAX_GROUP_ROWS.get(stored.sparkSession):
        edited_series = stage_lookup(
            edits.select(*layout.series).distinct(), layout.series
        )
        return edited_series.attach(stored, "left_semi")
    position = F.col(layout.order)
    lookback = layout.features.reach
    edit_positions = edits.groupBy(*layout.series).agg(
        F.sort_array(F.collect_list(position)).alias("_at")
    )
    df = stage_lookup(edit_positions, layout.series).attach(stored, "inner")
    segments = with_leading_true_count(
        df, "_gap", lambda n: F.get("_at", n - 1) <= position, n_edits
    )

    def take_per_segment(order: Column, limit: int) -> DataFrame:
        row_num = F.row_number().over(
            Window.partitionBy(*layout.series, "_gap").orderBy(order)
        )
        return segments.select(*stored.columns, row_num.alias("_place")).filter(
            F.col("_place") <= limit
        )

    boundary_rows = take_per_segment(position, lookback + 1).union(
        take_per_segment(position.desc(), lookback)
    )
    return stage(boundary_rows.drop("_place"))


def _mark_affected_readings(
    stored: DataFrame, edits: DataFrame, layout: Layout
) -> DataFrame:
    """Return the affected readings, flagged ``reached``, and the earlier rows in their windows."""
    lookback = layout.features.reach

    def add_flags(df: DataFrame, window: WindowSpec) -> DataFrame:
        frames = {
            "reached": window.rowsBetween(-lookback, 0),
            "needed": window.rowsBetween(0, lookback),
        }
        return df.withColumns(
            {name: F.count("edit").over(frame) > 0 for name, frame in frames.items()}
        )

    df = stored.unionByName(edits, allowMissingColumns=True)
    slicing = Slicing.plan(
        df, layout.series, layout.order, before=lookback, after=lookback
    )
    merge_aggs = [
        F.first(name, ignorenulls=True).alias(name) for name in ("old", "edit")
    ]
    return (
        slicing.windowed(df, add_flags, merge=merge_aggs)
        .filter("reached OR needed")
        .drop(SLICE)
    )


def classify_change() -> Column:
    """Classify a ``rescore`` row as 'added', 'removed' or 'rescored'; null if within tolerance."""
    old, new = F.col("old"), F.col("new")
    input_changed = (
        F.coalesce(
            F.abs(old[name] - new[name]) > INPUT_TOLERANCE,
            ~old[name].eqNullSafe(new[name]),
        )
        for name in MODEL_INPUTS
    )
    return (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(reduce(or_, input_changed), "rescored")
    )
