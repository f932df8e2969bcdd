"""Imputation of missing sensor values by forward-filling each machine's series."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.functions.rowwise import count_non_null
from wearcast.layout import Layout
from wearcast.operators.features import unpivot_sensors
from wearcast.operators.quantiles import exact_quantiles
from wearcast.operators.slicing import SLICE, Slicing, max_aggregate
from wearcast.sources.staging import stage_partitioned

AFTER_GAP, NEAR_GAP = "_after_gap", "_near_gap"


def mark_near_gaps(
    rows: DataFrame, layout: Layout, slicing: Slicing, max_offset: int
) -> DataFrame:
    """Flag the sliced, deduplicated readings for which imputation may be relevant.

    ``AFTER_GAP``: the reading or one of the ``max_offset`` preceding it may have a missing value.
    ``NEAR_GAP``: those readings, plus the ``max_offset`` readings preceding each of them.
    """
    has_previous_slice = F.col(SLICE) > 0

    def has_gap(offset_fn: Callable[[str, int], Column]) -> Column:
        gaps = (
            offset_fn("_gap", i).over(slicing.window) for i in range(1, max_offset + 1)
        )
        # Rows beyond a slice boundary are unknown, so treat them as gaps.
        return reduce(
            or_, (F.coalesce(gap, has_previous_slice) for gap in gaps), F.col("_gap")
        )

    return (
        rows.withColumn("_gap", reduce(or_, map(F.isnull, layout.sensor_values)))
        .withColumns({AFTER_GAP: has_gap(F.lag), "_before_gap": has_gap(F.lead)})
        .withColumn(NEAR_GAP, F.col(AFTER_GAP) | F.col("_before_gap"))
        .drop("_gap", "_before_gap")
    )


def fill_gaps(
    rows: DataFrame,
    layout: Layout,
    slicing: Slicing,
    source: DataFrame | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Impute missing sensor values in sliced, deduplicated readings.

    Values are forward-filled within each series with unbounded look-back, falling back to the
    sensor's exact median over all rows. ``n_carried`` and ``n_from_median`` count the values filled
    by each method. See ``Slicing.running`` for ``source``. The staged rows are partitioned by the
    ``partition_by`` columns.
    """
    values = layout.sensor_values
    entries = (
        F.when(v.isNotNull(), F.struct(layout.order, v.alias("value"))) for v in values
    )
    latest = {f"_latest_{i}": max_aggregate(entry) for i, entry in enumerate(entries)}
    fill_df = slicing.running(rows, latest, source=source, backward=True)
    fills = {
        name: F.when(v.isNull(), F.col(name)["value"])
        for name, v in zip(latest, values)
    }
    fill_df = stage_partitioned(fill_df.withColumns(fills).drop(SLICE), partition_by)

    quantiles = exact_quantiles(
        unpivot_sensors(fill_df, layout), ["place"], "value", {"median": 0.5}
    )
    medians = dict(quantiles.select("place", "median").collect())
    ffilled = [F.coalesce(v, name) for name, v in zip(latest, values)]
    imputed = [F.coalesce(v, F.lit(medians.get(i))) for i, v in enumerate(ffilled)]
    counts = {
        "n_carried": (count_non_null(ffilled) - count_non_null(values)).cast("int"),
        "n_from_median": (count_non_null(imputed) - count_non_null(ffilled)).cast(
            "int"
        ),
    }
    return fill_df.withColumns(dict(zip(layout.sensors, imputed)) | counts).drop(
        *latest
    )
