"""Selection of the neighbouring readings needed as context when processing part of a series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.layout import Layout
from wearcast.operators.lookups import stage_lookup

# Recency rank of a reading within its series; 1 is the latest.
AGE = "_age"


def last_readings(rows: DataFrame, layout: Layout, count: int) -> DataFrame:
    """Return the latest ``count`` readings per series, with ``AGE``. Expects deduplicated rows.

    Spark also applies the window group limit before the shuffle, so long series stay cheap.
    """
    rank = F.row_number().over(
        Window.partitionBy(*layout.series).orderBy(F.desc(layout.order))
    )
    return rows.withColumn(AGE, rank).filter(F.col(AGE) <= count)


def select_surrounding_history(
    history: DataFrame, targets: DataFrame, layout: Layout, reach: int
) -> DataFrame:
    """Return each series' history from its first to its last target reading, plus padding.

    The keys are scanned ``reach`` times, each extending the range by one reading on both sides.
    """
    order_col = F.col(layout.order)
    first = F.col("_first")
    last = F.col("_last")

    def join_bounds(bounds: DataFrame) -> DataFrame:
        return stage_lookup(bounds, layout.series).attach(history, "inner")

    initial_bounds = F.min(order_col).alias("_first"), F.max(order_col).alias("_last")
    rows = join_bounds(targets.groupBy(*layout.series).agg(*initial_bounds))
    expanded_bounds = (
        F.coalesce(F.max(F.when(order_col < first, order_col)), F.first(first)).alias(
            "_first"
        ),
        F.coalesce(F.min(F.when(order_col > last, order_col)), F.first(last)).alias(
            "_last"
        ),
    )
    for _ in range(reach):
        rows = join_bounds(rows.groupBy(*layout.series).agg(*expanded_bounds))
    return rows.filter(order_col.between(first, last)).drop("_first", "_last")
