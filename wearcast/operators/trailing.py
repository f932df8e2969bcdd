"""Upper thresholds over a trailing window of days, computed by merging daily sensor sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.layout import Layout
from wearcast.operators.baselines import HIGH_QUANTILE

WINDOW_DAYS = 30

# KLL sketch size parameter (k). At this size the rank error is typically below 0.001, and merging
# adds no further error.
SKETCH_SIZE = 2048


def build_daily_sketches(readings: DataFrame, layout: Layout, day: Column) -> DataFrame:
    """Aggregate deduplicated readings to a count ``n`` and KLL ``sketch`` per day and sensor."""
    summaries = (
        F.struct(
            F.lit(sensor).alias("sensor"),
            F.count(value).alias("n"),
            F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch"),
        )
        for sensor, value in zip(layout.sensors, layout.sensor_values)
    )
    daily_df = readings.groupBy(day.alias("day")).agg(
        F.array(*summaries).alias("sensors")
    )
    return daily_df.select("day", F.inline("sensors"))


def compute_trailing_thresholds(
    sketches: DataFrame, window_days: int = WINDOW_DAYS, fraction: float = HIGH_QUANTILE
) -> DataFrame:
    """Compute each sensor's count and quantile over the window ending on each day with a sketch."""
    window_ends = F.sequence(F.unix_date("day"), F.unix_date("day") + window_days - 1)
    merged_df = (
        sketches.withColumn("_end", F.explode(window_ends))
        .groupBy("sensor", "_end")
        .agg(
            F.max("day").alias("day"),
            F.sum("n").alias("n"),
            F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
        )
        .filter(F.unix_date("day") == F.col("_end"))
    )
    quantile = F.kll_sketch_get_quantile_double("sketch", F.lit(fraction))
    return merged_df.select(
        "sensor", "day", "n", F.when(F.col("n") > 0, quantile).alias("threshold")
    )
