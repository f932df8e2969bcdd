"""Test that readings are deduplicated in partitions of bounded size."""

from pyspark.sql import functions as F

from tests.support import tables
from wearcast.plans.inputs import load_distinct_readings
from wearcast.settings import MAX_TASK_ROWS


def test_deduplication_bounds_partition_size(spark, limits, tmp_path):
    limits({MAX_TASK_ROWS: 100})
    rows = [tables.make_reading(1, seq) for seq in range(800)]
    readings = load_distinct_readings(
        spark, tables.write(tmp_path, readings=rows + rows[:9])
    )
    actual = readings.select("seq", F.spark_partition_id().alias("task")).toPandas()

    assert sorted(actual["seq"]) == list(range(800))
    assert actual["task"].value_counts().max() <= 200
