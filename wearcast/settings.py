"""Size limits read from the Spark session config. They affect execution but never results."""

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark config option with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# Minimum rows per slice when splitting a large group.
MIN_SLICE_ROWS = Setting("spark.wearcast.minSliceRows", 1024)

# A lookup table with more rows or bytes than this is shuffled instead of broadcast.
MAX_BROADCAST_ROWS = Setting("spark.wearcast.maxBroadcastRows", 500_000)
MAX_BROADCAST_BYTES = Setting("spark.wearcast.maxBroadcastBytes", 64 * 2**20)

# Maximum rows in a group that a single task may sort in memory.
MAX_GROUP_ROWS = Setting("spark.wearcast.maxGroupRows", 50_000)

# Approximate maximum rows that one task sorts or merges. Spark sizes tasks by compressed bytes,
# which is a poor estimate of the memory that narrow rows need.
MAX_TASK_ROWS = Setting("spark.wearcast.maxTaskRows", 400_000)


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for ``n_rows`` rows: either 1 or a multiple of the core count."""
    min_tasks = math.ceil(n_rows / MAX_TASK_ROWS.get(spark))
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * math.ceil(min_tasks / n_cores) if min_tasks > 1 else 1


def in_memory_limit(spark: SparkSession, n_rows: int, scale: int = 1) -> int:
    """Return the maximum group size that a single task handles for a table of ``n_rows`` rows.

    Except for very small groups, the limit is also capped at the average shuffle partition size.
    ``scale`` raises the limit for operations that store rows more compactly than Spark's own lists.
    """
    max_group_rows = MAX_GROUP_ROWS.get(spark)
    return min(
        scale * max_group_rows,
        max(n_rows // SHUFFLE_PARTITIONS.get(spark), max_group_rows // 10, 1),
    )
