"""Cached training examples are passed to tasks and Python workers in batches of bounded size."""

import tracemalloc

import numpy as np
import pyarrow as pa

from wearcast.operators import block_tasks
from wearcast.operators.logistic import TrainingSet
from wearcast.settings import Setting
from wearcast.sources.staging import stage


def test_large_staged_file_is_cached_in_multiple_partitions(spark, limits):
    limits({Setting("spark.sql.files.minPartitionNum", 0): 1})
    feature_exprs = (f"rand({i}) AS x{i}" for i in range(16))
    df = stage(spark.range(0, 400_000, 1, 1).selectExpr("id % 2 AS y", *feature_exprs))

    with TrainingSet(df, ["x0"], "y") as training_set:
        assert training_set.class_sizes().sum() == 400_000
        assert np.count_nonzero(training_set._blocks.rdd.glom().map(len).collect()) > 1
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_block_scan_limits_arrow_batch_size(spark, limits):
    max_batch_bytes = Setting("spark.sql.execution.arrow.maxBytesPerBatch", 0)
    limits({max_batch_bytes: 64 << 20})
    df = spark.range(0, 600_000, 1, 1).selectExpr("id % 2 AS y", "sin(id) AS x")

    def measure_max_batch_size(batches):
        yield pa.record_batch(
            {"cell": [0], "value": [float(max(b.nbytes for b in batches))]}
        )

    with TrainingSet(df, ["x"], "y") as training_set:
        assert 0 < training_set._add_up(measure_max_batch_size, (1, 1))[0, 0] < 3 << 20
    assert max_batch_bytes.get(spark) == 64 << 20


def test_blocks_are_packed_and_unpacked_without_extra_copies():
    row_ids = np.arange(50_000, dtype=np.int32)
    features = {f"x{i}": row_ids / (i + 1) for i in range(7)}
    batch = pa.record_batch({"part": 0 * row_ids, "label": row_ids % 2, **features})
    list(block_tasks.pack([batch[:2]]))

    tracemalloc.start()
    blocks = list(block_tasks._unpack_blocks(block_tasks.pack([batch]), {0}))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()

    expected = np.column_stack([np.ones(len(row_ids)), *features.values()])
    assert [label for _, label, _ in blocks] == [0, 1]
    assert all(np.array_equal(block, expected[label::2]) for _, label, block in blocks)
    assert peak_bytes < 1.6 * expected.nbytes
