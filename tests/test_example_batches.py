"""Test that training examples are batched for Python without per-row byte size checks."""

from wearcast.operators.logistic import TrainingSet
from wearcast.settings import Setting


def test_arrow_batches_are_limited_by_row_count(spark, limits):
    max_batch_bytes = Setting("spark.sql.execution.arrow.maxBytesPerBatch", 0)
    limits(
        {
            max_batch_bytes: 1000,
            Setting("spark.sql.execution.arrow.maxRecordsPerBatch", 0): 0,
        }
    )
    df = spark.range(0, 25_000, 1, 1).selectExpr("0 AS y", "sin(id) AS x")

    with TrainingSet(df, ["x"], "y") as training_set:
        assert [block.n_rows for block in training_set._blocks.collect()] == [
            10_000,
            10_000,
            5000,
        ]
    assert max_batch_bytes.get(spark) == 1000
