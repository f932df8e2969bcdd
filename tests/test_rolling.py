"""Rolling window expressions grow linearly with the window size."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wearcast.functions.rolling import rolling_std


@pytest.mark.parametrize(
    "values",
    [[0.1] * 12, [1e9 + i**2 for i in range(12)], [None] * 8 + [1.0, 4.0, 2.0, None]],
)
def test_rolling_std_squares_each_value_once_in_long_window(spark, values):
    std_expr = rolling_std([F.lit(value).cast("double") for value in values], size=12)
    non_null = np.array([value for value in values if value is not None])

    expected = np.std(non_null - non_null[0], ddof=1)
    assert spark.range(1).select(std_expr).first()[0] == pytest.approx(
        expected, rel=1e-12, abs=0
    )
    assert 0 < str(std_expr).lower().count("power(") <= 13
