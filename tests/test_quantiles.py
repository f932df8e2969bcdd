"""Exact quantiles match NumPy for any distribution of values."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wearcast.operators.quantiles import Pooling, exact_quantiles, order_statistics
from wearcast.settings import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS

FRACTIONS = {"least": 0.0, "median": 0.5, "high": 0.85, "most": 1.0}


def make_distributions() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    return {
        "smooth": rng.normal(70, 12, 3000),
        "around zero": np.append(rng.normal(0, 1e-3, 500), [0.0, -0.0] * 40),
        "crowded": 1e6 + rng.normal(0, 1e-7, 2000),
        "with outliers": np.append(
            5 + rng.normal(0, 1e-13, 900), [5.001, -1e300, 1e300]
        ),
        "frozen": np.append(np.full(900, 61.25), rng.normal(61.25, 1e-4, 100)),
        "all magnitudes": 10.0 ** rng.uniform(-320, 307, 800),
        "single": np.array([4.0]),
    }


@pytest.mark.parametrize("broadcast_rows", [10_000, 0])
def test_quantiles_match_numpy_on_edge_case_distributions(
    spark, limits, broadcast_rows
):
    limits({MAX_GROUP_ROWS: 20, MAX_BROADCAST_ROWS: broadcast_rows})
    groups = make_distributions()
    pdf = pd.concat(
        pd.DataFrame({"shape": name, "value": groups[name]}) for name in groups
    )
    actual = exact_quantiles(
        spark.createDataFrame(pdf), ["shape"], "value", FRACTIONS
    ).collect()

    assert len(actual) == len(groups)
    for shape, size, *quantiles in actual:
        assert size == len(groups[shape])
        expected = np.quantile(groups[shape], list(FRACTIONS.values()))
        np.testing.assert_allclose(quantiles, expected, rtol=1e-15, err_msg=shape)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
@given(
    st.lists(
        st.none() | st.floats(-1e9, 1e9) | st.sampled_from([0.0, 1.5]), max_size=40
    )
)
def test_quantiles_skip_nulls(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "value double")
    non_null = [value for value in values if value is not None]
    actual = exact_quantiles(df, [], "value", FRACTIONS).collect()

    expected = (
        [(len(non_null), *np.quantile(non_null, list(FRACTIONS.values())))]
        if non_null
        else []
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-12, atol=1e-6)


def test_secondary_sort_columns_break_ties(spark, limits):
    limits({MAX_GROUP_ROWS: 10})
    extremes = [-(2**63), *range(-20, 20), *range(2**63 - 60, 2**63)]
    rows = sorted(
        (first, second) for first in (2**60, 2**60 + 1) for second in extremes
    )
    df = spark.createDataFrame(rows, "first bigint, second bigint")
    ranks = [0, 30, 77, 150, len(rows)]
    sort_columns = [F.col("first"), F.col("second")]
    (result,) = order_statistics(
        df, [], sort_columns, [F.lit(rank) for rank in ranks]
    ).collect()

    assert result.found == [*(rows[rank] for rank in ranks[:-1]), None]


def test_quantiles_support_overlapping_pools(spark, tight_limits):
    values = 100 + np.random.default_rng(5).normal(0, 0.01, 900)
    parts = np.arange(900) % 3
    df = spark.createDataFrame(pd.DataFrame({"part": parts, "value": values}))
    leave_one_out = Pooling(
        "part", "left_out", F.lit([0, 1, 2]), F.expr("part != left_out")
    )
    actual = exact_quantiles(df, [], "value", {"median": 0.5}, leave_one_out).collect()

    expected = {part: np.median(values[parts != part]) for part in range(3)}
    assert {row.left_out: row.median for row in actual} == pytest.approx(
        expected, rel=1e-15
    )
