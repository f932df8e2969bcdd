"""Test features against hand-computed values and for invariance to irrelevant input changes."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from wearcast.errors import SchemaError
from wearcast.functions.columns import matching_columns
from wearcast.layout import (
    FEATURES,
    HIGH_COUNT,
    LABEL,
    SENSOR_MAX,
    SENSOR_STD,
    SUM,
    Layout,
)
from wearcast.operators.features import build_all_features
from wearcast.plans.features import count_matching_flags

LOG_SCHEMA = "seq bigint, preset_1 int, preset_2 int, s1 double, s2 double, s3 double, fail boolean"
LOG = [
    (1, 1, 1, 1.0, 2.0, 3.0, False),
    (2, 1, 1, 2.0, 4.0, 6.0, False),
    (3, 1, 2, 9.0, 9.0, 9.0, True),
    (4, 1, 2, 10.0, 8.0, 12.0, True),
    (50, 1, 1, 3.0, math.nan, 5.0, False),
    (60, 2, 1, None, math.inf, None, False),
    (70, None, 1, 4.0, 9.0, 2.0, True),
    (80, 2, 1, 5.0, 5.0, 8.0, False),
]

# Columns: seq, label, then the features in FEATURES order. "_" denotes null.
EXPECTED = """
 1  0   6    _    _      _          _  13.5   -7.5     8    -2   3  0.816497  0
 2  1  12    6    _      9   4.242641  13.5   -1.5     8     4   6  1.632993  0
 3  1  27   15   21     15  10.816654  13.5   13.5  28.5  -1.5   9         0  1
 4  1  30    3   24  18.75   9.643651  13.5   16.5  28.5   1.5  12  1.632993  2
50  0   8  -22    2  19.25  11.930353  13.5   -5.5     8     0   5         1  0
60  1   0   -8  -12  16.25  15.534907  13.5  -13.5     9    -9   _         _  0
70  1  15   15  -12  13.25   7.505553  13.5    1.5     _     _   9   2.94392  1
80  _  18    3  -12  10.25   9.643651  13.5    4.5     9     9   8  1.414214  0
"""


@pytest.fixture
def log(spark):
    return spark.createDataFrame(LOG, LOG_SCHEMA)


def test_features_match_hand_computed_values(spark, log):
    columns = ["seq", LABEL, *FEATURES]
    lines = EXPECTED.strip().splitlines()
    rows = [
        [None if token == "_" else float(token) for token in line.split()]
        for line in lines
    ]
    expected = spark.createDataFrame(
        rows, ", ".join(f"{name} double" for name in columns)
    )

    assert_same_rows(
        build_all_features(log.union(log), Layout.infer(log)).select(columns),
        expected,
        1e-6,
    )


def test_layout_infers_unassigned_float_columns_as_sensors(log):
    extended_df = log.withColumns(
        {"rpm": F.lit(3), "preset_2": F.lit(1.0), "heat": F.expr("2F")}
    )

    assert Layout.infer(extended_df).sensors == ("s1", "s2", "s3", "heat")


def test_supports_arbitrary_column_names_and_ignores_unrelated_flags(log):
    renamed_df = log.toDF("Cycle", "Mode A", "Mode B", "bar.abs", "°C", "x`y", "Fail")
    renamed_df = renamed_df.withColumns(
        {"plant": F.lit("north"), "flag_manual": F.lit(True)}
    )
    column_roles = {"order": "Cycle", "regime": ("Mode A", "Mode B"), "fail": "Fail"}
    layout = Layout.infer(renamed_df, ["plant"], **column_roles)
    rows = build_all_features(renamed_df, layout).orderBy("Cycle").collect()

    assert [row[HIGH_COUNT] for row in rows] == [0, 0, 1, 2, 0, 0, 1, 0]
    assert all(row.flag_manual for row in rows)


@pytest.mark.parametrize(
    ("sensors", "expected"), [(("s1",), (1.0, 1.0, 0.0, 1)), ((), (0.0, None, None, 0))]
)
def test_features_with_zero_or_one_sensor(log, sensors, expected):
    features = build_all_features(log.filter("seq = 1"), Layout(sensors))

    assert features.select(SUM, SENSOR_MAX, SENSOR_STD, HIGH_COUNT).collect() == [
        expected
    ]


def test_schema_error_lists_missing_and_mistyped_columns(log):
    invalid_df = log.drop("preset_2").withColumn("s1", F.lit("high"))

    with pytest.raises(SchemaError, match="preset_2 is missing; s1 cannot be string"):
        build_all_features(invalid_df, Layout(("s1", "s2")))


def test_column_patterns_are_case_sensitive(spark, log, awkward_dir):
    assert matching_columns(log, "set_") == ["preset_1", "preset_2"]
    flag_counts = count_matching_flags(spark, awkward_dir, pattern="FLAG")
    assert flag_counts.select("n_flags", "raised").distinct().collect() == [(0, "")]
