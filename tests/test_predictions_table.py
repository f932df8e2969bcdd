"""Test that writing all prediction columns avoids unnecessary shuffle and encoding overhead."""

import pyarrow.parquet as pq

from tests.support.compare import assert_same_rows
from wearcast.plans.inputs import newest_scorer
from wearcast.sources.outputs import VersionedTable
from wearcast.sources.tables import read_table


def test_sensor_flags_are_computed_after_shuffle(spark, small_dir, capsys):
    readings = read_table(spark, small_dir, "readings")
    scorer = newest_scorer(spark, small_dir)
    actual = scorer.score(readings, all_used=True)
    expected = scorer.score(readings)
    actual.explain()

    assert "flag_" not in capsys.readouterr().out.partition("- Exchange")[2]
    assert actual.dtypes == expected.dtypes
    assert_same_rows(
        *(df.selectExpr("xxhash64(*) AS digest") for df in (actual, expected))
    )


def test_double_columns_are_written_without_dictionary_encoding(spark, tmp_path):
    df = spark.range(0, 1000, 1, 1).selectExpr(
        "double(id % 3) AS level", "'north' AS site"
    )
    VersionedTable(spark, str(tmp_path)).replace(df)
    (parquet_file,) = tmp_path.glob("version=1/*.parquet")

    row_group = pq.read_metadata(parquet_file).row_group(0)
    assert [row_group.column(index).has_dictionary_page for index in (0, 1)] == [
        False,
        True,
    ]
