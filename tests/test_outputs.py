"""Test output table consistency and the location and cleanup of shared scratch space."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import SparkContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from wearcast.errors import WearcastError
from wearcast.sources import outputs, staging
from wearcast.sources.folders import Folder
from wearcast.sources.outputs import DELETED, AppendTable, KeyedTable, VersionedTable
from wearcast.sources.tables import create_small_dataframe


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())

    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert table.read().count() == spark.read.parquet(str(tmp_path)).count() == 3


@pytest.mark.parametrize(("n_moves", "n_rows"), [(0, 3), (1, 3), (2, 5)])
def test_interrupted_replace_exposes_at_most_one_version(
    spark, tmp_path, n_moves, n_rows
):
    table = VersionedTable(spark, str(tmp_path))
    move_to = Folder.move_to
    allowed_moves = [None] * n_moves
    table.replace(spark.range(3))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            Folder, "move_to", lambda *folders: allowed_moves.pop() or move_to(*folders)
        )
        table.replace(spark.range(5))

    assert len(list(tmp_path.glob("version=*"))) <= 1
    assert table.read().count() == n_rows
    table.replace(spark.range(7))
    assert spark.read.parquet(str(tmp_path)).count() == table.read().count() == 7


def test_replace_archives_previous_version_and_preserves_other_files(spark, tmp_path):
    (tmp_path / "_notes.txt").write_text("kept")
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    table.replace(spark.range(5))

    assert spark.read.parquet(str(tmp_path)).count() == 5
    assert (tmp_path / "_notes.txt").exists()
    assert list(tmp_path.glob("_replaced/version=1-*/*.parquet"))


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        table.append(spark.range(2), batch_id)

    assert table.read().count() == 4
    assert table.read(before=1).count() == 2
    assert table.read(before=0) is None


@pytest.mark.parametrize(("n_others", "snapshots"), [(0, {4, 6}), (100, {0})])
def test_upsert_is_idempotent_and_compacts_only_small_snapshots(
    spark, tmp_path, monkeypatch, n_others, snapshots
):
    monkeypatch.setattr(outputs, "CHANGES_PER_MERGE", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    changes = [
        {"a": 1, "b": 1},
        {"a": None},
        {"c": 2, "b": 2},
        {"a": 3, "c": None},
        {"b": None},
    ]
    changes[0] |= dict.fromkeys(map(str, range(n_others)), 0)
    expected = {}
    for batch_id, change in enumerate([*changes, {"d": 5}, {"a": 6}, {"e": 7}]):
        records = [{"key": key, "value": value} for key, value in change.items()]
        updates_df = create_small_dataframe(spark, records, "key string, value int")
        table.upsert(updates_df.withColumn(DELETED, F.isnull("value")))
        table.upsert(updates_df.withColumn("value", F.lit(-1)), batch_id)
        if expected:
            assert sorted(table.read(before=batch_id).collect()) == sorted(
                expected.items()
            )
        expected = {
            key: value
            for key, value in (expected | change).items()
            if value is not None
        }
        assert sorted(table.read().collect()) == sorted(expected.items())

    assert {int(folder.name[-1]) for folder in tmp_path.glob("snapshot=*")} == snapshots
    paths_before = set(tmp_path.rglob("*"))
    table.upsert(updates_df.limit(0))
    assert set(tmp_path.rglob("*")) == paths_before


def test_stage_with_metrics_computes_input_once(spark):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    staged_df, *metrics = staging.stage_with_metrics(
        spark.range(20_000).mapInArrow(count_rows, "id long"), F.max("id")
    )
    assert (staged_df.count(), rows_computed.value, *metrics) == (
        20_000,
        20_000,
        20_000,
        19_999,
    )


def test_staging_scope_cleans_up_only_its_own_tables(spark):
    def get_file_path(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_path = get_file_path(staging.stage(spark.range(1)))
    with staging.staging_scope():
        inner_path = get_file_path(staging.stage(spark.range(1)))
        assert inner_path.exists()
    assert outer_path.exists() and not inner_path.exists()


def test_scratch_path_is_under_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda conf, key, default: str(tmp_path)
    )

    assert staging.scratch_path(spark, "stage").startswith(f"{tmp_path}/")


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(staging, "_scratch_roots", {})
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, default: default)
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda context: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")

    with pytest.raises(WearcastError, match="spark.checkpoint.dir"):
        staging.scratch_path(spark, "stage")
