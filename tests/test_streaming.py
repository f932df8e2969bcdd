"""Streaming jobs converge to the batch result regardless of arrival order, replays and crashes."""

import os
import random
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import brute_force, tables
from tests.support.compare import assert_same_rows, run_reference_sql, to_pandas
from tests.support.spreadsheets import build_workbook
from tests.support.tables import make_reading, make_upload
from wearcast.plans.inputs import load_latest_model
from wearcast.sources.folders import Folder
from wearcast.sources.models import load_model
from wearcast.sources.outputs import AppendTable
from wearcast.streaming.episodes import stream_failure_episodes
from wearcast.streaming.job import read_table_stream
from wearcast.streaming.labels import stream_labels
from wearcast.streaming.learning import stream_model_updates
from wearcast.streaming.monitors import (
    DailyMetricsJob,
    stream_daily_metrics,
    stream_regime_windows,
)
from wearcast.streaming.scoring import (
    AssetStatusJob,
    score_incremental,
    stream_asset_status,
)
from wearcast.streaming.uploads import WorkbookSyncJob, stream_workbook_sync

SCORING_TABLES = ("predictions", "late_readings")


@contextmanager
def crash_after_first_commit():
    """Fail a micro-batch after its first table commit, before other tables and the checkpoint."""
    commit = Folder.move_to

    def commit_and_crash(folder, target):
        commit(folder, target)
        raise InterruptedError("crash made up for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "move_to", commit_and_crash)
        with pytest.raises(StreamingQueryException, match="crash made up for the test"):
            yield


@pytest.fixture
def run_stream(spark, tmp_path):
    """Return a helper that runs a job per input batch, crashing and retrying the second run."""

    def run(job, table: str, batches: list[list[dict]]):
        data_dir = tables.write(
            tmp_path / "data 100%", stored_models=tables.stored_models()
        )
        for batch_index, rows in enumerate(batches):
            tables.write(Path(data_dir), **{table: rows})
            if batch_index == 1:
                with crash_after_first_commit():
                    job(spark, data_dir, str(tmp_path))
            result = job(spark, data_dir, str(tmp_path))
        return result

    return run


@pytest.fixture(scope="module")
def model(spark, awkward_dir):
    return load_latest_model(spark, awkward_dir)


def in_arrival_order() -> list[list[dict]]:
    """Split the readings into three batches by arrival time.

    The first batch ends during the long failure episode, and the last also replays the first.
    """
    batches = [[], [], []]
    for row in tables.awkward()["readings"]:
        days = (row["received_at"] - tables.START) / timedelta(days=1)
        batches[(days > 36) + (days > 70)].append(row)
    return [batches[0], batches[1], batches[2] + batches[0]]


def in_random_order(table: str) -> list[list[dict]]:
    rows = tables.awkward()[table]
    random.Random(4).shuffle(rows)
    return [rows[:400], rows[400:-12], rows[-12:] + rows[:5]]


def out_of_turn() -> list[list[dict]]:
    """Regroup the readings from `in_arrival_order` into two batches with out-of-order data.

    All readings of asset 4 and some of the skewed asset are delayed until the last batch.
    """
    first, middle, last = in_arrival_order()

    def is_delayed(row: dict) -> bool:
        return row["asset_id"] == 4 or (
            row["asset_id"] == tables.SKEWED_ASSET_ID and row["seq"] % 9 == 0
        )

    return [[row for row in first + middle if not is_delayed(row)], middle + last]


parametrize_delivery_order = pytest.mark.parametrize(
    "deliveries", [in_arrival_order, out_of_turn]
)


@parametrize_delivery_order
def test_incremental_scoring(spark, run_stream, awkward_dir, tmp_path, deliveries):
    actual = run_stream(score_incremental, "readings", deliveries())

    assert_same_rows(actual, run_reference_sql("score_incremental", awkward_dir))
    job_dir = f"{tmp_path}/incremental_scoring"
    n_scored, n_late = (
        spark.read.parquet(f"{job_dir}/{name}").count() for name in SCORING_TABLES
    )
    assert n_scored + n_late == actual.count() and n_late > 0
    assert os.path.exists(f"{job_dir}/revisions") == (deliveries is out_of_turn)


def test_new_file_with_older_timestamps_is_fully_scored(spark, tmp_path):
    initial_rows = [make_reading(1, seq, seq) for seq in range(8)]
    data_dir = tables.write(
        tmp_path, readings=initial_rows, stored_models=tables.stored_models()
    )
    score_incremental(spark, data_dir, str(tmp_path))
    initial_files = set(
        tmp_path.glob("incremental_scoring/predictions/batch=*/*.parquet")
    )
    new_rows = [make_reading(2, seq) for seq in range(4)] + [
        *initial_rows[6:],
        make_reading(1, 8, hour=7),
    ]
    actual = score_incremental(
        spark, tables.write(tmp_path, readings=new_rows), str(tmp_path)
    )

    assert actual.where("NOT late").dropna().count() == 13
    assert_same_rows(actual, run_reference_sql("score_incremental", data_dir))
    assert initial_files < set(
        tmp_path.glob("incremental_scoring/predictions/batch=*/*.parquet")
    )
    subdirs = {path.name for path in (tmp_path / "incremental_scoring").iterdir()}
    assert subdirs == {"checkpoint", "files", "last_readings", *SCORING_TABLES}


@parametrize_delivery_order
def test_failure_episodes(run_stream, awkward_dir, deliveries):
    actual = run_stream(stream_failure_episodes, "readings", deliveries())

    assert_same_rows(actual, run_reference_sql("stream_failure_episodes", awkward_dir))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_regime_windows, "readings"),
        (stream_labels, "readings"),
        (stream_asset_status, "readings"),
        (stream_daily_metrics, "scored_cases"),
    ],
)
def test_results_are_independent_of_arrival_order(run_stream, awkward_dir, job, table):
    assert_same_rows(
        run_stream(job, table, in_random_order(table)),
        run_reference_sql(job.__name__, awkward_dir),
    )


def test_daily_metrics_deduplicate_without_state_store(spark, tmp_path):
    case = {
        "case_id": 1,
        "classifier_id": 1,
        "scored_at": tables.START,
        "prob_pos": 1,
        "target": 1,
    }
    data_dir = tables.write(tmp_path, scored_cases=[case] * 50_000)
    job = DailyMetricsJob(spark, f"{tmp_path}/job")
    query = job.start(
        read_table_stream(spark, data_dir, "scored_cases"), availableNow=True
    )
    query.awaitTermination()

    assert not query.lastProgress.stateOperators
    assert job.result().first().tp == 1


def test_labelling_rereads_only_batches_overlapping_new_readings(
    spark, tmp_path, monkeypatch
):
    read = AppendTable.read_batches
    requested_batches = []
    monkeypatch.setattr(
        AppendTable,
        "read_batches",
        lambda *args: requested_batches.append(args[1]) or read(*args),
    )
    for seqs in ((1, 3, 5), (11, 13, 15), (14,)):
        data_dir = tables.write(
            tmp_path, readings=[make_reading(1, seq) for seq in seqs]
        )
        labels_df = stream_labels(spark, data_dir, str(tmp_path))

    assert requested_batches == [[], [1]]
    assert [row.decided_by_seq for row in sorted(labels_df.collect())] == [
        3,
        5,
        11,
        13,
        14,
        15,
    ]


def test_late_reading_in_backdated_file_updates_or_deletes_label(spark, tmp_path):
    initial_rows = [
        make_reading(asset, seq, fail=seq == 3) for asset in (1, 2) for seq in (1, 3)
    ]
    stream_labels(spark, tables.write(tmp_path, readings=initial_rows), str(tmp_path))
    late_rows = [make_reading(1, 2), make_reading(2, 2, fail=None)]
    data_dir = tables.write(tmp_path, readings=late_rows)
    os.utime(f"{data_dir}/readings.parquet/part-1.parquet", (0, 0))
    labels_df = stream_labels(spark, data_dir, str(tmp_path))

    assert labels_df.where("seq = 1").collect() == [(1, 1, 0, 2)]


def test_job_runs_with_processing_time_trigger(spark, tmp_path, model):
    data_dir = tables.write(tmp_path, readings=[make_reading(1, 1)])
    job = AssetStatusJob(spark, f"{tmp_path}/job", model)
    query = job.start(
        read_table_stream(spark, data_dir, "readings"), processingTime="1 second"
    )
    try:
        query.processAllAvailable()
        tables.write(tmp_path / "next", readings=[make_reading(1, 2)])
        (tmp_path / "next/readings.parquet/part-0.parquet").rename(
            f"{data_dir}/readings.parquet/b"
        )
        query.processAllAvailable()
    finally:
        query.stop()

    assert job.result().select("asset_id", "last_seq").collect() == [(1, 2)]


def test_workbook_sync(spark, run_stream, tmp_path):
    def build_upload(workbook_id: int, path: str, day: int, n_rows: int) -> dict:
        content = build_workbook([["Preset_1", "Preset_2"], *[[1, 1]] * n_rows])
        return make_upload(workbook_id, path, content, day)

    first = [build_upload(1, "shrinks", 1, 3), build_upload(2, "empties", 1, 2)]
    first += [build_upload(3, "stays", 5, 1), build_upload(9, "tie", 1, 1)]
    second = [
        build_upload(4, "shrinks", 2, 1),
        build_upload(5, "empties", 2, 0),
        make_upload(6, "stays", b"", day=9),
    ]
    third = [
        build_upload(7, "stays", 4, 2),
        build_upload(8, "tie", 1, 2),
        build_upload(10, "Stays", 0, 1),
        *first,
        *second,
    ]
    actual = run_stream(stream_workbook_sync, "workbooks", [first, second, third])
    job = WorkbookSyncJob(spark, f"{tmp_path}/workbook_sync")

    rows = actual.select("file_path", "seq", "workbook_id").collect()
    assert sorted(rows) == [
        ("Stays", 1, 10),
        ("shrinks", 1, 4),
        ("stays", 1, 3),
        ("tie", 1, 9),
    ]
    assert job.quarantine.read().select("workbook_id", "status").collect() == [
        (6, "unreadable")
    ]


def loss_ratio_to_refit(model_df, data_dir: str, **fit_kwargs) -> float:
    """Return the online model's log loss divided by that of a batch fit on the same examples."""
    pdf = to_pandas(
        run_reference_sql("newest_scores_of_punctual_readings", data_dir)
    ).query("usable")
    x = (np.stack(pdf["inputs"]) - pdf["means"].iloc[0]) / pdf["scales"].iloc[0]
    y = pdf["label"].to_numpy()
    terms = to_pandas(model_df)
    assert set(terms["n_examples"]) == {len(pdf)}
    models = terms["coefficient"].to_numpy(), brute_force.fit(
        x, y, weights=(1, 1), **fit_kwargs
    )
    online_loss, batch_loss = (
        brute_force.log_loss(brute_force.log_odds(m, x), y) for m in models
    )
    return online_loss / batch_loss


@parametrize_delivery_order
def test_online_learning_processes_each_example_exactly_once(
    spark, run_stream, awkward_dir, model, tmp_path, deliveries
):
    actual = run_stream(stream_model_updates, "readings", deliveries())
    model_table = AppendTable(spark, f"{tmp_path}/online_learning/model_3/models")
    saved_model = load_model(spark, model_table.folder.path)

    # With so few examples the stored model still affects the fit, so refit with the same prior.
    prior_kwargs = {"penalize_intercept": True, "centre": np.array(model.terms)}
    assert loss_ratio_to_refit(actual, awkward_dir, **prior_kwargs) <= 1.005
    assert len(model_table.batches()) == len(deliveries())
    assert saved_model.terms == [row.coefficient for row in actual.collect()]
    assert (saved_model.thresholds, saved_model.means) == (
        model.thresholds,
        model.means,
    )


def test_online_learning_matches_batch_loss_on_sample_fleet(spark, medium_dir):
    assert (
        loss_ratio_to_refit(stream_model_updates(spark, medium_dir), medium_dir, c=1e3)
        <= 1.02
    )


def test_stored_model_is_unchanged_without_examples(spark, empty_dir, model):
    actual = (
        stream_model_updates(spark, empty_dir)
        .select("coefficient", "n_examples")
        .collect()
    )

    assert actual == [(value, 0) for value in model.terms]
