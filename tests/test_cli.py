"""End-to-end CLI tests, from input files to output tables."""

import pytest

from tests.support import tables
from tests.support.spreadsheets import build_workbook
from wearcast.catalog import discover_jobs
from wearcast.cli import main
from wearcast.layout import FeatureSettings, Holdout
from wearcast.sources.models import load_model


def test_list_prints_all_jobs_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()

    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(len(line.split()) > 5 for line in lines)


def test_train_and_predict_on_workbooks_with_custom_sensors(spark, tmp_path):
    headers = ["Cycle", "Preset_1", "Preset_2", "Oil °C", "Shake X", "Crew", "Fail"]
    failures = [cycle % 10 >= 8 for cycle in range(60)]
    train_rows = [
        [c, 1, c % 2, 50.5 + 30 * f + c % 3, c % 7 / 4, "day", f]
        for c, f in enumerate(failures)
    ]
    # The prediction input has no Fail column, and its temperatures are all integers.
    predict_rows = [
        headers[:-1],
        [1, 1, 0, 51, 0.5, "night"],
        [2, 1, 1, 95, 0.5, "night"],
    ]
    for task, rows in (("train", [headers, *train_rows]), ("predict", predict_rows)):
        (tmp_path / task).mkdir()
        (tmp_path / task / "log.xlsx").write_bytes(build_workbook(rows))
        main(
            [
                "task",
                task,
                "--workbooks",
                f"{tmp_path}/{task}",
                "--output",
                str(tmp_path),
            ]
        )

    assert load_model(spark, f"{tmp_path}/model").sensors == ["oil_c", "shake_x"]
    predictions = spark.read.parquet(f"{tmp_path}/predictions").orderBy("seq")
    assert predictions.select("cycle", "crew").collect() == [(1, "night"), (2, "night")]
    low_temp_score, high_temp_score = predictions.select("probability").collect()
    assert low_temp_score < high_temp_score


def test_train_and_evaluate_on_single_series_with_custom_sensors(
    spark, awkward_dir, tmp_path
):
    source_args = [
        "--readings",
        f"{awkward_dir}/rig_readings.parquet",
        "--series",
        "--regime",
        "crew",
    ]
    train_args = [
        "--mean-window",
        "5",
        "--percentile",
        "80",
        "--seed",
        "7",
        "--test-share",
        "0.25",
    ]
    main(["task", "train", *source_args, "--output", str(tmp_path), *train_args])
    main(
        [
            "task",
            "evaluate",
            *source_args,
            "--output",
            str(tmp_path),
            "--captions",
            "Faults",
            "Runs",
        ]
    )

    model = load_model(spark, f"{tmp_path}/model")
    assert (model.features, model.holdout) == (
        FeatureSettings(5, percentile=80),
        Holdout(0.25, 7),
    )
    cells = {
        row.cell
        for row in spark.read.parquet(f"{tmp_path}/evaluation/confusion").collect()
    }
    assert cells == {"True Faults", "False Faults", "True Runs", "False Runs"}
    assert spark.read.parquet(f"{tmp_path}/evaluation/summary").first().auc > 0.6


def test_run_writes_job_results(spark, awkward_dir, tmp_path):
    main(["run", "roc_auc", "--data", awkward_dir, "--output", str(tmp_path)])

    assert spark.read.parquet(f"{tmp_path}/results/roc_auc").count() == 5


def test_redo_replaces_date_partition(spark, tmp_path):
    rows = [tables.make_reading(1, seq, hour=24 * seq) for seq in range(3)]
    data_dir = tables.write(
        tmp_path, readings=rows, stored_models=tables.stored_models()
    )
    for redo_args in ([], ["--redo", "2025-01-21"]):
        main(
            [
                "run",
                "backfill_predictions",
                "--data",
                data_dir,
                "--output",
                str(tmp_path),
                *redo_args,
            ]
        )

    (replaced_partition,) = tmp_path.glob("daily_predictions/_replaced/*")
    assert replaced_partition.name.startswith("run_date=2025-01-21")


def test_invalid_input_exits_with_error_message(spark, awkward_dir, tmp_path, capsys):
    source_args = ["--readings", f"{awkward_dir}/readings.parquet"]
    error_cases = {
        "There is no complete model": ["predict", *source_args],
        "read_at must never be null": ["train", *source_args, "--order", "read_at"],
        "nor shared by different readings": [
            "train",
            *source_args,
            "--order",
            "received_at",
        ],
        "No spreadsheet in": ["train", "--workbooks", awkward_dir],
    }
    for message, args in error_cases.items():
        with pytest.raises(SystemExit, match="1"):
            main(["task", *args, "--output", str(tmp_path)])
        assert message in capsys.readouterr().err
