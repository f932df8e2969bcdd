"""Tests for model loading and the output tables of the scoring jobs."""

import math
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import tables
from tests.support.compare import assert_same_rows, run_reference_sql
from wearcast.errors import ModelError, SchemaError
from wearcast.layout import FEATURES, FLEET_LAYOUT, LABEL, REGIME_MEDIAN
from wearcast.operators.scoring import Scorer
from wearcast.plans import scoring, upkeep
from wearcast.plans.inputs import load_latest_model, newest_scorer
from wearcast.sources.models import load_model, prepare_model_row, save_model
from wearcast.sources.outputs import KeyedTable, PartitionedTable, VersionedTable
from wearcast.sources.tables import read_table


def list_parquet_files(table_dir) -> set:
    return set(table_dir.glob("run_date=*/*.parquet"))


def test_model_save_load_round_trip(spark, awkward_dir, tmp_path):
    model = load_latest_model(spark, awkward_dir)
    save_model(spark, model, str(tmp_path))

    assert model.model_id == 3
    assert (loaded := load_model(spark, str(tmp_path))) == model
    assert sorted(loaded.regime_medians.collect()) == [(1, 1, 61.0), (1, 2, 62.0)]


def test_model_supports_high_cardinality_regimes(spark, awkward_dir, tmp_path):
    regime_exprs = ("1 AS preset_1", "int(id) AS preset_2", "double(id) AS median_sum")
    overrides = {
        "regime_medians": spark.range(1_100_000).selectExpr(*regime_exprs),
        "max_regimes": 1_100_000,
    }
    save_model(
        spark,
        replace(load_latest_model(spark, awkward_dir), **overrides),
        f"{tmp_path}/model",
    )
    data_dir = tables.write(
        tmp_path, readings=[tables.make_reading(1, 1, preset_2=1_050_000)]
    )
    scorer = Scorer.of(load_model(spark, f"{tmp_path}/model"), FLEET_LAYOUT)

    assert (
        scorer.score(read_table(spark, data_dir, "readings")).first()[REGIME_MEDIAN]
        == 1_050_000
    )


@pytest.mark.parametrize(
    ("defect", "message"),
    [
        ({"coefficients": [1.0] * 6}, "coefficients must hold 7 finite numbers"),
        ({"thresholds": [1.0] * 5 + [None]}, "thresholds must hold 6 finite numbers"),
        ({"intercept": math.nan}, "intercept must hold"),
        ({"scales": [0.0] * 7}, "scales must be positive"),
        ({"means": None}, "means is null"),
        (
            {"regime_medians": [{"preset_1": 1, "preset_2": 1, "median_sum": 1.0}] * 2},
            "twice",
        ),
    ],
)
def test_rejects_malformed_model(spark, tmp_path, defect, message):
    data_dir = tables.write(
        tmp_path, stored_models=[tables.make_model_record(1, **defect)]
    )

    with pytest.raises(ModelError, match=message):
        scoring.score_readings(spark, data_dir)


def test_rejects_missing_or_partially_written_model(spark, awkward_dir, tmp_path):
    model = load_latest_model(spark, awkward_dir)
    prepare_model_row(model, f"{tmp_path}/half").write.parquet(
        f"{tmp_path}/half/_pending/write"
    )
    (tmp_path / "cut").mkdir()
    # Simulate a truncated Parquet file by writing only the magic bytes.
    (tmp_path / "cut" / "part-0.parquet").write_bytes(b"PAR1")
    tables.write(tmp_path, stored_models=[])

    for name in ("absent", "half", "cut", "stored_models.parquet"):
        with pytest.raises(ModelError):
            load_model(spark, f"{tmp_path}/{name}")


def test_predictions_have_no_target_or_lookahead_leakage(spark, awkward_dir):
    scorer = newest_scorer(spark, awkward_dir)
    df = read_table(spark, awkward_dir, "readings")
    columns = (*FLEET_LAYOUT.key, "probability", "pred")
    is_early = "seq < 5e12"
    expected = scorer.score(df).filter(is_early).select(*columns).toArrow()

    for modified_df in (df.drop("fail"), df.withColumn("fail", ~F.col("fail"))):
        assert_same_rows(
            scorer.score(modified_df.filter(is_early)).select(*columns), expected, 0
        )
    with pytest.raises(SchemaError, match="pressure is missing"):
        scorer.score(df.drop("pressure"))


def test_rerun_overwrites_predictions(spark, awkward_dir, small_dir, tmp_path):
    scoring.score_readings(spark, small_dir, str(tmp_path))
    result_df = scoring.score_readings(spark, awkward_dir, str(tmp_path))
    stored_df = spark.read.parquet(f"{tmp_path}/predictions")

    input_columns = read_table(spark, awkward_dir, "readings").columns
    assert {*input_columns, *FEATURES, *FLEET_LAYOUT.flags, LABEL, "pred"} <= set(
        stored_df.columns
    )
    assert_same_rows(
        stored_df.select(result_df.columns),
        run_reference_sql("score_readings", awkward_dir),
    )
    assert VersionedTable(spark, f"{tmp_path}/predictions").version() == 2


def test_backfill_resumes_and_reprocesses_given_dates(
    spark, awkward_dir, tmp_path, monkeypatch
):
    commit = PartitionedTable.replace_partitions
    table_dir = tmp_path / "daily_predictions"

    def commit_and_crash(*args):
        commit(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(scoring, "DATES_PER_COMMIT", 30)
        patch.setattr(PartitionedTable, "replace_partitions", commit_and_crash)
        scoring.backfill_predictions(spark, awkward_dir, str(tmp_path))
    pre_crash_files = list_parquet_files(table_dir)
    scoring.backfill_predictions(spark, awkward_dir, str(tmp_path))
    all_files = list_parquet_files(table_dir)
    actual = scoring.backfill_predictions(
        spark, awkward_dir, str(tmp_path), [date(2025, 3, 1)]
    )

    assert (
        len({file.parent for file in pre_crash_files}) == 30
        and pre_crash_files < all_files
    )
    assert {file.parent.name for file in all_files ^ list_parquet_files(table_dir)} == {
        "run_date=2025-03-01"
    }
    assert_same_rows(actual, run_reference_sql("backfill_predictions", awkward_dir))


def test_backfill_reprocesses_partitions_affected_by_new_readings(spark, tmp_path):
    def make_rows(day: int, seqs: range) -> list[dict]:
        return [
            tables.make_reading(1, seq, level=seq % 7, hour=24 * day) for seq in seqs
        ]

    rows = (
        make_rows(60, range(6))
        + make_rows(61, range(10, 22, 2))
        + make_rows(62, range(30, 36))
    )
    data_dir = tables.write(
        tmp_path, readings=rows, stored_models=tables.stored_models()
    )
    scoring.backfill_predictions(spark, data_dir, str(tmp_path))
    initial_files = list_parquet_files(table_dir := tmp_path / "daily_predictions")
    tables.write(
        tmp_path, readings=make_rows(62, range(36, 40)) + make_rows(62, range(15, 16))
    )
    actual = scoring.backfill_predictions(spark, data_dir, str(tmp_path))

    assert actual.count() == 23
    assert_same_rows(actual, run_reference_sql("backfill_predictions", data_dir))
    assert {
        file.parent.name for file in initial_files & list_parquet_files(table_dir)
    } == {"run_date=2025-03-21"}


def test_merge_corrections_is_order_independent_and_idempotent(spark, tmp_path):
    dataset = tables.awkward()
    changes = dataset["reading_corrections"]
    for run, batch in enumerate(
        (changes[60:], changes[:40], changes[30:65], changes[:20])
    ):
        readings = dataset["readings"] if run == 0 else []
        data_dir = tables.write(
            tmp_path / f"{run}", readings=readings, reading_corrections=batch
        )
        merged_df = upkeep.merge_corrections(spark, data_dir, str(tmp_path))

    assert_same_rows(
        merged_df,
        run_reference_sql(
            "merge_corrections", tables.write(tmp_path / "all", **dataset)
        ),
    )
    assert (
        KeyedTable(
            spark, f"{tmp_path}/trusted_readings", FLEET_LAYOUT.key
        ).last_change()
        == 3
    )


def test_incremental_rescoring_matches_full_recompute(spark, tmp_path):
    dataset = tables.awkward()
    changes = dataset.pop("reading_corrections")
    data_dir = tables.write(tmp_path / "data", **dataset)
    for batch in (changes[:4], changes[4:]):
        tables.write(tmp_path / "data", reading_corrections=batch)
        assert not upkeep.rescore_corrections(spark, data_dir, str(tmp_path)).isEmpty()
    table = KeyedTable(
        spark, f"{tmp_path}/corrected_predictions/model_3", FLEET_LAYOUT.key
    )
    last_change = table.last_change()

    assert upkeep.rescore_corrections(spark, data_dir, str(tmp_path)).isEmpty()
    assert table.last_change() == last_change
    assert_same_rows(
        table.read(),
        run_reference_sql("score_readings_of_corrected_readings", data_dir),
    )


def test_validation_raises_on_schema_mismatch(spark, awkward_dir, tmp_path):
    readings_df = read_table(spark, awkward_dir, "readings")
    invalid_df = readings_df.withColumn("seq", F.col("seq").cast("string")).drop("note")
    invalid_df.write.parquet(f"{tmp_path}/readings.parquet")

    with pytest.raises(SchemaError, match="seq is string, not bigint; note is missing"):
        upkeep.validate_readings(spark, str(tmp_path))
