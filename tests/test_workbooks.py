"""Tests for workbook ingestion: cell values round-trip, and corrupt files do not fail the job."""

import random
from datetime import UTC, datetime

import pytest

from tests.support import spreadsheets, tables
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.spreadsheets import (
    BLANK_CELL,
    ERROR,
    RawCell,
    formula_cell,
    inline_string_cell,
    styled_cell,
    build_workbook,
)
from tests.support.tables import make_upload
from wearcast.layout import FEATURES, LABEL, SUM
from wearcast.plans import scoring, workbooks
from wearcast.plans.landing import LandingTable
from wearcast.sources.outputs import VersionedTable
from wearcast.sources.tables import read_table
from wearcast.sources.workbooks import DecodedSheets, read_workbook_files

PRESETS = ["Preset_1", "Preset_2"]
LONG_NOTE = " två\nrader & <mer> " * 2000
RICH_HEADER = inline_string_cell("Pre", "set_2")

DIRTY_ROWS = [
    [
        "note",
        "Fail",
        "pressure",
        RICH_HEADER,
        "Preset_1",
        "read_at",
        "pressure",
        7,
        "FLAG",
    ],
    [LONG_NOTE, True, 1.5, 2, 1, styled_cell(45658.5), 99, 1, 0.5],
    [
        inline_string_cell("a", " b"),
        0,
        formula_cell(2.25),
        2.0,
        1.5,
        45658.000011,
        98,
        1,
        1.5,
    ],
    [BLANK_CELL, None, BLANK_CELL],
    [3, 2, "4.5", 2**40, True, "noon", 97, None, 2.5],
    [ERROR, "TRUE", None, None, -3, styled_cell(-1), 96.5, None, ERROR],
    [None] * 30 + ["beyond the headers"],
]


@pytest.fixture(scope="module")
def uploads_dir(tmp_path_factory) -> str:
    valid_workbook = build_workbook([PRESETS, [1, 1]])
    # All uploads are synthetic, including the corrupt files.
    rows = [
        make_upload(1, "Øst/log 1.xlsx", build_workbook(DIRTY_ROWS), day=2),
        make_upload(2, "Øst/log 1.xlsx", valid_workbook, day=1),
        make_upload(
            3, "Øst/log 1.xlsx", valid_workbook[: len(valid_workbook) // 2], day=3
        ),
        make_upload(4, "b.xlsx", valid_workbook),
        make_upload(5, "b.xlsx", build_workbook([[*PRESETS, "temperature"]])),
        make_upload(
            6,
            "c.xlsx",
            build_workbook([["Preset_1", "preset_2", "Preset_2 "], [1, 1, 1]]),
        ),
        make_upload(7, "d.xlsx", build_workbook([[], PRESETS, [1, 1]])),
        make_upload(8, "e.xlsx", None),
        make_upload(9, "e.xlsx", b"Preset_1,Preset_2"),
        make_upload(10, "e.xlsx", build_workbook([PRESETS, [1, 1]], tail="<broken")),
    ]
    rows += rows[:1] * 20
    data_dir = tmp_path_factory.mktemp("uploads")
    return tables.write(data_dir, workbooks=rows, stored_models=tables.stored_models())


def test_parses_cells_by_type(spark, uploads_dir, tmp_path):
    readings_df = workbooks.read_workbooks(spark, uploads_dir, str(tmp_path)).orderBy(
        "workbook_id", "seq"
    )
    columns = [
        "seq",
        "read_at",
        "preset_1",
        "preset_2",
        "pressure",
        "temperature",
        "fail",
        "note",
    ]
    parsed_rows = (
        readings_df.where("workbook_id = 1").select(columns).toArrow().to_pylist()
    )

    assert [tuple(row.values()) for row in parsed_rows] == [
        (1, datetime(2025, 1, 1, 12, tzinfo=UTC), 1, 2, 1.5, None, True, LONG_NOTE),
        (
            2,
            datetime(2025, 1, 1, 0, 0, 1, tzinfo=UTC),
            None,
            2,
            2.25,
            None,
            False,
            "a b",
        ),
        (4, None, None, None, None, None, None, None),
        (5, None, -3, None, None, None, None, None),
        (6, None, None, None, None, None, None, None),
    ]
    assert [
        row.workbook_id for row in readings_df.where("workbook_id > 1").collect()
    ] == [2, 4]
    assert spark.read.parquet(f"{tmp_path}/workbook_readings").count() == 7


def test_audit_reports_status_and_quarantines_rejected_uploads(
    spark, uploads_dir, tmp_path
):
    audit_df = workbooks.workbook_audit(spark, uploads_dir, str(tmp_path)).drop(
        "file_path"
    )
    rejected = {3: "unreadable", 6: "bad_header", 7: "bad_header"}
    rejected |= dict.fromkeys((8, 9, 10), "unreadable")

    assert set(audit_df.collect()) == {
        (1, "accepted", 5, 1, 1, True),
        (2, "accepted", 1, 0, 0, False),
        (4, "accepted", 1, 0, 0, False),
        (5, "accepted", 0, 1, 0, True),
        *(
            (*upload_status, None, None, None, False)
            for upload_status in rejected.items()
        ),
    }
    quarantine_df = VersionedTable(spark, f"{tmp_path}/quarantine").read()
    assert sorted(quarantine_df.select("workbook_id", "status").collect()) == sorted(
        rejected.items()
    )


def test_infers_column_types(spark, tmp_path):
    columns = {
        "nothing": ([None, ERROR], (0, 2, "empty", False)),
        "switch": ([True, None], (1, 1, "boolean", False)),
        "day": (
            [styled_cell(4), styled_cell(5.5, spreadsheets.CUSTOM_DATE)],
            (2, 0, "timestamp", False),
        ),
        "rpm": ([900, 1200.0], (2, 0, "bigint", False)),
        "rpm with a gap": ([900, BLANK_CELL], (1, 1, "double", True)),
        "speed": (
            [styled_cell(1.5, spreadsheets.WITH_UNIT), styled_cell(2)],
            (2, 0, "double", True),
        ),
        "mixed": ([1.5, "2.5"], (2, 0, "string", False)),
        "Preset_1": ([1, None], (1, 1, "double", False)),
        "Preset_2": ([1, True], (2, 0, "string", False)),
    }
    first_row, second_row = zip(*(cells for cells, _ in columns.values()))
    content = build_workbook([[5, *columns], [1, *first_row], [], [1, *second_row]])
    data_dir = tables.write(tmp_path, workbooks=[make_upload(1, "a", content)])

    assert workbooks.workbook_schemas(spark, data_dir).orderBy(
        "position"
    ).collect() == [
        (1, position, header, *expected)
        for position, (header, (_, expected)) in enumerate(columns.items(), start=2)
    ]


def test_merged_schema_uses_majority_type(spark, tmp_path):
    headers = [*PRESETS, "Heat", "heat", "Count"]
    clean = build_workbook([headers, [1, 1, 1.5, True, 1], [1, 1, 2.5, False, 2]])
    dirty = build_workbook([[*headers, "Unused"], [1, 1, "n/a", None, 3.5]])
    data_dir = tables.write(
        tmp_path, workbooks=[make_upload(1, "a", clean), make_upload(2, "b", dirty)]
    )
    uploads_df = read_table(spark, data_dir, "workbooks")
    readings_df = workbooks.load_current_readings(uploads_df, str(tmp_path), infer=True)

    expected_types = {
        "count": "double",
        "heat": "double",
        "unused": "string",
        "heat_boolean": "boolean",
    }
    assert readings_df.dtypes[6:] == list(expected_types.items())
    assert readings_df.where("workbook_id = 2").first()[6:] == (3.5, None, None, None)


def test_decodes_uncommon_xlsx_variants(spark, tmp_path):
    rows = [
        [*PRESETS, "read_at", "note"],
        [
            None,
            2,
            styled_cell(44196.25),
            RawCell('t="str"', "<f>A1</f><v>computed</v>"),
        ],
        [1, 2, RawCell('t="d"', "<v>2025-01-01T06:00:00</v>"), "line_x000D_end"],
    ]
    (tmp_path / "site a").mkdir()
    (tmp_path / "site a" / "log.xlsx").write_bytes(
        build_workbook(rows, addressed=False, date_1904=True)
    )
    (tmp_path / "notes.txt").write_text("not a spreadsheet")
    sheets = DecodedSheets.decode(read_workbook_files(spark, str(tmp_path)))
    actual = sheets.current().readings().orderBy("seq").toArrow().to_pydict()

    assert sheets.uploads().count() == 1
    assert actual["read_at"] == [datetime(2025, 1, 1, 6, tzinfo=UTC)] * 2
    assert actual["preset_1"] == [None, 1]
    assert actual["note"] == ["computed", "line\rend"]


def test_large_sheet_round_trips(spark, tmp_path):
    rng = random.Random(2)
    values = [rng.uniform(-1e3, 1e3) for _ in range(9000)]
    content = build_workbook(
        [[*PRESETS, "flow_rate"], *([1, 1, value] for value in values)]
    )
    data_dir = tables.write(tmp_path, workbooks=[make_upload(1, "a", content)])
    readings_df = workbooks.read_workbooks(spark, data_dir)

    assert readings_df.select("seq", "flow_rate").orderBy("seq").collect() == list(
        enumerate(values, 1)
    )


def load_workbook_readings(spark, data_dir: str) -> dict[int, list[dict]]:
    """Return decoded readings grouped by workbook, using the workbook ID as the asset ID."""
    readings_by_workbook = {}
    for row in workbooks.read_workbooks(spark, data_dir).toArrow().to_pylist():
        reading = row | {"asset_id": row["workbook_id"], "received_at": tables.START}
        readings_by_workbook.setdefault(row["workbook_id"], []).append(reading)
    return readings_by_workbook


def test_computes_features_independently_per_workbook(
    spark, awkward_dir, tight_limits, tmp_path
):
    features_pdf = workbooks.workbook_features(spark, awkward_dir).toArrow().to_pandas()
    columns = ["seq", "fail", LABEL, *FEATURES]

    for workbook_id, rows in load_workbook_readings(spark, awkward_dir).items():
        actual = features_pdf[features_pdf["workbook_id"] == workbook_id]
        assert len(actual) == len(rows)
        if len(rows) > 1:
            workbook_dir = tables.write(tmp_path / str(workbook_id), readings=rows)
            expected = run_reference_sql("feature_table", workbook_dir)
            assert set(actual["n_sensors"]) == {6}
            assert_same_rows(actual[columns], expected.select(columns))


def test_infers_sensors_regardless_of_header_names(spark, uploads_dir):
    features_df = workbooks.workbook_features(spark, uploads_dir).orderBy(
        "workbook_id", "seq"
    )
    columns = ("n_sensors", SUM, "max_value_among_feat", "n_equip_feats_abv_85_pct")

    assert features_df.select(*columns).collect() == [
        (2, 99.5, 99.0, 1),
        (2, 99.5, 98.0, 0),
        (2, 99.5, 97.0, 1),
        (2, 96.5, 96.5, 0),
        (2, 0.0, None, 0),
        (0, 0.0, None, 0),
        (0, 0.0, None, 0),
    ]


def test_only_current_workbooks_are_scored(spark, awkward_dir, tmp_path):
    readings_by_workbook = load_workbook_readings(spark, awkward_dir)
    current_rows = [
        row
        for workbook_id in (2, 3, 4, 5, 6)
        for row in readings_by_workbook[workbook_id]
    ]
    fleet_dir = tables.write(
        tmp_path, readings=current_rows, stored_models=tables.stored_models()
    )
    expected = run_reference_sql("newest_scores", fleet_dir)
    expected = expected.rename_columns({"asset_id": "workbook_id", "label": LABEL})

    actual = scoring.score_workbooks(spark, awkward_dir).drop("file_path")
    assert_same_rows(actual, expected.select(actual.columns))


def test_landing_table_supports_schema_evolution(spark, tmp_path):
    def ingest(*uploads):
        data_dir = tables.write(tmp_path / "data", workbooks=list(uploads))
        return workbooks.land_any_workbook(spark, data_dir, str(tmp_path))

    first_upload = make_upload(
        1, "a", build_workbook([["Heat (°C)", "seq"], [1.5, 7], [2.5, 8]])
    )
    ingest(first_upload, make_upload(2, "b", None))
    drifted_rows = [
        ["ok", "Heat (°C)", "heat c", "ok"],
        [True, "n/a", 3.5, False, styled_cell(45658)],
    ]
    landed_df = ingest(first_upload, make_upload(3, "c", build_workbook(drifted_rows)))

    sorted_df = landed_df.drop("file_path", "uploaded_at").orderBy("workbook_id", "seq")
    rows = sorted_df.toArrow().to_pylist()
    assert [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ] == [
        {"workbook_id": 1, "seq": 1, "heat_c": 1.5, "seq_double": 7.0},
        {"workbook_id": 1, "seq": 2, "heat_c": 2.5, "seq_double": 8.0},
        {
            "workbook_id": 3,
            "seq": 1,
            "ok": True,
            "ok_boolean": False,
            "heat_c_string": "n/a",
            "heat_c_double": 3.5,
            "column_5": datetime(2025, 1, 1, tzinfo=UTC),
        },
    ]


def test_landing_is_idempotent_after_failure_between_commits(
    spark, uploads_dir, tmp_path
):
    def raise_interrupted(*_):
        raise InterruptedError

    uploads_df = read_table(spark, uploads_dir, "workbooks")
    interrupted_table = LandingTable(spark, str(tmp_path))
    interrupted_table.uploads.append = raise_interrupted
    with pytest.raises(InterruptedError):
        interrupted_table.land(uploads_df)
    table = LandingTable(spark, str(tmp_path))
    count_before_retry = table.read().count()
    table.land(uploads_df)

    assert table.read().count() == count_before_retry > 0


def test_wide_upload_does_not_affect_other_workbooks(spark, tmp_path):
    wide = build_workbook([[f"c{i}" for i in range(600)], [0.5] * 600])
    narrow = build_workbook(
        [["temperature", "Fail", "read_at"], [1.5, True, styled_cell(45658)]]
    )
    for i, content in enumerate((wide, narrow)):
        data_dir = tables.write(tmp_path, workbooks=[make_upload(i, str(i), content)])
        landed_df = workbooks.land_any_workbook(spark, data_dir, str(tmp_path))
    table = LandingTable(spark, f"{tmp_path}/landed")
    columns = ["temperature", "fail", "read_at", "c599"]

    assert len(landed_df.columns) == 4 + 603
    rows = (
        table.read(columns).orderBy("workbook_id").select(columns).toArrow().to_pylist()
    )
    assert [tuple(row.values()) for row in rows] == [
        (None, None, None, 0.5),
        (1.5, True, datetime(2025, 1, 1, tzinfo=UTC), None),
    ]
    assert table.rows.read().where("workbook_id = 1").first().double_cells == {
        "1:temperature": 1.5
    }


def test_handles_malformed_and_edge_case_cells(spark, tmp_path):
    # Synthetic cases: a numeric cell containing text, and an out-of-range shared string index.
    non_numeric = RawCell("", "<v>n/a</v>")
    dangling_ref = RawCell('t="s"', "<v>99</v>")
    offset_timestamp = RawCell('t="d"', "<v>2025-01-01T12:00:00+02:00</v>")
    escaped_text = "a_x2028_b_xD83D__xDE00_ _x005F_x000D_ _xD83D_"
    rows = [
        [*PRESETS, "pressure", "read_at", "note"],
        [1, 1, non_numeric, offset_timestamp, escaped_text],
    ]
    content = build_workbook([*rows, [1, 1, 2.5, None, dangling_ref]])
    data_dir = tables.write(tmp_path, workbooks=[make_upload(1, "a", content)])
    actual = (
        workbooks.read_workbooks(spark, data_dir).orderBy("seq").toArrow().to_pydict()
    )
    audit = workbooks.workbook_audit(spark, data_dir).first()

    assert actual["pressure"] == [None, 2.5]
    assert actual["read_at"] == [datetime(2025, 1, 1, 10, tzinfo=UTC), None]
    assert actual["note"] == ["a\u2028b😀 _x000D_ \ufffd", None]
    assert (audit.status, audit.n_bad_cells) == ("accepted", 1)
