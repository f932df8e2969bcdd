"""Small synthetic input tables covering every data quality issue the jobs must handle."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import spreadsheets
from wearcast.layout import SENSORS

START = datetime(2025, 1, 20, tzinfo=UTC)
SKEWED_ASSET_ID = 1

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_PRESET_FIELDS = [("preset_1", pa.int32()), ("preset_2", pa.int32())]
_KEY_FIELDS = [("asset_id", pa.int64()), ("seq", pa.int64())]
_VALUE_FIELDS = [
    ("read_at", _TIMESTAMP_TYPE),
    *_PRESET_FIELDS,
    *((sensor, pa.float64()) for sensor in SENSORS),
    ("fail", pa.bool_()),
    ("note", pa.string()),
]
_MODEL_ARRAY_COLUMNS = ("coefficients", "means", "scales", "thresholds")
_RIG_FLAGS = ("flag_manual", "door_flag", "was_flagged")
_RIG_SENSORS = ("casing_heat", "inlet_pressure", "shaft_sway", "torque")

SCHEMAS = {
    "readings": [*_KEY_FIELDS, ("received_at", _TIMESTAMP_TYPE), *_VALUE_FIELDS],
    "reading_corrections": [
        ("correction_id", pa.int64()),
        *_KEY_FIELDS,
        ("issued_at", _TIMESTAMP_TYPE),
        ("withdrawn", pa.bool_()),
        *_VALUE_FIELDS,
    ],
    "workbooks": [
        ("workbook_id", pa.int64()),
        ("file_path", pa.string()),
        ("uploaded_at", _TIMESTAMP_TYPE),
        ("content", pa.binary()),
    ],
    "rig_readings": [
        ("seq", pa.int64()),
        *_PRESET_FIELDS,
        *(
            (name, pa.float32() if name == "casing_heat" else pa.float64())
            for name in _RIG_SENSORS
        ),
        ("rpm", pa.int32()),
        *((name, pa.bool_()) for name in (*_RIG_FLAGS, "fail")),
        ("crew", pa.string()),
    ],
    "assets": [("asset_id", pa.int64()), ("kind", pa.string()), ("site", pa.string())],
    "stored_models": [
        ("model_id", pa.int64()),
        ("trained_at", _TIMESTAMP_TYPE),
        *((name, pa.float64()) for name in ("intercept", "median_sum")),
        *((name, pa.list_(pa.float64())) for name in _MODEL_ARRAY_COLUMNS),
        (
            "regime_medians",
            pa.list_(pa.struct([*_PRESET_FIELDS, ("median_sum", pa.float64())])),
        ),
    ],
    "scored_cases": [
        *((name, pa.int64()) for name in ("case_id", "classifier_id", "asset_id")),
        ("scored_at", _TIMESTAMP_TYPE),
        ("prob_pos", pa.float64()),
        ("target", pa.int32()),
    ],
}


def write(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each of the named tables in ``data_dir``."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows, schema=pa.schema(SCHEMAS[name])), part_path
        )
    return str(data_dir)


def awkward(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    fleet_readings = readings(rng)
    return {
        "readings": fleet_readings,
        "reading_corrections": make_corrections(rng, fleet_readings),
        "workbooks": workbooks(rng),
        "rig_readings": rig_readings(rng),
        "assets": assets(),
        "stored_models": stored_models(),
        "scored_cases": scored_cases(rng),
    }


def make_reading(
    asset_id: int, seq: int, level: float = 10, hour: int | None = None, **values
) -> dict:
    """Build a valid reading, received ``seq`` hours after ``START`` by default."""
    timestamp = START + timedelta(hours=seq if hour is None else hour)
    row = {
        "asset_id": asset_id,
        "seq": seq,
        "read_at": timestamp,
        "received_at": timestamp,
    }
    row |= {"preset_1": 1, "preset_2": 1, "fail": False}
    return row | dict.fromkeys(SENSORS, level) | values


def readings(rng: random.Random) -> list[dict]:
    """Generate readings with key skew, extreme sequence numbers and many duplicates.

    The skewed asset also has a long failure episode and a stuck sensor.
    """
    row_counts = {
        SKEWED_ASSET_ID: 330,
        2: 1,
        3: 2,
        4: 60,
        5: 45,
        6: 38,
        7: 30,
        -8: 25,
        2**62: 35,
    }
    start_seqs = {4: -30, 5: 2**63 - 10**15, 6: -(2**63)}
    rows = []
    for asset_id, n_rows in row_counts.items():
        seq = start_seqs.get(asset_id, 1)
        failing = asset_id == 7
        for step in range(n_rows):
            fails_next = rng.random() < (0.6 if failing else 0.1)
            fails_next |= asset_id == SKEWED_ASSET_ID and 100 <= step < 140
            hour = 6 * (400 * step // n_rows) + rng.choice([0] * 12 + [24, 200])
            row = make_reading(
                asset_id,
                seq,
                hour=hour,
                **_random_measurements(rng, failing, fails_next),
            )
            delay = rng.choice([0, 0, 0, 1, 1, 86_400, 86_401, -1, 10**9, None])
            row["read_at"] = (
                None if delay is None else row["read_at"] - timedelta(seconds=delay)
            )
            if asset_id == 4:
                row["flow_rate"] = None
            if asset_id == SKEWED_ASSET_ID and step >= 280:
                row["pressure"] = None if step == 290 else 10.25
            rows.append(row)
            seq = seq + rng.choice([1] * 8 + [2, 10**12])
            failing = fails_next
    rows += rng.sample(rows, 30) + [rows[120]] * 250
    rng.shuffle(rows)
    return rows


def make_corrections(rng: random.Random, fleet_readings: list[dict]) -> list[dict]:
    keys = sorted({(row["asset_id"], row["seq"]) for row in fleet_readings})
    target_keys = rng.sample(keys, 25) + [(2, 1), (3, 0), (99, 5)]
    target_keys += [(asset_id, seq + 1) for asset_id, seq in rng.sample(keys, 10)]
    rows = []
    for correction_id in rng.sample(range(1000), 90):
        asset_id, seq = rng.choice(target_keys)
        correction = {
            "correction_id": correction_id,
            "issued_at": START + timedelta(days=rng.randrange(3)),
            "withdrawn": rng.random() < 0.3,
        }
        rows.append(
            make_reading(
                asset_id,
                seq,
                hour=0,
                **correction,
                **_random_measurements(rng, False, False),
            )
        )
    return rows + rows[:5]


def workbooks(rng: random.Random) -> list[dict]:
    headers = ["read_at", "Preset_1", "Preset_2", *SENSORS, "Fail", "note"]
    rows = []
    for workbook_id, n_rows in enumerate([70, 0, 1, 45, 30, 50, 20]):
        sheet, failing = [headers], False
        for step in range(n_rows):
            fails_next = rng.random() < (0.6 if failing else 0.15)
            values = _random_measurements(rng, failing, fails_next).values()
            cells = [
                spreadsheets.ERROR if _is_non_finite(value) else value
                for value in values
            ]
            sheet.append([spreadsheets.styled_cell(45700 + step / 4), *cells])
            failing = fails_next
        content = spreadsheets.build_workbook(sheet)
        rows.append(make_upload(workbook_id, f"log {workbook_id % 5}.xlsx", content))
    return [*rows, rows[0], make_upload(50, "log 3.xlsx", None, day=9)]


def make_upload(
    workbook_id: int, file_path: str, content: bytes | None, day: int = 0
) -> dict:
    row = {"workbook_id": workbook_id, "file_path": file_path, "content": content}
    return row | {"uploaded_at": START + timedelta(days=day)}


def rig_readings(rng: random.Random) -> list[dict]:
    rows = []
    for seq in rng.sample(range(-50, 400), 200) + [10**15, 10**15 + 1]:
        row = _random_measurements(rng, rng.random() < 0.2, False)
        row |= {name: row[sensor] for name, sensor in zip(_RIG_SENSORS[:3], SENSORS)}
        row |= {name: rng.choice([True, False, None]) for name in _RIG_FLAGS}
        rows.append(
            row | {"seq": seq, "rpm": seq % 7, "crew": rng.choice([" a", "B ", None])}
        )
    return rows


def assets() -> list[dict]:
    rows = [(1, " Pump ", "Øst"), (2, "pump", "West"), (4, "", None), (5, None, "West")]
    rows += [(6, "FAN", "unknown"), (7, "fan", "west"), (40, "fan", "Idle")]
    return [dict(zip(("asset_id", "kind", "site"), row)) for row in rows]


def make_model_record(model_id: int, day: int = 0, **values) -> dict:
    return {
        "model_id": model_id,
        "trained_at": START + timedelta(days=day),
        "intercept": -0.4 - model_id / 10,
        "coefficients": [0.1, 0.7, 0.4, 0.3, -0.2, 0.8 + model_id / 10, 0.1],
        "means": [66.0, 65.0, 0.9, 15.0, 8.0, 1.0, 2.0],
        "scales": [14.0, 13.0, 1.2, 4.0, 7.0, 12.0, 14.0],
        "thresholds": [14.0, 14.5, 15.0, 13.5, 14.0, 12.0 + model_id],
        "median_sum": 64.0,
        "regime_medians": [
            {"preset_1": 1, "preset_2": p, "median_sum": 60.0 + p} for p in (1, 2)
        ],
    } | values


def stored_models() -> list[dict]:
    oldest = make_model_record(5, day=10, regime_medians=[])
    return [oldest, make_model_record(2, day=50), make_model_record(3, day=50)]


def scored_cases(rng: random.Random) -> list[dict]:
    """Generate cases for classifiers with continuous, tied, constant and near-identical scores.

    Also includes one classifier with a single class and one with no labels.
    """
    score_generators = {
        1: lambda target: rng.betavariate(2 + 2 * target, 3),
        2: lambda target: round(rng.betavariate(1 + target, 2), 2),
        3: lambda target: 0.5,
        4: lambda target: 0.3 + 1e-12 * rng.gauss(target, 1),
        5: lambda target: rng.random(),
        6: lambda target: rng.random(),
    }
    rows = []
    for case_id in range(1100):
        classifier_id = rng.choice([1] * 6 + [2] * 3 + [3, 4, 5, 6])
        target = int(rng.random() < 0.4)
        score = score_generators[classifier_id](target)
        if rng.random() < 0.08:
            boundary_scores = [0.0, 0.5, 1.0] if classifier_id < 3 else []
            score = rng.choice([None, math.nan, -0.1, 1.5, math.inf, *boundary_scores])
        row = {"case_id": case_id, "classifier_id": classifier_id, "prob_pos": score}
        row["target"] = {5: 0, 6: None}.get(
            classifier_id, rng.choice([target] * 20 + [2, None])
        )
        row["asset_id"] = rng.choice([1, 1, 1, 2, 4, 6, 77, None])
        rows.append(
            row | {"scored_at": START + timedelta(hours=rng.randrange(240, 330))}
        )
    return rows + rng.sample(rows, 40) + [rows[3]] * 400


def _random_measurements(rng: random.Random, failing: bool, fails_next: bool) -> dict:
    mean = 10 + 4 * failing + 2.5 * fails_next
    all_sensors_missing = rng.random() < 0.03

    def sample_sensor_value() -> float | None:
        if all_sensors_missing or rng.random() < 0.06:
            return rng.choice([None, math.nan, math.inf, -math.inf])
        return round(4 * rng.gauss(mean, 2)) / 4 if rng.random() < 0.97 else -1.5

    return {
        "preset_1": rng.choice([1] * 12 + [2] * 5 + [None]),
        "preset_2": rng.choice([1] * 30 + [2] * 20 + [3] * 8 + [-7, None]),
        **{sensor: sample_sensor_value() for sensor in SENSORS},
        "fail": None if rng.random() < 0.03 else failing,
        "note": rng.choice([None] * 6 + [" padded ", "två\nrader"]),
    }


def _is_non_finite(value) -> bool:
    return isinstance(value, float) and not math.isfinite(value)
