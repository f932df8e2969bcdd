"""Persistence for failure models.

A saved model consists of one Parquet row and a regime medians table referenced by that row. The
table is written first, so a model is complete once its row exists. Tables such as ``stored_models``
may instead embed the regime medians in each row; in both cases the medians stay on the executors.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wearcast.errors import ModelError
from wearcast.layout import (
    DEFAULT_FEATURES,
    MODEL_INPUTS,
    SENSORS,
    FeatureSettings,
    Holdout,
)
from wearcast.sources.folders import Folder
from wearcast.sources.outputs import VersionedTable
from wearcast.sources.tables import find_schema_mismatches, create_small_dataframe

REGIME_TABLE = "regime_table"

_NUMBERS_SCHEMA = (
    "model_id bigint, trained_at timestamp, intercept double, coefficients array<double>, "
    "means array<double>, scales array<double>, thresholds array<double>, median_sum double"
)
_ROW_SCHEMA = (
    f"{_NUMBERS_SCHEMA}, max_regimes bigint, sensors array<string>, "
    "features struct<mean_window int, std_window int, min_count int, percentile double, "
    "warm_up_fill double>, holdout struct<test_share double, seed bigint, latest_by string>"
)


@dataclass(frozen=True)
class FailureModel:
    """A logistic regression model over the seven model inputs, with its training statistics.

    Attributes:
        intercept, coefficients: define the log-odds of failure over the standardised inputs.
        means, scales: used to standardise each input as ``(input - mean) / scale``.
        thresholds: the upper threshold for each of the ``sensors``.
        median_sum: the baseline of the sensor sum.
        regime_medians: the baseline per regime, as a DataFrame of the regime columns and
            ``median_sum`` with at most ``max_regimes`` rows.
        features, holdout: the training settings; ``holdout`` is None if unknown.
    """

    model_id: int
    trained_at: datetime
    intercept: float
    coefficients: list[float]
    means: list[float]
    scales: list[float]
    thresholds: list[float]
    median_sum: float
    regime_medians: DataFrame = field(compare=False)
    max_regimes: int = field(compare=False)
    sensors: list[str] = field(default_factory=lambda: list(SENSORS))
    features: FeatureSettings = DEFAULT_FEATURES
    holdout: Holdout | None = None

    def __post_init__(self) -> None:
        errors = self._problems()
        if errors:
            raise ModelError(
                f"Model {self.model_id} is malformed: " + "; ".join(errors)
            )

    @property
    def terms(self) -> list[float]:
        """The intercept followed by the coefficients."""
        return [self.intercept, *self.coefficients]

    @property
    def regime(self) -> list[str]:
        """The names of the regime columns."""
        return [name for name in self.regime_medians.columns if name != "median_sum"]

    def _problems(self) -> list[str]:
        null_fields = [
            name
            for name, value in vars(self).items()
            if value is None and name != "holdout"
        ]
        if null_fields:
            return [f"{name} is null" for name in null_fields]
        numeric_fields = {
            "intercept": ([self.intercept], 1),
            "coefficients": (self.coefficients, len(MODEL_INPUTS)),
            "means": (self.means, len(MODEL_INPUTS)),
            "scales": (self.scales, len(MODEL_INPUTS)),
            "thresholds": (self.thresholds, len(self.sensors)),
            "median_sum": ([self.median_sum], 1),
        }
        errors = [
            f"{name} must hold {length} finite numbers"
            for name, (values, length) in numeric_fields.items()
            if len(values) != length
            or not all(v is not None and math.isfinite(v) for v in values)
        ]
        if any(scale is not None and scale <= 0 for scale in self.scales):
            errors.append("scales must be positive")
        return errors


def save_model(spark: SparkSession, model: FailureModel, path: str) -> None:
    """Save a model to ``path``, replacing the previous one only after the write completes."""
    VersionedTable(spark, path).replace(prepare_model_row(model, path))


def prepare_model_row(model: FailureModel, path: str) -> DataFrame:
    """Write the model's regime medians under ``path`` and return its row for the model table."""
    settings = {name: getattr(model, name) for name in ("features", "holdout")}
    record = vars(model) | {
        name: value and asdict(value) for name, value in settings.items()
    }
    model_df = create_small_dataframe(
        model.regime_medians.sparkSession, [record], _ROW_SCHEMA
    )
    return with_regime_table(model_df, model.regime_medians, path)


def with_regime_table(
    models_df: DataFrame, medians_df: DataFrame, path: str
) -> DataFrame:
    """Write regime medians to a hidden folder under ``path`` and reference it in each model row."""
    relative_path = f"_regime_medians/{uuid.uuid4().hex}"
    medians_df.write.parquet(f"{path}/{relative_path}")
    return models_df.withColumn(REGIME_TABLE, F.lit(relative_path))


def read_regime_table(spark: SparkSession, path: str, relative_path: str) -> DataFrame:
    """Read the regime medians referenced by a row of the model table at ``path``."""
    folder = Folder(spark, path) / relative_path
    if not folder.exists():
        raise ModelError(f"The model at {path} has lost its regime medians")
    return spark.read.parquet(folder.path)


def next_model_id(spark: SparkSession, path: str) -> int:
    """Return the ID for the next model saved to ``path``."""
    return (VersionedTable(spark, path).version() or 0) + 1


def load_model(spark: SparkSession, path: str) -> FailureModel:
    """Load the model written by ``save_model``, or the latest one in a Parquet table of models.

    The latest model is chosen by ``trained_at``, with ties broken by the highest ``model_id``.
    Raises ModelError if there is no complete and well-formed model.
    """
    stored_df = _read_stored(spark, path)
    latest = _load(
        stored_df.orderBy(F.desc("trained_at"), F.desc("model_id")).limit(1),
        stored_df,
        path,
    )
    if not latest:
        raise ModelError(f"The model table at {path} is empty")
    return latest[0]


def load_models(spark: SparkSession, path: str) -> list[FailureModel]:
    """Load all models in a table, oldest first."""
    stored_df = _read_stored(spark, path)
    return sorted(
        _load(stored_df, stored_df, path),
        key=lambda model: (model.trained_at, model.model_id),
    )


def read_model_tables(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return all model rows and their regime medians, keyed by ``model_id``."""
    stored_df = _read_stored(spark, path)
    if REGIME_TABLE not in stored_df.columns:
        return stored_df, stored_df.select("model_id", F.inline("regime_medians"))
    medians_dfs = (
        read_regime_table(spark, path, name).withColumn(
            "model_id", F.lit(model_id).cast("bigint")
        )
        for model_id, name in stored_df.select("model_id", REGIME_TABLE).collect()
    )
    return stored_df, reduce(DataFrame.unionByName, medians_dfs)


def _load(
    selected_df: DataFrame, stored_df: DataFrame, path: str
) -> list[FailureModel]:
    """Deserialise the selected rows of a stored model table."""
    columns = [
        name
        for name in StructType.fromDDL(_ROW_SCHEMA).names
        if name in stored_df.columns
    ]
    regime_metadata = (
        [REGIME_TABLE] if REGIME_TABLE in stored_df.columns else _regime_list_checks()
    )
    models = []
    for record in selected_df.select(*columns, *regime_metadata).toArrow().to_pylist():
        if error := record.pop("problem", None):
            raise ModelError(
                f"Model {record['model_id']} is malformed: regime_medians {error}"
            )
        if REGIME_TABLE in record:
            medians_df = read_regime_table(
                stored_df.sparkSession, path, record.pop(REGIME_TABLE)
            )
        else:
            model_df = stored_df.filter(F.col("model_id") == record["model_id"])
            medians_df = model_df.select(F.inline("regime_medians"))
        settings_types = {"features": FeatureSettings, "holdout": Holdout}
        record |= {
            name: cls(**record[name])
            for name, cls in settings_types.items()
            if record.get(name)
        }
        models.append(FailureModel(**record, regime_medians=medians_df))
    return models


def _regime_list_checks() -> list[Column]:
    """Return columns for the size of the embedded regime medians array and any validation error."""
    entries = F.col("regime_medians")
    all_finite = F.forall(entries, lambda entry: F.abs(entry["median_sum"]) < math.inf)
    regimes = F.array_distinct(
        F.transform(entries, lambda entry: entry.dropFields("median_sum"))
    )
    error = F.when(~all_finite.eqNullSafe(True), "must hold finite numbers").when(
        F.size(regimes) < F.size(entries), "lists a regime twice"
    )
    return [F.size(entries).alias("max_regimes"), error.alias("problem")]


def _read_stored(spark: SparkSession, path: str) -> DataFrame:
    table = VersionedTable(spark, path)
    is_versioned = table.version() is not None
    if not is_versioned and all(
        name.startswith(("_", ".")) for name in table.folder.names()
    ):
        raise ModelError(f"There is no complete model at {path}; train one first")
    try:
        stored_df = table.read() if is_versioned else spark.read.parquet(path)
    except Exception as error:
        raise ModelError(f"The model at {path} cannot be read") from error
    mismatches = find_schema_mismatches(stored_df, _NUMBERS_SCHEMA)
    dtypes = dict(stored_df.dtypes)
    medians_type = dtypes.get("regime_medians", "")
    if REGIME_TABLE not in dtypes and not (
        medians_type.startswith("array<") and "median_sum:" in medians_type
    ):
        mismatches.append("regime_medians is not a list of records with a median_sum")
    if mismatches:
        raise ModelError(f"The model at {path} is malformed: " + "; ".join(mismatches))
    return stored_df
