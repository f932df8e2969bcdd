"""Column roles for readings tables and the names of derived columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, NumericType, TimestampType

from wearcast.errors import SchemaError, WearcastError
from wearcast.functions import rolling
from wearcast.functions.columns import column, continuous_columns
from wearcast.functions.rowwise import finite

LABEL = "verge_of_failing"
SUM = "sum_of_variables"
SUM_DIFF = "diff_sum_of_variables"
SUM_DIFF_TOTAL = "diff_acum_sum_of_variables"
SUM_MEAN = "sum_of_variables_ma"
SUM_STD = "sum_of_variables_std"
MEDIAN = "median_sum_of_variables"
DEVIATION = "diff_median_sum_of_variables"
REGIME_MEDIAN = "median_sum_of_variables_preset"
REGIME_DEVIATION = "diff_median_sum_of_variables_preset"
SENSOR_MAX = "max_value_among_feat"
SENSOR_STD = "std_equip_features"
HIGH_COUNT = "n_equip_feats_abv_85_pct"

FEATURES = (
    SUM,
    SUM_DIFF,
    SUM_DIFF_TOTAL,
    SUM_MEAN,
    SUM_STD,
    MEDIAN,
    DEVIATION,
    REGIME_MEDIAN,
    REGIME_DEVIATION,
    SENSOR_MAX,
    SENSOR_STD,
    HIGH_COUNT,
)

# Failure model inputs, in coefficient order.
MODEL_INPUTS = (
    SUM,
    SUM_MEAN,
    HIGH_COUNT,
    SENSOR_MAX,
    SUM_STD,
    REGIME_DEVIATION,
    DEVIATION,
)
TERM_NAMES = ("intercept", *MODEL_INPUTS)

# Fleet sensor columns, in the same order as a stored model's thresholds.
SENSORS = (
    "temperature",
    "pressure",
    "vibration_axial",
    "vibration_radial",
    "flow_rate",
    "motor_current",
)

# Query planning is too slow with hundreds of columns per expression. Above this limit, sensors and
# their flags are packed into two array columns from the sensor summary step onwards.
MAX_SENSOR_COLUMNS = 32
SENSOR_ARRAY = "_sensor_values"
FLAG_ARRAY = "_sensor_flags"


@dataclass(frozen=True)
class FeatureSettings:
    """Feature engineering settings, saved with the model and reused for scoring.

    Attributes:
        mean_window: window size for the rolling mean and the rolling sum of differences.
        std_window: window size for the rolling standard deviation.
        min_count: minimum number of non-null values required for a rolling statistic.
        percentile: per-sensor percentile at or above which a value is flagged as high.
        warm_up_fill: fill value for rolling model inputs that have too few values.
    """

    mean_window: int = rolling.MEAN_WINDOW_ROWS
    std_window: int = rolling.STD_WINDOW_ROWS
    min_count: int = rolling.MIN_PERIODS
    percentile: float = 85.0
    warm_up_fill: float = -1.0

    def __post_init__(self) -> None:
        if not 1 <= self.min_count <= min(self.mean_window, self.std_window):
            raise WearcastError(
                "min_count must lie from 1 to the size of the shorter window"
            )
        if not (0 <= self.percentile <= 100 and math.isfinite(self.warm_up_fill)):
            raise WearcastError(
                "The percentile must lie from 0 to 100, and the fill be finite"
            )

    @property
    def high_quantile(self) -> float:
        return self.percentile / 100

    @property
    def reach(self) -> int:
        """Maximum number of preceding readings that a model input depends on."""
        return max(self.mean_window, self.std_window) - 1

    @property
    def look_back(self) -> int:
        """Maximum number of preceding readings that any feature depends on."""
        return max(self.mean_window, self.reach)


@dataclass(frozen=True)
class Holdout:
    """Train/test split settings. ``test_share`` is the fraction of examples held out.

    The split is random using ``seed``, or chronological if ``latest_by`` names a timestamp column.
    """

    test_share: float = 0.2
    seed: int = 42
    latest_by: str | None = None


DEFAULT_FEATURES = FeatureSettings()
RANDOM_FIFTH = Holdout()
LATEST_FIFTH = Holdout(latest_by="received_at")


@dataclass(frozen=True)
class Layout:
    """Maps the columns of a readings table to their roles.

    Attributes:
        sensors: measurement columns. Null, NaN and infinite values are treated as missing.
        series: key columns identifying a machine's time series; empty for a single-series table.
        order: numeric or timestamp column that increases within a series. Non-null; may have gaps.
            Rows with the same ``series`` and ``order`` values are treated as duplicates.
        regime: operator setting columns that define an operating regime.
        fail: failure flag column, either boolean or 0/1.
        features: settings for deriving features from these columns.
        trusted_order: whether the table is known to satisfy the ``order`` constraints, which lets
            ``check`` skip a table scan.
    """

    sensors: tuple[str, ...]
    series: tuple[str, ...] = ()
    order: str = "seq"
    regime: tuple[str, ...] = ("preset_1", "preset_2")
    fail: str = "fail"
    features: FeatureSettings = DEFAULT_FEATURES
    trusted_order: bool = False

    @classmethod
    def infer(cls, readings: DataFrame, series: Sequence[str] = (), **roles) -> Layout:
        """Infer a layout, treating floating-point columns with no other role as sensors."""
        layout = cls((), tuple(series), **roles)
        reserved_cols = (*layout.key, *layout.regime, layout.fail)
        return replace(
            layout, sensors=tuple(continuous_columns(readings, exclude=reserved_cols))
        )

    @property
    def key(self) -> tuple[str, ...]:
        """Key columns that identify a reading."""
        return (*self.series, self.order)

    @property
    def flags(self) -> tuple[str, ...]:
        """Names of the high-value flag columns, one per sensor."""
        return tuple(f"flag_{sensor}" for sensor in self.sensors)

    @property
    def is_wide(self) -> bool:
        """Whether the sensors are packed into an array column."""
        return len(self.sensors) > MAX_SENSOR_COLUMNS

    @property
    def sensor_values(self) -> tuple[Column, ...]:
        """Sensor values as doubles, null where missing."""
        if self.is_wide:
            return tuple(
                F.get(SENSOR_ARRAY, index) for index in range(len(self.sensors))
            )
        return tuple(finite(column(sensor)) for sensor in self.sensors)

    @property
    def sensor_array(self) -> Column:
        """``sensor_values`` as a single array column."""
        if self.is_wide:
            return F.col(SENSOR_ARRAY)
        return F.array(*self.sensor_values).cast("array<double>")

    def check(self, readings: DataFrame, *, labelled: bool) -> None:
        """Validate ``readings`` or raise SchemaError. ``fail`` is required only if ``labelled``."""
        dtypes = {field.name: field.dataType for field in readings.schema}
        required_cols = [*self.key, *self.regime, *self.sensors] + (
            [self.fail] if labelled else []
        )
        errors = [f"{name} is missing" for name in required_cols if name not in dtypes]
        allowed_types = dict.fromkeys(self.sensors, NumericType)
        allowed_types[self.order] = (NumericType, TimestampType)
        allowed_types[self.fail] = (BooleanType, IntegralType)
        errors += [
            f"{name} cannot be {dtypes[name].simpleString()}"
            for name, expected_types in allowed_types.items()
            if name in dtypes and not isinstance(dtypes[name], expected_types)
        ]
        if errors:
            raise SchemaError("Unusable readings: " + "; ".join(errors))
        if not self.trusted_order:
            self._check_order(readings)

    def _check_order(self, readings: DataFrame) -> None:
        """Reject null order values and key conflicts, which would lose rows in deduplication."""
        row_hash = F.xxhash64(F.to_json(F.struct(*map(column, readings.columns))))
        has_conflict = (F.min(row_hash) != F.max(row_hash)).alias("_differs")
        keys_df = readings.groupBy(*map(column, self.key)).agg(has_conflict)
        if invalid_row := keys_df.filter(
            column(self.order).isNull() | F.col("_differs")
        ).first():
            key_description = ", ".join(
                f"{name} = {invalid_row[name]}" for name in self.key
            )
            raise SchemaError(
                f"Unusable readings: {self.order} must never be null, nor shared by different "
                f"readings of a series, as it is at {key_description}"
            )


FLEET_LAYOUT = Layout(SENSORS, series=("asset_id",), trusted_order=True)
WORKBOOK_LAYOUT = Layout(SENSORS, series=("workbook_id",), trusted_order=True)
