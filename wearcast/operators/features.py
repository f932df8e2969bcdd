"""Label and feature engineering shared by training, scoring and streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wearcast.functions import rolling
from wearcast.functions.columns import column, typed_literal
from wearcast.functions.rowwise import (
    array_std,
    array_sum,
    finite,
    row_max,
    row_std,
    row_sum,
)
from wearcast.layout import (
    DEFAULT_FEATURES,
    DEVIATION,
    FLAG_ARRAY,
    HIGH_COUNT,
    LABEL,
    REGIME_DEVIATION,
    SENSOR_ARRAY,
    SENSOR_MAX,
    SENSOR_STD,
    SUM,
    SUM_DIFF,
    SUM_DIFF_TOTAL,
    SUM_MEAN,
    SUM_STD,
    FeatureSettings,
    Layout,
)
from wearcast.operators.baselines import estimate_baselines, fit_baselines
from wearcast.operators.slicing import SLICE, Slicing
from wearcast.sources.staging import stage


def slice_series(readings: DataFrame, layout: Layout) -> Slicing:
    """Plan slices of long series with enough overlap for the label and all rolling features."""
    look_back = layout.features.look_back
    return Slicing.plan(
        readings, layout.series, layout.order, before=look_back, after=1
    )


def with_sensor_summary(readings: DataFrame, layout: Layout) -> DataFrame:
    """Add the row-wise sum and maximum of the sensor values."""
    if layout.is_wide:
        sensor_array = F.transform(F.array(*map(column, layout.sensors)), finite)
        summary = {
            SUM: array_sum(layout.sensor_array),
            SENSOR_MAX: F.array_max(SENSOR_ARRAY),
        }
        return readings.withColumn(SENSOR_ARRAY, sensor_array).withColumns(summary)
    values = layout.sensor_values
    return readings.withColumns({SUM: row_sum(values), SENSOR_MAX: row_max(values)})


def with_output_features(rows: DataFrame, layout: Layout) -> DataFrame:
    """Add output-only features: the standard deviation across sensors and one column per flag."""
    if layout.is_wide:
        new_cols = {
            name: F.expr(f"{FLAG_ARRAY}[{i}]") for i, name in enumerate(layout.flags)
        }
        new_cols[SENSOR_STD] = array_std(layout.sensor_array, F.col(SENSOR_MAX))
        return rows.withColumns(new_cols).drop(SENSOR_ARRAY, FLAG_ARRAY)
    return rows.withColumn(SENSOR_STD, row_std(layout.sensor_values, F.col(SENSOR_MAX)))


def trend_statistics(
    recent_values: Sequence[Column], settings: FeatureSettings = DEFAULT_FEATURES
) -> tuple[Column, Column, Column, Column]:
    """Return the latest difference, rolling sum of differences, rolling mean and rolling std."""
    diffs = rolling.differences(recent_values)
    return (
        diffs[-1],
        rolling.rolling_sum(diffs, settings.mean_window, settings.min_count),
        rolling.rolling_mean(recent_values, settings.mean_window, settings.min_count),
        rolling.rolling_std(recent_values, settings.std_window, settings.min_count),
    )


def with_trend(
    rows: DataFrame, series: WindowSpec, settings: FeatureSettings = DEFAULT_FEATURES
) -> DataFrame:
    """Add the differences and rolling statistics of the sensor sum."""
    recent_values = rolling.recent_values(F.col(SUM), series, settings.look_back + 1)
    lags = {f"_recent_{index}": value for index, value in enumerate(recent_values)}
    trend = trend_statistics([F.col(name) for name in lags], settings)
    trend_cols = dict(zip((SUM_DIFF, SUM_DIFF_TOTAL, SUM_MEAN, SUM_STD), trend))
    return rows.withColumns(lags).withColumns(trend_cols).drop(*lags)


def with_history(rows: DataFrame, layout: Layout, slicing: Slicing) -> DataFrame:
    """Deduplicate readings and add trend features, plus the label if a failure column exists."""

    def add_window_features(deduped: DataFrame, series: WindowSpec) -> DataFrame:
        if layout.fail in deduped.columns:
            fail = column(layout.fail)
            deduped = deduped.withColumn(layout.fail, rolling.encode_failure(fail))
            deduped = deduped.withColumn(LABEL, rolling.failure_label(fail, series))
        return with_trend(deduped, series, layout.features)

    return slicing.windowed(rows, add_window_features)


def build_series_features(readings: DataFrame, layout: Layout) -> DataFrame:
    """Deduplicate readings and add the label and all features that need no fitted statistics."""
    summarised = with_sensor_summary(readings, layout)
    return with_history(summarised, layout, slice_series(readings, layout)).drop(SLICE)


def build_all_features(
    readings: DataFrame, layout: Layout, *, exact: bool = True
) -> DataFrame:
    """Deduplicate readings and add the label and all features, fitting baselines on the same data.

    Other input columns pass through. ``exact=False`` approximates the medians and high thresholds.
    """
    layout.check(readings, labelled=False)
    rows = stage(build_series_features(readings, layout))
    baselines = (
        fit_baselines(rows, layout) if exact else estimate_baselines(rows, layout)
    )
    return with_output_features(baselines.measure(rows, layout), layout)


def fill_model_inputs(
    features: DataFrame, settings: FeatureSettings = DEFAULT_FEATURES
) -> DataFrame:
    """Fill null model inputs and ensure they are all doubles.

    Rolling features default to ``warm_up_fill`` during warm-up. Without a regime median, the
    deviation from the overall median is used. Only the maximum stays null, if all sensors are null.
    """
    return features.withColumns(
        {
            SUM_MEAN: F.coalesce(SUM_MEAN, F.lit(settings.warm_up_fill)),
            SUM_STD: F.coalesce(SUM_STD, F.lit(settings.warm_up_fill)),
            HIGH_COUNT: F.col(HIGH_COUNT).cast("double"),
            REGIME_DEVIATION: F.coalesce(REGIME_DEVIATION, DEVIATION),
        }
    )


def is_usable() -> Column:
    """Return a predicate for trainable readings: those with a label and a non-null sensor value."""
    return F.col(LABEL).isNotNull() & F.col(SENSOR_MAX).isNotNull()


def select_input_sources(
    features: DataFrame, layout: Layout, *extra_cols: Column | str
) -> DataFrame:
    """Select the ``build_series_features`` columns needed to derive the model inputs."""
    sensors = [SENSOR_ARRAY] if layout.is_wide else map(column, layout.sensors)
    derived = (LABEL, SUM, SUM_MEAN, SUM_STD, SENSOR_MAX)
    return features.select(*layout.key, *layout.regime, *sensors, *derived, *extra_cols)


def unpivot_sensors(
    rows: DataFrame, layout: Layout, *id_cols: Column | str
) -> DataFrame:
    """Unpivot sensors to long format, with ``sensor``, ``place`` (sensor index) and ``value``."""
    sensor_names = typed_literal(list(layout.sensors), "array<string>")
    exploded = rows.select(
        *id_cols, F.posexplode(layout.sensor_array).alias("place", "value")
    )
    return exploded.withColumn("sensor", F.get(sensor_names, "place"))
