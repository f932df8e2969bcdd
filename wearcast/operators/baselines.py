"""Baseline statistics: the median sensor sum, overall and by regime, and per-sensor thresholds."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.functions.columns import column
from wearcast.functions.rowwise import count_true, is_high
from wearcast.layout import (
    DEFAULT_FEATURES,
    DEVIATION,
    FLAG_ARRAY,
    HIGH_COUNT,
    MEDIAN,
    REGIME_DEVIATION,
    REGIME_MEDIAN,
    SUM,
    Layout,
)
from wearcast.operators.lookups import Constants, KeyedLookup, Lookup, stage_lookup
from wearcast.operators.quantiles import (
    Pooling,
    estimated_quantiles,
    exact_quantiles,
    sorted_quantile,
)
from wearcast.settings import in_memory_limit, task_count
from wearcast.sources.staging import stage_with_metrics, stage

# Default quantile at or above which a sensor value is flagged as high.
HIGH_QUANTILE = DEFAULT_FEATURES.high_quantile

# Array column holding a row's high-value thresholds, in sensor order.
THRESHOLDS = "_thresholds"

# Variable IDs in the long-format table used for all statistics. Sensors use their 0-based index.
_SUM_OVERALL, _SUM_BY_REGIME = -2, -1


@dataclass(frozen=True)
class Baselines:
    """Fitted baseline statistics that can be joined to readings.

    Attributes:
        overall: lookup of the median sum and the per-sensor high-value thresholds.
        regimes: lookup of the median sum per regime.
        measured: the training rows with baseline features, if the fit was called with ``keep``.
    """

    overall: Lookup
    regimes: KeyedLookup
    measured: DataFrame | None = None

    def deviations(self, df: DataFrame) -> DataFrame:
        """Add the baseline statistics and the sum's deviation from the overall and regime medians.

        The regime median and deviation are null if a preset is null or the regime is unseen.
        """
        return _with_deviations(self._attach(df))

    def measure(self, df: DataFrame, layout: Layout) -> DataFrame:
        """Add the deviations, a high-value flag for each sensor and the number of flags set."""
        return _with_flags(self.deviations(df), layout).drop(THRESHOLDS)

    def _attach(self, df: DataFrame) -> DataFrame:
        if isinstance(self.overall, KeyedLookup) and not self.regimes.is_small:
            # Join the regimes first so the shuffle happens before the threshold arrays widen rows.
            return self.overall.attach(self.regimes.attach(df))
        return self.regimes.attach(self.overall.attach(df))


def fit_baselines(
    df: DataFrame, layout: Layout, pooling: Pooling | None = None
) -> Baselines:
    """Compute exact baselines over all rows, or per pool if ``pooling`` is given.

    ``df`` must contain deduplicated readings with their sensor sum. It is scanned more than once.
    """
    values = _values(df, layout, [pooling.part] if pooling else [])
    quantiles = _exact(values, layout, [], pooling)
    return _build_baselines(quantiles, layout, [pooling.pool] if pooling else [])


def estimate_baselines(df: DataFrame, layout: Layout) -> Baselines:
    """Approximate ``fit_baselines`` in a single pass."""
    values = _values(df, layout, [])
    fractions = {"_median": 0.5, "_high": layout.features.high_quantile}
    estimates = estimated_quantiles(
        values, ["_variable", *layout.regime], "_value", fractions
    )
    quantiles = estimates.withColumn(
        "_quantile", F.expr("if(_variable < 0, _median, _high)")
    )
    return _build_baselines(quantiles, layout, [])


def fit_series_baselines(
    df: DataFrame,
    layout: Layout,
    sensors: Column | None = None,
    keep: Sequence[str] = (),
) -> Baselines:
    """Compute exact baselines per series.

    Short series, usually nearly all, are sorted in memory after one shuffle; long series use the
    distributed quantile search. ``sensors`` is an array column that overrides the layout's sensors.

    With ``keep``, the result's ``measured`` holds the key and those columns of ``measure(df)``.
    Features for short series are then computed alongside the sort, which avoids a statistics join.
    """
    spark = df.sparkSession
    series_keys = list(layout.series)
    n_rows = df.count()
    limit = in_memory_limit(spark, n_rows)
    n_tasks = task_count(spark, n_rows)
    long_counts, n_long = stage_with_metrics(
        df.groupBy(*series_keys).count().filter(F.col("count") > limit)
    )
    long_series = KeyedLookup(long_counts, series_keys, n_long)

    short_df = long_series.attach(df, "left_anti")
    short_df = (
        short_df.repartition(n_tasks, *series_keys)
        if n_tasks > 1
        else short_df.repartition(*series_keys)
    )
    if keep:
        short_fit = _fit_baselines_in_memory(short_df, layout, sensors, keep)
    else:
        statistics = stage(_compute_series_stats_in_memory(short_df, layout, sensors))
        regimes = statistics.select(*series_keys, F.inline("_regimes"))
        short_fit = Baselines(
            KeyedLookup.of(statistics.drop("_regimes"), series_keys),
            KeyedLookup.of(regimes, [*series_keys, *layout.regime]),
        )
    if not n_long:
        return short_fit
    long_df = long_series.attach(df, "left_semi")
    features_df = None
    values = _values(long_df, layout, series_keys, sensors)
    long_fit = _build_baselines(
        _exact(values, layout, series_keys), layout, series_keys
    )
    if keep:
        features_df = stage(
            long_fit.measure(long_df, layout).select(*layout.key, *keep)
        )
        features_df = short_fit.measured.unionByName(features_df)
    overall = short_fit.overall.union(long_fit.overall)
    regimes = short_fit.regimes.union(long_fit.regimes)
    return Baselines(overall, regimes, features_df)


def _with_deviations(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            DEVIATION: F.expr(f"{SUM} - {MEDIAN}"),
            REGIME_DEVIATION: F.expr(f"{SUM} - {REGIME_MEDIAN}"),
        }
    )


def _with_flags(df: DataFrame, layout: Layout) -> DataFrame:
    def is_sensor_high(value: Column, index: Column | int) -> Column:
        return is_high(value, F.get(THRESHOLDS, index))

    if layout.is_wide:
        flags = F.transform(layout.sensor_array, is_sensor_high)
        flag_cols = {
            FLAG_ARRAY: flags,
            HIGH_COUNT: F.size(F.array_remove(flags, False)),
        }
    else:
        flags = [
            is_sensor_high(value, index)
            for index, value in enumerate(layout.sensor_values)
        ]
        flag_cols = dict(zip(layout.flags, flags)) | {HIGH_COUNT: count_true(flags)}
    return df.withColumns(flag_cols)


def _values(
    df: DataFrame, layout: Layout, id_cols: Sequence[str], sensors: Column | None = None
) -> DataFrame:
    """Unpivot each reading to one row per sensor, plus rows for the overall and per-regime sum."""
    values = F.concat(
        F.array(SUM, SUM), layout.sensor_array if sensors is None else sensors
    )
    exploded = df.select(
        *id_cols, *layout.regime, F.posexplode(values).alias("_place", "_value")
    )
    variable = F.col("_place") + _SUM_OVERALL
    is_regime_sum = variable == _SUM_BY_REGIME
    regime_cols = (
        F.when(is_regime_sum, F.col(name)).alias(name) for name in layout.regime
    )
    return exploded.select(
        *id_cols, variable.alias("_variable"), *regime_cols, "_value"
    )


def _exact(
    values: DataFrame,
    layout: Layout,
    group_cols: list[str],
    pooling: Pooling | None = None,
) -> DataFrame:
    fraction = F.when(F.expr("_variable < 0"), 0.5).otherwise(
        layout.features.high_quantile
    )
    keys = [*group_cols, "_variable", *layout.regime]
    return exact_quantiles(values, keys, "_value", {"_quantile": fraction}, pooling)


def _build_baselines(
    quantiles: DataFrame, layout: Layout, keys: list[str]
) -> Baselines:
    """Split the per-variable quantiles into the overall and per-regime lookups."""
    quantiles, n_rows = stage_with_metrics(quantiles)
    overall = (
        quantiles.filter(f"_variable != {_SUM_BY_REGIME}")
        .groupBy(*keys)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(_variable, _quantile))) AS _found"
            ),
            F.expr("sequence(0, greatest(max(_variable), 0)) AS _places"),
        )
        .select(
            *keys,
            F.expr(f"_found[{_SUM_OVERALL}] AS {MEDIAN}"),
            F.expr(f"transform(_places, place -> _found[place]) AS {THRESHOLDS}"),
        )
    )
    regimes = quantiles.filter(f"_variable = {_SUM_BY_REGIME}").select(
        *keys, *layout.regime, F.expr(f"_quantile AS {REGIME_MEDIAN}")
    )
    return Baselines(
        KeyedLookup(overall, keys, n_rows) if keys else Constants.of(overall),
        KeyedLookup(
            regimes.dropna(subset=list(layout.regime)), [*keys, *layout.regime], n_rows
        ),
    )


def _fit_baselines_in_memory(
    df: DataFrame, layout: Layout, sensors: Column | None, keep: Sequence[str]
) -> Baselines:
    """Fit baselines and stage features, with statistics on the first row per series and regime."""
    series_keys = list(layout.series)
    regime_keys = [*layout.series, *layout.regime]
    passthrough_cols = [name for name in df.columns if name not in regime_keys]
    has_regime = count_true([column(name).isNull() for name in layout.regime]) == 0
    exploded = (
        _compute_series_stats_in_memory(df, layout, sensors, passthrough_cols)
        .select(
            *series_keys,
            MEDIAN,
            THRESHOLDS,
            F.posexplode_outer("_regimes").alias("_nth", "_regime"),
        )
        .select(*series_keys, MEDIAN, THRESHOLDS, "_nth", "_regime.*")
        .withColumn(REGIME_MEDIAN, F.when(has_regime, F.col(REGIME_MEDIAN)))
        .select("*", F.posexplode_outer("_rows").alias("_place", "_row"))
        .select("*", "_row.*")
    )
    is_first_row = F.col("_place") == 0
    staged = stage(
        _with_flags(_with_deviations(exploded), layout).select(
            *layout.key,
            *keep,
            F.when(
                is_first_row & (F.col("_nth") == 0), F.struct(MEDIAN, THRESHOLDS)
            ).alias("_all"),
            F.when(is_first_row, F.struct(*layout.regime, REGIME_MEDIAN)).alias(
                "_regime"
            ),
        )
    )

    def build_lookup(name: str, keys: list[str]) -> KeyedLookup:
        return stage_lookup(
            staged.filter(F.isnotnull(name)).select(*series_keys, f"{name}.*"), keys
        )

    features_df = staged.drop("_all", "_regime")
    return Baselines(
        build_lookup("_all", series_keys),
        build_lookup("_regime", regime_keys),
        features_df,
    )


def _compute_series_stats_in_memory(
    df: DataFrame,
    layout: Layout,
    sensors: Column | None,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one statistics row per series, with ``passthrough_cols`` in each regime's ``_rows``.

    ``df`` must be partitioned by series, and each series must be of bounded length.
    """
    if sensors is None:
        sensors = layout.sensor_array

    def sort_sensor_values(_: Column, index: Column) -> Column:
        return F.sort_array(
            F.array_compact(F.transform("_sensors", lambda row: row[index]))
        )

    median = sorted_quantile(F.col("_sums"), 0.5)
    high_quantile = layout.features.high_quantile
    row_structs = (
        {"_rows": F.struct(*map(column, passthrough_cols))} if passthrough_cols else {}
    )
    regime = F.struct(*layout.regime, median.alias(REGIME_MEDIAN), *row_structs)
    return (
        df.groupBy(*layout.series, *layout.regime)
        .agg(
            F.sort_array(F.collect_list(SUM)).alias("_sums"),
            F.collect_list(sensors).alias("_sensors"),
            *(F.collect_list(value).alias(name) for name, value in row_structs.items()),
        )
        .groupBy(*layout.series)
        .agg(
            F.collect_list(regime).alias("_regimes"),
            F.sort_array(F.flatten(F.collect_list("_sums"))).alias("_sums"),
            F.flatten(F.collect_list("_sensors")).alias("_sensors"),
        )
        .withColumn("_sensors", F.transform(F.col("_sensors")[0], sort_sensor_values))
        .select(
            *layout.series,
            median.alias(MEDIAN),
            F.transform(
                "_sensors", lambda values: sorted_quantile(values, high_quantile)
            ).alias(THRESHOLDS),
            "_regimes",
        )
    )
