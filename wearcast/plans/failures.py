"""Failure analysis: episodes, reliability metrics and pre-failure indicators."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wearcast.functions.rowwise import concat_flagged_names
from wearcast.layout import FLEET_LAYOUT, HIGH_COUNT, LABEL, SUM, SUM_MEAN, SUM_STD
from wearcast.operators.baselines import fit_baselines
from wearcast.operators.features import slice_series, with_sensor_summary, with_trend
from wearcast.operators.lookups import Constants, KeyedLookup, stage_lookup
from wearcast.operators.quantiles import exact_quantiles
from wearcast.operators.runs import summarise_runs, with_distance_to_failure
from wearcast.operators.slicing import Slicing
from wearcast.plans.inputs import (
    load_distinct_readings,
    load_labelled_readings,
    with_asset_kind,
)
from wearcast.sources.staging import stage
from wearcast.sources.tables import read_table

# Lookback of the pre-failure trend, in readings. All earlier readings share one bucket.
TREND_STEPS = 10


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run of consecutive failing readings: start, regime, length and peak sum."""
    readings = read_table(spark, data_dir, "readings")
    slicing = Slicing.plan(readings, FLEET_LAYOUT.series, FLEET_LAYOUT.order)
    episodes = summarise_runs(
        slicing.windowed(with_sensor_summary(readings, FLEET_LAYOUT)),
        slicing,
        F.col(FLEET_LAYOUT.fail),
        F.min_by("read_at", FLEET_LAYOUT.order).alias("started_at"),
        *(
            F.min_by(preset, FLEET_LAYOUT.order).alias(preset)
            for preset in FLEET_LAYOUT.regime
        ),
        F.max(SUM).alias("peak_sum"),
        source=readings,
    )
    return episodes.withColumn("ongoing", F.isnull("ended_by")).drop("ended_by")


def asset_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure frequency and duration for every machine in ``assets`` or ``readings``."""
    readings = read_table(spark, data_dir, "readings")
    is_failing = F.col(FLEET_LAYOUT.fail)

    def with_onset_flag(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "onset", is_failing & ~F.lag(is_failing).over(window).eqNullSafe(True)
        )

    slicing = Slicing.plan(readings, FLEET_LAYOUT.series, FLEET_LAYOUT.order, before=1)
    counts = (
        slicing.windowed(readings, with_onset_flag)
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(is_failing).alias("n_failing"),
            F.count_if("onset").alias("n_episodes"),
            F.count_if(~is_failing).alias("n_running"),
        )
    )
    sites = read_table(spark, data_dir, "assets").select("asset_id", "site")
    ratios = {
        "availability": F.try_divide(
            "n_running", F.col("n_running") + F.col("n_failing")
        ),
        "readings_between_failures": F.try_divide("n_running", "n_episodes"),
        "mean_episode_length": F.try_divide("n_failing", "n_episodes"),
    }
    return (
        sites.join(counts, "asset_id", "full")
        .fillna(0)
        .withColumns(ratios)
        .drop("n_running")
    )


def failure_free_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier failure-free survival curve for each kind of machine.

    A spell is a run of consecutive readings known not to be failing. A spell that ends with the
    series or at a null state is censored: it counts as at risk for its length, but not as failed.
    """
    readings = read_table(spark, data_dir, "readings")
    is_failing = F.col(FLEET_LAYOUT.fail)

    def with_fails_next(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "fails_next", F.lead(is_failing).over(window).eqNullSafe(True)
        )

    slicing = Slicing.plan(readings, FLEET_LAYOUT.series, FLEET_LAYOUT.order, after=1)
    flagged_df = slicing.windowed(readings, with_fails_next)
    failed_agg = F.bool_or("fails_next").alias("failed")
    spell_counts = (
        with_asset_kind(
            summarise_runs(
                flagged_df, slicing, ~is_failing, failed_agg, source=readings
            ),
            data_dir,
        )
        .groupBy("kind", F.col("n_readings").alias("spell_length"))
        .agg(
            F.count_if("failed").alias("n_failed"),
            F.count_if(~F.col("failed")).alias("n_censored"),
        )
    )
    # N readings yield fewer than sqrt(2N) distinct lengths, so each partition fits in one task.
    kind_window = Window.partitionBy("kind")
    at_risk = F.sum(F.expr("n_failed + n_censored")).over(
        kind_window.orderBy(F.desc("spell_length"))
    )
    survival = F.product(F.expr("1 - n_failed / n_at_risk")).over(
        kind_window.orderBy("spell_length")
    )
    return spell_counts.select(
        "kind", "spell_length", at_risk.alias("n_at_risk"), "n_failed", "n_censored"
    ).withColumn("survival", survival)


def regime_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate and lift per preset pair, per single preset and fleet-wide."""
    known_state_df = load_distinct_readings(spark, data_dir).filter(
        F.col(FLEET_LAYOUT.fail).isNotNull()
    )
    regime_counts = stage(
        known_state_df.groupBy(*FLEET_LAYOUT.regime).agg(
            F.count("*").alias("n"), F.count_if(FLEET_LAYOUT.fail).alias("n_failing")
        )
    )
    failure_rate = F.try_divide(F.sum("n_failing"), F.sum("n"))
    levels = F.lit(["pair", "preset_1", "preset_2", "all"])
    null_preset_checks = [
        (F.grouping(preset) == 0) & F.isnull(preset) for preset in FLEET_LAYOUT.regime
    ]
    cube_df = regime_counts.cube(*FLEET_LAYOUT.regime).agg(
        levels[F.grouping_id().cast("int")].alias("level"),
        F.sum("n").alias("n"),
        F.sum("n_failing").alias("n_failing"),
        failure_rate.alias("failure_rate"),
        F.greatest(*null_preset_checks).alias("unknown_preset"),
    )
    fleet_rate = Constants.of(regime_counts.agg(failure_rate.alias("fleet_rate")))
    return fleet_rate.attach(cube_df.filter("NOT unknown_preset")).select(
        "level",
        *FLEET_LAYOUT.regime,
        "n",
        "n_failing",
        "failure_rate",
        F.try_divide("failure_rate", "fleet_rate").alias("lift"),
    )


def preset_change_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running machines' failure onset rate per preset transition, including no change."""
    readings = read_table(spark, data_dir, "readings")
    from_cols = {preset: f"from_{preset}" for preset in FLEET_LAYOUT.regime}
    to_cols = {name: f"to_{name}" for name in (*FLEET_LAYOUT.regime, FLEET_LAYOUT.fail)}

    def with_next_state(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {alias: F.lead(name).over(window) for name, alias in to_cols.items()}
        )

    slicing = Slicing.plan(readings, FLEET_LAYOUT.series, FLEET_LAYOUT.order, after=1)
    return (
        slicing.windowed(readings, with_next_state)
        .filter(~F.col(FLEET_LAYOUT.fail))
        .dropna(subset=[*from_cols, *to_cols.values()])
        .withColumnsRenamed(from_cols)
        .groupBy(
            *from_cols.values(), *(to_cols[preset] for preset in FLEET_LAYOUT.regime)
        )
        .agg(
            F.count("*").alias("n"),
            F.count_if(to_cols[FLEET_LAYOUT.fail]).alias("n_onsets"),
        )
        .withColumn("onset_rate", F.col("n_onsets") / F.col("n"))
    )


def pre_failure_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading before each failure with its sum's deviation from the regime median."""
    readings = read_table(spark, data_dir, "readings")
    is_failing = F.col(FLEET_LAYOUT.fail)

    def with_window_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        next_failure = F.lead(F.when(is_failing, F.col(FLEET_LAYOUT.order))).over(
            window
        )
        failure_seq = F.when(~is_failing.eqNullSafe(True), next_failure)
        return with_trend(df.withColumn("failure_seq", failure_seq), window)

    features = slice_series(readings, FLEET_LAYOUT).windowed(
        with_sensor_summary(readings, FLEET_LAYOUT), with_window_features
    )
    features = stage(
        features.select(
            *FLEET_LAYOUT.key, *FLEET_LAYOUT.regime, "failure_seq", SUM, SUM_MEAN
        )
    )
    pre_failure_df = _regime_medians(features).attach(
        features.filter("failure_seq IS NOT NULL")
    )
    deviation = (F.col(SUM) - F.col("regime_median")).alias("deviation")
    return pre_failure_df.select(
        *FLEET_LAYOUT.key, "failure_seq", SUM, SUM_MEAN, "regime_median", deviation
    )


def pre_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the sensor sum and its rolling statistics by number of readings until failure."""
    readings = read_table(spark, data_dir, "readings")
    is_failing = F.col(FLEET_LAYOUT.fail)

    def with_window_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        continues_failure = (is_failing & F.lag(is_failing).over(window)).eqNullSafe(
            True
        )
        return with_trend(df.withColumn("continues_failure", continues_failure), window)

    slicing = slice_series(readings, FLEET_LAYOUT)
    features = slicing.windowed(
        with_sensor_summary(readings, FLEET_LAYOUT), with_window_features
    )
    features = with_distance_to_failure(features, slicing, is_failing)
    steps = F.when(~F.col("continues_failure"), F.col("steps_to_failure")).alias(
        "steps"
    )
    features = stage(
        features.select(*FLEET_LAYOUT.regime, steps, SUM, SUM_MEAN, SUM_STD)
    )
    return (
        _regime_medians(features)
        .attach(features.filter("steps IS NOT NULL"))
        .groupBy(
            F.least("steps", F.lit(TREND_STEPS + 1)).cast("int").alias("steps_before")
        )
        .agg(
            F.count("*").alias("n"),
            F.avg(SUM).alias("mean_sum"),
            F.avg(SUM_MEAN).alias("mean_ma"),
            F.avg(SUM_STD).alias("mean_std"),
            F.avg(F.col(SUM) - F.col("regime_median")).alias("mean_deviation"),
        )
    )


def exceedance_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of current or imminent failure for each combination of high sensor flags."""
    readings = load_labelled_readings(spark, data_dir)
    staged_df = stage(
        readings.select(*FLEET_LAYOUT.regime, *FLEET_LAYOUT.sensors, SUM, LABEL)
    )
    flagged_df = fit_baselines(staged_df, FLEET_LAYOUT).measure(
        staged_df.filter(F.col(LABEL).isNotNull()), FLEET_LAYOUT
    )
    counts = flagged_df.groupBy(
        *FLEET_LAYOUT.flags, F.col(HIGH_COUNT).alias("n_high")
    ).agg(F.count("*").alias("n"), F.sum(LABEL).alias("n_positive"))
    high_sensors = concat_flagged_names(
        {
            sensor: F.col(flag)
            for sensor, flag in zip(FLEET_LAYOUT.sensors, FLEET_LAYOUT.flags)
        }
    )
    return counts.select(
        F.when(F.col("n_high") > 0, high_sensors).otherwise("none").alias("pattern"),
        "n_high",
        "n",
        "n_positive",
        (F.col("n_positive") / F.col("n")).alias("positive_rate"),
    )


def _regime_medians(df: DataFrame) -> KeyedLookup:
    known_regime_df = df.dropna(subset=list(FLEET_LAYOUT.regime))
    medians = exact_quantiles(
        known_regime_df, FLEET_LAYOUT.regime, SUM, {"regime_median": 0.5}
    )
    return stage_lookup(medians.drop("n"), FLEET_LAYOUT.regime)
