"""Distribution profiles and drift metrics for sensors and model inputs."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearcast.functions.dates import to_utc_month
from wearcast.functions.rowwise import array_sum, count_true
from wearcast.layout import (
    FLEET_LAYOUT,
    LABEL,
    MEDIAN,
    MODEL_INPUTS,
    REGIME_MEDIAN,
    SUM,
    Layout,
)
from wearcast.operators.baselines import HIGH_QUANTILE
from wearcast.operators.features import unpivot_sensors
from wearcast.operators.lookups import Constants, KeyedLookup
from wearcast.operators.quantiles import exact_quantiles
from wearcast.operators.scaling import learn_scaler, standardise
from wearcast.plans.inputs import (
    load_distinct_readings,
    load_fleet_examples,
    fill_missing_sensors,
    load_labelled_readings,
    newest_scorer,
)
from wearcast.sources.staging import stage
from wearcast.sources.tables import read_table

DRIFT_BINS = 10

# Added to the count of every drift bin, so that an empty bin has a finite logarithm.
BIN_SMOOTHING = 0.5


def profile_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each floating-point column of the test rig readings."""
    readings = read_table(spark, data_dir, "rig_readings")
    layout = Layout.infer(readings)
    n_rows = readings.count()
    sensor_values = unpivot_sensors(readings, layout)
    stats = _describe(sensor_values, ["sensor"], {"median": 0.5})
    return fill_missing_sensors(stats, layout.sensors).select(
        "sensor",
        F.col("n").alias("n_present"),
        (n_rows - F.col("n")).alias("n_missing"),
        "min_value",
        "max_value",
        "mean",
        "std",
        "median",
    )


def sensor_profile_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sensor by machine state: healthy, about to fail, failing or unknown."""
    state = (
        F.when(F.col(FLEET_LAYOUT.fail) == 1, "failing")
        .when(F.col(LABEL) == 1, "verge")
        .when(F.col(LABEL) == 0, "healthy")
        .otherwise("unknown")
    )
    readings = stage(
        load_labelled_readings(spark, data_dir).select(
            *FLEET_LAYOUT.sensors, state.alias("state")
        )
    )
    keys = ["sensor", "state"]
    quantiles = {"median": 0.5, "p85": HIGH_QUANTILE}
    stats = _describe(unpivot_sensors(readings, FLEET_LAYOUT, "state"), keys, quantiles)
    return stats.select(*keys, "n", "mean", "std", *quantiles)


def input_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations across the model inputs and the label."""
    variables = (*MODEL_INPUTS, "label")
    examples = load_fleet_examples(spark, data_dir)
    standardised = standardise(
        examples, learn_scaler(examples, inputs=variables), variables
    )

    def build_correlation_struct(a: str, b: str) -> Column:
        coefficient = F.expr(
            f"try_divide(sum({a} * {b}), sqrt(sum({a} * {a}) * sum({b} * {b})))"
        )
        name_cols = F.lit(a).alias("variable_a"), F.lit(b).alias("variable_b")
        return F.struct(
            *name_cols, F.count("*").alias("n"), coefficient.alias("correlation")
        )

    pairs = F.array(
        *(build_correlation_struct(a, b) for a, b in combinations(variables, 2))
    )
    correlation = F.col("correlation")
    clamped = F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(
        correlation
    )
    correlations = standardised.agg(pairs.alias("pairs")).select(F.inline("pairs"))
    return correlations.withColumn("correlation", clamped)


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's monthly population stability index (PSI) against its first month.

    The first month's deciles define the bin edges. A rising PSI is a signal to retrain.
    """
    month = to_utc_month("received_at").alias("month")
    readings = stage(
        load_distinct_readings(spark, data_dir).select(*FLEET_LAYOUT.sensors, month)
    )
    sensor_values = unpivot_sensors(readings, FLEET_LAYOUT, "month").filter(
        "value IS NOT NULL"
    )
    first_month_exprs = (
        F.min(F.when(F.isnotnull(value), F.col("month")))
        for value in FLEET_LAYOUT.sensor_values
    )
    first_months = Constants.of(
        readings.agg(F.array(*first_month_exprs).alias("first_months"))
    )
    baseline_values = first_months.attach(sensor_values).filter(
        "month = first_months[place]"
    )
    deciles = {f"cut_{i}": i / DRIFT_BINS for i in range(1, DRIFT_BINS)}
    bin_edges = exact_quantiles(baseline_values, ["place"], "value", deciles).drop("n")

    bin_index = count_true([F.expr(f"{edge} <= value") for edge in deciles])
    bin_counts = F.array(
        *(F.expr(f"sum(if(bin = {i}, count, 0))") for i in range(DRIFT_BINS))
    )
    monthly_histograms = (
        KeyedLookup(bin_edges, ["place"], len(FLEET_LAYOUT.sensors))
        .attach(sensor_values)
        .groupBy("sensor", "month", bin_index.alias("bin"))
        .count()
        .groupBy("sensor", "month")
        .agg(F.sum("count").alias("n"), bin_counts.alias("sizes"))
    )
    smoothed_total = F.col("n") + DRIFT_BINS * BIN_SMOOTHING
    proportions = F.transform(
        "sizes", lambda count: (count + BIN_SMOOTHING) / smoothed_total
    )
    baseline_proportions = F.first("shares").over(
        Window.partitionBy("sensor").orderBy("month")
    )
    psi_terms = F.zip_with(
        "shares",
        "base_shares",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    return (
        monthly_histograms.withColumn("shares", proportions)
        .withColumn("base_shares", baseline_proportions)
        .select("sensor", "month", "n", array_sum(psi_terms).alias("psi"))
    )


def baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly regime medians with the latest stored model's, and flag unseen regimes."""
    baselines = newest_scorer(spark, data_dir).baselines
    readings = load_distinct_readings(spark, data_dir).dropna(
        subset=list(FLEET_LAYOUT.regime)
    )
    sensor_sums = stage(
        readings.select(
            to_utc_month("received_at").alias("month"), *FLEET_LAYOUT.regime, SUM
        )
    )
    keys = ["month", *FLEET_LAYOUT.regime]
    observed_medians = exact_quantiles(sensor_sums, keys, SUM, {"observed_median": 0.5})
    stored_median = F.coalesce(REGIME_MEDIAN, MEDIAN)
    return baselines.regimes.attach(baselines.overall.attach(observed_medians)).select(
        *keys,
        "n",
        "observed_median",
        F.isnull(REGIME_MEDIAN).alias("unseen"),
        stored_median.alias("stored_median"),
        (F.col("observed_median") - stored_median).alias("shift"),
    )


def _describe(df: DataFrame, keys: list[str], quantiles: dict) -> DataFrame:
    """Compute count, min, max, mean, stddev and quantiles per group with a non-null ``value``."""
    stats = df.groupBy(*keys).agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
    )
    return exact_quantiles(df, keys, "value", quantiles).join(stats, keys)
