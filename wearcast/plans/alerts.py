"""Maintenance alert reports based on the latest stored model's predictions."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wearcast.functions.rowwise import ordered_sum, concat_flagged_names
from wearcast.layout import FLEET_LAYOUT, LABEL, MODEL_INPUTS, SENSOR_MAX
from wearcast.operators.features import slice_series, with_sensor_summary, with_trend
from wearcast.operators.logistic import TERMS
from wearcast.operators.runs import mark_run_ends, summarise_runs
from wearcast.operators.scoring import PRED, PROBABILITY, log_odds_contributions
from wearcast.operators.slicing import SLICE
from wearcast.plans.inputs import newest_scorer, with_asset_attribute
from wearcast.sources.tables import read_table


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive positive predictions into alert episodes.

    An alert is confirmed if any of its readings has label 1, a false alarm if all have label 0, and
    undecided otherwise.
    """
    readings = read_table(spark, data_dir, "readings")
    scored, slicing = newest_scorer(spark, data_dir).score_sliced(readings)
    scored = scored.select(*FLEET_LAYOUT.key, SLICE, LABEL, PROBABILITY, PRED)
    is_confirmed = F.when(F.max(LABEL) == 1, True).when(
        F.count(LABEL) == F.count("*"), False
    )
    peak_probability = F.max(PROBABILITY).alias("peak_probability")
    alerts = summarise_runs(
        scored,
        slicing,
        F.col(PRED) == 1,
        peak_probability,
        is_confirmed.alias("confirmed"),
    )
    return alerts.drop("ended_by")


def early_warning_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each failure episode as warned, detected or missed, with lead time in readings."""
    scorer = newest_scorer(spark, data_dir)
    readings = read_table(spark, data_dir, "readings")
    is_failing = F.col(FLEET_LAYOUT.fail).eqNullSafe(True)
    is_alert = F.col(PRED).eqNullSafe(1)

    def with_window_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        fails_next = F.lead(is_failing, default=False).over(window)
        return with_trend(df.withColumn("fails_next", fails_next), window)

    slicing = slice_series(readings, FLEET_LAYOUT)
    features = scorer.measure(with_sensor_summary(readings, FLEET_LAYOUT))
    scored = scorer.predict(slicing.windowed(features, with_window_columns))
    scored = scored.select(
        *FLEET_LAYOUT.key, SLICE, FLEET_LAYOUT.fail, "fails_next", PRED
    )

    # A run ends at the end of a failure episode or at a reading with no failure or alert. A run
    # with an episode therefore consists of that episode and the consecutive alerts just before it.
    is_run_end = F.when(is_failing, ~F.col("fails_next")).otherwise(~is_alert)
    lead_readings = F.count_if(~is_failing)
    outcome = (
        F.when(lead_readings > 0, "warned")
        .when(F.bool_or(is_alert), "detected")
        .otherwise("missed")
    )
    return (
        mark_run_ends(scored, slicing, is_run_end, is_failing | is_alert)
        .groupBy("asset_id", "ended_by")
        .agg(
            F.min(F.when(is_failing, F.col(FLEET_LAYOUT.order))).alias("start_seq"),
            lead_readings.alias("lead_readings"),
            outcome.alias("outcome"),
        )
        .filter("start_seq IS NOT NULL")
        .drop("ended_by")
    )


def assets_at_risk(spark: SparkSession, data_dir: str, per_site: int = 10) -> DataFrame:
    """Return each site's top assets by the failure probability of their latest scored reading."""
    scored = newest_scorer(spark, data_dir).score(
        read_table(spark, data_dir, "readings")
    )
    latest_aggs = (
        F.max_by(name, FLEET_LAYOUT.order).alias(name)
        for name in (FLEET_LAYOUT.order, PROBABILITY, PRED)
    )
    latest_scores = (
        scored.filter(F.isnotnull(SENSOR_MAX)).groupBy("asset_id").agg(*latest_aggs)
    )
    risk_window = Window.partitionBy("site").orderBy(F.desc(PROBABILITY), "asset_id")
    return (
        with_asset_attribute(latest_scores, data_dir, "site", F.col("site"))
        .withColumn("risk_rank", F.row_number().over(risk_window))
        .filter(F.col("risk_rank") <= per_site)
        .select("site", "risk_rank", *FLEET_LAYOUT.key, PROBABILITY, PRED)
    )


def alert_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top log-odds contributor and the high sensors for each positive prediction."""
    scorer = newest_scorer(spark, data_dir)
    alerts = scorer.score(read_table(spark, data_dir, "readings")).filter(
        F.col(PRED) == 1
    )
    contributions = F.col("parts")
    top_contribution = F.array_max(contributions)
    top_position = F.array_position(contributions, top_contribution).cast("int")
    log_odds = ordered_sum(
        (contributions[index] for index in range(len(MODEL_INPUTS))), F.col(TERMS)[0]
    )
    flags = dict(zip(scorer.layout.sensors, map(F.col, scorer.layout.flags)))
    return (
        scorer.weights.attach(alerts)
        .withColumn("parts", F.array(*log_odds_contributions()))
        .select(
            *FLEET_LAYOUT.key,
            log_odds.alias("log_odds"),
            F.element_at(F.lit(list(MODEL_INPUTS)), top_position).alias("top_input"),
            top_contribution.alias("top_contribution"),
            concat_flagged_names(flags).alias("high_sensors"),
        )
    )
