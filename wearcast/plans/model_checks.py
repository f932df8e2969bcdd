"""Failure model evaluation: model comparison, feature ablation and out-of-sample validation."""

import operator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.columns import typed_literal
from wearcast.functions.dates import to_utc_month
from wearcast.functions.metrics import CONFUSION_CELLS, logistic_loss, rates, sigmoid
from wearcast.functions.rowwise import ordered_sum
from wearcast.layout import FLEET_LAYOUT, LABEL, MODEL_INPUTS
from wearcast.operators.evaluation import TARGET, summarise_scores
from wearcast.operators.features import select_input_sources, is_usable
from wearcast.operators.logistic import DEFAULT_OBJECTIVE, Fit, TrainingSet
from wearcast.operators.lookups import Constants
from wearcast.operators.scoring import MODEL_ID, PRED, PROBABILITY, Scorer
from wearcast.operators.splits import SPLIT, TEST, TRAIN
from wearcast.operators.validation import validate_by_part
from wearcast.plans.inputs import load_labelled_readings, with_asset_attribute
from wearcast.plans.preparation import apply_scaler
from wearcast.sources.models import load_models
from wearcast.sources.staging import stage_with_metrics, stage, with_bounded_splits
from wearcast.sources.tables import get_table_path


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored models by confusion counts, F1, AUC and disagreement with the latest model.

    All models score the same readings. Labels and rolling features are computed once; only the
    model-specific steps are repeated.
    """
    path = get_table_path(data_dir, "stored_models")
    models = load_models(spark, path)
    usable_df = load_labelled_readings(spark, data_dir).filter(is_usable())
    examples = stage(select_input_sources(usable_df, FLEET_LAYOUT)).withColumn(
        "newest", F.lit(0)
    )
    if models:
        latest_scored_df = Scorer.of(models[-1], FLEET_LAYOUT).score_features(examples)
        examples = select_input_sources(
            latest_scored_df, FLEET_LAYOUT, F.col(PRED).alias("newest")
        )

    model_ids = F.explode(
        typed_literal([model.model_id for model in models], "array<bigint>")
    )
    scored_df = Scorer.by_id(spark, path, FLEET_LAYOUT).score_features(
        examples.withColumn(MODEL_ID, model_ids)
    )
    disagrees = (F.col(PRED) != F.col("newest")).alias("disagrees")
    sum_exprs = {"n_disagree": F.col("disagrees").cast("int")}
    with with_bounded_splits(spark):
        scores = stage(
            scored_df.select(
                MODEL_ID, PROBABILITY, F.col(LABEL).alias(TARGET), disagrees
            )
        )
        results, _ = stage_with_metrics(
            spark.range(1, numPartitions=1)
            .select(model_ids.alias(MODEL_ID))
            .join(summarise_scores(scores, [MODEL_ID], sum_exprs), MODEL_ID, "left")
            .fillna(0, [*CONFUSION_CELLS, "n_disagree"])
            .select(MODEL_ID, *CONFUSION_CELLS, *rates("f1"), "auc", "n_disagree")
        )
    rank_key = F.struct(-F.coalesce("f1", F.lit(0.0)), MODEL_ID)
    best_model = Constants.of(results.agg(F.min_by(MODEL_ID, rank_key).alias("best")))
    return best_model.attach(results).withColumn(
        "best", F.col("best") == F.col(MODEL_ID)
    )


def input_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test log loss and AUC with all inputs, and with each input dropped in turn."""
    examples = apply_scaler(spark, data_dir)
    ablations = {"none": ()} | {
        name: (index,) for index, name in enumerate(MODEL_INPUTS)
    }
    fits = [
        Fit(replace(DEFAULT_OBJECTIVE, left_out=indices))
        for indices in ablations.values()
    ]
    with TrainingSet(
        examples.filter(F.col(SPLIT) == TRAIN), MODEL_INPUTS, "label"
    ) as training_set:
        fitted_terms = (
            training_set.fit(fits).tolist() if training_set.has_both_labels() else []
        )

    models = typed_literal(
        dict(zip(ablations, fitted_terms)), "map<string, array<double>>"
    )
    terms = F.col("terms")
    products = (
        terms[index] * F.col(name) for index, name in enumerate(MODEL_INPUTS, start=1)
    )
    log_odds = ordered_sum(products, terms[0])
    scored_df = stage(
        examples.filter(F.col(SPLIT) == TEST)
        .select("*", F.explode(models).alias("dropped", "terms"))
        .select("dropped", log_odds.alias("log_odds"), F.col("label").alias(TARGET))
    ).withColumn(PROBABILITY, sigmoid(F.col("log_odds")))
    loss = logistic_loss(F.col("log_odds"), F.col(TARGET))
    summary = summarise_scores(scored_df, ["dropped"], {"loss": loss})
    return summary.select(
        "dropped", (F.col("loss") / F.col("n")).alias("log_loss"), "auc"
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining: test on each month, training on all data received before it."""
    usable_df = load_labelled_readings(spark, data_dir).filter(is_usable())
    examples = stage(
        select_input_sources(
            usable_df, FLEET_LAYOUT, to_utc_month("received_at").alias("month")
        )
    )
    return validate_by_part(examples, FLEET_LAYOUT, "month", trains=operator.lt)


def unseen_site_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run leave-one-site-out cross-validation to measure generalisation to new sites."""
    usable_df = load_labelled_readings(spark, data_dir).filter(is_usable())
    examples = with_asset_attribute(
        select_input_sources(usable_df, FLEET_LAYOUT), data_dir, "site", F.col("site")
    )
    return validate_by_part(stage(examples), FLEET_LAYOUT, "site", trains=operator.ne)
