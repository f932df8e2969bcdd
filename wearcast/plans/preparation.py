"""Training data preparation: splits, folds, scaling and class weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.layout import FLEET_LAYOUT, MODEL_INPUTS
from wearcast.operators import logistic
from wearcast.operators.scaling import (
    FITTED_ROWS,
    MEANS,
    SCALES,
    learn_scaler,
    compute_scaling_statistics,
    standardise,
)
from wearcast.operators.splits import (
    FOLD,
    SPLIT,
    TRAIN,
    split_at_random,
    split_by_time,
    with_folds,
)
from wearcast.operators.tuning import CLASS_0_WEIGHTS
from wearcast.plans.inputs import load_fleet_examples, load_usable_labels
from wearcast.sources.staging import stage


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a reproducible random sample of exactly 20% of the usable readings, rounded up."""
    return split_at_random(stage(load_usable_labels(spark, data_dir)), FLEET_LAYOUT.key)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the most recently received 20% of usable readings, so testing follows training."""
    examples = stage(load_usable_labels(spark, data_dir, "received_at"))
    return split_by_time(examples, "received_at", FLEET_LAYOUT.key).drop("received_at")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the usable readings to two cross-validation folds, stratified by label."""
    folds = with_folds(
        stage(load_usable_labels(spark, data_dir)), "label", FLEET_LAYOUT.key
    )
    return folds.select(*FLEET_LAYOUT.key, "label", FOLD)


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model input's mean and scale on the training rows of the chronological split."""
    train_df = _split_examples(spark, data_dir).filter(F.col(SPLIT) == TRAIN)
    feature_index = F.col("place")
    return (
        compute_scaling_statistics(train_df)
        .select("*", F.posexplode(F.lit(list(MODEL_INPUTS))).alias("place", "feature"))
        .select(
            "feature",
            (feature_index + 1).alias("position"),
            F.col(FITTED_ROWS).alias("n"),
            F.col(MEANS)[feature_index].alias("mean"),
            F.col(SCALES)[feature_index].alias("scale"),
        )
    )


def apply_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the training and test inputs with a scaler fitted on the training rows."""
    examples = _split_examples(spark, data_dir)
    scaled_df = standardise(
        examples, learn_scaler(examples.filter(F.col(SPLIT) == TRAIN))
    )
    return scaled_df.select(*FLEET_LAYOUT.key, "label", SPLIT, *MODEL_INPUTS)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted class balance for each class weighting in the search grid."""
    class_counts = [F.count_if(F.col("label") == label) for label in (0, 1)]
    balance_structs = []
    for weight_0 in CLASS_0_WEIGHTS:
        weights = logistic.class_weights(weight_0)
        totals = [count * weight for count, weight in zip(class_counts, weights)]
        balance_structs += [
            F.struct(
                F.lit(weight_0).alias("weight_0"),
                F.lit(label).alias("label"),
                F.lit(weights[label]).alias("weight"),
                class_counts[label].alias("n"),
                totals[label].alias("total_weight"),
                F.try_divide(totals[label], totals[0] + totals[1]).alias(
                    "weight_share"
                ),
            )
            for label in (0, 1)
        ]
    balances = load_usable_labels(spark, data_dir).agg(
        F.array(*balance_structs).alias("balances")
    )
    return balances.select(F.inline("balances"))


def _split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_by_time(
        load_fleet_examples(spark, data_dir, "received_at"),
        "received_at",
        FLEET_LAYOUT.key,
    )
