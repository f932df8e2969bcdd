"""Model selection jobs: feature tuning and champion/challenger promotion."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wearcast.layout import FLEET_LAYOUT, LABEL, LATEST_FIFTH, FeatureSettings, Holdout
from wearcast.operators.evaluation import DEFAULT_CLASS_LABELS, TARGET, ClassLabels
from wearcast.operators.feature_search import try_feature_settings
from wearcast.operators.scoring import Scorer
from wearcast.operators.splits import SPLIT, TEST
from wearcast.operators.training import train
from wearcast.plans.evaluation import score_labelled_readings, write_evaluation
from wearcast.plans.inputs import load_latest_model, resolve_output_dir
from wearcast.plans.training import model_path
from wearcast.session import run_concurrently
from wearcast.sources.models import FailureModel, next_model_id, save_model
from wearcast.sources.staging import stage, staging_scope
from wearcast.sources.tables import read_table, create_small_dataframe

FEATURE_CHOICES = tuple(
    FeatureSettings(*windows, percentile)
    for windows in ((4, 3, 2), (8, 6, 3), (16, 12, 4))
    for percentile in (75, 85, 95)
)

_TRIALS_SCHEMA = (
    "mean_window int, std_window int, min_count int, percentile int, n_train bigint, "
    "n_test bigint, f1 double, auc double, log_loss double, best boolean"
)
_RELEASE_SCHEMA = (
    "current_model_id bigint, n_train bigint, n_test bigint, n_positive bigint, "
    "current_tp bigint, current_fp bigint, current_f1 double, "
    "candidate_tp bigint, candidate_fp bigint, candidate_f1 double, promoted boolean"
)


@staging_scope()
def tune_feature_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    choices: Sequence[FeatureSettings] = FEATURE_CHOICES,
    holdout: Holdout = LATEST_FIFTH,
) -> DataFrame:
    """Compare window sizes and threshold percentiles on the holdout set, and save the best model.

    Selects the choice with the highest F1, taking the first on ties. The settings are saved with
    the model, so scoring reuses them.
    """
    path = model_path(resolve_output_dir(spark, output_dir))
    readings = read_table(spark, data_dir, "readings")
    trials = try_feature_settings(
        readings, FLEET_LAYOUT, choices, holdout, next_model_id(spark, path)
    )
    best_trial = max(trials, key=lambda trial: trial.f1 or 0, default=None)
    if best_trial:
        save_model(spark, best_trial.model, path)
    records = [
        asdict(settings)
        | vars(trial)
        | {"percentile": round(settings.percentile), "best": trial is best_trial}
        for settings, trial in zip(choices, trials)
    ]
    return create_small_dataframe(spark, records, _TRIALS_SCHEMA)


@staging_scope()
def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    captions: ClassLabels = DEFAULT_CLASS_LABELS,
) -> DataFrame:
    """Train a candidate model and promote it only if its F1 exceeds the current model's.

    Both models are evaluated on the latest 20% of readings, with results written under ``release``.
    The selected model is then saved as ``model`` for the predict task to load. The
    ``stored_models`` table is not modified.
    """
    current_model = load_latest_model(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    readings = read_table(spark, data_dir, "readings")
    (max_model_id,) = (
        read_table(spark, data_dir, "stored_models").agg(F.max("model_id")).first()
    )
    training = train(readings, FLEET_LAYOUT, LATEST_FIFTH, model_id=max_model_id + 1)
    test_examples = stage(
        training.examples.filter(F.col(SPLIT) == TEST).withColumnRenamed(LABEL, TARGET)
    )

    def evaluate_model(role: str, model: FailureModel) -> Row:
        scorer = Scorer.of(model, FLEET_LAYOUT)
        if scorer.layout == FLEET_LAYOUT:
            scores = scorer.score_features(test_examples)
        else:
            scores = score_labelled_readings(readings, model, FLEET_LAYOUT).join(
                test_examples, [*FLEET_LAYOUT.key], "left_semi"
            )
        return write_evaluation(
            scores, model, f"{output_root}/release/{role}", captions
        ).first()

    current_metrics, candidate_metrics = run_concurrently(
        spark,
        lambda: evaluate_model("current", current_model),
        lambda: evaluate_model("candidate", training.model),
    )
    promoted = (candidate_metrics.f1 or 0) > (current_metrics.f1 or 0)
    save_model(
        spark, training.model if promoted else current_model, model_path(output_root)
    )
    record = {
        "current_model_id": current_model.model_id,
        "n_train": training.examples.count() - candidate_metrics.n,
        "n_test": candidate_metrics.n,
        "n_positive": candidate_metrics.tp + candidate_metrics.fn,
        "promoted": promoted,
    }
    for role, metrics in (
        ("current", current_metrics),
        ("candidate", candidate_metrics),
    ):
        record |= {f"{role}_{name}": metrics[name] for name in ("tp", "fp", "f1")}
    return create_small_dataframe(spark, [record], _RELEASE_SCHEMA)
