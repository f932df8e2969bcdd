"""Update a model's coefficients online between full training runs."""

from dataclasses import replace
from datetime import UTC, datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.columns import typed_literal
from wearcast.layout import FLEET_LAYOUT, LABEL, MODEL_INPUTS, TERM_NAMES
from wearcast.operators import newton
from wearcast.operators.features import is_usable
from wearcast.operators.logistic import Fit, Objective, TrainingSet
from wearcast.operators.neighbours import AGE
from wearcast.operators.scaling import standardise
from wearcast.operators.scoring import Scorer
from wearcast.plans.inputs import load_latest_model, resolve_output_dir
from wearcast.sources.models import FailureModel, prepare_model_row
from wearcast.sources.outputs import AppendTable
from wearcast.sources.staging import stage
from wearcast.sources.tables import create_small_dataframe
from wearcast.streaming.arrival_order import ArrivalOrderJob, ClassifiedReadings


class OnlineLearningJob(ArrivalOrderJob):
    """Trains on each reading once, in the batch where its label becomes known.

    The model's baselines and scaling stay fixed. Earlier examples are summarised by the Hessian of
    their loss around the current coefficients; each batch minimises its own loss plus that
    quadratic penalty (a Laplace approximation). The result stays close to a full refit, with
    fixed-size state and no learning rate. The initial penalty is a unit-precision prior centred on
    the stored coefficients, so that a few early examples cannot destabilise them.

    After each batch the model is appended to the ``models`` table, which ``load_model`` can read.
    Updates cannot be undone, so a file that changes earlier examples restarts online training.
    """

    columns = (
        *FLEET_LAYOUT.key,
        *FLEET_LAYOUT.regime,
        *FLEET_LAYOUT.sensors,
        FLEET_LAYOUT.fail,
        "received_at",
    )
    replays_all = True
    result_schema = "term string, coefficient double, n_examples bigint"

    def __init__(self, spark: SparkSession, folder: str, model: FailureModel):
        super().__init__(spark, folder, model.features.look_back)
        self._model = model
        self._scorer = Scorer.of(model, FLEET_LAYOUT)
        self.models = AppendTable(spark, f"{folder}/models")

    def extend(self, classified: ClassifiedReadings, batch_id: int) -> None:
        # A failing reading is labelled on arrival. Other labels depend on the machine's next reading.
        had_pending_label = (F.col(AGE) == 1) & ~F.col(FLEET_LAYOUT.fail).eqNullSafe(1)
        scored = self._scorer.score(classified.in_order)
        examples = scored.filter(is_usable() & ((F.col(AGE) == 0) | had_pending_label))
        scaled = stage(
            standardise(examples, self._scorer.weights).select(LABEL, *MODEL_INPUTS)
        )
        terms, hessian, n_examples = self._state(
            before=0 if classified.replayed else batch_id
        )
        with TrainingSet(scaled, MODEL_INPUTS, LABEL) as training_set:
            if n_new := int(training_set.class_sizes().sum()):
                terms, hessian = _update_coefficients(training_set, terms, hessian)

        intercept, *coefficients = terms.tolist()
        now = datetime.now(UTC)
        model = replace(
            self._model, intercept=intercept, coefficients=coefficients, trained_at=now
        )
        state = {
            "memory": typed_literal(hessian.tolist(), "array<array<double>>"),
            "n_examples": F.lit(n_examples + n_new).cast("bigint"),
            "after_batch": F.lit(batch_id).cast("bigint"),
        }
        self.models.append(
            prepare_model_row(model, self.models.folder.path).withColumns(state),
            batch_id,
        )

    def stored(self) -> DataFrame:
        terms, _, n_examples = self._state()
        records = [
            {"term": name, "coefficient": value, "n_examples": n_examples}
            for name, value in zip(TERM_NAMES, terms.tolist())
        ]
        return create_small_dataframe(self.spark, records, self.result_schema)

    def _state(self, before: int | None = None) -> tuple[np.ndarray, np.ndarray, int]:
        saved_models = self.models.read(before)
        if saved_models is None:
            return np.array(self._model.terms), np.eye(len(TERM_NAMES)), 0
        latest = saved_models.orderBy(F.desc("after_batch")).drop("trained_at").first()
        terms = np.array([latest.intercept, *latest.coefficients])
        return terms, np.array(latest.memory), latest.n_examples


def _update_coefficients(
    training_set: TrainingSet, terms: np.ndarray, hessian: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the coefficients and accumulated Hessian after training on one more batch."""
    evaluations = []

    def evaluate(_: np.ndarray, candidate_terms: np.ndarray) -> np.ndarray:
        evaluations.append(training_set.loss_terms([Fit(Objective())], candidate_terms))
        return evaluations[-1]

    prior = newton.Penalties(
        hessian[None], terms[None], np.ones((1, len(terms)), dtype=bool)
    )
    (updated_terms,) = newton.minimise(evaluate, terms[None], prior)
    return (
        updated_terms,
        hessian + newton.unpack_hessians(evaluations[-1], len(terms))[0],
    )


def stream_model_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest stored model's coefficients after online training in arrival order."""
    model = load_latest_model(spark, data_dir)
    folder = f"{resolve_output_dir(spark, output_dir)}/online_learning/model_{model.model_id}"
    return OnlineLearningJob(spark, folder, model).run(data_dir)
