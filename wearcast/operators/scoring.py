"""Score readings with saved models. Nothing is fitted: models store their baselines and scaling."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from wearcast.errors import ModelError
from wearcast.functions.columns import column, count_at_or_below, typed_literal
from wearcast.functions.metrics import predict_label, sigmoid
from wearcast.functions.rowwise import ordered_sum
from wearcast.layout import MEDIAN, MODEL_INPUTS, REGIME_MEDIAN, FeatureSettings, Layout
from wearcast.operators.baselines import THRESHOLDS, Baselines
from wearcast.operators.features import (
    fill_model_inputs,
    slice_series,
    with_history,
    with_sensor_summary,
)
from wearcast.operators.logistic import TERMS
from wearcast.operators.lookups import Constants, KeyedLookup, Lookup
from wearcast.operators.scaling import MEANS, SCALES, scaled_inputs
from wearcast.operators.slicing import SLICE, Slicing
from wearcast.sources.models import FailureModel, read_model_tables

MODEL_ID = "model_id"
PROBABILITY = "probability"
PRED = "pred"

_BASELINES = f"{MEDIAN} double, {THRESHOLDS} array<double>"
_WEIGHTS = f"{MODEL_ID} bigint, {TERMS} array<double>, {MEANS} array<double>, {SCALES} array<double>"


def log_odds_contributions(inputs: Sequence[str] = MODEL_INPUTS) -> list[Column]:
    """Return each input's log-odds contribution. Requires the model's terms and scaler columns."""
    terms = F.col(TERMS)
    return [
        terms[1 + index] * scaled for index, scaled in enumerate(scaled_inputs(inputs))
    ]


def log_odds(inputs: Sequence[str] = MODEL_INPUTS) -> Column:
    """Return the log-odds of failure. Requires the model's terms and scaler columns."""
    return ordered_sum(log_odds_contributions(inputs), F.col(TERMS)[0])


def with_prediction(df: DataFrame, inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Add the failure probability and predicted class; both are null if any input is null."""
    scored_df = df.withColumn(PROBABILITY, sigmoid(log_odds(inputs)))
    return scored_df.withColumn(PRED, predict_label(F.col(PROBABILITY)))


class Scorer:
    """Scores readings with a single model, or with a model looked up by key for each row."""

    def __init__(self, layout: Layout, baselines: Baselines, weights: Lookup):
        self.layout = layout
        self.baselines = baselines
        self.weights = weights

    @classmethod
    def of(cls, model: FailureModel, layout: Layout) -> "Scorer":
        """Create a scorer for one model, whose sensors, regime and features override the layout."""
        overrides = {"sensors": tuple(model.sensors), "regime": tuple(model.regime)}
        layout = replace(layout, **overrides, features=model.features)
        global_baselines = Constants(
            {MEDIAN: model.median_sum, THRESHOLDS: model.thresholds}, _BASELINES
        )
        weights = {TERMS: model.terms, MEANS: model.means, SCALES: model.scales}
        medians = model.regime_medians.withColumnRenamed("median_sum", REGIME_MEDIAN)
        baselines = Baselines(
            global_baselines, KeyedLookup(medians, layout.regime, model.max_regimes)
        )
        return cls(
            layout,
            baselines,
            Constants({MODEL_ID: model.model_id, **weights}, _WEIGHTS),
        )

    @classmethod
    def by_key(
        cls,
        models: DataFrame,
        regime_medians: DataFrame,
        join_keys: Sequence[str],
        layout: Layout,
        carry: Sequence[str] = (),
    ) -> "Scorer":
        """Create a scorer for a table of models sharing a layout. Rows without a model get nulls.

        If ``carry`` lists model columns, ``measure`` adds them and the weights in the same join.
        Use this when the model table is too large to broadcast, so that every join is a shuffle.
        """
        baseline_exprs = [f"median_sum AS {MEDIAN}", f"thresholds AS {THRESHOLDS}"]
        weight_exprs = [
            f"concat(array(intercept), coefficients) AS {TERMS}",
            f"means AS {MEANS}",
            f"scales AS {SCALES}",
        ]

        def build_lookup(*exprs: str) -> KeyedLookup:
            return KeyedLookup.of(models.selectExpr(*join_keys, *exprs), join_keys)

        medians = regime_medians.withColumnRenamed("median_sum", REGIME_MEDIAN)
        regime_lookup = KeyedLookup.of(medians, [*join_keys, *layout.regime])
        if carry:
            combined = Baselines(
                build_lookup(*baseline_exprs, *weight_exprs, *carry), regime_lookup
            )
            return cls(layout, combined, Constants({}, _WEIGHTS))
        return cls(
            layout,
            Baselines(build_lookup(*baseline_exprs), regime_lookup),
            build_lookup(*weight_exprs),
        )

    @classmethod
    def by_id(cls, spark: SparkSession, path: str, layout: Layout) -> "Scorer":
        """Create a scorer that joins rows to the models saved at ``path`` on ``model_id``."""
        models, medians = read_model_tables(spark, path)
        if "features" in models.columns:
            settings = models.select("features.*").distinct().take(2)
            if len(settings) != 1:
                raise ModelError(
                    f"The models at {path} do not share their feature settings"
                )
            layout = replace(layout, features=FeatureSettings(*settings[0]))
        return cls.by_key(models, medians, [MODEL_ID], layout)

    def measure(self, df: DataFrame) -> DataFrame:
        """Add the baseline features. Requires the sensor sum column."""
        return self.baselines.measure(df, self.layout)

    def predict(self, features: DataFrame) -> DataFrame:
        """Fill in the model inputs and add the prediction. Requires all feature columns."""
        with_weights = self.weights.attach(
            fill_model_inputs(features, self.layout.features)
        )
        return with_prediction(with_weights).drop(TERMS, MEANS, SCALES)

    def score_features(self, df: DataFrame) -> DataFrame:
        """Score rows that already have the ``build_series_features`` columns, without a shuffle."""
        return self.predict(self.measure(df))

    def score_sliced(
        self,
        readings: DataFrame,
        *,
        all_used: bool = False,
        slicing: Slicing | None = None,
    ) -> tuple[DataFrame, Slicing]:
        """Like ``score``, but keep the rows sliced so downstream windows avoid another shuffle."""
        self.layout.check(readings, labelled=False)
        slicing = slicing or slice_series(readings, self.layout)
        with_summary = with_sensor_summary(readings, self.layout)
        # Add baseline features first, so sensor columns that the caller drops are never shuffled.
        features = with_history(self.measure(with_summary), self.layout, slicing)
        if all_used:
            # The sensors are shuffled anyway, so derive flags and deviations after the shuffle.
            with_baselines = self.measure(
                with_history(with_summary, self.layout, slicing)
            )
            features = with_baselines.select(*map(column, features.columns))
        return self.predict(features), slicing

    def score(
        self,
        readings: DataFrame,
        *,
        all_used: bool = False,
        slicing: Slicing | None = None,
    ) -> DataFrame:
        """Return the deduplicated readings with all their columns, features and predictions.

        The label is added if failures are recorded, but never affects a prediction. ``all_used``
        hints that the caller keeps every column; it changes the query plan but not the result.
        Passing ``slicing`` skips the two scans in ``slice_series``; its slices must overlap enough
        to cover the lookback of the feature windows.
        """
        return self.score_sliced(readings, all_used=all_used, slicing=slicing)[0].drop(
            SLICE
        )


def model_id_as_of(models: Sequence[FailureModel], as_of: Column) -> Column:
    """Return the id of the latest model trained at or before ``as_of``.

    ``models`` must be sorted oldest first.
    """
    trained_micros = [TimestampType().toInternal(model.trained_at) for model in models]
    n_trained = count_at_or_below(trained_micros, F.unix_micros(as_of))
    return F.get(
        typed_literal([model.model_id for model in models], "array<bigint>"),
        n_trained - 1,
    )
