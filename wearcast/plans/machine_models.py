"""Per-machine failure models, fitted and scored using each machine's own baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.layout import (
    FLEET_LAYOUT,
    LABEL,
    MEDIAN,
    MODEL_INPUTS,
    REGIME_MEDIAN,
    SUM_MEAN,
    SUM_STD,
    TERM_NAMES,
)
from wearcast.operators.baselines import THRESHOLDS, fit_series_baselines
from wearcast.operators.features import (
    fill_model_inputs,
    select_input_sources,
    is_usable,
)
from wearcast.operators.group_models import fit_by_group
from wearcast.operators.logistic import TERMS
from wearcast.operators.scaling import FITTED_ROWS, MEANS, SCALES, learn_scaler
from wearcast.operators.scoring import PRED, PROBABILITY, Scorer
from wearcast.plans.inputs import (
    load_labelled_readings,
    newest_scorer,
    resolve_output_dir,
)
from wearcast.sources.models import REGIME_TABLE, read_regime_table, with_regime_table
from wearcast.sources.outputs import VersionedTable
from wearcast.sources.staging import stage, staging_scope

MACHINE_KEYS = list(FLEET_LAYOUT.series)


@staging_scope()
def fit_per_asset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a model for every machine with both labels, using per-machine baselines and scaling.

    The models and their statistics are saved to the ``asset_models`` table, one row per machine.
    The result lists their coefficients, on the standardised scale.
    """
    models = _fit_and_save(
        _stage_features(spark, data_dir), _model_table(spark, output_dir)
    )
    terms = F.concat(F.array("intercept"), "coefficients")
    named_terms = F.explode(F.map_from_arrays(F.lit(list(TERM_NAMES)), terms))
    return models.select(*MACHINE_KEYS, named_terms.alias("term", "coefficient"), "n")


def score_per_asset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each reading with its machine's model, falling back to the latest stored fleet model.

    Per-machine models are read from where ``fit_per_asset`` saved them in the output directory, or
    fitted first if none exist. ``own_model`` is true where a per-machine model made the prediction.
    ``in_sample`` flags readings up to the last one that the machine's model was fitted on. Their
    scores are optimistically biased and must not be used for evaluation.
    """
    fleet_scorer = newest_scorer(spark, data_dir)
    table = _model_table(spark, output_dir)
    features = _stage_features(spark, data_dir)
    models = _fit_and_save(features, table) if table.version() is None else table.read()
    if first_model := models.select(REGIME_TABLE).first():
        medians = read_regime_table(spark, table.folder.path, first_model[REGIME_TABLE])
        machine_scorer = Scorer.by_key(
            models, medians, MACHINE_KEYS, FLEET_LAYOUT, carry=["last_fitted_seq"]
        )
        # Preserve the unimputed values, as the fleet model may impute the warm-up period differently.
        measured_df = machine_scorer.measure(features).withColumn(
            "_trend", F.struct(SUM_MEAN, SUM_STD)
        )
        prediction_struct = F.struct("last_fitted_seq", PROBABILITY, PRED).alias("_own")
        passthrough_cols = features.drop(SUM_MEAN, SUM_STD).columns
        features = machine_scorer.predict(measured_df).select(
            *passthrough_cols, "_trend.*", prediction_struct
        )
    else:
        prediction_struct = (
            f"struct<last_fitted_seq: bigint, {PROBABILITY}: double, {PRED}: int>"
        )
        features = features.withColumn("_own", F.lit(None).cast(prediction_struct))

    last_fitted_seq = F.col("_own.last_fitted_seq")
    has_model = last_fitted_seq.isNotNull()
    predictions = (
        F.when(has_model, F.col("_own")[name]).otherwise(F.col(name)).alias(name)
        for name in (PROBABILITY, PRED)
    )
    in_sample = (has_model & (F.col(FLEET_LAYOUT.order) <= last_fitted_seq)).alias(
        "in_sample"
    )
    scored_df = fleet_scorer.score_features(features)
    return scored_df.select(
        *FLEET_LAYOUT.key, has_model.alias("own_model"), *predictions, in_sample
    )


def _model_table(spark: SparkSession, output_dir: str | None) -> VersionedTable:
    return VersionedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/asset_models"
    )


def _stage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(
        select_input_sources(load_labelled_readings(spark, data_dir), FLEET_LAYOUT)
    )


def _fit_and_save(features: DataFrame, table: VersionedTable) -> DataFrame:
    """Fit and save each machine's terms, scaling and baselines as a row in stored-model format."""
    baselines = fit_series_baselines(
        features, FLEET_LAYOUT, keep=(LABEL, *MODEL_INPUTS)
    )
    inputs = fill_model_inputs(baselines.measured.filter(is_usable()))
    scaler = learn_scaler(inputs, MACHINE_KEYS)
    models = (
        fit_by_group(inputs, MACHINE_KEYS, MODEL_INPUTS, LABEL, scaler=scaler)
        .join(scaler.table, MACHINE_KEYS)
        .join(baselines.overall.table, MACHINE_KEYS)
        .join(
            inputs.groupBy(*MACHINE_KEYS).agg(
                F.max(FLEET_LAYOUT.order).alias("last_fitted_seq")
            ),
            MACHINE_KEYS,
        )
        .select(
            *MACHINE_KEYS,
            F.col(FITTED_ROWS).alias("n"),
            "last_fitted_seq",
            F.col(TERMS)[0].alias("intercept"),
            F.slice(TERMS, 2, len(MODEL_INPUTS)).alias("coefficients"),
            F.col(MEANS).alias("means"),
            F.col(SCALES).alias("scales"),
            F.col(THRESHOLDS).alias("thresholds"),
            F.col(MEDIAN).alias("median_sum"),
        )
    )
    medians = baselines.regimes.table.dropna().withColumnRenamed(
        REGIME_MEDIAN, "median_sum"
    )
    return table.replace(with_regime_table(models, medians, table.folder.path))
