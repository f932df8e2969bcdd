"""Compare candidate feature settings, sharing one window pass, one split and all scans."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wearcast.functions import rolling
from wearcast.functions.metrics import logistic_loss, rates, sigmoid
from wearcast.functions.rowwise import ordered_sum, count_true, is_high
from wearcast.layout import (
    HIGH_COUNT,
    LABEL,
    MODEL_INPUTS,
    SUM,
    SUM_MEAN,
    SUM_STD,
    FeatureSettings,
    Holdout,
    Layout,
)
from wearcast.operators.baselines import THRESHOLDS, fit_baselines
from wearcast.operators.evaluation import TARGET, summarise_scores
from wearcast.operators.features import (
    unpivot_sensors,
    fill_model_inputs,
    is_usable,
    with_sensor_summary,
    with_trend,
)
from wearcast.operators.logistic import DEFAULT_OBJECTIVE, Fit, TrainingSet
from wearcast.operators.quantiles import exact_quantiles
from wearcast.operators.scaling import (
    FITTED_ROWS,
    MEANS,
    SCALES,
    learn_scaler,
    standardise,
)
from wearcast.operators.scoring import PROBABILITY
from wearcast.operators.slicing import Slicing
from wearcast.operators.splits import SPLIT, TEST, TRAIN
from wearcast.operators.training import build_failure_model, split_examples
from wearcast.session import run_concurrently, limit_codegen_method_size
from wearcast.sources.models import FailureModel
from wearcast.sources.staging import stage


@dataclass(frozen=True)
class Trial:
    """The fitted model and test metrics for one candidate's feature settings."""

    model: FailureModel
    n_train: int
    n_test: int = 0
    f1: float | None = None
    auc: float | None = None
    log_loss: float | None = None


def try_feature_settings(
    readings: DataFrame,
    layout: Layout,
    candidates: Sequence[FeatureSettings],
    holdout: Holdout,
    model_id: int = 1,
) -> list[Trial]:
    """Fit a class-weighted model per candidate; return no trials if training lacks either class.

    The examples have one column for each input that any candidate needs, and each fit excludes the
    columns it does not use. Baselines and scaling are fitted on the training split only.
    """
    layout.check(readings, labelled=True)
    examples = _build_examples(readings, layout, candidates, holdout)
    train_df = examples.filter(F.col(SPLIT) == TRAIN)
    if train_df.select(LABEL).distinct().count() < 2:
        return []
    baselines, thresholds_by_col = run_concurrently(
        readings.sparkSession,
        lambda: fit_baselines(train_df, layout),
        lambda: _compute_high_thresholds(train_df, layout, candidates),
    )
    high_counts = {
        name: count_true(
            list(map(is_high, layout.sensor_values, map(F.lit, thresholds)))
        ).cast("double")
        for name, thresholds in thresholds_by_col.items()
    }
    inputs = fill_model_inputs(baselines.measure(examples, layout)).withColumns(
        high_counts
    )
    input_cols = list(
        dict.fromkeys(name for c in candidates for name in _columns(c).values())
    )
    col_indices = [
        [input_cols.index(name) for name in _columns(c).values()] for c in candidates
    ]
    scaler = learn_scaler(inputs.filter(F.col(SPLIT) == TRAIN), inputs=input_cols)
    scaled = standardise(inputs, scaler, input_cols)

    exclusions = (
        tuple(set(range(len(input_cols))) - set(indices)) for indices in col_indices
    )
    with TrainingSet(
        scaled.filter(F.col(SPLIT) == TRAIN), input_cols, LABEL
    ) as training:
        fitted = training.fit(
            [
                Fit(replace(DEFAULT_OBJECTIVE, left_out=excluded))
                for excluded in exclusions
            ]
        )
    coefs = [
        [row[0], *(row[1 + i] for i in indices)]
        for row, indices in zip(fitted.tolist(), col_indices)
    ]
    metrics = _test(scaled.filter(F.col(SPLIT) == TEST), candidates, coefs)

    def build_trial(index: int, candidate: FeatureSettings) -> Trial:
        values = baselines.overall.values | {
            THRESHOLDS: thresholds_by_col[_columns(candidate)[HIGH_COUNT]]
        }
        trial_baselines = replace(
            baselines, overall=replace(baselines.overall, values=values)
        )
        scaling = {
            stat: [scaler.values[stat][i] for i in col_indices[index]]
            for stat in (MEANS, SCALES)
        }
        trial_layout = replace(layout, features=candidate)
        model = build_failure_model(
            model_id, trial_layout, holdout, trial_baselines, scaling, coefs[index]
        )
        return Trial(model, scaler.values[FITTED_ROWS], *metrics.get(index, ()))

    return [build_trial(index, candidate) for index, candidate in enumerate(candidates)]


def _columns(candidate: FeatureSettings) -> dict[str, str]:
    """Map each model input to its column name. Candidates with matching settings share a column."""
    warm_up = (candidate.min_count, candidate.warm_up_fill)
    params_by_input = {
        SUM_MEAN: (candidate.mean_window, *warm_up),
        SUM_STD: (candidate.std_window, *warm_up),
        HIGH_COUNT: (candidate.percentile,),
    }
    return {
        name: " ".join([name, *map(str, params_by_input.get(name, ()))]).replace(
            ".", ","
        )
        for name in MODEL_INPUTS
    }


def _build_examples(
    readings: DataFrame,
    layout: Layout,
    candidates: Sequence[FeatureSettings],
    holdout: Holdout,
) -> DataFrame:
    """Return the usable readings with their ``split`` and every candidate's rolling features."""
    lookback = max(
        layout.features.look_back, *(candidate.reach for candidate in candidates)
    )
    lag_names = [f"_lag_{offset}" for offset in range(lookback + 1)]
    lag_cols = [F.col(name) for name in lag_names]
    rolling_cols = {}
    for candidate in candidates:
        for name, statistic, window_size in (
            (SUM_MEAN, rolling.rolling_mean, candidate.mean_window),
            (SUM_STD, rolling.rolling_std, candidate.std_window),
        ):
            if (column := _columns(candidate)[name]) not in rolling_cols:
                value = statistic(lag_cols, window_size, candidate.min_count)
                rolling_cols[column] = F.coalesce(value, F.lit(candidate.warm_up_fill))

    def add_window_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        values = dict(
            zip(lag_names, rolling.recent_values(F.col(SUM), window, lookback + 1))
        )
        label = rolling.failure_label(F.col(layout.fail), window)
        return with_trend(
            df.withColumns(values | {LABEL: label}), window, layout.features
        )

    slicing = Slicing.plan(
        readings, layout.series, layout.order, before=lookback, after=1
    )
    df = slicing.windowed(with_sensor_summary(readings, layout), add_window_columns)
    usable = df.filter(is_usable()).withColumns(rolling_cols)
    with limit_codegen_method_size(readings.sparkSession):
        return split_examples(usable, layout, holdout, *rolling_cols)


def _compute_high_thresholds(
    df: DataFrame, layout: Layout, candidates: Sequence[FeatureSettings]
) -> dict[str, list[float | None]]:
    """Compute the per-sensor thresholds for every high-count column in one quantile search."""
    fractions = {_columns(c)[HIGH_COUNT]: c.high_quantile for c in candidates}
    thresholds_by_col = {name: [None] * len(layout.sensors) for name in fractions}
    for sensor in exact_quantiles(
        unpivot_sensors(df, layout), ["place"], "value", fractions
    ).collect():
        for name, thresholds in thresholds_by_col.items():
            thresholds[sensor.place] = sensor[name]
    return thresholds_by_col


def _test(
    scaled: DataFrame,
    candidates: Sequence[FeatureSettings],
    all_coefs: list[list[float]],
) -> dict[int, tuple]:
    """Return the test row count, F1, AUC and mean log loss, keyed by candidate index."""

    def log_odds(candidate: FeatureSettings, coefs: list[float]) -> Column:
        products = (
            F.col(name) * coef
            for name, coef in zip(_columns(candidate).values(), coefs[1:])
        )
        return ordered_sum(products, F.lit(coefs[0]))

    exploded = F.posexplode(F.array(*map(log_odds, candidates, all_coefs))).alias(
        "choice", "log_odds"
    )
    scored = stage(scaled.select(F.col(LABEL).alias(TARGET), exploded))
    loss = {"loss": logistic_loss(F.col("log_odds"), F.col(TARGET))}
    scored = scored.withColumn(PROBABILITY, sigmoid(F.col("log_odds")))
    summary = summarise_scores(scored, ["choice"], loss)
    metrics = summary.select(
        "choice", "n", *rates("f1"), "auc", F.col("loss") / F.col("n")
    )
    return {row.choice: row[1:] for row in metrics.collect()}
