"""Standardise model inputs to zero mean and unit variance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.layout import MODEL_INPUTS
from wearcast.operators.lookups import Constants, KeyedLookup, Lookup, stage_lookup

# Columns added by a scaler: two arrays in input order, and the number of rows it was fitted on.
MEANS = "_means"
SCALES = "_scales"
FITTED_ROWS = "_fitted_rows"


def compute_scaling_statistics(
    df: DataFrame, keys: Sequence[str] = (), inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Compute the mean and population standard deviation of each input, grouped by ``keys``.

    A constant input uses its value as the mean and a scale of 1, so it standardises to exactly 0.
    """
    means, scales = [], []
    for name in inputs:
        min_value = F.min(name)
        is_constant = min_value == F.max(name)
        means.append(F.when(is_constant, min_value).otherwise(F.avg(name)))
        scales.append(F.when(is_constant, 1.0).otherwise(F.stddev_pop(name)))
    return df.groupBy(*keys).agg(
        F.count("*").alias(FITTED_ROWS),
        F.array(*means).alias(MEANS),
        F.array(*scales).alias(SCALES),
    )


def learn_scaler(
    df: DataFrame, keys: Sequence[str] = (), inputs: Sequence[str] = MODEL_INPUTS
) -> Constants | KeyedLookup:
    """Fit a scaler by materialising ``compute_scaling_statistics`` for use in ``standardise``."""
    return stage_lookup(compute_scaling_statistics(df, keys, inputs), keys)


def scaled_inputs(inputs: Sequence[str] = MODEL_INPUTS) -> list[Column]:
    """Return expressions for the standardised inputs. Rows must have a scaler attached."""
    return [
        F.expr(f"(`{name}` - {MEANS}[{index}]) / {SCALES}[{index}]")
        for index, name in enumerate(inputs)
    ]


def standardise(
    df: DataFrame, scaler: Lookup, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Replace the input columns with their standardised values."""
    scaled_df = scaler.attach(df).withColumns(dict(zip(inputs, scaled_inputs(inputs))))
    return scaled_df.drop(MEANS, SCALES, FITTED_ROWS)
