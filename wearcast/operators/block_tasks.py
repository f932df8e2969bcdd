"""Executor-side functions for blocks of training examples. Each block has one part and label."""

import sys
from collections.abc import Container, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from wearcast.operators.newton import (
    Penalties,
    count_positive,
    compute_grouped_loss_terms,
    loss_terms,
    minimise,
    n_loss_terms,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = "part int, label int, n_rows bigint, inputs binary"
SUMS_SCHEMA = "cell bigint, value double"

Batches = Iterable[pa.RecordBatch]


def pack(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Pack (part, label, inputs) rows into dense blocks with a leading intercept column of ones."""
    for batch in batches:
        if not batch.num_rows:
            continue
        part, label, *inputs = (values.to_numpy() for values in batch.columns)
        block_keys = 2 * part + label
        sort_order = np.argsort(block_keys, kind="stable")
        matrix = np.ones((batch.num_rows, 1 + len(inputs)))
        for index, values in enumerate(inputs, start=1):
            matrix[:, index] = values[sort_order]
        unique_keys, sizes = np.unique(block_keys, return_counts=True)
        offsets = pa.array(
            np.append(0, np.cumsum(sizes)) * matrix[0].nbytes, pa.int32()
        )
        buffers = [None, offsets.buffers()[1], pa.py_buffer(matrix)]
        blocks = pa.Array.from_buffers(pa.binary(), len(sizes), buffers)
        yield pa.record_batch(
            {
                "part": unique_keys // 2,
                "label": unique_keys % 2,
                "n_rows": sizes,
                "inputs": blocks,
            }
        )


def sum_loss_terms(
    users: Mapping[int, np.ndarray],
    weights: np.ndarray,
    guesses: np.ndarray,
    views: np.ndarray | None,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    """Sum the class-weighted loss terms for each coefficient vector in ``guesses``.

    ``users`` maps each part to the indices of the models that use it. ``views``, if given, holds
    one projection matrix per model that maps a block's columns to that model's inputs.
    """
    sums = np.zeros((len(guesses), n_loss_terms(guesses.shape[1])))
    for part, label, inputs in _unpack_blocks(batches, users):
        active = users[part][weights[users[part], label] > 0]
        signed = inputs if label else -inputs
        if views is None and len(active):
            sums[active] += weights[active, label, None] * loss_terms(
                signed, guesses[active]
            )
        elif views is not None:
            for model_index in active:
                (terms,) = loss_terms(
                    signed @ views[model_index], guesses[[model_index]]
                )
                sums[model_index] += weights[model_index, label] * terms
    yield _to_cell_batch(sums)


def sum_positives(
    users: Mapping[int, np.ndarray], models: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Count positive predictions for each model and true label."""
    sums = np.zeros((len(models), 2))
    for part, label, inputs in _unpack_blocks(batches, users):
        sums[users[part], label] += count_positive(inputs, models[users[part]])
    yield _to_cell_batch(sums)


def select_group_examples(
    keys: list[str], examples: pa.Table, groups: pa.Table
) -> pa.Table:
    """Filter examples to ``groups``, standardising if it has means and scales after its keys."""
    label, *inputs = examples.column_names[len(keys) :]
    indexed = groups.select(keys).append_column(
        "_group", pa.array(np.arange(groups.num_rows))
    )
    examples = examples.join(indexed, keys, join_type="inner", use_threads=False)
    columns = {name: examples[name] for name in (*keys, label, *inputs)}
    if statistics := groups.columns[len(keys) :]:
        means, scales = (np.array(values.to_pylist()).T for values in statistics)
        group_ids = examples["_group"].to_numpy()
        for name, mean, scale in zip(inputs, means, scales):
            columns[name] = (columns[name].to_numpy() - mean[group_ids]) / scale[
                group_ids
            ]
    return pa.table(columns)


def fit_groups(
    keys: list[str],
    weights: tuple[float, float],
    penalty: Penalties,
    examples: pa.Table,
) -> pa.Table:
    """Fit one model per group for a few small groups, given as (keys, label, inputs) rows."""
    label, *inputs = examples.column_names[len(keys) :]
    examples = examples.sort_by([(name, "ascending") for name in (*keys, label)])
    indexed = examples.append_column("_row", pa.array(np.arange(examples.num_rows)))
    groups = indexed.group_by(keys).aggregate(
        [(label, "count"), (label, "sum"), ("_row", "min")]
    )
    groups = groups.sort_by("_row_min")
    sizes, positives = (groups[f"{label}_{agg}"].to_numpy() for agg in ("count", "sum"))
    class_sizes = np.column_stack([sizes - positives, positives])

    columns = [
        np.ones(examples.num_rows),
        *(examples[name].to_numpy() for name in inputs),
    ]
    signed = np.column_stack(columns) * (2.0 * examples[label].to_numpy() - 1)[:, None]
    group_ids = np.repeat(np.arange(len(sizes)), sizes)

    def evaluate(models: np.ndarray, guesses: np.ndarray) -> np.ndarray:
        rows = signed[np.isin(group_ids, models)]
        terms = compute_grouped_loss_terms(
            rows, class_sizes[models].ravel(), np.repeat(guesses, 2, axis=0)
        )
        return weights[0] * terms[0::2] + weights[1] * terms[1::2]

    initial_coefs = np.zeros((len(sizes), signed.shape[1]))
    fitted_coefs = minimise(evaluate, initial_coefs, penalty.repeated(len(sizes)))
    return groups.select(keys).append_column("_terms", pa.array(fitted_coefs.tolist()))


def _unpack_blocks(
    batches: Batches, parts: Container[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    for batch in batches:
        metadata = (batch[name].to_pylist() for name in ("part", "label", "n_rows"))
        for part, label, n_rows, block in zip(*metadata, batch["inputs"]):
            if part in parts:
                yield part, label, np.frombuffer(block.as_buffer()).reshape(n_rows, -1)


def _to_cell_batch(sums: np.ndarray) -> pa.RecordBatch:
    nonzero_indices = np.flatnonzero(sums)
    return pa.record_batch(
        {"cell": nonzero_indices, "value": sums.ravel()[nonzero_indices]}
    )
