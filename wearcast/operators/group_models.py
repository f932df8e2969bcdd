"""Per-group logistic regression that scales to millions of groups or a single very large one."""

import math
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wearcast.operators.block_tasks import select_group_examples, fit_groups
from wearcast.operators.logistic import (
    DEFAULT_OBJECTIVE,
    TERMS,
    Fit,
    Objective,
    TrainingSet,
    ridge_penalties,
)
from wearcast.operators.lookups import KeyedLookup, stage_lookup
from wearcast.operators.scaling import MEANS, SCALES, standardise
from wearcast.settings import SHUFFLE_PARTITIONS, in_memory_limit, task_count
from wearcast.sources.outputs import AppendTable
from wearcast.sources.staging import scratch_path, stage_with_metrics, stage
from wearcast.sources.tables import create_small_dataframe

# Approximate number of large groups fitted together using shared scans.
GROUPS_PER_BATCH = 2048

BUCKETS_PER_PARTITION = 8

# Multiplier on the usual per-task row limit, since examples are stored as one dense matrix.
DENSE_ROWS_PER_GROUP_ROW = 5


def fit_by_group(
    examples: DataFrame,
    keys: Sequence[str],
    inputs: Sequence[str],
    label: str,
    objective: Objective = DEFAULT_OBJECTIVE,
    scaler: KeyedLookup | None = None,
) -> DataFrame:
    """Fit one model per group that contains both classes, and return the keys and ``TERMS``.

    Small groups are fitted in memory, many per task. Large groups stay distributed and share
    scans. ``examples`` is read more than once, and keys must be non-null. An optional ``scaler``
    with the same keys standardises the inputs first, without an extra shuffle.
    """
    if not all(objective.weights):
        raise ValueError("Fitting by group needs a positive weight for both labels")
    spark = examples.sparkSession
    fitter = _GroupFitter(examples, keys, inputs, label, objective)
    has_both_labels = F.expr("_positives BETWEEN 1 AND _size - 1")
    sizes, _, n_examples, n_groups, n_rows, min_size, max_size = stage_with_metrics(
        examples.groupBy(*keys).agg(
            F.count("*").alias("_size"), F.sum(label).alias("_positives")
        ),
        F.sum("_size"),
        *(
            agg(F.when(has_both_labels, F.col("_size")))
            for agg in (F.count, F.sum, F.min, F.max)
        ),
    )
    if not n_groups:
        return create_small_dataframe(spark, [], fitter.schema)

    row_limit = in_memory_limit(spark, n_rows, DENSE_ROWS_PER_GROUP_ROW)
    model_dfs = []
    is_large = F.col("_size") > row_limit
    if max_size > row_limit:
        model_dfs.append(
            fitter.across_tasks(
                sizes.filter(has_both_labels & is_large).select(*keys), scaler
            )
        )
    if min_size <= row_limit:
        small_groups = KeyedLookup(
            sizes.filter(has_both_labels & ~is_large).select(*keys), keys, n_groups
        )
        if small_groups.is_small:
            rows = small_groups.attach(fitter.examples, "left_semi")
        else:
            # A semi join on the eligible groups would shuffle, so let the tasks skip the others.
            large_groups = KeyedLookup(
                sizes.filter(is_large), keys, n_examples // row_limit
            )
            rows = large_groups.attach(fitter.examples, "left_anti")
            n_rows = n_examples
        model_dfs.append(
            fitter.within_tasks(rows, small_groups.table, scaler, n_rows, row_limit)
        )
    return reduce(DataFrame.unionByName, model_dfs)


class _GroupFitter:
    def __init__(
        self,
        examples: DataFrame,
        keys: Sequence[str],
        inputs: Sequence[str],
        label: str,
        objective: Objective,
    ):
        self.examples = examples.select(*keys, label, *inputs)
        self.keys = list(keys)
        self.inputs = inputs
        self.label = label
        self.objective = objective
        self.key_schema = (
            StructType([examples.schema[key] for key in keys]).toNullable().toDDL()
        )
        self.schema = f"{self.key_schema}, {TERMS} array<double>"

    def across_tasks(self, groups: DataFrame, scaler: KeyedLookup | None) -> DataFrame:
        """Fit large groups in batches, each of which reads only its own examples."""
        spark = groups.sparkSession
        n_batches = math.ceil(groups.count() / GROUPS_PER_BATCH)
        batched = groups.withColumn(
            "_batch", F.pmod(F.xxhash64(*self.keys), F.lit(n_batches))
        )
        group_id = F.row_number().over(Window.partitionBy("_batch").orderBy(*self.keys))
        id_lookup = stage_lookup(batched.withColumn("_group", group_id), self.keys)
        rows = id_lookup.attach(self.examples, "inner")
        if scaler:
            filtered_scaler = stage_lookup(
                id_lookup.attach(scaler.table, "left_semi"), self.keys
            )
            rows = standardise(rows, filtered_scaler, self.inputs)
        if n_batches > 1:
            rows = stage(rows.hint("rebalance", "_batch"), partition_by=["_batch"])

        models = AppendTable(spark, scratch_path(spark, "group-models"))
        for batch in range(n_batches):
            batch_rows = rows.filter(F.col("_batch") == batch)
            with TrainingSet(batch_rows, self.inputs, self.label, "_group") as training:
                coefs = training.fit(
                    [Fit(self.objective, (group,)) for group in training.parts]
                )
            records = [
                {"_batch": batch, "_group": group, TERMS: group_coefs}
                for group, group_coefs in zip(training.parts, coefs.tolist())
            ]
            schema = f"_batch bigint, _group int, {TERMS} array<double>"
            models.append(
                create_small_dataframe(spark, records, schema).coalesce(1), batch
            )
        return id_lookup.table.join(models.read(), ["_batch", "_group"]).select(
            *self.keys, TERMS
        )

    def within_tasks(
        self,
        rows: DataFrame,
        groups: DataFrame,
        scaler: KeyedLookup | None,
        n_rows: int,
        rows_per_bucket: int,
    ) -> DataFrame:
        """Hash groups into buckets that fit in memory and train each bucket's models together."""
        spark = rows.sparkSession
        keys = self.keys
        weights = self.objective.weights
        penalty = ridge_penalties([self.objective], len(self.inputs) + 1)
        if scaler:
            groups = groups.join(scaler.table.select(*keys, MEANS, SCALES), keys)

        def fit_bucket(bucket: pa.Table, groups_to_fit: pa.Table) -> pa.Table:
            if not groups_to_fit.num_rows:
                empty_coefs = pa.array([], pa.list_(pa.float64()))
                return groups_to_fit.select(keys).append_column(TERMS, empty_coefs)
            bucket = bucket.drop_columns("_bucket")
            groups_to_fit = groups_to_fit.drop_columns("_bucket")
            return fit_groups(
                keys,
                weights,
                penalty,
                select_group_examples(keys, bucket, groups_to_fit),
            )

        n_partitions = max(SHUFFLE_PARTITIONS.get(spark), task_count(spark, n_rows))
        n_buckets = max(
            math.ceil(n_rows / rows_per_bucket), BUCKETS_PER_PARTITION * n_partitions
        )

        def group_by_bucket(df: DataFrame) -> GroupedData:
            bucketed = df.withColumn(
                "_bucket", F.pmod(F.xxhash64(*keys), F.lit(n_buckets))
            )
            repartitioned = bucketed.repartition(n_partitions, "_bucket")
            # Both cogroup sides may share lineage, so re-alias the columns to avoid ambiguity.
            return repartitioned.toDF(*repartitioned.columns).groupBy("_bucket")

        return (
            group_by_bucket(rows)
            .cogroup(group_by_bucket(groups))
            .applyInArrow(fit_bucket, self.schema)
        )
