"""Parquet outputs that stay consistent when a job fails midway or is rerun.

Rows are written to a hidden folder and then renamed into place, so a reader sees all of a write or
none of it. This requires a file system with atomic renames and a single writer per table. Nothing
is ever deleted: replaced data moves to the table's ``_replaced`` folder, which Spark ignores and
which storage retention policies can expire.
"""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.columns import continuous_columns
from wearcast.sources.folders import Folder
from wearcast.sources.staging import stage_with_metrics, staging_scope

# Tombstone column: marks the rows of a change that delete their key from a KeyedTable.
DELETED = "_deleted"

# A KeyedTable compacts this many changes into one to keep reads cheap. Its snapshot is
# rewritten only when the changes reach this fraction of its row count.
CHANGES_PER_MERGE = 16
REWRITE_SHARE = 0.25


class _Table:
    """A folder of Parquet subfolders named ``<kind>=<value>``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def _values(self, kind: str) -> list[str]:
        matches = (re.fullmatch(f"{kind}=(.+)", name) for name in self.folder.names())
        return [match[1] for match in matches if match]

    def _numbers(self, kind: str, before: int | None = None) -> list[int]:
        commit_ids = sorted(map(int, self._values(kind)))
        return [
            commit_id
            for commit_id in commit_ids
            if before is None or commit_id < before
        ]

    def _paths(self, kind: str, values: Sequence) -> list[str]:
        return [(self.folder / f"{kind}={value}").path for value in values]

    def _write_hidden(self, df: DataFrame, *partition_by: str) -> Folder:
        pending_dir = self.folder / "_pending" / uuid.uuid4().hex
        # Measurements rarely repeat often enough to benefit from dictionary encoding.
        measurement_cols = continuous_columns(df)
        options = {
            f"parquet.enable.dictionary#{name}": False for name in measurement_cols
        }
        df.write.options(**options).partitionBy(*partition_by).parquet(pending_dir.path)
        return pending_dir

    def _commit(self, df: DataFrame, kind: str, commit_id: int) -> None:
        self._write_hidden(df).move_to(self.folder / f"{kind}={commit_id}")

    def _set_aside(self, name: str) -> None:
        (self.folder / name).move_to(
            self.folder / "_replaced" / f"{name}-{uuid.uuid4().hex}"
        )


class VersionedTable(_Table):
    """A table that each run fully overwrites. A failed run leaves the previous version intact.

    A fully written new version is staged in the hidden ``_ready`` folder while the old one is
    archived, so a plain Parquet reader never sees two versions. Between the two renames such a
    reader sees none and fails, whereas ``read`` falls back to the staged version.
    """

    def version(self) -> int | None:
        """Return the current version number, or None before the first complete write."""
        return max(self._holder()._numbers("version"), default=None)

    def read(self) -> DataFrame:
        """Read the current version."""
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"No complete table at {self.folder.path}")
        return self.spark.read.parquet(*self._holder()._paths("version", [version]))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the new version, read back from storage."""
        ready = self._ready()
        old_versions = self._numbers("version")
        name = f"version={max(old_versions + ready._numbers('version'), default=0) + 1}"
        self._write_hidden(df).move_to(ready.folder / name)
        for version in old_versions:
            self._set_aside(f"version={version}")
        (ready.folder / name).move_to(self.folder / name)
        return self.spark.read.schema(df.schema).parquet((self.folder / name).path)

    def _ready(self) -> _Table:
        return _Table(self.spark, (self.folder / "_ready").path)

    def _holder(self) -> _Table:
        return self if self._numbers("version") else self._ready()


class PartitionedTable(_Table):
    """A table partitioned by one column. Partitions are overwritten one at a time."""

    def __init__(self, spark: SparkSession, path: str, column: str):
        super().__init__(spark, path)
        self.column = column

    def partitions(self) -> list[str]:
        """Return the values of the committed partitions as strings."""
        return self._values(self.column)

    def read(self, schema: str) -> DataFrame:
        """Read all committed partitions, or return an empty DataFrame if there are none."""
        self.folder.create()
        return self.spark.read.schema(schema).parquet(self.folder.path)

    def replace_partitions(self, df: DataFrame, key: Sequence[str]) -> None:
        """Overwrite the partitions present in ``df``, splitting large ones by ``key`` range."""
        pending_dir = self._write_hidden(
            df.repartitionByRange(self.column, *key), self.column
        )
        existing = set(self.folder.names())
        for name in pending_dir.names():
            if name.startswith(f"{self.column}="):
                if name in existing:
                    self._set_aside(name)
                (pending_dir / name).move_to(self.folder / name)


class AppendTable(_Table):
    """An append-only table of numbered batches. Appends are idempotent per batch ID."""

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._numbers("batch")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless its ID has already been committed."""
        if not (self.folder / f"batch={batch_id}").exists():
            self._commit(df, "batch", batch_id)

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read all batches, or those with IDs below ``before``. Return None if there are none."""
        return self.read_batches(self._numbers("batch", before))

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame | None:
        """Read the given batches, or return None if ``batch_ids`` is empty."""
        return (
            self.spark.read.parquet(*self._paths("batch", batch_ids))
            if batch_ids
            else None
        )


class KeyedTable(_Table):
    """A merge-on-read table whose numbered upserts and deletes cost in proportion to their size.

    A change replaces all earlier rows with a matching key; keys must not be null. Changes are
    stored alongside the latest full snapshot and applied at read time.
    """

    _KINDS = ("snapshot", "merged", "change")

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path)
        self.key = list(key)

    def last_change(self) -> int | None:
        """Return the ID of the last committed change, or None if there is none."""
        return max(self._numbers("snapshot") + self._numbers("change"), default=None)

    @staging_scope()
    def upsert(self, df: DataFrame, change_id: int | None = None) -> None:
        """Upsert ``df``; rows marked ``DELETED`` delete their key. An empty change writes nothing.

        Change IDs must increase and default to the last ID plus one. An ID that has already been
        applied is ignored.
        """
        last_id = self.last_change()
        if change_id is None:
            change_id = 0 if last_id is None else last_id + 1
        if DELETED not in df.columns:
            df = df.withColumn(DELETED, F.lit(False))
        if last_id is None:
            self._commit(
                df.filter(~F.col(DELETED)).drop(DELETED), "snapshot", change_id
            )
        elif change_id > last_id:
            change_df, n_rows = stage_with_metrics(
                df.withColumn("_change", F.lit(change_id).cast("bigint"))
            )
            if n_rows:
                self._compact(last_id)
                self._commit(change_df, "change", change_id)

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the current state, or the state prior to change ID ``before``.

        Returns None if no change had been committed by that point.
        """
        layers = self._layers(before)
        if not layers:
            return None
        snapshot_df = self._scan(layers[:1])
        if len(layers) == 1:
            return snapshot_df
        changes_df = self._scan(layers[1:])
        unchanged_df = snapshot_df.join(
            changes_df.select(*self.key).distinct(), self.key, "left_anti"
        )
        upserted_df = self._newest(changes_df).filter(~F.col(DELETED))
        return upserted_df.select(*snapshot_df.columns).unionByName(unchanged_df)

    def _compact(self, last: int) -> None:
        """Once enough changes accumulate, compact them into one layer or, if large, a snapshot."""
        layers = self._layers()
        if len(layers) <= CHANGES_PER_MERGE:
            return
        # Query plans built before this call still read these layers, so archive only older ones.
        stored_layers = [
            (kind, commit_id)
            for kind in self._KINDS
            for commit_id in self._numbers(kind)
        ]
        for kind, commit_id in set(stored_layers) - set(layers):
            self._set_aside(f"{kind}={commit_id}")
        changes_df = self._scan(layers[1:])
        if changes_df.count() >= REWRITE_SHARE * self._scan(layers[:1]).count():
            self._commit(self.read(), "snapshot", last)
        else:
            self._commit(self._newest(changes_df).hint("rebalance"), "merged", last)

    def _layers(self, before: int | None = None) -> list[tuple[str, int]]:
        """List the latest snapshot, the latest merged layer after it, and any later changes."""
        layers, max_id = [], -1
        for kind in self._KINDS:
            newer_ids = [
                commit_id
                for commit_id in self._numbers(kind, before)
                if commit_id > max_id
            ]
            layers += [
                (kind, commit_id)
                for commit_id in (newer_ids if kind == "change" else newer_ids[-1:])
            ]
            max_id = max(newer_ids, default=max_id)
        return layers

    def _scan(self, layers: Sequence[tuple[str, int]]) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{self.folder.path}/{kind}={n}" for kind, n in layers)
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        latest_df = changes_df.groupBy(*self.key).agg(F.max("_change").alias("_change"))
        return changes_df.join(latest_df, [*self.key, "_change"], "left_semi")
