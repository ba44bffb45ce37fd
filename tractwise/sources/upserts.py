"""Merge-on-read upserts for plain Parquet tables, which do not support MERGE."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.settings import BROADCAST_BYTES
from tractwise.sources.versions import VersionedFolder
from tractwise.storage import get_folder_size_bytes

# Compact when pending batches exceed this fraction of the base table's size, or reach this count.
_COMPACTION_RATIO = 0.25
_MAX_PENDING_BATCHES = 50

# Estimated size of one hashed key in a broadcast hash table.
_KEY_BYTES = 48


class UpsertTable:
    """A persisted table with one row per key, updated by upserting numbered batches.

    ``merge_fn`` reduces its input to one row per ``key`` and preserves the schema. It must be an
    aggregation that can be applied incrementally, such as a sum or a maximum.

    Rewriting a large table for every small batch would cause heavy write amplification, so batches
    are stored alongside the base table and merged on read until a compaction threshold is reached.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._key = key
        self._merge = merge_fn
        self._table = VersionedFolder(spark, f"{folder}/table")
        self._batches = VersionedFolder(spark, f"{folder}/batches")

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        """Return one row per key, reflecting every batch applied so far.

        If the pending keys are small enough to broadcast, only the base rows that match them are
        shuffled. Keys are joined by hash, which is null-safe; a hash collision only causes a
        redundant merge that does not affect the result.
        """
        table_path, pending_paths = self._parts()
        base_rows = self._spark.read.parquet(table_path)
        if not pending_paths:
            return base_rows
        updates = self._spark.read.schema(base_rows.schema).parquet(*pending_paths)
        if updates.count() * _KEY_BYTES > BROADCAST_BYTES.get(self._spark):
            return self._merge(base_rows.unionByName(updates))
        key_hash = F.xxhash64(*self._key)
        changed_keys = F.broadcast(updates.select(key_hash.alias("_changed")))
        matched = base_rows.join(
            changed_keys, key_hash == F.col("_changed"), "left_semi"
        )
        unmatched = base_rows.join(
            changed_keys, key_hash == F.col("_changed"), "left_anti"
        )
        return unmatched.unionByName(self._merge(matched.unionByName(updates)))

    def superseded(self) -> list[str]:
        """Return the paths of older table versions and of batches that are already compacted."""
        _, pending_paths = self._parts()
        compacted_paths = [
            batch.path
            for batch in self._batches.versions()
            if batch.path not in pending_paths
        ]
        return [*self._table.superseded(), *compacted_paths]

    def upsert(self, updates: DataFrame, batch_id: int | None = None) -> None:
        """Apply a batch atomically. A ``batch_id`` at or below the last applied one is a no-op."""
        last_batch_id = max(self._table.last_number(), self._batches.last_number())
        if batch_id is None:
            batch_id = last_batch_id + 1
        if batch_id <= last_batch_id:
            return
        target = self._batches if self.exists() else self._table
        with target.replacement(batch_id) as path:
            self._merge(updates).write.parquet(path)
        if self._is_due_for_rewrite():
            with self._table.replacement(batch_id) as path:
                self.read().write.parquet(path)

    def _parts(self) -> tuple[str, list[str]]:
        """Return the base table path and the paths of batches pending compaction."""
        versions = self._table.versions()
        if not versions:
            raise FileNotFoundError(f"{self._table.root} holds no table yet.")
        latest = versions[-1]
        pending_paths = [
            batch.path
            for batch in self._batches.versions()
            if batch.number > latest.number
        ]
        return latest.path, pending_paths

    def _is_due_for_rewrite(self) -> bool:
        table_path, pending_paths = self._parts()
        if len(pending_paths) >= _MAX_PENDING_BATCHES:
            return True
        pending_bytes = sum(
            get_folder_size_bytes(self._spark, path) for path in pending_paths
        )
        return pending_bytes > _COMPACTION_RATIO * get_folder_size_bytes(
            self._spark, table_path
        )
