"""Parquet tables with exactly-once micro-batch writes.

After a restart, Spark replays the uncommitted batch with the same ID. Each batch is published
under its ID with a single rename, so writes are idempotent. A job that reads its own tables
requests their state ``before`` the batch, so a replay computes the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from reeltally.operators.aggregates import dedupe_last
from reeltally.operators.screen import bloom_might_contain
from reeltally.operators.skew import input_bytes
from reeltally.sources.files import publishing
from reeltally.sources.publish import VersionedFolder

# At this batch interval, a keyed table writes a full snapshot if its accumulated changes are at
# least half the size of its last snapshot. This keeps compaction cost proportional to the changes.
BATCHES_PER_SNAPSHOT = 16


class AppendTable:
    """An append-only table, versioned by batch ID."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs, oldest first."""
        return [
            batch
            for batch in self.folder.versions()
            if before is None or batch < before
        ]

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        writer = rows.select(self.schema.names).write.mode("append")
        if batch_id in self.batches():
            # Stateful operators only commit their state if the batch is executed.
            writer.format("noop").save()
        else:
            with publishing(self.spark, self.folder.path(batch_id)) as staging_path:
                writer.parquet(staging_path, partitionBy=self.partition_by)
        return self.read([batch_id])

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        batches = self.batches() if batches is None else batches
        if not batches:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.root
        )
        return reader.parquet(*map(self.folder.path, batches)).select(self.schema.names)


class KeyedTable:
    """A merge-on-read table with one row per key, where each batch writes only changed rows."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.keys = list(keys)
        storage_schema = f"{schema}, removed boolean, batch_id bigint"
        self.changes = AppendTable(spark, f"{path}/changes", storage_schema)
        self.snapshots = AppendTable(spark, f"{path}/snapshots", storage_schema)

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Upsert rows by key, deleting those marked ``removed``, and return the stored changes."""
        if "removed" not in rows.columns:
            rows = rows.withColumn("removed", lit(False))
        batch_id_col = lit(batch_id).cast("bigint")
        stored_rows = self.changes.append(
            rows.withColumn("batch_id", batch_id_col), batch_id
        )
        if self._is_worth_a_snapshot(*self._versions(batch_id + 1)):
            self.snapshots.append(self._current(batch_id + 1, None), batch_id)
        return stored_rows.drop("batch_id")

    def read(
        self, before: int | None = None, wanted: DataFrame | None = None
    ) -> DataFrame:
        """Read the table's current state, or its state before the given batch.

        ``wanted`` holds the keys to look up, using a subset of the key columns. A Bloom filter
        drops nearly all other keys in the scan, so the shuffle scales with batch, not table, size.
        """
        return self._current(before, wanted).drop("removed", "batch_id")

    def _is_worth_a_snapshot(self, snapshot: list[int], changes: list[int]) -> bool:
        if not changes or len(changes) % BATCHES_PER_SNAPSHOT:
            return False
        snapshot_bytes = input_bytes(self.snapshots.read(snapshot)) if snapshot else 0
        return 2 * input_bytes(self.changes.read(changes)) >= snapshot_bytes

    def _versions(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of subsequent changes."""
        snapshot = self.snapshots.batches(before)[-1:]
        snapshot_id = max(snapshot, default=-1)
        return snapshot, [
            batch for batch in self.changes.batches(before) if batch > snapshot_id
        ]

    def _current(self, before: int | None, wanted: DataFrame | None) -> DataFrame:
        snapshot, changes = self._versions(before)
        rows = self.changes.read(changes)
        if snapshot:
            rows = rows.unionByName(self.snapshots.read(snapshot))
        if wanted is not None and (snapshot or changes):
            key_cols = (
                col(name).cast(rows.schema[name].dataType) for name in wanted.columns
            )
            rows = rows.filter(bloom_might_contain(wanted.select(*key_cols)))
        if len(snapshot) + len(changes) > 1:
            rows = dedupe_last(rows, self.keys, "batch_id")
        return rows.filter(~col("removed")).select(self.changes.schema.names)
