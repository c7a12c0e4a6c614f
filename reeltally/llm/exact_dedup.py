"""Exact deduplication of batches against immutable snapshots, prefiltered by binary fuse filters.

Texts are duplicates when they are identical after ASCII lowercasing. A batch is first deduplicated
internally by SHA-256. Each distinct digest is then probed against every snapshot's filters; only
the positives are joined with that snapshot's buckets, and full texts are fetched and compared only
for the resulting matches. Texts not found in any snapshot are published as a new snapshot.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    when,
)

from reeltally.llm.corpus import (
    ascii_lower,
    doc_key,
    select_id_and_text,
    select_kept_rows,
    select_documents,
)
from reeltally.llm.fuse_filter import FuseFilter
from reeltally.llm.words import map_texts
from reeltally.operators.joins import lookup
from reeltally.operators.skew import partition_count
from reeltally.sources.publish import publish_tables
from reeltally.sources.scratch import materialize, scratch_output

# Number of leading hex digits of the digest used as the filter key and bucket join key.
KEY_DIGITS = 15

# Target number of keys per task when building or probing a filter.
KEYS_PER_SHARD = 500_000

_FILTER_SCHEMA = "shard bigint, seed bigint, segment_length bigint, slots binary"


@dataclass(frozen=True)
class Snapshot:
    """An index of the texts first seen in one batch.

    ``buckets`` has one row per text and ``filters`` has one row per key shard.
    The texts are not copied; they are read from ``docs``, which must not change.
    """

    docs: DataFrame
    buckets: DataFrame
    filters: DataFrame

    @classmethod
    def open(cls, docs: DataFrame, path: str) -> Snapshot:
        """Load the snapshot that :func:`ingest` published at ``path`` for these documents."""
        read_parquet = docs.sparkSession.read.parquet
        return cls(
            select_id_and_text(docs),
            read_parquet(f"{path}/buckets"),
            read_parquet(f"{path}/filters"),
        )


def ingest(
    batch: DataFrame, snapshots: Sequence[Snapshot], path: str | None = None
) -> DataFrame:
    """Flag duplicates in a batch and, given a new ``path``, publish a snapshot of its new texts.

    Returns ``doc_id``, ``keep_id``, ``kept``, ``text_sha256`` and ``doc_key`` for every row. If a
    text already exists in a snapshot, that snapshot's row remains canonical. Otherwise exactly one
    row of the batch is kept for it: one with the largest id, with nulls ordered lowest.
    """
    batch = select_id_and_text(batch)
    digests = batch.select(
        "doc_id",
        doc_key().alias("doc_key"),
        map_texts(_sha256, "string", "text").alias("text_sha256"),
        monotonically_increasing_id().alias("row"),
    )
    rows = materialize(digests, "digests")
    canonical_row = F.max(
        struct(col("doc_id").alias("keep_id"), "doc_key", "row")
    ).alias("keeper")
    groups = rows.groupBy("text_sha256").agg(canonical_row)
    groups = materialize(
        groups.select(_filter_key().alias("key"), "text_sha256", "keeper.*"), "groups"
    )

    snapshot_matches = [
        _find_snapshot_matches(groups, batch, snapshot) for snapshot in snapshots
    ]
    new_groups = reduce(
        lambda acc, df: acc.join(df, "text_sha256", "left_anti"),
        snapshot_matches,
        groups,
    )
    if path is not None:
        _publish_snapshot(
            new_groups.select("key", "keep_id", "doc_key"), _shard_count(groups), path
        )

    canonical_rows = new_groups.select(
        "text_sha256", "keep_id", col("row").alias("keep_row")
    )
    for matches in snapshot_matches:
        canonical_rows = canonical_rows.unionByName(matches, allowMissingColumns=True)
    is_kept = col("row").eqNullSafe(col("keep_row")).alias("kept")
    joined = lookup(rows, canonical_rows, "text_sha256")
    return joined.select("doc_id", "keep_id", is_kept, "text_sha256", "doc_key")


def find_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return the columns of :func:`ingest` and the duplicate ``group_size`` for each input row.

    The table is ingested in ``batches`` id ranges in descending order, so the row with the largest
    id in each group is kept. Null ids are ordered lowest. Identical rows each count toward the
    group size, and only one is kept. Null and empty texts form one group. Long texts are compared
    in full, other columns are ignored, and an empty input returns no rows.
    """
    docs = select_id_and_text(docs)
    boundaries = docs.approxQuantile(
        "doc_id", [i / batches for i in range(1, batches)], 0.01
    )
    batch_index = sum(
        (when(col("doc_id") > bound, 0).otherwise(1) for bound in boundaries), lit(0)
    )
    snapshots, batch_results = [], []
    for index in range(len(boundaries)):
        batch = docs.filter(batch_index == index)
        path = scratch_output(docs.sparkSession, "snapshot")
        batch_results.append(ingest(batch, snapshots, path))
        snapshots.append(Snapshot.open(batch, path))
    batch_results.append(ingest(docs.filter(batch_index == len(boundaries)), snapshots))

    rows = materialize(reduce(DataFrame.union, batch_results), "verdicts")
    duplicate_counts = (
        rows.filter(~col("kept"))
        .groupBy("text_sha256")
        .agg(count("*").alias("dropped"))
    )
    group_size = (coalesce("dropped", lit(0)) + 1).alias("group_size")
    with_counts = lookup(rows, duplicate_counts, "text_sha256", "left")
    return with_counts.select(
        "doc_id", "keep_id", group_size, "kept", "text_sha256", "doc_key"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one full row per distinct text, as selected by :func:`find_exact_duplicates`."""
    return select_kept_rows(docs, find_exact_duplicates(docs))


def prefilter_by_key(groups: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` passes its shard's filter. Keys must be unique or nearly so.

    If there are too many rows for one task per shard, each filter is replicated across tasks.
    """
    num_shards = filters.agg(F.max("shards")).first()[0]
    if num_shards is None:
        return groups.limit(0)
    num_tasks = num_shards * math.ceil(_shard_count(groups) / num_shards)
    task_id = explode(sequence("shard", lit(num_tasks - 1), lit(num_shards)))
    incoming = groups.withColumn("task", col("key") % num_tasks)
    cogrouped = incoming.groupBy("task").cogroup(
        filters.withColumn("task", task_id).groupBy("task")
    )
    return cogrouped.applyInArrow(_probe_filter, incoming.schema).drop("task")


def _find_snapshot_matches(
    groups: DataFrame, batch: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Return ``text_sha256`` and the existing ``keep_id`` for texts already in the snapshot."""
    candidates = prefilter_by_key(
        groups.select("key", "text_sha256", "doc_key"), snapshot.filters
    )
    buckets = snapshot.buckets.withColumnRenamed("doc_key", "known_key")
    matches = materialize(candidates.join(buckets, "key"), "matches")
    batch_texts = _select_normalized_texts(batch, matches.select("doc_key"))
    snapshot_texts = _select_normalized_texts(
        snapshot.docs, matches.select(col("known_key").alias("doc_key"))
    )
    text_pairs = matches.join(batch_texts.hint("merge"), "doc_key").join(
        snapshot_texts.toDF("known_key", "known_body").hint("merge"), "known_key"
    )
    verified_matches = text_pairs.filter(col("body") == col("known_body"))
    return materialize(verified_matches.select("text_sha256", "keep_id"), "known")


def _select_normalized_texts(docs: DataFrame, keys: DataFrame) -> DataFrame:
    normalized_text = ascii_lower(col("text")).alias("body")
    return (
        select_documents(docs, keys)
        .select(doc_key().alias("doc_key"), normalized_text)
        .distinct()
    )


def _publish_snapshot(buckets: DataFrame, num_shards: int, path: str) -> None:
    keys = buckets.select("key", (col("key") % num_shards).alias("shard"))
    filters = keys.groupBy("shard").applyInArrow(_build_filter, _FILTER_SCHEMA)
    publish_tables(
        path, buckets=buckets, filters=filters.withColumn("shards", lit(num_shards))
    )


def _shard_count(groups: DataFrame) -> int:
    return max(partition_count(groups), math.ceil(groups.count() / KEYS_PER_SHARD))


def _filter_key() -> Column:
    return conv(substring("text_sha256", 1, KEY_DIGITS), 16, 10).cast("bigint")


def _sha256(texts: pa.Array) -> pa.Array:
    normalized_texts = pc.ascii_lower(texts)
    return pa.array(
        [hashlib.sha256(text.as_buffer()).hexdigest() for text in normalized_texts]
    )


def _build_filter(keys: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.of(keys["key"].to_numpy().astype(np.uint64))
    row = {
        "shard": keys["shard"][0].as_py(),
        **vars(fuse_filter),
        "slots": fuse_filter.slots.tobytes(),
    }
    return pa.Table.from_pylist([row])


def _probe_filter(incoming: pa.Table, filters: pa.Table) -> pa.Table:
    if not (incoming.num_rows and filters.num_rows):
        return incoming[:0]
    (row,) = filters.to_pylist()
    fuse_filter = FuseFilter(
        row["seed"], row["segment_length"], np.frombuffer(row["slots"], np.uint8)
    )
    return incoming.filter(
        fuse_filter.may_hold(incoming["key"].to_numpy().astype(np.uint64))
    )
