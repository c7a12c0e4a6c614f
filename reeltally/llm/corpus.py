"""Helpers for sampling documents and joining results back to them without shuffling the text."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    translate,
    xxhash64,
)

from reeltally.operators.screen import bloom_might_contain
from reeltally.operators.skew import fits_broadcast, input_bytes
from reeltally.sources.scratch import materialize

# Broadcast results up to this decoded size, since the alternative is to shuffle all the text.
MAX_BROADCAST_BYTES = 32 * 2**20

LONG_TASK_BYTES = 256 * 2**20

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 * 2**20


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    The JVM and the Python worker each hold several copies of a batch outside Spark's managed heap.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` (empty if null), and limit the session's Arrow batch size."""
    limit_arrow_batches(docs.sparkSession)
    text = coalesce(docs["text"].cast("string"), lit(""))
    return docs.select(
        docs["doc_id"].cast("bigint").alias("doc_id"), text.alias("text")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_hash(text: Column | str = "text") -> Column:
    """Return a text checksum that distinguishes rows with the same id."""
    return xxhash64(coalesce(text, lit("")))


def doc_key(
    doc_id: Column | str = "doc_id", checksum: Column | str | None = None
) -> Column:
    """Build a document key from the id and :func:`text_hash`, to handle null or duplicate ids."""
    return concat_ws(":", doc_id, text_hash() if checksum is None else checksum)


def join_with_auto_broadcast(
    df: DataFrame, results: DataFrame, on: Column | str, how: str
) -> DataFrame:
    """Join wide rows with materialized results, broadcasting them if their measured size fits.

    Otherwise use a sort-merge join, whose skewed partitions adaptive query execution can split.
    """
    can_broadcast = fits_broadcast(results, MAX_BROADCAST_BYTES)
    return df.join(results.hint("broadcast" if can_broadcast else "merge"), on, how)


def select_documents(
    docs: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose ``doc_key`` is in the materialized ``keys``; ``left_anti`` inverts this.

    If ``keys`` is too large to broadcast, only the rows that pass its Bloom filter are shuffled.
    """
    keys = keys.select("doc_key")
    join_key = doc_key(docs["doc_id"], text_hash(docs["text"]))
    if fits_broadcast(keys, MAX_BROADCAST_BYTES):
        return docs.join(broadcast(keys), join_key == keys["doc_key"], how)
    might_match = bloom_might_contain(keys, join_key)
    joined = docs.filter(might_match).join(
        keys.hint("merge"), join_key == keys["doc_key"], how
    )
    return joined.union(docs.filter(~might_match)) if how == "left_anti" else joined


def select_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` by ``keep_flags``, which has a ``doc_key`` and ``kept`` flag for every row.

    If only some rows with the same id and text are flagged as kept, deduplicate them to the row
    with the smallest hash over all columns.
    """
    flags_by_key = keep_flags.groupBy("doc_key").agg(
        bool_or("kept").alias("some"), bool_and("kept").alias("all")
    )
    affected_keys = materialize(flags_by_key.filter(~col("all")), "affected")
    unaffected_docs = select_documents(docs, affected_keys, "left_anti")
    partially_kept = affected_keys.filter(col("some"))
    if partially_kept.isEmpty():
        return unaffected_docs
    duplicates = (
        select_documents(docs, partially_kept)
        .select(doc_key(), struct("*"))
        .toDF("key", "row")
    )
    canonical_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    return unaffected_docs.union(
        duplicates.groupBy("key").agg(canonical_row).select("row.*")
    )


def is_sampled(key: Column, sample_size: int, total: int) -> Column:
    """Return a deterministic filter that selects about ``sample_size`` of ``total`` distinct keys."""
    return pmod(xxhash64(key), lit(max(total, 1))) < sample_size


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` ids with their ``label``, and add a broadcast hint.

    Rows with a null id or a label other than 0 or 1 are ignored. Multiple labels for the same id
    are averaged.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    sampled = valid_labels.filter(
        is_sampled(col("doc_id"), max_rows, valid_labels.count())
    )
    mean_labels = sampled.groupBy("doc_id").agg(avg("label").alias("label"))
    return broadcast(mean_labels.orderBy(xxhash64("doc_id")).limit(max_rows))


def coalesce_input_splits(df: DataFrame) -> DataFrame:
    """Coalesce input splits without a shuffle, for tasks that accumulate a large state."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(min(max(cores, input_bytes(df) // LONG_TASK_BYTES), 2**31 - 1))
