"""Size estimation, hot key detection and salting for skewed data."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    grouping,
    lit,
    map_entries,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from reeltally.operators.reshape import union_tagged
from reeltally.session import shuffle_partitions
from reeltally.sources.scratch import materialize

SALT = "_salt"
SAMPLE_FRACTION = 0.01
MIN_PARTITION_BYTES = 2**20

# On-disk bytes per sort or aggregation task. Narrow rows take tens of times that in memory.
TASK_BYTES = 4 * 2**20

# Maximum decoded size of a broadcast table, as a multiple of the session's broadcast threshold.
DECODED_FACTOR = 4
MAX_CACHED_SIZES = 1024

# A key with fewer sampled rows than this is never hot, regardless of its share of the sample.
MIN_SAMPLED_ROWS = 20

# Maps each hot key to its number of salt buckets.
HotKeys = Mapping[object, int]

# A partial aggregate, and the function that merges its results across a group's salt buckets.
TwoPhaseAgg = tuple[Column, Callable[[str], Column]]

_decoded_size_cache: dict[tuple, int] = {}

# Spark only estimates the size of these plan nodes, and reports Long.MaxValue for unknown sizes.
_ESTIMATED_SIZE_NODES = ("LogicalRDD", "InMemoryRelation")
_UNKNOWN_BYTES = 2**63 - 1


class KeyCounts(NamedTuple):
    """Row counts of the most frequent keys, plus the sum and sum of squares of all key counts."""

    largest: Mapping[object, int]
    total: int
    total_of_squares: float | None = None


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the stored inputs of ``df`` without triggering a job."""
    return sum(size for _, size in _plan_leaf_sizes(df))


def is_small(df: DataFrame) -> bool:
    """Whether all the files behind ``df`` are within ``spark.sql.autoBroadcastJoinThreshold``.

    Such a table is cheap to read again. Whether it fits in memory is for :func:`fits_broadcast`.
    To have a derived table assessed by its own size, pass it through :func:`measured`.
    """
    return input_bytes(df) <= _broadcast_threshold(df)


def decoded_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of ``df``, caching the result per plan and input."""
    cache_key = df.semanticHash(), input_bytes(df), df.schema.simpleString()
    if (size := _decoded_size_cache.get(cache_key)) is None:
        column_sizes = (
            _value_bytes(df[i], field.dataType) for i, field in enumerate(df.schema)
        )
        size = (
            df.agg(F.sum(sum(column_sizes, lit(16).cast("bigint")))).collect()[0][0]
            or 0
        )
        if len(_decoded_size_cache) >= MAX_CACHED_SIZES:
            _decoded_size_cache.clear()
        _decoded_size_cache[cache_key] = size
    return size


def fits_broadcast(df: DataFrame, limit: int | None = None) -> bool:
    """Check whether the decoded rows fit in ``limit`` bytes, by default the session's limit.

    File sizes can only rule out a broadcast. Compression, explodes and joins can expand the data
    by any amount, so a table that passes the file size check is also measured.
    """
    stored_limit = _broadcast_threshold(df) if limit is None else limit
    decoded_limit = DECODED_FACTOR * stored_limit if limit is None else limit
    is_enabled = _broadcast_threshold(df) >= 0
    return (
        is_enabled
        and input_bytes(df) <= stored_limit
        and decoded_bytes(df) <= decoded_limit
    )


def partition_count(df: DataFrame) -> int:
    """Choose a partition count by input size, from one per core up to the shuffle setting."""
    spark = df.sparkSession
    needed = max(
        spark.sparkContext.defaultParallelism, input_bytes(df) // MIN_PARTITION_BYTES
    )
    return min(needed, shuffle_partitions(spark))


def tasks_filled(df: DataFrame) -> float:
    """Return the input size in units of ``TASK_BYTES``, counting only inputs of known size."""
    sizes = (
        n
        for node, n in _plan_leaf_sizes(df)
        if node not in _ESTIMATED_SIZE_NODES and n < _UNKNOWN_BYTES
    )
    return sum(sizes) / TASK_BYTES


def task_count(*tables: DataFrame) -> int | None:
    """Return a task count that caps each task at ``TASK_BYTES``; ``None`` if one per core suffices.

    Spark never exceeds the session's shuffle partition count and coalesces partitions by their
    compressed size, so by default its tasks grow with the input.
    """
    if any(table.isStreaming for table in tables):
        return None
    spark = tables[0].sparkSession
    needed = math.ceil(sum(map(tasks_filled, tables)))
    if needed <= spark.sparkContext.defaultParallelism:
        return None
    return max(needed, shuffle_partitions(spark))


def materialize_unless_small(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` unless it is known to be small.

    An aggregate of a large table may itself be small, and a materialized table is cheap to sample.
    """
    return df if is_small(df) else materialize(df, label)


def max_hot_keys(df: DataFrame) -> int:
    """Return the maximum number of hot keys: twice the number of partitions."""
    return 2 * (task_count(df) or shuffle_partitions(df.sparkSession))


def summarize_counts(
    counts: DataFrame, key: str, *names: str, keep: int = 0
) -> list[KeyCounts]:
    """Summarize each named count column of a per-``key`` aggregation, running it only once.

    Each summary includes every potentially hot key, and at least the ``keep`` most frequent.
    """
    # Every union branch uses all count columns so Spark reuses the aggregation's scan and shuffle.
    sums = (F.sum(name).alias(name) for name in names)
    squares = (F.sum(F.pow(name, 2)).alias(f"{name}_squared") for name in names)
    keep = max(keep, max_hot_keys(counts))
    top_keys = {name: counts.orderBy(desc(name), key).limit(keep) for name in names}
    rows = union_tagged({"_all": counts.agg(*sums, *squares), **top_keys}).collect()
    (totals,) = (row for row in rows if row.tag == "_all")
    return [
        KeyCounts(
            {row[key]: row[name] for row in rows if row.tag == name},
            totals[name] or 0,
            totals[f"{name}_squared"] or 0,
        )
        for name in names
    ]


def find_hot_keys(
    df: DataFrame, key: Column | str, counts: KeyCounts | None = None
) -> HotKeys:
    """Find keys that would fill at least half a shuffle partition, with their salt bucket counts.

    Detection uses a sample, which only affects partitioning and never the query result. The
    threshold limits hot keys to twice the number of partitions. Small inputs have none.
    If ``counts`` is provided, the table is not scanned.
    """
    if is_small(df):
        return {}
    max_keys, min_rows = max_hot_keys(df), MIN_SAMPLED_ROWS / SAMPLE_FRACTION
    if counts is None:
        counts, min_rows = _sample_key_counts(df, key, max_keys), MIN_SAMPLED_ROWS
    return {
        value: 4 ** math.ceil(math.log(2 * max_keys * n / counts.total, 4))
        for value, n in counts.largest.items()
        if n >= max(min_rows, counts.total / max_keys)
    }


def salt_bucket_count(key: Column, hot: HotKeys) -> Column:
    """Return the number of salt buckets for each row's key: 1 unless the key is hot."""
    keys_by_bucket_count = defaultdict(list)
    for value, count in hot.items():
        if value is not None:
            keys_by_bucket_count[count].append(value)
    num_buckets = when(key.isNull(), hot.get(None, 1))
    for count, values in keys_by_bucket_count.items():
        num_buckets = num_buckets.when(key.isin(values), count)
    return num_buckets.otherwise(1)


def add_salt(df: DataFrame, num_buckets: Column) -> DataFrame:
    """Add a ``SALT`` column that assigns each row to one of its key's salt buckets.

    The salt is derived from the partition id. Unlike a row hash, this also spreads exact
    duplicates; unlike a random number, it is deterministic across task retries.
    """
    return df.withColumn(SALT, spark_partition_id() % num_buckets)


def replicate_for_salts(df: DataFrame, num_buckets: Column) -> DataFrame:
    """Replicate each row once per salt bucket, for joining to the output of :func:`add_salt`."""
    return df.withColumn(SALT, explode(sequence(lit(0), num_buckets - 1)))


def repartition_salted(df: DataFrame, key: str, hot: HotKeys) -> DataFrame:
    """Repartition by ``key``, using ``SALT`` to spread hot keys across several partitions."""
    num_partitions = partition_count(df)
    if not hot:
        return df.repartition(num_partitions, key)
    return add_salt(df, salt_bucket_count(col(key), hot)).repartition(
        num_partitions, key, SALT
    )


def repartition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a large table into partitions of bounded size. Assumes few rows per key."""
    num_tasks = task_count(df)
    return df.repartition(num_tasks, *keys) if num_tasks else df


def repartition_skewed(
    df: DataFrame, *keys: str, like: DataFrame | None = None
) -> DataFrame:
    """Apply :func:`repartition_by_size`, salting hot keys, before a grouping that includes ``keys``.

    The grouping needs no further shuffle unless keys were salted, in which case it partially
    aggregates first. If ``df`` is expensive to compute, pass a similar table to sample as ``like``.
    """
    if not task_count(df):
        return df
    key = xxhash64(*keys)
    if hot := find_hot_keys(df if like is None else like, key):
        return repartition_by_size(
            add_salt(df, salt_bucket_count(key, hot)), *keys, SALT
        ).drop(SALT)
    return repartition_by_size(df, *keys)


def aggregate_skewed(
    df: DataFrame,
    key: str,
    aggregations: Mapping[str, TwoPhaseAgg],
    like: DataFrame | None = None,
    **subkeys: Column,
) -> DataFrame:
    """Aggregate by ``key`` and ``subkeys`` in tasks of bounded size, salting any hot keys.

    ``subkeys`` are computed after the shuffle, so they may use ``explode``, and must have low
    cardinality per key. A large result stays partitioned by ``key`` for later joins and windows.
    If ``df`` is expensive to compute, pass a similar table to sample as ``like``.
    """
    exprs = [expr.alias(name) for name, (expr, _) in aggregations.items()]
    hot = find_hot_keys(df if like is None else like, key) if task_count(df) else {}
    if not hot:
        return (
            repartition_by_size(df, key)
            .withColumns(subkeys)
            .groupBy(key, *subkeys)
            .agg(*exprs)
        )
    salted = repartition_by_size(
        add_salt(df, salt_bucket_count(col(key), hot)), key, SALT
    ).withColumns(subkeys)
    partials = salted.groupBy(key, SALT, *subkeys).agg(*exprs)
    merge_exprs = (merge(name).alias(name) for name, (_, merge) in aggregations.items())
    return repartition_by_size(partials, key).groupBy(key, *subkeys).agg(*merge_exprs)


def _sample_key_counts(df: DataFrame, key: Column | str, keep: int) -> KeyCounts:
    keys = df.select(key).toDF("key").sample(SAMPLE_FRACTION, seed=0)
    counts = keys.rollup("key").agg(
        F.count("*").alias("n"), grouping("key").alias("is_total")
    )
    top_rows = counts.orderBy(desc("is_total"), desc("n")).limit(keep + 1).collect()
    return KeyCounts(
        {row.key: row.n for row in top_rows[1:]}, top_rows[0].n if top_rows else 0
    )


def _plan_leaf_sizes(df: DataFrame) -> list[tuple[str, int]]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    inputs = map(leaves.apply, range(leaves.size()))
    return [
        (leaf.nodeName(), int(str(leaf.computeStats().sizeInBytes())))
        for leaf in inputs
    ]


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _value_bytes(value: Column, kind: DataType) -> Column | int:
    if isinstance(kind, StringType | BinaryType):
        return 16 + coalesce(octet_length(value), lit(0))
    if isinstance(kind, StructType):
        return 16 + sum(
            _value_bytes(value[field.name], field.dataType) for field in kind
        )
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _value_bytes(map_entries(value), ArrayType(entry_type))
    if isinstance(kind, ArrayType):
        zero = lit(0).cast("bigint")
        size = aggregate(
            value, zero, lambda acc, x: acc + _value_bytes(x, kind.elementType)
        )
        return 24 + coalesce(size, zero)
    return 8
