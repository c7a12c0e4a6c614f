"""Skew-aware joins between a large fact table and dimensions with a single-column join key.

A dimension is broadcast only after a size check. Otherwise a shuffle join is used, with the
fact's hot keys salted across tasks. Adaptive query execution does not handle this skew: it skips
joins where one side comes directly from an aggregation, as most dimensions do.
The partition count scales with table size, so each task sorts a bounded amount of data.

Null keys never match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from reeltally.operators.skew import (
    SALT,
    HotKeys,
    fits_broadcast,
    repartition_salted,
    find_hot_keys,
    salt_bucket_count,
    replicate_for_salts,
    add_salt,
    task_count,
)

# Salt buckets per key for a stream that has no representative batch table to sample.
STREAM_SALT_BUCKETS = 16


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    on: str,
    how: str = "inner",
    hot: HotKeys | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform a skew-aware ``inner``, ``left``, ``left_semi`` or ``left_anti`` join.

    ``dim`` should have few rows per key. ``fact`` is sampled for hot keys unless ``hot`` provides
    them. If it is expensive to compute, pass a similar table as ``like`` to sample instead.
    """
    if fits_broadcast(dim):
        return fact.join(broadcast(dim), on, how)
    sample_source = fact if like is None else like
    if sample_source.isStreaming:
        n_buckets = lit(STREAM_SALT_BUCKETS)
    else:
        hot = find_hot_keys(sample_source, on) if hot is None else hot
        if not hot:
            return _merge_join(fact, dim, [on], how)
        n_buckets = salt_bucket_count(col(on), hot)
    return _merge_join(
        add_salt(fact, n_buckets), replicate_for_salts(dim, n_buckets), [on, SALT], how
    ).drop(SALT)


def join_lookup(fact: DataFrame, dim: DataFrame, on: str) -> DataFrame:
    """Left join ``fact`` with ``dim``. Dimension columns are null for unmatched keys."""
    return lookup(fact, dim, on, "left")


def join_semi(
    fact: DataFrame, dim: DataFrame, on: str, like: DataFrame | None = None
) -> DataFrame:
    """Keep the fact rows whose key is in ``dim``. Duplicate dimension keys cause no fan-out."""
    return lookup(fact, dim.select(on).distinct(), on, "left_semi", like=like)


def join_inner(fact: DataFrame, dim: DataFrame, on: str) -> DataFrame:
    """Inner join ``fact`` with ``dim``, adding the dimension's columns to the matching rows."""
    return lookup(fact, dim, on)


def join_star(
    fact: DataFrame,
    semi: Sequence[tuple[DataFrame, str]] = (),
    inner: Sequence[tuple[DataFrame, str]] = (),
) -> DataFrame:
    """Keep the fact rows that match every ``(dimension, key)``, adding the columns of ``inner``."""
    joined = fact
    for dim, on in semi:
        joined = join_semi(joined, dim, on, like=fact)
    for dim, on in inner:
        joined = lookup(joined, dim, on, like=fact)
    return joined


@contextmanager
def repeated_lookup(
    fact: DataFrame, on: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins ``fact`` with successive dimensions, for iterative algorithms.

    The fact is salted, partitioned and cached once, so each join shuffles only the dimension.
    Lost cache blocks are recomputed from ``fact``. Materialize results before the context exits.
    """
    hot = find_hot_keys(fact, on)
    cached_fact = repartition_salted(fact, on, hot).persist()

    def join(dim: DataFrame) -> DataFrame:
        salted_dim = (
            replicate_for_salts(dim, salt_bucket_count(col(on), hot)) if hot else dim
        )
        return cached_fact.join(
            salted_dim.hint("shuffle_hash"), [on, SALT] if hot else on
        ).drop(SALT)

    try:
        yield join
    finally:
        cached_fact.unpersist()


def _merge_join(
    fact: DataFrame, dim: DataFrame, keys: list[str], how: str
) -> DataFrame:
    if n_partitions := task_count(fact, dim):
        fact = fact.repartition(n_partitions, *keys)
        dim = dim.repartition(n_partitions, *keys)
    # Force a sort-merge join, or Spark would still broadcast a table that is small on disk.
    return fact.join(dim.hint("merge"), keys, how)
