"""Edges partitioned into blocks by user and cached for iterative message passing.

A user's edges are co-located, so a step shuffles one row per (movie, block) pair with a rating,
regardless of how many edges that pair has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, pmod

from reeltally.operators.skew import (
    SALT,
    find_hot_keys,
    salt_bucket_count,
    replicate_for_salts,
    add_salt,
    tasks_filled,
)
from reeltally.session import shuffle_partitions

BLOCK_COLUMN = "_block"

# A block's edges are neither sorted nor hashed, so it can hold several regular tasks' worth.
TASKS_PER_BLOCK = 6


def choose_block_count(links: DataFrame) -> int:
    """Return the fewest blocks that cores and memory allow, as values are replicated per block."""
    spark = links.sparkSession
    parallelism = min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    return max(parallelism, math.ceil(tasks_filled(links) / TASKS_PER_BLOCK))


class EdgeBlocks:
    """Cached ``(user_id, movie_id)`` edges, with hot users salted across several blocks."""

    def __init__(self, links: DataFrame):
        self._count = choose_block_count(links)
        self._hot = find_hot_keys(links, "user_id")
        self._pieces = salt_bucket_count(col("user_id"), self._hot)
        self._links = self._by_user(add_salt(links, self._pieces)).persist()
        movie_blocks = self._links.select(BLOCK_COLUMN, "movie_id").distinct()
        routes = movie_blocks.repartition(self._count, "movie_id").groupBy("movie_id")
        self._routes = routes.agg(
            collect_list(BLOCK_COLUMN).alias(BLOCK_COLUMN)
        ).persist()

    def step(self, values: DataFrame, agg_exprs: Sequence[Column]) -> DataFrame:
        """Join one side's values to the edges and aggregate ``agg_exprs`` per node of the other.

        The first column identifies the side in both input and output. User values that are still
        partitioned by block also include ``BLOCK_COLUMN``; drop it before storing them.
        """
        if values.columns[0] == "user_id":
            join_keys = [BLOCK_COLUMN, "user_id"]
            if BLOCK_COLUMN not in values.columns:
                values = self._by_user(replicate_for_salts(values, self._pieces))
                join_keys = [*join_keys, SALT]
            joined = self._links.join(values.hint("shuffle_hash"), join_keys)
            return joined.groupBy("movie_id").agg(*agg_exprs)

        routed = self._routes.join(values.hint("shuffle_hash"), "movie_id")
        replicated = routed.withColumn(
            BLOCK_COLUMN, explode(BLOCK_COLUMN)
        ).repartitionById(self._count, BLOCK_COLUMN)
        joined = self._links.join(
            replicated.hint("shuffle_hash"), [BLOCK_COLUMN, "movie_id"]
        )
        return joined.groupBy(
            ["user_id"] if self._hot else ["user_id", BLOCK_COLUMN]
        ).agg(*agg_exprs)

    def release(self) -> None:
        """Unpersist the cached routing table and edges."""
        self._routes.unpersist()
        self._links.unpersist()

    def _by_user(self, df: DataFrame) -> DataFrame:
        block_id = (pmod(F.hash("user_id"), self._count) + col(SALT)) % self._count
        return df.withColumn(BLOCK_COLUMN, block_id).repartitionById(
            self._count, BLOCK_COLUMN
        )


@contextmanager
def link_blocks(links: DataFrame) -> Iterator[EdgeBlocks]:
    """Yield cached edge blocks. Materialize results before the ``with`` block exits."""
    blocks = EdgeBlocks(links)
    try:
        yield blocks
    finally:
        blocks.release()
