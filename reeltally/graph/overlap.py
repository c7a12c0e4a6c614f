"""Compute exact top-k movie similarity by audience overlap, without shuffling movie pairs.

The overlaps are the product of the sparse user-by-movie matrix with its transpose. Movies are
hashed into blocks, and one task per pair of blocks (a *tile*) receives the edges of users who rated
in both. It counts in memory and emits only each movie's top k. Two kinds of high-degree node are
excluded from the tiles and counted separately, still exactly:

- The few most active users, whose cost would be quadratic. There are fewer than ``min_shared`` of
  them, so every qualifying pair shares another user and is still found. They are then added to its
  count from a bitmask with one bit per user.
- Oversized movies, whose audience alone would exceed a tile's capacity. Their overlaps come from a
  join and an aggregation distributed across all tasks.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    broadcast,
    col,
    count,
    desc,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
)

from reeltally.graph.tile import (
    NEIGHBOR_SCHEMA,
    MESSAGE_SCHEMA,
    SLICE_PRODUCTS,
    SimilarityMeasure,
    find_top_k_in_tile,
    jaccard,
    build_edge_messages,
    build_movie_messages,
)
from reeltally.operators.aggregates import count_by
from reeltally.operators.joins import lookup
from reeltally.operators.ranking import first_k_per_group
from reeltally.operators.skew import (
    HotKeys,
    KeyCounts,
    repartition_by_size,
    find_hot_keys,
    max_hot_keys,
    partition_count,
    summarize_counts,
    task_count,
)
from reeltally.plans.dimensions import rated_pairs
from reeltally.session import run_concurrently
from reeltally.sources.scratch import materialize

# Target maximum number of edges held and products computed per tile.
TILE_LINKS = 3_000_000
PRODUCTS_PER_TILE = 500_000_000

# Each flagged user takes one bit of a signed 64-bit integer.
MAX_FLAGGED_USERS = 62


class WorkloadStats(NamedTuple):
    """User and movie degree statistics used to partition the workload."""

    flagged: list[int]
    n_blocks: int
    audiences: DataFrame
    n_movies: int
    has_blockbusters: bool
    hot_users: HotKeys
    hot_movies: HotKeys


def similar_movies(ratings: DataFrame, k: int = 10, min_shared: int = 5) -> DataFrame:
    """Return each movie's ``k`` nearest neighbors by the Jaccard similarity of their audiences."""
    return find_nearest_movies(
        materialize(rated_pairs(ratings), "links"), k, min_shared, jaccard
    )


def compute_workload_stats(
    edges: DataFrame, min_shared: int, users: KeyCounts | None = None
) -> WorkloadStats:
    """Compute movie and user degree statistics, reusing the counts in ``users`` if provided."""
    if users is None:
        (users,) = summarize_counts(
            count_by(edges, ["user_id"]), "user_id", "n", keep=MAX_FLAGGED_USERS
        )
    flagged_users, n_blocks = _plan_blocks(
        edges, users, max_flagged=min(min_shared - 1, MAX_FLAGGED_USERS)
    )
    flag = lit(0).cast("bigint")
    for bit, user in enumerate(flagged_users):
        flag = when(col("user_id") == user, 1 << bit).otherwise(flag)
    movies = (
        edges.groupBy("movie_id")
        .agg(count("*").alias("size"), bit_or(flag).alias("flags"))
        .filter(col("size") >= min_shared)
    )
    movies = materialize(movies, "audiences")
    top_movies = (
        movies.select("movie_id", "size")
        .orderBy(desc("size"))
        .limit(max_hot_keys(edges))
    )
    n_movies, top_movie_rows = run_concurrently(
        edges.sparkSession, movies.count, top_movies.collect
    )
    return WorkloadStats(
        flagged_users,
        n_blocks,
        movies,
        n_movies,
        has_blockbusters=any(
            _is_oversized_movie(movie.size) for movie in top_movie_rows
        ),
        hot_users=find_hot_keys(edges, "user_id", users),
        hot_movies=find_hot_keys(
            edges, "movie_id", KeyCounts(dict(top_movie_rows), users.total)
        ),
    )


def find_nearest_movies(
    edges: DataFrame,
    k: int,
    min_shared: int,
    measure: SimilarityMeasure,
    stats: WorkloadStats | None = None,
) -> DataFrame:
    """Return each movie's top ``k`` neighbors among those sharing at least ``min_shared`` users.

    ``edges`` holds distinct (``user_id``, ``movie_id``) pairs and should be materialized, as it is
    read several times. Ties go to the lower ``other_id``. Pass ``stats`` to reuse a result of
    :func:`compute_workload_stats` computed with the same ``min_shared``.
    """
    stats = compute_workload_stats(edges, min_shared) if stats is None else stats
    movies = stats.audiences
    hot_users = stats.hot_users
    is_oversized = _is_oversized_movie(col("size"))
    # A tile also holds k neighbors for each movie in its blocks.
    n_blocks = max(stats.n_blocks, math.ceil(k * stats.n_movies / TILE_LINKS))
    unflagged_edges = edges.filter(~col("user_id").isin(stats.flagged))

    # Use one partition per tile so that a task never holds more than one tile.
    candidates = (
        _build_tiles(
            unflagged_edges,
            movies.filter(~is_oversized),
            n_blocks,
            hot_users,
            stats.hot_movies,
        )
        .repartitionById(math.comb(n_blocks + 1, 2), "tile")
        .groupBy("tile")
        .applyInArrow(
            lambda table: find_top_k_in_tile(table, k, min_shared, measure),
            NEIGHBOR_SCHEMA,
        )
    )
    if stats.has_blockbusters:
        overlaps = _compute_oversized_movie_overlaps(
            edges, movies, is_oversized, hot_users, measure
        )
        candidates = candidates.unionByName(
            overlaps.filter(col("n_shared") >= min_shared)
        )
    top_k = first_k_per_group(
        candidates, ["movie_id"], [desc("similarity"), "other_id"], k
    )
    return top_k.select("movie_id", "position", "other_id", "n_shared", "similarity")


def _is_oversized_movie(size: Column | int) -> Column | bool:
    return size > TILE_LINKS // 2


def _plan_blocks(
    edges: DataFrame, users: KeyCounts, max_flagged: int
) -> tuple[list[int], int]:
    """Return the users to exclude from the matrix product and the block count needed for the rest."""
    degrees = users.largest
    top_users = sorted(degrees, key=lambda user: (-degrees[user], user))[:max_flagged]
    n_edges = users.total - sum(degrees[user] for user in top_users)
    n_products = max(
        users.total_of_squares - sum(degrees[user] ** 2 for user in top_users), n_edges
    )

    # With B blocks a tile holds up to 2 / B of the edges, and about 2 / B^2 of the products.
    blocks_for_memory = min(
        2 * n_edges / TILE_LINKS, math.sqrt(2 * n_products / TILE_LINKS)
    )
    blocks_for_runtime = math.sqrt(n_products / PRODUCTS_PER_TILE)
    n_cores = edges.sparkSession.sparkContext.defaultParallelism
    blocks_for_parallelism = math.sqrt(min(2 * n_cores, n_products / SLICE_PRODUCTS))
    return top_users, math.ceil(
        max(1, blocks_for_memory, blocks_for_runtime, blocks_for_parallelism)
    )


def _build_tiles(
    edges: DataFrame,
    movies: DataFrame,
    n_blocks: int,
    hot_users: HotKeys,
    hot_movies: HotKeys,
) -> DataFrame:
    """Build the messages for each ``tile``: its movies and the edges that share a user within it.

    Users are hashed to senders, which pack their edges. Each hot user gets a dedicated sender,
    whose blocks are packed by different tasks.
    """
    index_in_block = (
        row_number().over(Window.partitionBy("block").orderBy("movie_id")) - 1
    )
    movies = repartition_by_size(
        movies.withColumn("block", pmod(F.hash("movie_id"), n_blocks)), "block"
    )
    movies = materialize(movies.withColumn("place", index_in_block), "blocks")
    movie_messages = movies.groupBy("block").applyInArrow(
        lambda table: build_movie_messages(table, n_blocks), MESSAGE_SCHEMA
    )

    n_senders = task_count(edges) or partition_count(edges)
    sender = pmod(F.hash("user_id"), n_senders)
    if hot_users:
        hot_user_position = array_position(lit(list(hot_users)), col("user_id")).cast(
            "int"
        )
        sender = when(hot_user_position > 0, -hot_user_position).otherwise(sender)
    salt = when(col("sender") < 0, col("block")).otherwise(0)
    edge_messages = (
        lookup(
            edges,
            movies.select("movie_id", "block", "place"),
            "movie_id",
            hot=hot_movies,
        )
        .select("user_id", "block", "place", sender.alias("sender"))
        .withColumn("task", pmod(col("sender") + salt, n_senders))
        .repartitionById(n_senders, "task")
        .groupBy("task", "sender")
        .applyInArrow(
            lambda table: build_edge_messages(table, n_blocks), MESSAGE_SCHEMA
        )
    )
    low = least("block", "other")
    high = greatest("block", "other")
    return movie_messages.union(edge_messages).withColumn(
        "tile", shiftright(high * (high + 1), 1) + low
    )


def _compute_oversized_movie_overlaps(
    edges: DataFrame,
    movies: DataFrame,
    is_oversized: Column,
    hot_users: HotKeys,
    measure: SimilarityMeasure,
) -> DataFrame:
    """Compute each oversized movie's overlap with every other movie, once in each direction."""
    # Safe to broadcast: there is at most one oversized movie per TILE_LINKS / 2 edges.
    oversized_movies = broadcast(
        movies.filter(is_oversized)
        .select("movie_id", "size")
        .toDF("other_id", "other_size")
    )
    other_edges = edges.select("user_id", col("movie_id").alias("other_id"))
    cooccurrences = lookup(
        edges,
        other_edges.join(oversized_movies, "other_id", "semi"),
        "user_id",
        hot=hot_users,
    )
    pair_counts = count_by(cooccurrences, ["movie_id", "other_id"], "n_shared")
    forward_pair = struct("movie_id", "other_id")
    reverse_pair = struct(
        col("other_id").alias("movie_id"), col("movie_id").alias("other_id")
    )
    return (
        lookup(pair_counts, movies, "movie_id", hot={})
        .join(oversized_movies, "other_id")
        .filter(col("movie_id") != col("other_id"))
        .select(
            inline(
                when(is_oversized, array(forward_pair)).otherwise(
                    array(forward_pair, reverse_pair)
                )
            ),
            "n_shared",
            measure(col("n_shared"), col("size"), col("other_size")).alias(
                "similarity"
            ),
        )
    )
