"""Detect rating rings: groups of accounts that coordinate to rate the same movies up or down.

A single burst of extreme ratings may just reflect publicity. A ring is the *same* accounts
appearing in several concurrent bursts, so the job finds a k-core of the account-burst graph and
avoids pairwise account comparisons.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
)

from reeltally.functions.times import is_usable_time
from reeltally.graph.components import with_component_labels
from reeltally.graph.core import find_k_core, select_node_ids
from reeltally.operators.aggregates import count_by
from reeltally.operators.joins import join_star, lookup
from reeltally.operators.skew import materialize_unless_small
from reeltally.plans.dimensions import drop_null_ids, filter_valid_ratings
from reeltally.sources.scratch import materialize


@dataclass(frozen=True)
class RingCriteria:
    """Thresholds for rating ring detection.

    A *vote* is a rating of at least ``up`` or at most ``down``. Time is bucketed into periods of
    ``period_hours``. A *burst* is two consecutive periods in which a movie's votes in one direction
    reach ``surge`` times the baseline from the ``usual_periods`` on either side. Each ring member
    is in at least ``min_movies`` concurrent bursts, each with at least ``min_accounts`` members.
    """

    min_accounts: int = 5
    min_movies: int = 3
    period_hours: int = 12
    surge: float = 4.0
    usual_periods: int = 60
    up: float = 4.5
    down: float = 1.5


def detect_rating_rings(
    ratings: DataFrame, criteria: RingCriteria = RingCriteria()
) -> DataFrame:
    """Return one row per ring member. Each ring is identified by its lowest user id.

    ``n_members`` is the ring's size; ``n_pushed_up`` and ``n_pushed_down`` count the movies that
    the member voted on with the ring, between ``first_ts`` and ``last_ts``.
    """
    votes = materialize(_find_burst_votes(ratings, criteria), "votes")
    edges = materialize(votes.select("turnout", "burst").distinct(), "links")
    k_core = find_k_core(
        edges, {"turnout": criteria.min_movies, "burst": criteria.min_accounts}
    )
    core_filters = [
        (select_node_ids(k_core, node_type), node_type) for node_type in edges.columns
    ]
    votes = materialize(join_star(votes, semi=core_filters), "ring-votes")

    representatives = votes.groupBy("burst").agg(F.min("user_id").alias("leader"))
    user_edges = (
        lookup(votes, representatives, "burst").select("user_id", "leader").distinct()
    )
    account_stats = (
        votes.groupBy(col("user_id").alias("node"), "movie_id", "up")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .groupBy("node")
        .agg(
            count_if("up").alias("n_pushed_up"),
            count_if(~col("up")).alias("n_pushed_down"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    members = materialize(
        with_component_labels(account_stats, materialize(user_edges, "ties")), "members"
    )
    rings = members.groupBy("label").agg(
        F.min("node").alias("ring"), count("*").alias("n_members")
    )
    return lookup(members, rings, "label").select(
        "ring", col("node").alias("user_id"), "n_members", *account_stats.columns[1:]
    )


def _find_burst_votes(ratings: DataFrame, criteria: RingCriteria) -> DataFrame:
    """Return the votes in each ``burst``, with a ``turnout`` key of user id and burst start period."""
    rating = col("rating")
    votes = (
        filter_valid_ratings(drop_null_ids(ratings))
        .filter(
            is_usable_time(col("ts"))
            & ((rating >= criteria.up) | (rating <= criteria.down))
        )
        .withColumn("up", rating >= criteria.up)
        .withColumn("period", floor(col("ts") / (criteria.period_hours * 3600)))
    )
    window = Window.partitionBy("movie_id", "up").orderBy("period")
    current_count = F.sum("n").over(window.rangeBetween(0, 1))
    total_count = F.sum("n").over(
        window.rangeBetween(-criteria.usual_periods, criteria.usual_periods + 1)
    )
    baseline = (total_count - current_count) / criteria.usual_periods
    join_key = concat_ws("/", "movie_id", "up", "period").alias("cell")
    bursts = (
        count_by(votes, ["movie_id", "up", "period"])
        .withColumn(
            "is_burst",
            current_count
            >= greatest(lit(criteria.min_accounts), criteria.surge * baseline),
        )
        .filter("is_burst")
        .withColumnRenamed("period", "start")
        .withColumn("period", explode(array("start", col("start") + 1)))
        .select(join_key, "start")
    )
    return lookup(
        votes.select("*", join_key), materialize_unless_small(bursts, "bursts"), "cell"
    ).select(
        "user_id",
        "movie_id",
        "up",
        "ts",
        concat_ws("/", "user_id", "start").alias("turnout"),
        concat_ws("/", "movie_id", "up", "start").alias("burst"),
    )
