"""Recommendations based on the nearest neighbors or communities of a user's rated movies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
)

from reeltally.graph.communities import label_movies
from reeltally.graph.overlap import (
    MAX_FLAGGED_USERS,
    compute_workload_stats,
    find_nearest_movies,
)
from reeltally.graph.tile import shared_users
from reeltally.operators.aggregates import count_by
from reeltally.operators.joins import join_semi, lookup
from reeltally.operators.ranking import (
    Order,
    first_k_per_group,
    number_rows,
    sort_by_measure,
)
from reeltally.operators.skew import (
    SALT,
    HotKeys,
    KeyCounts,
    repartition_by_size,
    find_hot_keys,
    partition_count,
    salt_bucket_count,
    repartition_skewed,
    summarize_counts,
    task_count,
)
from reeltally.plans.dimensions import drop_null_ids, is_positive_rating, rated_pairs
from reeltally.sources.scratch import materialize

USER_MOVIE_KEY = ["user_id", "movie_id"]

# Number of movies per page of a popularity ranking.
CHART_PAGE_SIZE = 16

# Smoothing prior: pseudo-ratings added per user, following the global rating distribution.
# Tuned using the last quarter of the training period as a validation set.
PRIOR_RATINGS = 8

_POINTS_PER_RATING = 1000
_ALL_MOVIES = "all"


def recommend_also_liked(
    ratings: DataFrame, k: int = 5, n_neighbors: int = 10, min_shared: int = 3
) -> DataFrame:
    """Recommend up to ``k`` unrated movies per user by item-based collaborative filtering.

    Each movie that a user likes contributes its ``n_neighbors`` nearest neighbors as candidates,
    weighted by the number of users who like both. A movie's ``score`` is the sum of its weights.
    """
    feedback = drop_null_ids(ratings).select(
        *USER_MOVIE_KEY, is_positive_rating("rating").alias("likes")
    )
    pairs = (
        repartition_skewed(feedback, "user_id")
        .groupBy(USER_MOVIE_KEY)
        .agg(bool_or("likes").alias("likes"))
    )
    pairs = materialize(pairs, "pairs")
    likes = pairs.filter("likes").select(USER_MOVIE_KEY)
    users = count_by(pairs, ["user_id"], "n_seen", n_liked=col("likes"))
    seen_counts, liked_counts = summarize_counts(
        users, "user_id", "n_seen", "n_liked", keep=MAX_FLAGGED_USERS
    )
    workload = compute_workload_stats(likes, min_shared, liked_counts)
    neighbors = find_nearest_movies(
        likes, n_neighbors, min_shared, shared_users, workload
    )
    candidate = struct(
        col("other_id").alias("movie_id"), col("n_shared").alias("weight")
    )
    neighbor_lists = neighbors.groupBy("movie_id").agg(
        collect_list(candidate).alias("offers")
    )
    candidates = lookup(
        likes,
        materialize(neighbor_lists, "neighbors"),
        "movie_id",
        hot=workload.hot_movies,
    )
    return _top_k_unseen(
        candidates.select("user_id", "offers"), F.sum("weight"), pairs, k, seen_counts
    )


def recommend_movies(ratings: DataFrame, k: int = 10, min_raters: int = 3) -> DataFrame:
    """Recommend ``k`` unrated movies per user (all, if fewer exist), best first by ``position``.

    A user's affinity for a movie community is its share of their ratings. A movie with at least
    ``min_raters`` raters is scored as that affinity times the movie's share of its community's
    ratings. Popular movies say less about a user, so they are downweighted in the affinity.
    Incomplete lists are backfilled with the most rated movies.
    """
    pairs = materialize(rated_pairs(ratings), "links")
    users = materialize(count_by(pairs, ["user_id"], "n_seen"), "users")
    movies = count_by(pairs, ["movie_id"], "n_raters")
    # Integer sums are order-independent, which keeps the recommendations deterministic.
    rarity_weight = ceil(
        _POINTS_PER_RATING * (1 - col("n_raters") / (users.count() + 1))
    )
    labelled = movies.join(label_movies(pairs), "movie_id").withColumn(
        "telling", rarity_weight
    )
    candidates = _community_candidates(
        pairs, materialize(labelled, "labelled"), k, min_raters
    )
    score = F.max(col("taste") * col("weight"))
    personalized = materialize(_top_k_unseen(candidates, score, pairs, k), "lists")

    backfill_users = users.join(
        personalized.filter(col("position") == k), "user_id", "left_anti"
    )
    backfill_users = backfill_users.select(
        "user_id", (col("n_seen") + k).alias("depth")
    )
    if (backfill_users := materialize(backfill_users, "short-lists")).isEmpty():
        return personalized.drop("score")
    excluded = join_semi(
        pairs.unionByName(personalized.select(USER_MOVIE_KEY)),
        backfill_users,
        "user_id",
    )
    popular = _popularity_candidates(backfill_users, movies).join(
        excluded, USER_MOVIE_KEY, "left_anti"
    )
    combined = personalized.drop("position").unionByName(popular)
    return _top_k_per_user(combined, k).drop("score")


def _community_candidates(
    pairs: DataFrame, movies: DataFrame, k: int, min_raters: int
) -> DataFrame:
    """Generate candidates from the most rated movies overall and in each of a user's communities.

    Each ranking is read deep enough to include ``k`` unseen movies. An output row holds a page of
    candidates (``offers``), weighted by rater count, and the user's affinity for them (``taste``).
    """
    labels = array(col("label").cast("string"), lit(_ALL_MOVIES))
    members = movies.withColumn("label", explode(labels))
    popular = members.filter(col("n_raters") >= min_raters)
    rankings = number_rows(popular.orderBy("label", desc("n_raters"), "movie_id"))
    bounds = F.min("position").alias("first"), F.max("position").alias("last")
    volume = F.sum(col("n_raters") * col("telling")).alias("volume")
    volumes = members.groupBy("label").agg(volume)
    prior = (
        PRIOR_RATINGS
        * _POINTS_PER_RATING
        / (volumes.agg(F.max("volume")).first()[0] or 1)
    )
    community_stats = materialize(
        rankings.groupBy("label").agg(*bounds).join(volumes, "label"), "spans"
    )

    # Positions are numbered across all rankings, so a page is identified by its start position.
    page_start = col("position") - (col("position") - col("first")) % CHART_PAGE_SIZE
    candidate = struct("movie_id", col("n_raters").alias("weight"))
    entries = collect_list(candidate).alias("offers")
    pages = (
        lookup(rankings, community_stats, "label")
        .groupBy(page_start.alias("page"))
        .agg(entries)
    )

    affinities = (
        repartition_skewed(lookup(pairs, movies, "movie_id"), "user_id", like=pairs)
        .withColumn("label", explode(labels))
        .groupBy("user_id", "label")
        .agg(count("*").alias("n_seen"), F.sum("telling").alias("points"))
        .transform(materialize, "tastes")
        .transform(lookup, community_stats, "label")
    )
    affinity = when(
        col("label") != _ALL_MOVIES, col("points") / col("volume")
    ).otherwise(0)
    max_position = least(col("first") + col("n_seen") + k - 1, "last")
    page_ids = explode(sequence("first", max_position, lit(CHART_PAGE_SIZE))).alias(
        "page"
    )
    user_pages = affinities.select(
        "user_id", (affinity + prior).alias("taste"), page_ids
    )
    return lookup(user_pages, pages, "page").select("user_id", "taste", "offers")


def _top_k_unseen(
    candidates: DataFrame,
    score: Column,
    seen: DataFrame,
    k: int,
    seen_counts: KeyCounts | None = None,
) -> DataFrame:
    """Return each user's top ``k`` unseen movies, ranked by the aggregate expression ``score``.

    Candidates are shuffled as arrays and only exploded in the task that scores and ranks them.
    ``seen`` is sampled for hot users unless ``seen_counts`` provides its per-user row counts.
    """
    # Union in the seen movies as null-weight candidates to avoid an anti join after aggregation.
    seen_marker = struct("movie_id", lit(None).cast("bigint").alias("weight"))
    exclusions = seen.select("user_id", array(seen_marker).alias("offers"))
    hot_users = find_hot_keys(seen, "user_id", seen_counts)
    keys = ["user_id", SALT] if hot_users else ["user_id"]

    scores = (
        _by_user(
            candidates.unionByName(exclusions, allowMissingColumns=True), hot_users
        )
        .select("*", inline("offers"))
        .groupBy(*keys, "movie_id")
        .agg(score.alias("score"), bool_or(col("weight").isNull()).alias("seen"))
        .filter(~col("seen"))
    )
    if hot_users:
        scores = repartition_by_size(
            first_k_per_group(scores, keys, _ranking_order(), k), "user_id"
        )
    return _top_k_per_user(scores, k)


def _by_user(candidates: DataFrame, hot_users: HotKeys) -> DataFrame:
    """Repartition candidate arrays by user. Hot users' arrays are exploded and salted by movie."""
    n_partitions = 4 * (task_count(candidates) or partition_count(candidates))
    if not hot_users:
        return candidates.repartition(n_partitions, "user_id")
    n_buckets = salt_bucket_count(col("user_id"), hot_users)
    singletons = transform("offers", lambda candidate: array(candidate))
    exploded = explode(when(n_buckets > 1, singletons).otherwise(array("offers")))
    return (
        candidates.withColumn("offers", exploded)
        .withColumn(SALT, pmod(F.hash(col("offers")[0]["movie_id"]), n_buckets))
        .repartition(n_partitions, "user_id", SALT)
    )


def _popularity_candidates(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the most rated movies to each user's ``depth``, scored below personalized ones."""
    ranking = number_rows(sort_by_measure(movies, "n_raters", ["movie_id"]))
    candidate = struct("movie_id", (-col("position")).alias("score"))
    pages = ranking.groupBy(ceil(col("position") / CHART_PAGE_SIZE).alias("page")).agg(
        collect_list(candidate).alias("entries")
    )
    page_ids = explode(sequence(lit(1), ceil(col("depth") / CHART_PAGE_SIZE)))
    user_pages = lookup(users.withColumn("page", page_ids), pages, "page")
    return user_pages.select("user_id", inline("entries"))


def _top_k_per_user(scores: DataFrame, k: int) -> DataFrame:
    top_k = first_k_per_group(scores, ["user_id"], _ranking_order(), k)
    return top_k.select("user_id", "position", "movie_id", "score")


def _ranking_order() -> Order:
    return [desc("score"), "movie_id"]
