"""PageRank centrality of movies in the bipartite user-movie graph of positive ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from reeltally.graph.alternation import run_alternating_updates
from reeltally.plans.dimensions import is_positive_rating, rated_pairs
from reeltally.sources.scratch import materialize


def compute_movie_pagerank(
    ratings: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each liked movie's ``n_fans`` and PageRank ``score`` after a fixed number of iterations.

    User and movie scores together sum to 1. Movie scores depend only on the previous iteration's
    user scores and vice versa, so each iteration updates just one side of the graph.
    """
    edges = materialize(
        rated_pairs(ratings.filter(is_positive_rating("rating"))), "likes"
    )
    n_nodes = sum(
        edges.agg(count_distinct("user_id"), count_distinct("movie_id")).first()
    )
    uniform_score = 1 / max(n_nodes, 1)

    degree = count("*").alias("degree")
    initial_side = "user_id" if iterations % 2 else "movie_id"
    initial_scores = edges.groupBy(initial_side).agg(
        degree, lit(uniform_score).alias("score")
    )
    score = (1 - damping) * uniform_score + damping * F.sum(
        col("score") / col("degree")
    )
    scores = run_alternating_updates(
        edges, initial_scores, [degree, score.alias("score")], iterations
    )
    return scores["movie_id"].withColumnRenamed("degree", "n_fans")
