"""Baseline rating model: global mean plus movie bias plus user bias."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    var_samp,
    zeroifnull,
)

from reeltally.graph.alternation import run_alternating_updates
from reeltally.operators.joins import lookup
from reeltally.operators.reshape import union_tagged
from reeltally.operators.skew import materialize_unless_small
from reeltally.plans.dimensions import (
    MAX_RATING,
    MIN_RATING,
    drop_null_ids,
    filter_valid_ratings,
)

DEFAULT_DAMPING = 10.0


@dataclass(frozen=True)
class BiasModel:
    """The global ``mean``, with user and movie tables of ``n_ratings`` and bias (``offset``)."""

    mean: float
    users: DataFrame
    movies: DataFrame

    def adjusted_means(self) -> DataFrame:
        """Return the adjusted mean rating (global mean plus bias) of each user and movie."""
        biases = {
            "user": self.users.withColumnRenamed("user_id", "id"),
            "movie": self.movies.withColumnRenamed("movie_id", "id"),
        }
        adjusted = (self.mean + col("offset")).alias("adjusted_mean")
        return union_tagged(biases).select(
            col("tag").alias("kind"), "id", "n_ratings", adjusted
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` clipped to the rating scale to each user-movie pair.

        ``cold`` flags cold-start pairs, whose user or movie was not in the training data.
        """
        joined = pairs = materialize_unless_small(pairs, "pairs")
        for key, biases in (("user_id", self.users), ("movie_id", self.movies)):
            offsets = biases.select(key, col("offset").alias(f"{key}_offset"))
            joined = lookup(joined, offsets, key, "left", like=pairs)
        user_bias = col("user_id_offset")
        movie_bias = col("movie_id_offset")
        score = self.mean + zeroifnull(user_bias) + zeroifnull(movie_bias)
        clipped = greatest(least(score, lit(MAX_RATING)), lit(MIN_RATING))
        cold_start = user_bias.isNull() | movie_bias.isNull()
        return joined.select(
            *pairs.columns, clipped.alias("prediction"), cold_start.alias("cold")
        )


def fit_biases(
    ratings: DataFrame, damping: float = DEFAULT_DAMPING, iterations: int | None = 10
) -> BiasModel:
    """Fit the biases on the valid ratings by alternating least squares, starting with movies.

    ``damping`` regularizes the fit by adding that many neutral pseudo-ratings to every user and
    movie, so a few ratings cannot produce a large bias. If ``iterations`` is None, the fit runs
    until convergence.
    """
    valid = _valid_ratings(ratings)
    mean = valid.agg(avg("rating")).first()[0] or (MIN_RATING + MAX_RATING) / 2

    def build_aggs(residual: Column) -> list[Column]:
        bias = F.sum(residual) / (count("*") + damping)
        return [count("*").alias("n_ratings"), bias.alias("offset")]

    deviation = col("rating") - mean
    movies = valid.groupBy("movie_id").agg(*build_aggs(deviation))
    steps = None if iterations is None else 2 * iterations - 1
    biases = run_alternating_updates(
        valid, movies, build_aggs(deviation - col("offset")), steps
    )
    return BiasModel(mean, biases["user_id"], biases["movie_id"])


def estimate_damping(ratings: DataFrame) -> float:
    """Estimate damping as the ratio of within-movie to between-movie rating variance.

    The result is at least 1. Falls back to the default if there is too little data to separate
    the two variances.
    """
    stats = (
        _valid_ratings(ratings)
        .groupBy("movie_id")
        .agg(
            count("*").alias("n"),
            avg("rating").alias("mean"),
            var_samp("rating").alias("within"),
        )
    )
    between_var = var_samp("mean") - avg(col("within") / col("n"))
    within_var, between_var = (
        stats.filter(col("n") > 1).agg(avg("within"), between_var).first()
    )
    return (
        max(within_var / between_var, 1.0)
        if between_var and between_var > 0
        else DEFAULT_DAMPING
    )


def _valid_ratings(ratings: DataFrame) -> DataFrame:
    return filter_valid_ratings(drop_null_ids(ratings)).select(
        "user_id", "movie_id", "rating"
    )
