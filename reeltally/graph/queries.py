"""Entry points that run the graph analyses with default parameters on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.graph import (
    communities,
    components,
    core,
    lookalikes,
    overlap,
    rings,
    walk,
)
from reeltally.sources.tables import read_table


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten most similar movies by audience overlap."""
    return overlap.similar_movies(read_table(spark, data_dir, "ratings"))


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and movies in the k-core (k = 5) of the rating graph."""
    return core.find_rating_k_core(read_table(spark, data_dir, "ratings"))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie's connected component in the user-movie graph."""
    return components.find_rating_components(read_table(spark, data_dir, "ratings"))


def movie_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's PageRank in the graph of positive ratings."""
    return walk.compute_movie_pagerank(read_table(spark, data_dir, "ratings"))


def movie_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rated movie to a community based on shared audiences."""
    return communities.detect_movie_communities(read_table(spark, data_dir, "ratings"))


def approx_lookalike_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of users who rated nearly the same movies."""
    return lookalikes.find_similar_users(read_table(spark, data_dir, "ratings"))


def rating_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that coordinate to rate the same movies up or down, labeled by ring."""
    return rings.detect_rating_rings(read_table(spark, data_dir, "ratings"))
