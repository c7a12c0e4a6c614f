"""Per-movie rating statistics and title-based catalog analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    min_by,
    percentile,
    sqrt,
    struct,
    try_divide,
    when,
)

from reeltally.functions.formatting import fixed_decimals
from reeltally.functions.titles import normalized_title, release_year
from reeltally.operators.aggregates import count_by, sum_count_avg
from reeltally.operators.joins import lookup
from reeltally.operators.skew import materialize_unless_small
from reeltally.plans.dimensions import current_movies, filter_valid_ratings


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Compute the sum, count, mean and formatted mean of each movie's non-null ratings."""
    non_null_ratings = ratings.dropna(subset=["movie_id", "rating"])
    totals = sum_count_avg(non_null_ratings, ["movie_id"], "rating", "n_ratings")
    return totals.withColumn("mean_text", fixed_decimals(col("mean")))


def movie_rating_distribution(ratings: DataFrame) -> DataFrame:
    """Compute each movie's exact quartiles, mode (lowest on a tie) and sample standard deviation.

    All are derived from one count per movie and rating value, however many ratings the movie has.
    """
    valid_ratings = filter_valid_ratings(ratings).filter(col("movie_id").isNotNull())
    rating = col("rating")
    frequency = col("times")
    n = F.sum(frequency)
    total = F.sum(rating * frequency)
    sum_sq_dev = greatest(
        F.sum(rating * rating * frequency) - total * total / n, lit(0.0)
    )
    sum_sq_dev = when(count("*") > 1, sum_sq_dev).otherwise(0.0)
    quartiles = percentile(rating, [0.25, 0.5, 0.75], frequency)
    return (
        count_by(valid_ratings, ["movie_id", "rating"], "times")
        .groupBy("movie_id")
        .agg(
            n.alias("n_ratings"),
            quartiles[0].alias("q1"),
            quartiles[1].alias("median"),
            quartiles[2].alias("q3"),
            min_by(rating, struct(-frequency, rating)).alias("mode"),
            sqrt(try_divide(sum_sq_dev, n - 1)).alias("stddev"),
        )
    )


def duplicate_titles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Find movies with duplicate normalized titles, with rating counts per movie and per group.

    ``main_id`` is the lowest id in a group: the canonical id to merge the duplicates into.
    """
    titles = (
        current_movies(movies)
        .select("movie_id", "title", normalized_title("title").alias("name"))
        .filter(col("name") != "")
        .join(count_by(ratings, ["movie_id"], "n_ratings"), "movie_id", "left")
        .fillna({"n_ratings": 0})
    )
    titles = materialize_unless_small(titles, "titles")
    duplicate_groups = (
        titles.groupBy("name")
        .agg(
            count("*").alias("size"),
            F.min("movie_id").alias("main_id"),
            F.sum("n_ratings").alias("group_ratings"),
        )
        .filter(col("size") > 1)
    )
    duplicates = lookup(titles, duplicate_groups, "name")
    return duplicates.select(
        "movie_id", "title", "main_id", "n_ratings", "group_ratings"
    )


def release_year_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the movie count, rating count, mean rating and most rated movie per release year."""
    n = col("n")
    most_rated = min_by("movie_id", when(n > 0, struct(-n, "movie_id")))
    return (
        current_movies(movies)
        .select("movie_id", release_year("title").alias("release_year"))
        .filter(col("release_year").isNotNull())
        .join(sum_count_avg(ratings, ["movie_id"], "rating"), "movie_id", "left")
        .groupBy("release_year")
        .agg(
            count("*").alias("n_movies"),
            coalesce(F.sum(n), lit(0)).alias("n_ratings"),
            try_divide(F.sum("total"), F.sum(n)).alias("mean"),
            most_rated.alias("most_rated_id"),
        )
    )
