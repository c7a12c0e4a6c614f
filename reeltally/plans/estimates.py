"""Sketch- and sample-based estimates for queries that are expensive to compute exactly."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    sqrt,
    stddev_samp,
    when,
    xxhash64,
)

from reeltally.functions.times import month_start
from reeltally.operators.aggregates import count_by
from reeltally.operators.joins import join_star
from reeltally.plans.dimensions import (
    current_users,
    movie_genres,
    filter_valid_ratings,
    explode_by_genre,
)
from reeltally.plans.frequent import frequent_ids

# A HyperLogLog (HLL) sketch with 2^14 registers has a standard error of about 0.8%.
SKETCH_BITS = 14

AGE_PERCENTILES = (10, 50, 90)


def rater_sketches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and a mergeable HLL ``sketch`` of raters per genre and load month."""
    with_month = ratings.filter(col("user_id").isNotNull()).select(
        "user_id", "movie_id", month_start("load_date").alias("month")
    )
    sketch = hll_sketch_agg("user_id", SKETCH_BITS)
    grouped = explode_by_genre(with_month, movies).groupBy("genre", "month")
    return grouped.agg(count("*").alias("n_ratings"), sketch.alias("sketch"))


def distinct_raters(sketches: DataFrame) -> DataFrame:
    """Estimate each genre's monthly and cumulative distinct raters from the sketches alone."""
    cumulative = hll_union_agg("sketch").over(
        Window.partitionBy("genre").orderBy("month")
    )
    return sketches.select(
        "genre",
        "month",
        "n_ratings",
        hll_sketch_estimate("sketch").alias("raters"),
        hll_sketch_estimate(cumulative).alias("raters_to_date"),
    )


def audience_age_quantiles(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of rater age over each genre's ratings.

    Ages are integers, so a histogram with one count per age is both exact and smaller than a
    quantile sketch.
    """
    ages = current_users(users).filter(col("age").isNotNull()).select("user_id", "age")
    joined = join_star(
        ratings, inner=[(ages, "user_id"), (movie_genres(movies), "movie_id")]
    )
    genre_window = Window.partitionBy("genre")
    percentiles = (
        F.min(when(100 * col("so_far") >= p * col("n_ages"), col("age"))).alias(f"p{p}")
        for p in AGE_PERCENTILES
    )
    return (
        count_by(joined.withColumn("genre", explode("genres")), ["genre", "age"])
        .withColumn("so_far", F.sum("n").over(genre_window.orderBy("age")))
        .withColumn("n_ages", F.sum("n").over(genre_window))
        .groupBy("genre", "n_ages")
        .agg(*percentiles)
    )


def approx_top_movies(
    ratings: DataFrame, k: int = 100, error: float = 1e-4
) -> DataFrame:
    """Estimate the ``k`` most rated movies, with counts off by at most ``error`` * total rows.

    The summary uses 1 / ``error`` counters, regardless of catalog size.
    """
    top_movies = frequent_ids(ratings, "movie_id", k, counters=math.ceil(1 / error))
    return top_movies.toDF("movie_id", "n_estimate")


def sampled_genre_means(
    ratings: DataFrame, movies: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate each genre's mean rating and its standard error from a sample of the ratings.

    ``ratings`` must be read directly from Parquet. Rows are sampled by hashing the seed with their
    file and row index, so the sample is reproducible however the files are split into tasks.
    """
    row_hash = xxhash64(
        lit(seed), "_metadata.file_name", "_metadata.row_index", "load_date"
    )
    sample = filter_valid_ratings(
        ratings.filter(pmod(row_hash, 2**32) < fraction * 2**32)
    )
    return (
        explode_by_genre(sample.select("movie_id", "rating"), movies)
        .groupBy("genre")
        .agg(
            count("*").alias("n_sampled"),
            avg("rating").alias("mean"),
            (stddev_samp("rating") / sqrt(count("*"))).alias("std_error"),
        )
    )
