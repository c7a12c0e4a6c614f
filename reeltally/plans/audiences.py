"""Audience analyses by gender, age and zip code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    substring,
    try_divide,
    when,
)

from reeltally.operators.aggregates import having_between, sum_count_avg
from reeltally.operators.joins import join_inner, join_star
from reeltally.operators.ranking import bottom_k, number_rows, sort_by_measure
from reeltally.operators.skew import aggregate_skewed, repartition_skewed
from reeltally.plans.dimensions import (
    GENDERS,
    Band,
    current_movies,
    current_users,
    drop_null_ids,
    join_current_records,
)

# Prefix lengths for the rollup levels: country, region, district and full zip code.
ZIP_PREFIX_LENGTHS = (0, 1, 3, 5)


def band_ratings(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, band: Band = Band()
) -> DataFrame:
    """Return the ratings that match the band's audience and genres, with title and genres."""
    joined = join_star(
        ratings,
        semi=[(band.audience(users), "user_id")],
        inner=[(band.catalog(movies), "movie_id")],
    )
    return joined.select("user_id", "movie_id", "rating", "title", "genres")


def rating_band_by_audience(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, band: Band = Band()
) -> DataFrame:
    """Return the movies in the band per gender and age decade, ignoring the band's own audience."""
    age = col("age")
    audiences = (
        current_users(users)
        .filter(col("gender").isin(*GENDERS) & (age >= 0))
        .select("user_id", "gender", (age - age % 10).alias("age_decade"))
    )
    keys = ["gender", "age_decade", "movie_id"]
    rated = drop_null_ids(ratings)
    joined = repartition_skewed(
        join_inner(rated, audiences, "user_id"), "movie_id", like=rated
    )
    means = having_between(joined, keys, "rating", band.low, band.high)
    with_titles = means.join(band.catalog(movies), "movie_id")
    return with_titles.select(*keys, "title", col("n").alias("n_ratings"), "mean")


def youngest_audiences(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    k: int = 105,
    min_raters: int = 10,
) -> DataFrame:
    """Return the ``k`` movies whose distinct raters have the lowest mean age, ignoring nulls."""
    ages = current_users(users).filter(col("age").isNotNull()).select("user_id", "age")
    pairs = drop_null_ids(ratings).select("user_id", "movie_id")
    raters = repartition_skewed(
        join_inner(pairs, ages, "user_id"), "user_id", like=pairs
    )
    audiences = (
        sum_count_avg(raters.distinct(), ["movie_id"], "age", "n_raters")
        .filter(col("n_raters") >= min_raters)
        .withColumnRenamed("mean", "avg_age")
    )
    youngest = bottom_k(audiences, "avg_age", k, ["movie_id"])
    with_titles = join_current_records(youngest, movies, "movie_id")
    return with_titles.select("movie_id", "title", "n_raters", "avg_age")


def gender_rating_gap(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, min_ratings: int = 10
) -> DataFrame:
    """Compare male and female mean ratings for movies with at least ``min_ratings`` from each."""
    genders = (
        current_users(users)
        .filter(col("gender").isin(*GENDERS))
        .select("user_id", "gender")
    )
    by_men, by_women = (
        when(col("gender") == gender, col("rating")) for gender in GENDERS
    )
    aggs = {
        "n_male": (count(by_men), F.sum),
        "n_female": (count(by_women), F.sum),
        "total_male": (F.sum(by_men), F.sum),
        "total_female": (F.sum(by_women), F.sum),
    }
    rated = drop_null_ids(ratings)
    means = (
        aggregate_skewed(
            join_inner(rated, genders, "user_id"), "movie_id", aggs, like=rated
        )
        .filter(least("n_male", "n_female") >= min_ratings)
        .withColumn("mean_male", try_divide("total_male", "n_male"))
        .withColumn("mean_female", try_divide("total_female", "n_female"))
        .drop("total_male", "total_female")
        .withColumn("gap", col("mean_male") - col("mean_female"))
    )
    with_titles = means.join(current_movies(movies), "movie_id", "left")
    return with_titles.select("movie_id", "title", *means.columns[1:])


def zip_age_ranking(users: DataFrame) -> DataFrame:
    """Rank all zip codes by the average age in their user records, oldest first."""
    means = sum_count_avg(
        users.dropna(subset=["zip", "age"]), ["zip"], "age", "n_records"
    )
    ages = means.select("zip", "n_records", col("mean").alias("avg_age"))
    return number_rows(sort_by_measure(ages, "avg_age", ["zip"]))


def zip_rollup(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Roll up user, age and rating statistics by zip ``prefix`` of 0, 1, 3 and 5 digits.

    Averages are computed from rolled-up sums and counts to avoid taking a mean of means.
    """
    user_totals = sum_count_avg(ratings, ["user_id"], "rating")
    prefixes = array(*(substring("zip", 1, length) for length in ZIP_PREFIX_LENGTHS))
    return (
        current_users(users)
        .filter(col("zip").rlike(r"\A[0-9]{5}"))
        .join(user_totals, "user_id", "left")
        .withColumn("prefix", explode(prefixes))
        .groupBy("prefix")
        .agg(
            count("*").alias("n_users"),
            avg("age").alias("avg_age"),
            coalesce(F.sum("n"), lit(0)).alias("n_ratings"),
            try_divide(F.sum("total"), F.sum("n")).alias("avg_rating"),
        )
    )
