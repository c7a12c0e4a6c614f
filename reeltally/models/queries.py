"""Queries that fit each model with its standard parameters on the tables in a data directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltally.models import biases, recommendations, segments
from reeltally.plans.dimensions import filter_valid_ratings, rated_pairs
from reeltally.sources.tables import read_table, read_tables

# Ratings loaded on or after this date are held out to evaluate the predictive models.
HOLDOUT_START = dt.date(2023, 10, 1)


def user_movie_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie means adjusted for user bias and user means adjusted for movie bias."""
    return biases.fit_biases(read_table(spark, data_dir, "ratings")).adjusted_means()


def predict_ratings(
    spark: SparkSession, data_dir: str, holdout_start: dt.date = HOLDOUT_START
) -> DataFrame:
    """Predict the rating of each held-out user-movie pair, training on pre-holdout ratings."""
    ratings = read_table(spark, data_dir, "ratings")
    is_training = col("load_date") < holdout_start
    training = ratings.filter(is_training)
    model = biases.fit_biases(
        training, biases.estimate_damping(training), iterations=None
    )
    return model.predict(
        rated_pairs(filter_valid_ratings(ratings.filter(~is_training)))
    )


def recommend_movies(
    spark: SparkSession, data_dir: str, holdout_start: dt.date = HOLDOUT_START
) -> DataFrame:
    """Recommend ten unrated movies per user, training on pre-holdout ratings."""
    training = read_table(spark, data_dir, "ratings").filter(
        col("load_date") < holdout_start
    )
    return recommendations.recommend_movies(training)


def also_liked_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five unrated movies per user by item-based collaborative filtering."""
    return recommendations.recommend_also_liked(read_table(spark, data_dir, "ratings"))


def taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active users into eight segments by genre distribution."""
    return segments.taste_segments(*read_tables(spark, data_dir, "ratings", "movies"))
