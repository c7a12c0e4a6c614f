"""Queries that backfill each streaming job from a directory of tables into a new scratch store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.sources.scratch import scratch_folder
from reeltally.sources.tables import read_table, read_tables
from reeltally.streaming.activity import ActiveUsers, MonthlyTopRaters
from reeltally.streaming.backfill import (
    backfill_lines,
    backfill_ratings,
    backfill_users,
)
from reeltally.streaming.band import RatingBand
from reeltally.streaming.current_means import MovieMeans, ZipAges
from reeltally.streaming.dedupe import UniqueRatings
from reeltally.streaming.sessions import RatingSessions
from reeltally.streaming.windows import GenreWindows


def stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with more than 50 ratings and the date each crossed that threshold."""
    job = ActiveUsers(spark, scratch_folder(spark, "active-users"))
    backfill_ratings(job, read_table(spark, data_dir, "ratings"))
    return job.result()


def stream_rating_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Action or Drama movies rated 4.4 to 4.7 by male users, as of the last batch."""
    ratings, users, movies = read_tables(spark, data_dir, "ratings", "users", "movies")
    job = RatingBand(
        spark, scratch_folder(spark, "rating-band"), users, movies, history=ratings
    )
    backfill_ratings(job, ratings)
    return job.result()


def stream_monthly_top_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active raters per month from the raw rating files."""
    job = MonthlyTopRaters(spark, scratch_folder(spark, "top-raters"))
    backfill_lines(job, read_table(spark, data_dir, "rating_lines"))
    return job.result()


def stream_dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated rating records with their earliest load date."""
    job = UniqueRatings(spark, scratch_folder(spark, "unique-ratings"))
    backfill_ratings(job, read_table(spark, data_dir, "ratings"))
    return job.result()


def stream_genre_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean of on-time ratings per genre over sliding seven-day windows."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    job = GenreWindows(
        spark, scratch_folder(spark, "genre-windows"), movies, history=ratings
    )
    backfill_ratings(job, ratings)
    return job.result()


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions, split on inactivity gaps of more than 30 minutes."""
    job = RatingSessions(spark, scratch_folder(spark, "sessions"))
    backfill_ratings(job, read_table(spark, data_dir, "ratings"))
    return job.result()


def stream_current_movie_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's mean rating, using only each user's latest rating of that movie."""
    job = MovieMeans(spark, scratch_folder(spark, "movie-means"))
    backfill_ratings(job, read_table(spark, data_dir, "ratings"))
    return job.result()


def stream_zip_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count and mean age per zip code, using each user's latest record."""
    job = ZipAges(spark, scratch_folder(spark, "zip-ages"))
    backfill_users(job, read_table(spark, data_dir, "users"))
    return job.result()
