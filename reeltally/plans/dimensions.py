"""Shared definitions of current dimension records, movie genres and valid ratings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, when

from reeltally.functions.tags import tag_set
from reeltally.operators.aggregates import dedupe_last
from reeltally.operators.filters import filter_any_tag, filter_equals
from reeltally.operators.joins import join_semi, lookup
from reeltally.operators.skew import (
    is_small,
    materialize_unless_small,
    repartition_skewed,
)

GENDERS = ("M", "F")
MIN_RATING = 1.0
MAX_RATING = 5.0
MIN_POSITIVE_RATING = 4.0


def current_users(users: DataFrame) -> DataFrame:
    """Return the latest record per user. A table without ``line_no`` is assumed to be current."""
    return _current(users, "user_id")


def current_movies(movies: DataFrame) -> DataFrame:
    """Return the latest record per movie. A table without ``line_no`` is assumed to be current."""
    return _current(movies, "movie_id")


def join_current_records(
    small_df: DataFrame, records: DataFrame, key: str
) -> DataFrame:
    """Left join current records to ``small_df`` without deduplicating a whole large dimension."""
    candidates = records
    if not is_small(records):
        small_df = materialize_unless_small(small_df, "selection")
        candidates = join_semi(records, small_df, key)
    return small_df.join(_current(candidates, key, like=records), key, "left")


def movie_genres(movies: DataFrame) -> DataFrame:
    """Return each movie's current genres as an array of distinct non-empty tags."""
    return current_movies(movies).select("movie_id", tag_set("genres").alias("genres"))


def explode_by_genre(
    df: DataFrame, movies: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Explode each row into one per ``genre`` of its movie. Rows for unknown movies are dropped."""
    with_genres = lookup(df, movie_genres(movies), "movie_id", like=like)
    return with_genres.withColumn("genre", explode("genres")).drop("genres")


def gender_group(gender: str) -> Column:
    """Keep exact ``M`` and ``F`` values and map everything else to ``other``."""
    return when(col(gender).isin(*GENDERS), col(gender)).otherwise("other")


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with a rating from one to five stars."""
    return ratings.filter(col("rating").between(MIN_RATING, MAX_RATING))


def is_positive_rating(rating: str) -> Column:
    """Check whether a rating is from four to five stars."""
    return col(rating).between(MIN_POSITIVE_RATING, MAX_RATING)


def drop_null_ids(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id`` or ``movie_id``."""
    return ratings.filter(col("user_id").isNotNull() & col("movie_id").isNotNull())


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct non-null ``(user_id, movie_id)`` pairs in ``ratings``."""
    return repartition_skewed(
        drop_null_ids(ratings).select("user_id", "movie_id"), "user_id"
    ).distinct()


@dataclass(frozen=True)
class Band:
    """Criteria for selecting movies by genre and by an audience's mean rating range.

    The defaults match the standard report.
    """

    gender: str = "M"
    genres: Sequence[str] = ("Action", "Drama")
    low: float = 4.4
    high: float = 4.7

    def audience(self, users: DataFrame) -> DataFrame:
        """Filter user records by gender. A user qualifies if any of their records matches."""
        return filter_equals(users, "gender", self.gender)

    def catalog(self, movies: DataFrame) -> DataFrame:
        """Return each movie's latest record matching a band genre, even if a newer one does not."""
        return current_movies(filter_any_tag(movies, "genres", self.genres))

    def votes(
        self, ratings: DataFrame, users: DataFrame, like: DataFrame | None = None
    ) -> DataFrame:
        """Return the non-null ratings from users in the audience."""
        rated = drop_null_ids(ratings).filter(col("rating").isNotNull())
        return join_semi(
            rated, repartition_skewed(self.audience(users), "user_id"), "user_id", like
        )

    def holds(self, mean: Column) -> Column:
        """Check whether an unrounded mean is within the band's inclusive bounds."""
        return mean.between(self.low, self.high)


def _current(records: DataFrame, key: str, like: DataFrame | None = None) -> DataFrame:
    has_key = col(key).isNotNull()
    keyed = records.filter(has_key)
    if "line_no" not in records.columns:
        return keyed
    partitioned = repartition_skewed(
        keyed, key, like=None if like is None else like.filter(has_key)
    )
    return dedupe_last(partitioned, [key], "line_no").drop("line_no")
