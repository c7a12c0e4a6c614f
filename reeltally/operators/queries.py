"""One example query per operator, run against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltally.functions.formatting import TWO_DECIMALS
from reeltally.operators import aggregates, filters, joins, ranking, reshape
from reeltally.plans.dimensions import Band, current_movies, current_users
from reeltally.reports.queries import FEATURED_TITLES
from reeltally.reports.rating_band import ORDER_SUFFIX
from reeltally.sources.tables import read_table, read_tables


def project_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the zip and age of every user record, casting age to double."""
    users = read_table(spark, data_dir, "users")
    return reshape.project_cast(users, {"zip": "string", "age": "double"})


def filter_nonblank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty raw rating lines."""
    return filters.filter_nonblank(read_table(spark, data_dir, "rating_lines"))


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user records whose gender is exactly ``M``."""
    return filters.filter_equals(
        read_table(spark, data_dir, "users"), "gender", Band().gender
    )


def filter_contained_in(
    spark: SparkSession, data_dir: str, titles: str = FEATURED_TITLES
) -> DataFrame:
    """Return the movie records whose title is a substring of the featured ``titles``."""
    return filters.filter_contained_in(
        read_table(spark, data_dir, "movies"), "title", titles
    )


def filter_any_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie records with a genre that contains Action or Drama."""
    return filters.filter_any_tag(
        read_table(spark, data_dir, "movies"), "genres", Band().genres
    )


def having_count_above(spark: SparkSession, data_dir: str, n: int = 35) -> DataFrame:
    """Return the movie ids with more than ``n`` ratings."""
    return aggregates.having_count_above(
        read_table(spark, data_dir, "ratings"), ["movie_id"], n
    )


def having_between(
    spark: SparkSession, data_dir: str, band: Band = Band()
) -> DataFrame:
    """Return the movie ids whose mean rating over all users is in ``band`` (default 4.4 to 4.7)."""
    ratings = read_table(spark, data_dir, "ratings")
    return aggregates.having_between(
        ratings, ["movie_id"], "rating", band.low, band.high
    )


def join_broadcast_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating's user and movie with the user's occupation and zip, where available."""
    ratings, users = read_tables(spark, data_dir, "ratings", "users")
    joined = joins.join_lookup(ratings, current_users(users), "user_id")
    return joined.select("user_id", "movie_id", "occupation", "zip")


def join_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings by users who have a record with gender ``M``."""
    ratings, users = read_tables(spark, data_dir, "ratings", "users")
    return joins.join_semi(ratings, Band().audience(users), "user_id")


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings that match a movie, with its current title."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    joined = joins.join_inner(ratings, current_movies(movies), "movie_id")
    return joined.select("movie_id", "user_id", "rating", "title")


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings per user id."""
    return aggregates.count_by(read_table(spark, data_dir, "ratings"), ["user_id"])


def avg_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean age of the user records per zip."""
    return aggregates.avg_by(read_table(spark, data_dir, "users"), ["zip"], "age")


def collect_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's rated movie ids into a sorted array, including duplicates."""
    ratings = read_table(spark, data_dir, "ratings").filter(col("user_id").isNotNull())
    return aggregates.collect_by(ratings, ["user_id"], "movie_id", "movie_ids")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct genre tags in the movies table."""
    return aggregates.distinct_values(explode_tags(spark, data_dir), ["genre"])


def string_agg_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the sorted, distinct genre tags into a single string."""
    return aggregates.string_agg_distinct(
        explode_tags(spark, data_dir), "genre", "genres"
    )


def dedupe_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest record and their record count before deduplication."""
    users = read_table(spark, data_dir, "users").filter(col("user_id").isNotNull())
    return aggregates.dedupe_last(users, ["user_id"], "line_no", "n_records")


def bottom_k(spark: SparkSession, data_dir: str, k: int = 105) -> DataFrame:
    """Return the ``k`` users with the lowest recorded age."""
    users = current_users(read_table(spark, data_dir, "users")).select("user_id", "age")
    return ranking.bottom_k(users, "age", k, ["user_id"])


def top_k_with_ties(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most rated movies, including ties."""
    ratings = read_table(spark, data_dir, "ratings").filter(col("movie_id").isNotNull())
    return ranking.top_k_with_ties(aggregates.count_by(ratings, ["movie_id"]), "n", k)


def sort_by_text_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie id's position in both lexicographic orders used by the reports."""
    ids = read_table(spark, data_dir, "movies").select("movie_id").dropna().distinct()
    plain = ranking.number_rows(ranking.sort_by_text_key(ids, "movie_id"))
    suffixed = ranking.sort_by_text_key(plain, "movie_id", ORDER_SUFFIX)
    return ranking.number_rows(suffixed, "position_suffixed")


def union_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union users, movies and ratings into one table, tagged ``U``, ``M`` and ``R``."""
    users, movies, ratings = read_tables(spark, data_dir, "users", "movies", "ratings")
    unioned = reshape.union_tagged({"U": users, "M": movies, "R": ratings})
    keys = ["tag", "user_id", "movie_id"]
    return unioned.select(*keys, *unioned.drop(*keys, "line_no", "load_date").columns)


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each movie record into one row per genre tag."""
    tags = reshape.explode_tags(
        read_table(spark, data_dir, "movies"), "genres", "genre"
    )
    return tags.select("line_no", "position", "movie_id", "genre")


def format_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the mean rating per movie id as strings, with two decimals and at full precision."""
    means = aggregates.avg_by(
        read_table(spark, data_dir, "ratings"), ["movie_id"], "rating"
    )
    measures = means.select(
        "movie_id", col("mean").alias("fixed"), col("mean").alias("plain")
    )
    return reshape.format_measures(measures, {"fixed": TWO_DECIMALS, "plain": None})
