"""Entry points that unpack an archived export, run a report job and return its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reeltally.reports import active_users as active_users_report
from reeltally.reports import rating_band, title_genres, zip_ages
from reeltally.reports import top_raters as top_raters_report
from reeltally.reports.edition import Edition, publish_edition
from reeltally.session import run_concurrently
from reeltally.sources.archive import dump_lines, unpack_tables
from reeltally.sources.scratch import scratch_output
from reeltally.sources.tables import read_table
from reeltally.sources.text import ROUTES, base_name

FEATURED_TITLES = (
    "Copper Velmouth (1994),Quorlhaven: Second Crossing (1987);Zorvane Ascendant (2020)"
)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the users with more than 50 rating lines."""
    ratings = dump_lines(read_table(spark, data_dir, "rating_lines"))
    return active_users_report.publish(spark, ratings, scratch_output(spark, "report"))


def genres_of_titles(
    spark: SparkSession, data_dir: str, titles: str = FEATURED_TITLES
) -> DataFrame:
    """Report the distinct genres of the given titles (the featured titles by default)."""
    movies = dump_lines(read_table(spark, data_dir, "movie_lines"))
    return title_genres.publish(spark, movies, scratch_output(spark, "report"), titles)


def youngest_zipcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 105 zip codes with the lowest average age."""
    users = dump_lines(read_table(spark, data_dir, "user_lines"))
    return zip_ages.publish(spark, users, scratch_output(spark, "report"))


def top_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most active raters, with age and gender."""
    ratings, users = run_concurrently(
        spark,
        lambda: dump_lines(read_table(spark, data_dir, "rating_lines")),
        lambda: dump_lines(read_table(spark, data_dir, "user_lines"), in_order=True),
    )
    return top_raters_report.publish(
        spark, ratings, users, scratch_output(spark, "report")
    )


def movies_in_rating_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the Action or Drama movies with a mean rating of 4.4 to 4.7 among male users."""
    is_movie_file = base_name("file_path").contains(ROUTES["movies"])
    inputs = unpack_tables(
        spark,
        data_dir,
        user_lines=is_movie_file,
        movie_lines=is_movie_file,
        rating_lines=is_movie_file,
    )
    return rating_band.publish(spark, inputs, scratch_output(spark, "report"))


def all_reports_resumable(
    spark: SparkSession, data_dir: str, titles: str = FEATURED_TITLES
) -> DataFrame:
    """Publish all five reports to one directory in two runs and return their line counts.

    The first run publishes the two reports that need no ratings; the second resumes with the rest.
    """
    is_movie_file = base_name("file_path").contains(ROUTES["movies"])
    inputs = unpack_tables(
        spark,
        data_dir,
        user_lines=lit(True),
        movie_lines=is_movie_file,
        rating_lines=is_movie_file,
    )
    edition = Edition(*inputs, titles)
    root = scratch_output(spark, "reports")
    publish_edition(spark, edition, root, ["genres_of_titles", "youngest_zipcodes"])
    return publish_edition(spark, edition, root)
