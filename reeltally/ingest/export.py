"""Export all ratings with their movie titles as TSV for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.functions.formatting import sanitize_tsv_field
from reeltally.operators.joins import join_inner
from reeltally.plans.dimensions import current_movies
from reeltally.sources.files import publishing
from reeltally.sources.sinks import write_tsv
from reeltally.sources.text import scan_tsv

EXPORT_SCHEMA = "user_id bigint, movie_id bigint, rating double, title string"


def export_ratings(ratings: DataFrame, movies: DataFrame, output: str) -> None:
    """Publish one line per rating of a known movie. Tabs and line breaks in titles become spaces."""
    titles = current_movies(movies).select(
        "movie_id", sanitize_tsv_field("title").alias("title")
    )
    export_df = join_inner(ratings, titles, "movie_id").select(
        "user_id", "movie_id", "rating", "title"
    )
    with publishing(ratings.sparkSession, output) as staging_path:
        write_tsv(export_df, staging_path, mode="append")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as a typed DataFrame, treating empty fields as null."""
    return scan_tsv(spark, path, EXPORT_SCHEMA)
