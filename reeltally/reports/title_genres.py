"""Report of the distinct genres for a set of titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.ingest.layouts import Field, Layout, split_valid_invalid
from reeltally.operators.aggregates import string_agg_distinct
from reeltally.operators.filters import filter_contained_in
from reeltally.operators.reshape import explode_tags
from reeltally.reports.output import publish_report
from reeltally.sources.files import raise_if_exists
from reeltally.sources.sinks import write_tsv
from reeltally.sources.text import Paths, read_lines

_MOVIE_LAYOUT = Layout((Field(), Field("title"), Field("genres")))


def genres_of_titles(movies: DataFrame, titles: str) -> DataFrame:
    """Return one row of sorted distinct ``genres`` for movies whose title occurs in ``titles``.

    Matching is by substring, so any delimiter works and a title contained in a longer one also
    matches. The result is empty if the matching records have no genres.
    """
    tags = explode_tags(filter_contained_in(movies, "title", titles), "genres", "genre")
    return string_agg_distinct(tags, "genre", alias="genres")


def publish(spark: SparkSession, movies: Paths, output: str, titles: str) -> DataFrame:
    """Publish the genres as one comma-separated line, or an empty report if there are none."""
    raise_if_exists(spark, output)
    valid_movies, rejected = split_valid_invalid(
        _MOVIE_LAYOUT.validate(read_lines(spark, movies))
    )
    return publish_report(
        output, lambda: genres_of_titles(valid_movies, titles), _write, rejected
    )


def _write(rows: DataFrame, folder: str) -> None:
    write_tsv(rows, folder, mode="append")
