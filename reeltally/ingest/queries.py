"""Ingest jobs that read tables from a data directory and write to scratch storage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.ingest import encoded, export, layouts, loads, merges, routing, totals
from reeltally.ingest.monthly_archive import MonthlyArchive
from reeltally.sources.archive import unpack_tables, with_archived_paths
from reeltally.sources.scratch import scratch_folder, scratch_output
from reeltally.sources.tables import read_table, read_tables


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load non-empty raw user lines; return each line's validation result and values if valid."""
    lines = read_table(spark, data_dir, "user_lines")
    return loads.load_lines(lines, layouts.USER_LAYOUT, scratch_folder(spark, "users"))


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load non-empty raw movie lines; return each line's validation result and values if valid."""
    lines = read_table(spark, data_dir, "movie_lines")
    return loads.load_lines(
        lines, layouts.MOVIE_LAYOUT, scratch_folder(spark, "movies")
    )


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load non-empty raw rating lines; return each line's validation result and values if valid."""
    lines = read_table(spark, data_dir, "rating_lines")
    return loads.load_lines(
        lines, layouts.RATING_LAYOUT, scratch_folder(spark, "ratings")
    )


def load_encoded_movie_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load movies from archived catalog files with mixed encodings."""
    files = read_table(spark, data_dir, "movie_files")
    return encoded.load_encoded_movies(files, scratch_output(spark, "decoded"))


def scan_tokenized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse user lines leniently, flagging those where strict parsing differs."""
    return layouts.parse_users_lenient(read_table(spark, data_dir, "user_lines"))


def scan_routed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route all export files by name and return line counts per file and route."""
    table_names = ("user_lines", "movie_lines", "rating_lines")
    folders = unpack_tables(
        spark, data_dir, per_file=True, **dict.fromkeys(table_names)
    )
    part_counts = routing.route_files(spark, folders, scratch_output(spark, "routed"))
    archived = reduce(DataFrame.unionByName, read_tables(spark, data_dir, *table_names))
    return (
        with_archived_paths(part_counts, archived)
        .groupBy("file_path", "route")
        .agg(F.sum("n_lines").alias("n_lines"), F.sum("n_empty").alias("n_empty"))
    )


def export_ratings_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ratings with their movie titles as TSV and read the export back."""
    output = scratch_output(spark, "export")
    export.export_ratings(*read_tables(spark, data_dir, "ratings", "movies"), output)
    return export.read_export(spark, output)


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the users, upsert the export and return every user with its merge action."""
    store = scratch_folder(spark, "users")
    merges.store_users(read_table(spark, data_dir, "users"), store)
    return merges.merge_users(read_table(spark, data_dir, "user_lines"), store)


def movie_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the catalog, replace it with the export and return added, removed or changed movies."""
    store = scratch_folder(spark, "catalog")
    merges.store_catalog(read_table(spark, data_dir, "movies"), store)
    return merges.replace_catalog(read_table(spark, data_dir, "movie_lines"), store)


def merge_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest ratings, upsert the export and return the merged table."""
    store = scratch_folder(spark, "latest-ratings")
    merges.store_latest_ratings(read_table(spark, data_dir, "ratings"), store)
    return merges.merge_ratings(read_table(spark, data_dir, "rating_lines"), store)


def refresh_movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill totals per movie and gender, add the latest month and return the result."""
    ratings, users = read_tables(spark, data_dir, "ratings", "users")
    store = scratch_folder(spark, "totals")
    months = totals.list_load_months(ratings)
    totals.refresh_totals(ratings, users, months[:-1], store)
    return totals.refresh_totals(ratings, users, months, store)


def compact_rating_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the monthly archive, append the latest month, compact and return all ratings."""
    ratings = read_table(spark, data_dir, "ratings")
    archive = MonthlyArchive(spark, scratch_folder(spark, "archive"))
    months = totals.list_load_months(ratings)
    archive.append(ratings, months[:-1])
    archive.append(ratings, months)
    archive.compact()
    return archive.read()
