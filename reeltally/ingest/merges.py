"""Merge raw exports into the stored users, movie catalog and latest ratings.

Each merge publishes a new version of its store, together with a ``quarantine`` table of
invalid lines. Merges are atomic (a failure leaves either the old or the new table), and
merging the same export again changes no values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from reeltally.ingest.layouts import (
    MOVIE_LAYOUT,
    RATING_LAYOUT,
    USER_LAYOUT,
    split_valid_invalid,
)
from reeltally.operators.joins import lookup
from reeltally.operators.screen import bloom_might_contain
from reeltally.operators.skew import input_bytes
from reeltally.plans.dimensions import current_movies, current_users
from reeltally.sources.files import exists
from reeltally.sources.publish import VersionedFolder
from reeltally.sources.scratch import materialize


def store_users(users: DataFrame, store: str) -> None:
    """Initialize a store with the latest record for each user."""
    VersionedFolder(users.sparkSession, store).publish(users=current_users(users))


def merge_users(lines: DataFrame, store: str) -> DataFrame:
    """Upsert the last valid line for each user into the store.

    Returns the merged table. Its ``action`` column is ``inserted``, ``updated``,
    ``unchanged`` (the line matched the stored record) or ``kept`` (no incoming line).
    """
    folder = VersionedFolder(lines.sparkSession, store)
    valid, invalid = split_valid_invalid(USER_LAYOUT.validate(lines), keep_order=True)
    stored = folder.read_latest("users").select(*USER_LAYOUT.names)
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "kept")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    merged = (
        _join_old_and_new(stored, current_users(valid), "user_id")
        .select(
            "user_id", coalesce("new", "old").alias("record"), action.alias("action")
        )
        .select("user_id", "record.*", "action")
    )
    return folder.publish(users=merged, quarantine=invalid)["users"]


def store_catalog(movies: DataFrame, store: str) -> None:
    """Initialize a store with the latest catalog record for each movie."""
    VersionedFolder(movies.sparkSession, store).publish(movies=current_movies(movies))


def diff_catalogs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` movies with their old and new values."""
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    value_cols = (
        col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in ("title", "genres")
    )
    diff = _join_old_and_new(old, new, "movie_id").filter(
        ~col("old").eqNullSafe(col("new"))
    )
    return diff.select("movie_id", change_type.alias("change"), *value_cols)


def apply_catalog_changes(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the changes from :func:`diff_catalogs` to a copy of the old catalog."""
    unchanged = lookup(catalog, changes, "movie_id", "left_anti", hot={})
    upserts = changes.filter(col("change") != "removed").select(
        "movie_id", col("new_title").alias("title"), col("new_genres").alias("genres")
    )
    return unchanged.unionByName(upserts)


def replace_catalog(lines: DataFrame, store: str) -> DataFrame:
    """Replace the stored catalog with a full export; publish and return the ``changes``."""
    folder = VersionedFolder(lines.sparkSession, store)
    valid, invalid = split_valid_invalid(MOVIE_LAYOUT.validate(lines), keep_order=True)
    stored = folder.read_latest("movies")
    changes = materialize(diff_catalogs(stored, current_movies(valid)), "changes")
    return folder.publish(
        movies=apply_catalog_changes(stored, changes),
        changes=changes,
        quarantine=invalid,
    )["changes"]


def store_latest_ratings(ratings: DataFrame, store: str) -> None:
    """Initialize a store with the latest rating for each user and movie."""
    valid = ratings.dropna(subset=["user_id", "movie_id", "rating"])
    latest = _get_latest_ratings(valid.withColumn("source", lit("stored")))
    VersionedFolder(ratings.sparkSession, store).publish(ratings=latest)


def merge_ratings(lines: DataFrame, store: str) -> DataFrame:
    """Upsert rating lines into the stored latest ratings and return the merged table.

    Keeps the row with the greatest ``ts`` (nulls lowest), breaking ties by highest rating, so late
    or duplicate lines never overwrite newer data. ``source`` is ``stored`` for rows from the
    initial load and ``new`` for rows from an export.

    Only the deduplicated export is written, as ``changes``. The snapshot is rewritten once the
    accumulated changes reach half its size, so the amortized cost is proportional to export size.
    """
    folder = VersionedFolder(lines.sparkSession, store)
    valid, invalid = split_valid_invalid(RATING_LAYOUT.validate(lines))
    incoming = materialize(
        _get_latest_ratings(valid.withColumn("source", lit("new"))), "export"
    )
    snapshot, changes = _read_snapshot_and_changes(folder)
    changes = changes.union(incoming) if changes else incoming
    if 2 * input_bytes(changes) >= input_bytes(snapshot):
        folder.publish(ratings=_apply_changes(snapshot, changes), quarantine=invalid)
    else:
        folder.publish(changes=incoming, quarantine=invalid)
    return latest_ratings(lines.sparkSession, store)


def latest_ratings(spark: SparkSession, store: str) -> DataFrame:
    """Read the current ratings from a store maintained by :func:`merge_ratings`."""
    snapshot, changes = _read_snapshot_and_changes(VersionedFolder(spark, store))
    return _apply_changes(snapshot, changes) if changes else snapshot


def _read_snapshot_and_changes(
    folder: VersionedFolder,
) -> tuple[DataFrame, DataFrame | None]:
    """Read the latest snapshot and any changes published after it."""
    read, change_paths = folder.spark.read.parquet, []
    for path in map(folder.path, reversed(folder.versions())):
        if exists(folder.spark, f"{path}/ratings"):
            return read(f"{path}/ratings"), (
                read(*change_paths) if change_paths else None
            )
        change_paths.append(f"{path}/changes")
    raise FileNotFoundError(f"nothing has been published in {folder.root}")


def _apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into a snapshot. Rows ruled out by the Bloom filter skip the shuffle."""
    may_match = bloom_might_contain(changes.select("user_id", "movie_id"))
    return snapshot.filter(~may_match).union(
        _get_latest_ratings(snapshot.filter(may_match).union(changes))
    )


def _get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie. Exact ties prefer ``stored`` over ``new``."""
    return (
        ratings.groupBy("user_id", "movie_id")
        .agg(F.max(struct("ts", "rating", "source")).alias("latest"))
        .select("user_id", "movie_id", "latest.rating", "latest.ts", "latest.source")
    )


def _join_old_and_new(old: DataFrame, new: DataFrame, join_key: str) -> DataFrame:
    """Full outer join two tables, packing non-key columns into ``old`` and ``new`` structs."""
    record = struct(*(name for name in old.columns if name != join_key))
    return old.select(join_key, record.alias("old")).join(
        new.select(join_key, record.alias("new")), join_key, "full"
    )
