"""Incrementally load raw lines into a typed table and a quarantine, each file exactly once.

Each load publishes one version of its store with the valid ``rows``, the ``quarantine`` and a
manifest of source ``files``. After an interruption, a file is therefore both loaded and recorded,
or neither. Files are identified by path and assumed to be immutable. Read the full table with
``VersionedFolder(spark, store_path).read_all("rows")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from reeltally.ingest.layouts import OK, Layout
from reeltally.operators.aggregates import count_by
from reeltally.operators.joins import lookup
from reeltally.sources.files import publishing
from reeltally.sources.publish import VersionedFolder
from reeltally.sources.tables import store_apart
from reeltally.sources.text import Paths, list_files, read_lines


def load_files(
    spark: SparkSession,
    paths: Paths,
    layout: Layout,
    store_path: str,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Load text files with :func:`load_lines`. Files older than every new file are never opened."""
    new_files = _exclude_loaded_files(
        list_files(spark, paths), VersionedFolder(spark, store_path)
    )
    modified_since = new_files.agg(
        coalesce(F.min("modified"), lit(2**63 - 1))
    ).first()[0]
    return load_lines(
        read_lines(spark, paths, encoding, modified_since), layout, store_path
    )


def load_lines(lines: DataFrame, layout: Layout, store_path: str) -> DataFrame:
    """Load the lines of files that are not yet in the store, in a single pass.

    Returns the ``status`` of each new non-empty line, with its parsed values if it is valid.
    """
    spark = lines.sparkSession
    folder = VersionedFolder(spark, store_path)
    is_valid = col("status") == OK
    validated = layout.validate(_exclude_loaded_files(lines, folder))
    validated = validated.withColumn("line", when(~is_valid, col("line")))

    version_path = folder.next_path()
    with publishing(spark, version_path) as staging_path:
        valid_df, quarantine_df = store_apart(
            validated, is_valid, staging_path, ("rows", "quarantine")
        )
        count_by(valid_df.union(quarantine_df), ["file_path"], "n_lines").write.parquet(
            f"{staging_path}/files"
        )
    published_df = spark.read.schema(validated.schema).parquet(
        f"{version_path}/rows", f"{version_path}/quarantine"
    )
    return published_df.select("line_no", "status", *layout.names)


def _exclude_loaded_files(df: DataFrame, folder: VersionedFolder) -> DataFrame:
    if not folder.versions():
        return df
    return lookup(df, folder.read_all("files"), "file_path", "left_anti").select(
        df.columns
    )
