"""Scratch space on shared storage, so intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reeltally.session import settings
from reeltally.sources.files import TemporaryFolder
from reeltally.sources.tables import store_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Delete shuffle files once the result is written instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory under ``spark.checkpoint.dir``, deleted on application exit."""
    return TemporaryFolder(spark, _scratch_root(spark), label).path


def scratch_output(spark: SparkSession, label: str) -> str:
    """Return an unused scratch path for a job that creates its own output directory."""
    return f"{scratch_folder(spark, label)}/output"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and gives the planner accurate size statistics for later joins.
    """
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return store_table(df, scratch_output(df.sparkSession, label))


@contextmanager
def materialized(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, as a context manager that deletes the scratch table on exit."""
    spark = df.sparkSession
    temp_dir = TemporaryFolder(spark, _scratch_root(spark), label)
    try:
        with settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            materialized_df = store_table(df, f"{temp_dir.path}/output")
        yield materialized_df
    finally:
        temp_dir.remove()


def materialize_sequentially(parts: list[DataFrame], label: str) -> DataFrame:
    """Append each DataFrame to one scratch table, cleaning up shuffle files between writes."""
    spark = parts[0].sparkSession
    path = scratch_output(spark, label)
    with settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        for df in parts:
            df.write.parquet(path, "append")
    return spark.read.schema(parts[0].schema).parquet(path)


def materialize_bucketed(
    parts: list[DataFrame], key: str, buckets: int, label: str
) -> DataFrame:
    """Like :func:`materialize_sequentially`, but bucketed to avoid later shuffles on ``key``."""
    spark = parts[0].sparkSession
    path = scratch_output(spark, label)
    name = f"scratch_{uuid.uuid4().hex}"
    try:
        with settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            for df in parts:
                df.write.bucketBy(buckets, key).saveAsTable(
                    name, "parquet", "append", path=path
                )
        return spark.table(name)
    finally:
        # Bucketing requires a catalog table. It is external, so dropping it keeps the files.
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class RollingScratch:
    """Scratch space for iterative jobs where each step reads only the previous step's output."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._label = spark, label
        self._folders: list[TemporaryFolder] = []

    def next_folder(self) -> str:
        """Create an empty directory, deleting all earlier ones except the most recent."""
        while len(self._folders) > 1:
            self._folders.pop(0).remove()
        self._folders.append(
            TemporaryFolder(self._spark, _scratch_root(self._spark), self._label)
        )
        return self._folders[-1].path

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to the next scratch directory and read it back."""
        return store_table(df, f"{self.next_folder()}/output")


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )
