"""Publish related tables atomically, so readers see all of them or none."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reeltally.session import run_concurrently
from reeltally.sources.files import list_child_names, publishing

_PREFIX = "version="


def publish_tables(path: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write each table as Parquet under its name in a new directory, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    with publishing(spark, path) as staging_dir:
        writes = (
            partial(df.write.parquet, f"{staging_dir}/{name}")
            for name, df in tables.items()
        )
        run_concurrently(spark, *writes)
    return {
        name: spark.read.schema(df.schema).parquet(f"{path}/{name}")
        for name, df in tables.items()
    }


@dataclass(frozen=True)
class VersionedFolder:
    """A directory of numbered versions of a job's tables. Supports one writer at a time.

    Published versions are immutable and never deleted, so updates do not affect active readers,
    and an interrupted job leaves the previous version current.
    """

    spark: SparkSession
    root: str

    def versions(self) -> list[int]:
        """Return the published version numbers, oldest first."""
        names = list_child_names(self.spark, self.root)
        return [
            int(name.removeprefix(_PREFIX))
            for name in names
            if name.startswith(_PREFIX)
        ]

    def path(self, version: int) -> str:
        """Return the directory of the given version."""
        return f"{self.root}/{_PREFIX}{version:010d}"

    def next_path(self) -> str:
        """Return the directory of the next version to publish."""
        return self.path(max(self.versions(), default=-1) + 1)

    def publish(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Publish the tables as the next version and read them back."""
        return publish_tables(self.next_path(), **tables)

    def read_latest(self, name: str) -> DataFrame:
        """Read a table from the latest version."""
        return self._read(name, self.versions()[-1:])

    def read_all(self, name: str) -> DataFrame:
        """Read the union of all versions of a table."""
        return self._read(name, self.versions())

    def _read(self, name: str, versions: list[int]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return self.spark.read.parquet(
            *(f"{self.path(version)}/{name}" for version in versions)
        )
