"""File and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Container, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def raise_if_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path exists. Jobs never overwrite existing output."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, which resolves the same way on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted non-hidden entry names, or an empty list if it is missing."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern."""
    fs, hadoop_path = _locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_hidden_paths(spark: SparkSession, root: str) -> list[str]:
    """Recursively list directories and non-empty files that readers skip (``_``/``.`` prefix)."""
    fs, _ = _locate(spark, root)
    statuses, pattern = [], root.rstrip("/")
    while len(fs.globStatus(_locate(spark, f"{pattern}/*")[1]) or []):
        statuses += fs.globStatus(_locate(spark, f"{pattern}/[_.]*")[1]) or []
        pattern += "/[^_.]*"
    return sorted(
        s.getPath().toString() for s in statuses if s.isDirectory() or s.getLen()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not make {path}")


class TemporaryFolder:
    """A temporary directory under ``parent``, deleted on application exit at the latest."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        make_folder(spark, self.path)
        self._system, self._location = _locate(spark, self.path)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._location, True)


class PartitionedFolder:
    """A unique path under ``parent`` for a table partitioned by one column, with file cleanup."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/{uuid.uuid4().hex}"
        self._system, self._pattern = _locate(spark, f"{self.path}/*/part-*")

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each part file, keyed by path."""
        return {
            status.getPath().toString(): status.getLen() for status in self._files()
        }

    def remove_files(self, paths: Container[str]) -> None:
        """Delete the given part files, ignoring paths outside this directory."""
        for status in self._files():
            if status.getPath().toString() in paths:
                self._system.delete(status.getPath(), False)

    def _files(self):
        return self._system.globStatus(self._pattern) or []


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target exists."""
    fs, target_path = _locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    if not fs.rename(_locate(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an empty, hidden staging directory and rename it to ``path`` on success.

    The single rename means readers never see partial output. On failure the staging directory is
    deleted; if the process is killed, it stays hidden and is never read.
    """
    raise_if_exists(spark, path)
    fs, hadoop_path = _locate(spark, path)
    parent = fs.makeQualified(hadoop_path).getParent().toString()
    staging_dir = f"{parent}/_draft-{uuid.uuid4().hex}"
    make_folder(spark, staging_dir)
    try:
        yield staging_dir
        move(spark, staging_dir, path)
    except Exception:
        fs.delete(_locate(spark, staging_dir)[1], True)
        raise


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
