"""An archive of all ratings, partitioned by rating month, with small-file compaction."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, map_from_arrays, pmod

from reeltally.functions.times import month_start, utc_date
from reeltally.ingest.totals import filter_by_load_months
from reeltally.sources.files import PartitionedFolder
from reeltally.sources.publish import VersionedFolder
from reeltally.sources.tables import SCHEMAS

TARGET_FILE_BYTES = 32 * 2**20

_UNDATED_PARTITION = "undated"
_FILE_LIST_SCHEMA = pa.schema({"path": "string", "size": "int64"})


class MonthlyArchive:
    """Parquet files partitioned by month, with a versioned manifest of the active files.

    Files are written first, then committed to the manifest together with their load batches, so a
    failure neither loses nor duplicates rows. Replaced files are deleted only if this instance
    wrote them. Older files are only dropped from the manifest.
    """

    def __init__(self, spark: SparkSession, store: str):
        self._spark, self._store = spark, store
        self._lists = VersionedFolder(spark, f"{store}/lists")
        self._written: list[PartitionedFolder] = []

    def append(self, ratings: DataFrame, months: Iterable[dt.date]) -> None:
        """Append ratings loaded in the given completed months, skipping months already added."""
        files, batches = self._listed()
        if new_months := sorted({month.replace(day=1) for month in months} - batches):
            df = filter_by_load_months(ratings, new_months).withColumn(
                "month", month_start(utc_date(col("ts")))
            )
            self._publish(
                files | self._write(_with_partition_column(df)),
                batches.union(new_months),
            )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact files under half the target size in each month that has more than one."""
        files, batches = self._listed()
        small_files = defaultdict(list)
        for path, size in files.items():
            if size < target_bytes / 2:
                small_files[_parse_partition_month(path)].append(path)
        small_files = {
            month: paths for month, paths in small_files.items() if len(paths) > 1
        }
        if not small_files:
            return
        bucket_counts = [
            math.ceil(sum(map(files.get, paths)) / target_bytes)
            for paths in small_files.values()
        ]
        n_buckets = map_from_arrays(lit(list(small_files)), lit(bucket_counts))[
            col("filed")
        ]
        replaced = {path for paths in small_files.values() for path in paths}
        df = self._read(replaced)
        bucket = pmod(F.hash(*df.columns), n_buckets)
        compacted = self._write(
            _with_partition_column(df).repartition(
                2 * sum(bucket_counts), "filed", bucket
            )
        )
        self._publish(
            {path: files[path] for path in files.keys() - replaced} | compacted, batches
        )
        for folder in self._written:
            folder.remove_files(replaced)

    def read(self, months: Iterable[dt.date | None] | None = None) -> DataFrame:
        """Read ratings with their ``month``, pruning partitions to ``months`` if given."""
        files, _ = self._listed()
        if months is None:
            return self._read(files)
        partitions = {
            str(month.replace(day=1)) if month else _UNDATED_PARTITION
            for month in months
        }
        return self._read(
            path for path in files if _parse_partition_month(path) in partitions
        )

    def _read(self, paths: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(f"{SCHEMAS['ratings']}, month date").parquet(
            *paths
        )

    def _write(self, df: DataFrame) -> dict[str, int]:
        folder = PartitionedFolder(self._spark, f"{self._store}/data")
        self._written.append(folder)
        df.write.partitionBy("filed").parquet(folder.path)
        return folder.file_sizes()

    def _listed(self) -> tuple[dict[str, int], set[dt.date]]:
        if not self._lists.versions():
            return {}, set()
        files, batches = (
            self._lists.read_latest(name).collect() for name in ("files", "batches")
        )
        return dict(files), {row.month for row in batches}

    def _publish(self, files: dict[str, int], batches: set[dt.date]) -> None:
        manifest = pa.table(
            [list(files), list(files.values())], schema=_FILE_LIST_SCHEMA
        )
        months = pa.table({"month": sorted(batches)})
        manifest, months = (
            self._spark.createDataFrame(t).coalesce(1) for t in (manifest, months)
        )
        self._lists.publish(files=manifest, batches=months)


def _with_partition_column(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "filed", coalesce(col("month").cast("string"), lit(_UNDATED_PARTITION))
    )


def _parse_partition_month(path: str) -> str:
    return path.split("/")[-2].removeprefix("filed=")
