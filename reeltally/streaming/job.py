"""Base class, file sources and default configuration for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from contextlib import ExitStack
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.streaming import DataStreamWriter

from reeltally.session import settings
from reeltally.sources.tables import SCHEMAS

# Default configuration for streaming jobs. Values set on the session take precedence.
STATE_DEFAULTS = {
    # State grows with the number of users and movies, so keep it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No output waits for a watermark, so evicting expired windows can wait for the next input.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# By default Spark skips a new file that is a week older than the newest one it has seen.
_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "3650000d"}

# A query copies the session config on start, so config overrides must be serialized across jobs.
_START_LOCK = Lock()


def table_stream(
    spark: SparkSession, source_dir: str, table: str, **options: object
) -> DataFrame:
    """Stream the Parquet files under a directory using the table's declared schema."""
    reader = spark.readStream.options(**_SOURCE_OPTIONS | options)
    return reader.schema(SCHEMAS[table]).parquet(source_dir)


def line_stream(spark: SparkSession, source_dir: str, **options: object) -> DataFrame:
    """Stream the text files under a directory as rows of ``file_path`` and ``line``."""
    lines = spark.readStream.options(**_SOURCE_OPTIONS | options).text(source_dir)
    return lines.select("_metadata.file_path", make_valid_utf8("value").alias("line"))


class StreamJob(ABC):
    """Base class for jobs that keep their tables and checkpoints under ``store`` on shared storage.

    Restarting with the same store resumes the job without losing or duplicating input.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def run(
        self, stream: DataFrame, every: str | None = None, partitions: int | None = None
    ) -> None:
        """Process all input that has arrived since the last run, then stop.

        If ``every`` is a trigger interval such as ``"1 minute"``, keep running instead. The first
        run fixes the number of state ``partitions``, which defaults to the session's shuffle
        partition count. If one of the job's queries fails, the others are stopped too.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        conf = {
            name: self.spark.conf.get(name, value)
            for name, value in STATE_DEFAULTS.items()
        }
        if partitions:
            conf["spark.sql.shuffle.partitions"] = str(partitions)

        with ExitStack() as stack:
            queries = []
            for name, writer in self.writers(stream).items():
                writer.option("checkpointLocation", f"{self.store}/checkpoints/{name}")
                with _START_LOCK, settings(self.spark, conf):
                    queries.append(writer.trigger(**trigger).start())
                stack.callback(queries[-1].stop)
            while queries:
                queries = [query for query in queries if not query.awaitTermination(1)]
