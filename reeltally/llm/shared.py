"""Broadcast wrapper for large task arguments that are reused across jobs."""

from __future__ import annotations

import zlib

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class BroadcastValue:
    """A wrapper that broadcasts a value once and unpickles to that value inside tasks.

    Without it, every use of the task function leaves a copy on each machine's disk. A worker
    deserializes the value once and shares it across tasks, so they must not mutate it.
    """

    def __init__(self, spark: SparkSession, value: object):
        self._sent = spark.sparkContext.broadcast(
            zlib.compress(cloudpickle.dumps(value), 1)
        )

    def __reduce__(self) -> tuple:
        return _unwrap_broadcast, (self._sent,)


def _unwrap_broadcast(sent: Broadcast) -> object:
    # Workers reuse the broadcast object across tasks, so cache the deserialized value on it.
    if not hasattr(sent, "unpacked"):
        sent.unpacked = cloudpickle.loads(zlib.decompress(sent.value))
    return sent.unpacked
