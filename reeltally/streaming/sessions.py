"""Sessionization of each user's ratings by inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    floor,
    lit,
    try_divide,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from reeltally.functions.times import is_usable_time
from reeltally.streaming.job import StreamJob
from reeltally.streaming.tables import KeyedTable

_SCHEMA = (
    "user_id bigint, start_ts bigint, end_ts bigint, "
    "n_ratings bigint, n_scores bigint, total double"
)


class RatingSessions(StreamJob):
    """Groups ratings into sessions separated by more than ``gap`` seconds of inactivity.

    Ratings may arrive out of order, and a late rating may extend or merge sessions of any age.
    Spark's session windows cannot emit such updates, so each batch is merged with its users'
    stored sessions. Rows are pre-aggregated into buckets of ``gap`` seconds, since a user's rows
    in one bucket always share a session. This limits skew: the number of rows one user sends to
    a task is bounded by the time range.
    """

    def __init__(self, spark: SparkSession, store: str, gap: int = 1800):
        super().__init__(spark, store)
        self.gap = gap
        self.sessions = KeyedTable(
            spark, f"{store}/sessions", _SCHEMA, ["user_id", "start_ts"]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        valid_ratings = stream.filter(
            col("user_id").isNotNull() & is_usable_time(col("ts"))
        )
        events = valid_ratings.select("user_id", "ts", "rating")
        return {"sessions": events.writeStream.foreachBatch(self._apply)}

    def result(self) -> DataFrame:
        """Return all sessions with their start and end times, row count and mean rating."""
        mean = try_divide("total", "n_scores").alias("mean")
        return self.sessions.read().select(
            "user_id", "start_ts", "end_ts", "n_ratings", mean
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        buckets = batch_df.groupBy(
            "user_id", floor(col("ts") / self.gap).alias("slot")
        ).agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("n_ratings"),
            count("rating").alias("n_scores"),
            F.sum("rating").alias("total"),
        )
        existing = self.sessions.read(
            before=batch_id, wanted=batch_df.select("user_id")
        )
        intervals = buckets.unionByName(existing, allowMissingColumns=True)
        intervals = intervals.withColumn("is_new", col("slot").isNotNull())
        self.sessions.upsert(self._changes(intervals), batch_id)

    def _changes(self, intervals: DataFrame) -> DataFrame:
        """Return new or updated sessions, plus tombstones for stored sessions merged into them."""
        user_window = Window.partitionBy("user_id").orderBy("start_ts", "is_new")
        prev_max_end = F.max("end_ts").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = prev_max_end.isNull() | (
            col("start_ts") - prev_max_end > self.gap
        )
        is_superseded = ~col("is_new") & (col("start_ts") != col("session"))
        tombstone_flags = when(is_superseded, lit([False, True])).otherwise(
            lit([False])
        )
        session_key = when(col("removed"), col("start_ts")).otherwise(col("session"))
        return (
            intervals.withColumn("opening", when(is_session_start, col("start_ts")))
            .withColumn("session", F.max("opening").over(user_window))
            .withColumn("removed", explode(tombstone_flags))
            .groupBy("user_id", session_key.alias("start_ts"), "removed")
            .agg(
                F.max("end_ts").alias("end_ts"),
                *(
                    F.sum(name).alias(name)
                    for name in ("n_ratings", "n_scores", "total")
                ),
                bool_or("is_new").alias("changed"),
            )
            .filter(col("changed") | col("removed"))
        )
