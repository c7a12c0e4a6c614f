"""Streaming jobs for active-user notifications and a monthly leaderboard of top raters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from reeltally.functions.times import is_usable_time, month_start, utc_date
from reeltally.ingest.layouts import OK, Field, Layout
from reeltally.operators.aggregates import count_by
from reeltally.operators.ranking import top_k_with_ties
from reeltally.reports.active_users import DEFAULT_THRESHOLD
from reeltally.streaming.job import StreamJob
from reeltally.streaming.tables import AppendTable, KeyedTable

BAD_TIME = "bad_time"

_TIMED_LINE = Layout(
    (Field("user_id", "bigint"), Field(), Field(), Field("ts", "bigint"))
)


class ActiveUsers(StreamJob):
    """Counts ratings per user and appends to ``notices`` when a user first exceeds the threshold.

    Ratings must arrive in ``load_date`` order; a micro-batch may span any number of days.
    """

    def __init__(
        self, spark: SparkSession, store: str, threshold: int = DEFAULT_THRESHOLD
    ):
        super().__init__(spark, store)
        self.threshold = threshold
        schema = (
            "user_id bigint, n_ratings bigint, crossed_on date, just_crossed boolean"
        )
        self.counts = KeyedTable(spark, f"{store}/counts", schema, ["user_id"])
        self.notices = AppendTable(
            spark, f"{store}/notices", "user_id bigint, crossed_on date"
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        valid_df = stream.filter(col("user_id").isNotNull()).select(
            "user_id", "load_date"
        )
        return {"counts": valid_df.writeStream.foreachBatch(self._apply)}

    def result(self) -> DataFrame:
        """Return users above the threshold, with their counts and the date they exceeded it."""
        return (
            self.counts.read()
            .filter(col("crossed_on").isNotNull())
            .drop("just_crossed")
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_counts = self.counts.read(
            before=batch_id, wanted=batch_df.select("user_id")
        )
        user_window = Window.partitionBy("user_id").orderBy("load_date")
        crossing_date = F.min(when(col("so_far") > self.threshold, col("load_date")))
        counts = (
            count_by(batch_df, ["user_id", "load_date"])
            .join(previous_counts, "user_id", "left")
            .withColumn(
                "so_far", zeroifnull("n_ratings") + F.sum("n").over(user_window)
            )
            .groupBy("user_id")
            .agg(
                F.max("so_far").alias("n_ratings"),
                coalesce(F.min("crossed_on"), crossing_date).alias("crossed_on"),
                (F.min("crossed_on").isNull() & crossing_date.isNotNull()).alias(
                    "just_crossed"
                ),
            )
        )
        self.notices.append(
            self.counts.upsert(counts, batch_id).filter("just_crossed"), batch_id
        )


class MonthlyTopRaters(StreamJob):
    """Maintains each month's top ``k`` raters, including ties, from unordered raw rating lines.

    Lines with an invalid user ID or timestamp are quarantined in ``rejected``.
    """

    def __init__(self, spark: SparkSession, store: str, k: int = 10):
        super().__init__(spark, store)
        self.k = k
        counts_schema = "month date, user_id bigint, n_ratings bigint"
        self.updates = AppendTable(spark, f"{store}/updates", counts_schema)
        self.boards = AppendTable(
            spark, f"{store}/boards", f"{counts_schema}, rank bigint"
        )
        self.rejected = AppendTable(
            spark, f"{store}/rejected", "file_path string, line string, status string"
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        ts, status = col("ts"), col("status")
        final_status = when((status == OK) & ~is_usable_time(ts), BAD_TIME).otherwise(
            status
        )
        parsed = _TIMED_LINE.validate(stream).withColumn("status", final_status)
        valid_df = parsed.filter(status == OK).withColumn(
            "month", month_start(utc_date(ts))
        )
        counts = count_by(valid_df, ["month", "user_id"], "n_ratings")
        return {
            "counts": counts.writeStream.outputMode("update").foreachBatch(self._apply),
            "rejected": parsed.filter(status != OK).writeStream.foreachBatch(
                self.rejected.append
            ),
        }

    def result(self) -> DataFrame:
        """Return the latest leaderboard."""
        return self.boards.read(self.boards.batches()[-1:])

    def _apply(self, updates_df: DataFrame, batch_id: int) -> None:
        # Counts never decrease, so only users on the last leaderboard or in this batch can rank.
        leaderboard = self.boards.read(self.boards.batches(before=batch_id)[-1:]).drop(
            "rank"
        )
        candidates = (
            self.updates.append(updates_df, batch_id)
            .unionByName(leaderboard)
            .groupBy("month", "user_id")
            .agg(F.max("n_ratings").alias("n_ratings"))
        )
        self.boards.append(
            top_k_with_ties(candidates, "n_ratings", self.k, ["month"]), batch_id
        )
