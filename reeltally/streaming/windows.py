"""Sliding-window rating aggregates per genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    datediff,
    explode,
    lit,
    timestamp_seconds,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from reeltally.functions.times import SECONDS_PER_DAY, utc_date
from reeltally.operators.joins import lookup
from reeltally.plans.dimensions import movie_genres
from reeltally.sources.scratch import materialize
from reeltally.sources.tables import SCHEMAS
from reeltally.streaming.job import StreamJob
from reeltally.streaming.tables import AppendTable, KeyedTable


class GenreWindows(StreamJob):
    """Maintains rating count and mean per genre over ``length``-day windows sliding by one UTC day.

    Ratings must arrive in ``load_date`` order. A row is on time if it was loaded 0 to ``max_delay``
    days after its event date; all other rows are routed to the ``untimely`` table. This check
    depends only on the row, so batch boundaries cannot change the result. The watermark delay is
    one day longer, so it only closes windows that can no longer receive on-time rows.
    Past ratings passed as ``history`` identify hot movie keys; without them, all are treated as hot.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        movies: DataFrame,
        length: int = 7,
        max_delay: int = 7,
        history: DataFrame | None = None,
    ):
        super().__init__(spark, store)
        self.genres = materialize(movie_genres(movies), "genres")
        self.history = history
        self.length = length
        self.max_delay = max_delay
        schema = "genre string, window_start date, n_ratings bigint, mean double"
        self.windows = KeyedTable(
            spark, f"{store}/windows", schema, ["genre", "window_start"]
        )
        self.untimely = AppendTable(spark, f"{store}/untimely", SCHEMAS["ratings"])

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        delay_days = datediff("load_date", utc_date(col("ts")))
        is_on_time = coalesce(delay_days.between(0, self.max_delay), lit(False))
        valid_ratings = stream.filter(is_on_time & col("rating").isNotNull()).select(
            "movie_id", "rating", timestamp_seconds("ts").alias("time")
        )
        start_epoch_day = (unix_seconds("window.start") / SECONDS_PER_DAY).cast("int")
        windows = (
            lookup(valid_ratings, self.genres, "movie_id", like=self.history)
            .select(explode("genres").alias("genre"), "rating", "time")
            .withWatermark("time", f"{self.max_delay + 1} days")
            .groupBy("genre", window("time", f"{self.length} days", "1 day"))
            .agg(count("*").alias("n_ratings"), avg("rating").alias("mean"))
            .withColumn("window_start", date_from_unix_date(start_epoch_day))
        )
        return {
            "windows": windows.writeStream.outputMode("update").foreachBatch(
                self.windows.upsert
            ),
            "untimely": stream.filter(~is_on_time).writeStream.foreachBatch(
                self.untimely.append
            ),
        }

    def result(self) -> DataFrame:
        """Return all windows with ratings so far, including those still open."""
        return self.windows.read()
