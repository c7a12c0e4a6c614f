"""Streaming job that tracks the movies whose mean rating falls within a band."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from reeltally.operators.aggregates import sum_count_avg
from reeltally.operators.joins import lookup
from reeltally.plans.dimensions import Band
from reeltally.sources.scratch import materialize
from reeltally.streaming.job import StreamJob
from reeltally.streaming.tables import KeyedTable


class RatingBand(StreamJob):
    """Upserts movies whose mean rating is within the band and deletes those that fall outside it.

    Ratings may arrive in any order. The state store holds one sum and count per movie, and only
    movies updated in a micro-batch are joined to the catalog. Past ratings, if passed as
    ``history``, identify hot user keys; otherwise every user key is treated as skewed.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        users: DataFrame,
        movies: DataFrame,
        band: Band = Band(),
        history: DataFrame | None = None,
    ):
        super().__init__(spark, store)
        self.users = materialize(
            band.audience(users).select("user_id").distinct(), "audience"
        )
        self.catalog = materialize(band.catalog(movies), "catalog")
        self.band = band
        self.history = history
        schema = "movie_id bigint, title string, genres string, n_ratings bigint, mean double"
        self.listed = KeyedTable(spark, f"{store}/listed", schema, ["movie_id"])

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        valid_df = stream.dropna(subset=["user_id", "movie_id", "rating"])
        audience_ratings = lookup(
            valid_df, self.users, "user_id", "left_semi", like=self.history
        )
        means = sum_count_avg(audience_ratings, ["movie_id"], "rating", "n_ratings")
        return {
            "means": means.writeStream.outputMode("update").foreachBatch(self._apply)
        }

    def result(self) -> DataFrame:
        """Return the movies currently within the band."""
        return self.listed.read()

    def _apply(self, updates_df: DataFrame, batch_id: int) -> None:
        movies = updates_df.join(self.catalog, "movie_id")
        self.listed.upsert(
            movies.withColumn("removed", ~self.band.holds(col("mean"))), batch_id
        )
