"""Streaming means over the latest record per key, with retraction of superseded records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, inline, lit, struct, try_divide
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reeltally.sources.scratch import materialized
from reeltally.streaming.job import StreamJob
from reeltally.streaming.tables import KeyedTable


class _CurrentMeans(StreamJob):
    """Maintains the max ``record`` per ``key`` and those records' mean ``value`` per ``group``.

    Records are compared field by field, nulls first, so rows may arrive in any order. Each group
    stores an integer count per value, which a batch increments for new records and decrements for
    those they supersede. A retracted value therefore leaves no rounding error in the mean.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        key: str,
        record: str,
        group: str,
        value: str,
    ):
        super().__init__(spark, store)
        self.keys, self.fields, (self.group,), (self.value,) = (
            StructType.fromDDL(ddl).names for ddl in (key, record, group, value)
        )
        records_schema = f"{key}, record struct<{record}>, replaced struct<{record}>"
        self.records = KeyedTable(spark, f"{store}/records", records_schema, self.keys)
        counts_schema = f"{group}, {value}, n bigint"
        self.counts = KeyedTable(
            spark, f"{store}/counts", counts_schema, [self.group, self.value]
        )
        means_schema = f"{group}, n bigint, mean double"
        self.means = KeyedTable(spark, f"{store}/means", means_schema, [self.group])

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        valid_df = stream.dropna(subset=self.keys).select(*self.keys, *self.fields)
        return {"means": valid_df.writeStream.foreachBatch(self._apply)}

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates = batch_df.groupBy(self.keys).agg(
            F.max(struct(*self.fields)).alias("record")
        )
        existing_df = self.records.read(
            before=batch_id, wanted=batch_df.select(self.keys)
        )
        record = col("record")
        replaced = col("replaced")
        updates_df = candidates.join(
            existing_df.select(*self.keys, record.alias("replaced")), self.keys, "left"
        ).filter(replaced.isNull() | (record > replaced))
        updates_df = self.records.upsert(updates_df, batch_id)

        delta_pair = array(self._share("record", 1), self._share("replaced", -1))
        deltas = updates_df.select(inline(delta_pair)).dropna(
            subset=[self.group, self.value]
        )
        previous_counts = self.counts.read(
            before=batch_id, wanted=deltas.select(self.group)
        )
        counts = (
            deltas.withColumn("moved", lit(True))
            .unionByName(previous_counts, allowMissingColumns=True)
            .groupBy(self.group, self.value)
            .agg(F.sum("n").alias("n"), bool_or("moved").alias("moved"))
        )
        # Both tables derive from these counts, so materialize them to avoid recomputation.
        with materialized(counts, "counts") as materialized_counts:
            self._publish(materialized_counts, batch_id)

    def _publish(self, counts: DataFrame, batch_id: int) -> None:
        """Upsert the updated counts and the means of the affected groups."""
        weighted_sum = F.sum(col("n") * col(self.value).cast("double"))
        means = counts.groupBy(self.group).agg(
            try_divide(weighted_sum, F.sum("n")).alias("mean"),
            F.sum("n").alias("n"),
            bool_or("moved").alias("moved"),
        )
        for table, df in ((self.counts, counts), (self.means, means)):
            table.upsert(
                df.filter("moved").withColumn("removed", col("n") == 0), batch_id
            )

    def _share(self, record_col: str, sign: int) -> Column:
        """Build a signed count delta for the group and value of the record in ``record_col``."""
        names = (self.group, self.value)
        columns = (
            name if name in self.keys else f"{record_col}.{name}" for name in names
        )
        return struct(*columns, lit(sign).cast("bigint").alias("n"))


class MovieMeans(_CurrentMeans):
    """Mean rating per movie over each user's latest rating, using the highest on timestamp ties."""

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(
            spark,
            store,
            key="user_id bigint, movie_id bigint",
            record="ts bigint, rating double",
            group="movie_id bigint",
            value="rating double",
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return super().writers(stream.filter(col("rating").isNotNull()))

    def result(self) -> DataFrame:
        """Return the number of distinct raters and the mean rating for each movie."""
        return self.means.read().select("movie_id", col("n").alias("n_voters"), "mean")


class ZipAges(_CurrentMeans):
    """Mean age per zip code over each user's latest record. Users count only in their last zip."""

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(
            spark,
            store,
            key="user_id bigint",
            record="line_no bigint, zip string, age int",
            group="zip string",
            value="age int",
        )

    def result(self) -> DataFrame:
        """Return the user count and mean age for each zip code with at least one user."""
        return (
            self.means.read()
            .select("zip", "n", "mean")
            .toDF("zip", "n_users", "avg_age")
        )
