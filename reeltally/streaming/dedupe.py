"""Streaming deduplication of ratings from a source that duplicates and redelivers records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from reeltally.functions.times import month_index, utc_date
from reeltally.plans.quality import RECORD_COLUMNS
from reeltally.sources.tables import RATING_FIELDS
from reeltally.streaming.job import StreamJob
from reeltally.streaming.tables import AppendTable


class UniqueRatings(StreamJob):
    """Appends each distinct record to a table once, with its earliest load date.

    Ratings must arrive in ``load_date`` order. Duplicates can arrive arbitrarily late, so a
    watermark cannot bound Spark's built-in deduplication state. Instead, each batch is anti-joined
    against the output table. The table is partitioned by the month of ``ts``, which duplicates
    share, so a batch reads only the partitions for the months it contains.
    """

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        schema = f"{RATING_FIELDS}, first_load_date date, month int"
        self.records = AppendTable(
            spark, f"{store}/records", schema, partition_by=["month"]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        ratings = stream.withColumn(
            "month", zeroifnull(month_index(utc_date(col("ts"))))
        )
        return {"records": ratings.writeStream.foreachBatch(self._apply)}

    def result(self) -> DataFrame:
        """Return all distinct records processed so far."""
        return self.records.read().drop("month")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        months = [row.month for row in batch_df.select("month").distinct().collect()]
        existing = self.records.read(self.records.batches(before=batch_id))
        existing = existing.filter(col("month").isin(months))
        incoming = batch_df.groupBy(*RECORD_COLUMNS, "month").agg(
            F.min("load_date").alias("first_load_date")
        )
        join_condition = [
            incoming[name].eqNullSafe(existing[name]) for name in RECORD_COLUMNS
        ]
        new_records = incoming.join(existing, join_condition, "left_anti")
        self.records.append(new_records.hint("rebalance", "month"), batch_id)
