"""Backfill a new store by replaying historical data through a streaming job."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile, pmod, unix_date

from reeltally.operators.aggregates import count_by
from reeltally.operators.skew import partition_count
from reeltally.sources.archive import dump_lines
from reeltally.sources.files import list_child_names, make_folder, move
from reeltally.sources.scratch import scratch_folder
from reeltally.streaming.job import StreamJob, line_stream, table_stream

DEFAULT_BATCHES = 3


def backfill_ratings(
    job: StreamJob, ratings: DataFrame, batches: int = DEFAULT_BATCHES
) -> None:
    """Replay ratings in ``load_date`` order, in similarly sized batches of whole days."""
    day = unix_date("load_date")
    quantiles = [(i + 1) / batches for i in range(batches)]
    cutoffs_expr = percentile(day, quantiles, col("n"))
    cutoff_days = count_by(ratings, ["load_date"]).agg(cutoffs_expr).first()[0]
    batch_col = sum(
        ((day > cutoff).cast("int") for cutoff in cutoff_days or []), lit(0)
    )
    _replay_batches(job, "ratings", ratings, batch_col)


def backfill_users(
    job: StreamJob, users: DataFrame, batches: int = DEFAULT_BATCHES
) -> None:
    """Replay user records in similarly sized, hash-partitioned batches, in no particular order."""
    _replay_batches(job, "users", users, pmod(F.hash("line_no"), batches))


def backfill_lines(
    job: StreamJob, lines: DataFrame, batches: int = DEFAULT_BATCHES
) -> None:
    """Replay an archived export as text files, a few per micro-batch."""
    input_dir = dump_lines(lines, shares=batches)
    files_per_batch = max(
        1, math.ceil(len(list_child_names(job.spark, input_dir)) / batches)
    )
    stream = line_stream(job.spark, input_dir, maxFilesPerTrigger=files_per_batch)
    job.run(stream, partitions=partition_count(lines))


def _replay_batches(
    job: StreamJob, table_name: str, df: DataFrame, batch_col: Column
) -> None:
    """Move staged batches into the input directory one at a time, resuming the job for each."""
    spark = job.spark
    root = scratch_folder(spark, "backfill")
    staging_dir = f"{root}/waiting"
    input_dir = f"{root}/inbox"
    df.withColumn("batch", batch_col).write.partitionBy("batch").parquet(staging_dir)
    make_folder(spark, input_dir)
    for name in sorted(
        list_child_names(spark, staging_dir), key=lambda x: int(x.partition("=")[2])
    ):
        move(spark, f"{staging_dir}/{name}", f"{input_dir}/{name}")
        job.run(
            table_stream(spark, input_dir, table_name), partitions=partition_count(df)
        )
