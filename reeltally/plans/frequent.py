"""Heavy hitter detection using mergeable Misra-Gries summaries (Agarwal et al., 2012)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, greatest, lit

from reeltally.operators.skew import partition_count
from reeltally.session import register_module_by_value

register_module_by_value(__name__)

# Arrow batches hold 10,000 rows by default.
BATCHES_PER_MERGE = 50

_SUMMARY_SCHEMA = "id bigint, n bigint"


def frequent_ids(df: DataFrame, column: str, k: int, counters: int) -> DataFrame:
    """Estimate a column's ``k`` most frequent ids (all, if fewer) as ``id``, with a count ``n``.

    Counts are never overestimated, and are underestimated by less than total rows / ``counters``.
    Each task keeps at most ``max(k, counters)`` counters. Counters that reach zero are retained
    while there is capacity, so the result is full even if there are no heavy hitters.
    """
    summarize = partial(_summarize, max(k, counters))
    unit_counts = df.select(column, lit(1).cast("bigint")).toDF("id", "n").dropna()
    partials = unit_counts.mapInArrow(summarize, _SUMMARY_SCHEMA)
    merged = partials.repartition(partition_count(df), "id").mapInArrow(
        summarize, _SUMMARY_SCHEMA
    )
    return (
        merged.orderBy(desc("n"), "id").limit(k).withColumn("n", greatest("n", lit(1)))
    )


def _summarize(
    counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum counts by id, keep the top ``counters``, and subtract the largest evicted count."""
    summary = []
    while chunk := list(islice(batches, BATCHES_PER_MERGE)):
        all_ids, weights = map(
            np.concatenate, zip(*(batch.columns for batch in chunk + summary))
        )
        ids, inverse = np.unique(all_ids, return_inverse=True)
        counts = np.bincount(inverse, weights).astype(np.int64)
        top_idx, evicted_idx = np.split(np.argsort(-counts, kind="stable"), [counters])
        decrement = counts[evicted_idx].max(initial=0)
        summary = [
            pa.record_batch({"id": ids[top_idx], "n": counts[top_idx] - decrement})
        ]
    yield from summary
