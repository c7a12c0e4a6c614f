"""Lag and lead window functions that support keys with too many rows for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
)


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value: str,
    bucket: Column | None = None,
) -> DataFrame:
    """Add a 1-based row number (``place``) and the ``previous`` and ``next`` value per key.

    ``value`` must be non-null and ``order_by`` unique within a key. ``bucket`` splits hot keys
    into ranges processed by separate tasks: it must be non-decreasing in ``order_by``, and null
    for keys that are not split. Only one summary row per bucket is used to resolve boundaries.
    """
    partition_cols = [*keys] if bucket is None else [*keys, "_stretch"]
    bucketed = df if bucket is None else df.withColumn("_stretch", bucket)
    row_window = Window.partitionBy(*partition_cols).orderBy(order_by)
    windowed = bucketed.withColumns(
        {
            "place": row_number().over(row_window).cast("bigint"),
            "previous": lag(value).over(row_window),
            "next": lead(value).over(row_window),
        }
    )
    if bucket is None:
        return windowed

    boundary_window = Window.partitionBy(*keys).orderBy("_stretch")
    boundaries = (
        bucketed.filter(col("_stretch").isNotNull())
        .groupBy(*partition_cols)
        .agg(
            count("*").alias("_size"),
            min_by(value, order_by).alias("_first"),
            max_by(value, order_by).alias("_last"),
        )
        .select(
            *partition_cols,
            (F.sum("_size").over(boundary_window) - col("_size")).alias("_skipped"),
            lag("_last").over(boundary_window).alias("_before"),
            lead("_first").over(boundary_window).alias("_after"),
        )
    )
    return windowed.join(boundaries, partition_cols, "left").select(
        *df.columns,
        (col("place") + coalesce("_skipped", lit(0))).alias("place"),
        coalesce("previous", "_before").alias("previous"),
        coalesce("next", "_after").alias("next"),
    )
