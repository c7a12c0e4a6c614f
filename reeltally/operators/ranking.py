"""Sorting, row numbering and top-k selection without moving a whole table to one partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from reeltally.operators.aggregates import count_by
from reeltally.operators.skew import (
    SALT,
    fits_broadcast,
    partition_count,
    replicate_for_salts,
    add_salt,
    task_count,
)
from reeltally.sources.scratch import materialize

Order = Sequence[Column | str]

# Mask for the low bits of ``monotonically_increasing_id``: the row index within a partition.
_ROW_BITS = 2**33 - 1

_FEW_COPIES = 256


def text_key(key: str, suffix: str = "") -> Column:
    """Build a lexicographic sort key: 1, 10, 100, 2, or 100, 10, 1, 2 with a letter suffix."""
    return concat(col(key).cast("string"), lit(suffix))


def sort_by_text_key(df: DataFrame, key: str, suffix: str = "") -> DataFrame:
    """Sort rows by :func:`text_key`."""
    return df.orderBy(text_key(key, suffix))


def sort_by_measure(df: DataFrame, measure: str, tie_break: Order) -> DataFrame:
    """Sort rows by ``measure`` descending, then by ``tie_break``."""
    return df.orderBy(desc(measure), *tie_break)


def number_rows(sorted_df: DataFrame, alias: str = "position") -> DataFrame:
    """Add consecutive 1-based row numbers to a DataFrame whose last operation is ``orderBy``.

    Rows are numbered within each partition and offset by the sizes of the preceding partitions.
    They are materialized first, since rerunning the sort could change the partition boundaries.
    """
    index_cols = {
        "_part": spark_partition_id(),
        "_row": monotonically_increasing_id().bitwiseAND(_ROW_BITS),
    }
    indexed = materialize(sorted_df.withColumns(index_cols), "numbered")
    sizes = dict(count_by(indexed, ["_part"]).collect())
    offsets = accumulate(
        (sizes.get(part, 0) for part in range(max(sizes, default=0))), initial=1
    )
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})[_part]")
    return indexed.select(*sorted_df.columns, (offset + col("_row")).alias(alias))


def bottom_k(df: DataFrame, measure: str, k: int, tie_break: Order) -> DataFrame:
    """Return the ``k`` rows with the lowest non-null measure. Each task emits at most ``k``."""
    return df.filter(col(measure).isNotNull()).orderBy(measure, *tie_break).limit(k)


def first_k_per_group(
    df: DataFrame, by: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position``.

    Each task keeps only ``k`` rows per group before the shuffle, so group sizes do not matter.
    This applies for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (default 1000).
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= k)


def top_k_with_ties(
    df: DataFrame, measure: str, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's top ``k`` rows by ``measure``, including ties, with their ``rank``.

    Any number of rows can tie, so ranks are computed on the distinct values and joined back.
    Intended for a few large groups. Rows with a null measure or group key are dropped.
    """
    df = df.dropna(subset=[*by, measure])
    num_tasks = task_count(df) if by else None
    if num_tasks:
        # Sizing the ranks runs a separate job, which would otherwise recompute the input.
        df = materialize(df, "contenders")
    top_values = first_k_per_group(
        count_by(df, [*by, measure], "_tied"), by, [desc(measure)], k
    )
    running_count = F.sum("_tied").over(Window.partitionBy(*by).orderBy(desc(measure)))
    ranks = top_values.select(
        *by, measure, (running_count - col("_tied") + 1).alias("rank")
    )
    ranks = ranks.filter(col("rank") <= k)
    # Without groups there are at most k ranks. With groups, the broadcast size check only pays
    # off if the salted join would replicate the ranks many times or shuffle a large table.
    num_salts = 4 * (num_tasks or partition_count(df)) if by else 0
    is_salting_cheap = not num_tasks and num_salts <= _FEW_COPIES
    if by and (
        is_salting_cheap or not fits_broadcast(ranks := materialize(ranks, "ranks"))
    ):
        num_buckets = lit(num_salts)
        join_keys = [*by, measure, SALT]
        salted = add_salt(df, num_buckets)
        salted = salted.repartition(num_tasks, *join_keys) if num_tasks else salted
        ranked = salted.join(replicate_for_salts(ranks, num_buckets), join_keys)
    else:
        ranked = df.join(broadcast(ranks), [*by, measure])
    return ranked.select(*df.columns, "rank")
