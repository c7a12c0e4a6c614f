"""Alternating message passing between users and movies along the graph's edges."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, sqrt

from reeltally.graph.blocks import BLOCK_COLUMN, link_blocks
from reeltally.sources.scratch import RollingScratch

# Checkpointing at this interval bounds the plan size and the recomputation after a failure.
STEPS_PER_CHECKPOINT = 4


def run_alternating_updates(
    links: DataFrame,
    values: DataFrame,
    agg_exprs: Sequence[Column],
    num_steps: int | None = None,
    tolerance: float = 0.005,
) -> dict[str, DataFrame]:
    """Alternately update user and movie values, computing each side from the other.

    ``values`` has one row per node, keyed by its first column (``user_id`` or ``movie_id``). Each
    step joins it to the edges and aggregates ``agg_exprs`` per node of the other side. If
    ``num_steps`` is None, iterates until the last column's root mean square change between two
    checkpoints is below ``tolerance``. Returns the final values of both sides, by key column.
    """
    key, last_checkpoint = values.columns[0], values
    latest = {key: values}
    scratch = RollingScratch(links.sparkSession, "values")
    with link_blocks(links) as blocks:
        for step in count(1):
            if num_steps is not None and step > num_steps:
                return latest
            values = blocks.step(values, agg_exprs)
            if step % STEPS_PER_CHECKPOINT == 0 or (
                num_steps is not None and step >= num_steps - 1
            ):
                values = scratch.materialize(values.drop(BLOCK_COLUMN))
                if (
                    num_steps is None
                    and _rms_change(last_checkpoint, values) < tolerance
                ):
                    num_steps = step + 1
                last_checkpoint = values
            latest[values.columns[0]] = values.drop(BLOCK_COLUMN)


def _rms_change(before: DataFrame, after: DataFrame) -> float:
    key, *_, value_col = after.columns
    joined = after.join(before.select(key, col(value_col).alias("before")), key)
    return (
        joined.agg(sqrt(avg((col(value_col) - col("before")) ** 2))).first()[0] or 0.0
    )
