"""Build an index of captures ordered by URL key and time, using an external merge sort.

Each task sorts its captures in bounded runs and range-partitions them on sampled boundaries.
All slices in a range go to one task, which merges them with a loser tree. The sort key ends
with the record's archive file and offset, so even one URL's history can span many tasks.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    format_string,
    lit,
    lower,
    regexp_extract,
    reverse,
    sort_array,
    split,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from reeltally.llm.corpus import is_sampled
from reeltally.llm.words import lists
from reeltally.operators.ranking import number_rows
from reeltally.operators.skew import partition_count
from reeltally.sources.scratch import materialize

CAPTURES_PER_PART = 200_000

# Arrow batches hold 10,000 rows by default.
BATCHES_PER_RUN = 20

SAMPLES_PER_PART = 64

# Capture groups: host, non-default port, path and query.
_URL_PATTERN = (
    r"^(?:[^:/?#]*://)?(?:[^/?#]*@)?(?:www\.)?([^/?#]*?)"
    r"(?::(?:80|443)|(:\d+))?(?=[/?#]|$)([^?#]*)\??([^#]*)"
)

Item = TypeVar("Item")


def url_key(url: Column | str) -> Column:
    """Build a SURT-style key that sorts a site's URLs together: ``com,example,blog)/path?query``.

    Lowercases the URL, strips the scheme, user info, ``www.``, default port and fragment, and
    sorts the query parameters.
    """
    host, port, path, query = (
        regexp_extract(lower(url), _URL_PATTERN, n) for n in (1, 2, 3, 4)
    )
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        port,
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise(concat(lit("?"), sorted_query)),
    )


def merge_index(
    captures: DataFrame, captures_per_part: int = CAPTURES_PER_PART
) -> DataFrame:
    """Return the captures read from archives with their ``url_key`` and index position.

    When ordered by ``index_part`` and then ``index_row``, each URL key's captures are
    contiguous and oldest first. Ties within the same second are broken by file and offset.
    """
    keyed = captures.drop("payload").withColumn("url_key", url_key("url"))
    sort_key = format_string("%s %s %s %019d", "url_key", "date", "file", "offset")
    keyed = materialize(keyed.withColumn("sort_key", sort_key), "captures")
    splitters = keyed.sparkSession.sparkContext.broadcast(
        _sample_range_bounds(keyed, captures_per_part)
    )

    slice_schema = (
        StructType().add("index_part", "long").add("run", ArrayType(keyed.schema))
    )
    slices = keyed.mapInArrow(partial(_build_sorted_runs, splitters), slice_schema)
    schema = (
        StructType(list(keyed.schema))
        .add("index_part", "long")
        .add("index_row", "long")
    )
    return (
        slices.groupBy("index_part")
        .applyInArrow(_merge_sorted_runs, schema)
        .drop("sort_key")
    )


def loser_tree_merge(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Perform a k-way merge of sorted runs with one comparison per level of a tournament tree.

    Each internal node stores the loser of its comparison. When the winner is replaced by the next
    item in its run, only the comparisons on the path from that leaf to the root are repeated.
    """
    iterators = [iter(run) for run in runs]
    k = len(runs)

    def next_entry(run_idx: int) -> tuple:
        """Return a run's next item as a tuple that sorts exhausted runs last and ties by run."""
        return next(
            ((False, item, run_idx) for item in iterators[run_idx]), (True, run_idx)
        )

    winners = [None] * k + [next_entry(run_idx) for run_idx in range(k)]
    losers = [None] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if k else (True,)
    while not winner[0]:
        _, item, run_idx = winner
        yield item
        winner = next_entry(run_idx)
        node = (k + run_idx) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def _sample_range_bounds(keyed: DataFrame, captures_per_part: int) -> list[str]:
    """Sample sort keys as partition lower bounds. They affect load balancing, not sort order."""
    n_rows = keyed.count()
    n_partitions = max(partition_count(keyed), math.ceil(n_rows / captures_per_part))
    sample_size = min(n_partitions * SAMPLES_PER_PART, n_rows)
    sample = keyed.select("sort_key").filter(
        is_sampled(col("sort_key"), sample_size, n_rows)
    )
    numbered = number_rows(sample.orderBy("sort_key"))
    bounds = numbered.filter(col("position") % max(sample_size // n_partitions, 1) == 0)
    return sorted(row.sort_key for row in bounds.collect())


def _build_sorted_runs(
    splitters: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    while buffered := list(islice(batches, BATCHES_PER_RUN)):
        run = pa.concat_batches(buffered).sort_by("sort_key")
        by_partition = groupby(
            run["sort_key"].to_pylist(), partial(bisect_right, splitters.value)
        )
        sizes = {partition: sum(1 for _ in keys) for partition, keys in by_partition}
        slices = lists(run.to_struct_array(), np.array(list(sizes.values())))
        yield pa.record_batch(
            [pa.array(sizes, pa.int64()), slices], names=["index_part", "run"]
        )


def _merge_sorted_runs(slices: pa.Table) -> pa.Table:
    runs = slices["run"].combine_chunks()
    captures = pa.Table.from_struct_array(runs.flatten())
    keys = list(zip(captures["sort_key"].to_pylist(), range(captures.num_rows)))
    merged = loser_tree_merge(
        [keys[start:end] for start, end in pairwise(runs.offsets.to_pylist())]
    )
    ordered = captures.take([row_idx for _, row_idx in merged])
    ordered = ordered.append_column(
        "index_part", pa.repeat(slices["index_part"][0], len(keys))
    )
    return ordered.append_column("index_row", [np.arange(len(keys))])
