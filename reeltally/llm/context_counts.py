"""Distributed (context, symbol) counts, stored in a sharded table that scales with the corpus.

A key is a context hash with a symbol in its low bits. The original low bits of the hash select the
shard, so adding shards also reduces hash collisions. Each block of texts sends its distinct keys to
the shards and receives the counts along each symbol's path in the word code tree.

Keys and counts are many times larger than the source text, so they are shuffled in waves, with only
one wave on disk at a time: a subset of the shards when counting, a subset of the blocks on lookup.
The count table is bucketed by shard, so lookups do not shuffle it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from reeltally.llm.context_mixing import WordCode, branchless_where, take
from reeltally.llm.shared import BroadcastValue
from reeltally.llm.words import (
    counts_to_offsets,
    mix64,
    is_run_start,
    release_memory,
    slice_batches,
)
from reeltally.operators.packed import pack, pack_sorted, unpack
from reeltally.sources.scratch import materialize, materialize_bucketed

# Maximum number of waves for counting shards and for looking up the counts of blocks.
COUNT_WAVES = 4
LOOKUP_WAVES = 16

# Every wave scans the whole table, so multiple waves only pay off above this many blocks.
FEW_BLOCKS = 32

# ``to`` is the destination shard or block. Its own data has a negative ``sender`` to sort first.
_MESSAGE_ARROW_SCHEMA = pa.schema({"to": "int64", "sender": "int64", "data": "binary"})
_MESSAGE_SCHEMA = "to bigint, sender bigint, data binary"
_DESTINATION_KEY = itemgetter(0)
_KEYS_PER_ROW = 2**15
_SHARDS_PER_TASK = 4
_BLOCKS_PER_TASK = 16

# With more shards, a block requests fewer keys from each, so requests are processed in bundles.
_KEYS_PER_BUNDLE = 2**18

# Number of tokens whose paths fit in the CPU cache while being rearranged by depth.
_TOKENS_IN_CACHE = 512


class KeyCounts:
    """A prefix-sum index over the counts of sorted, distinct keys."""

    def __init__(self, code: WordCode, keys: np.ndarray, counts: np.ndarray):
        self._code, self._keys = code, keys
        self._below = np.zeros(len(keys) + 1, np.min_scalar_type(counts.sum()))
        np.cumsum(counts, dtype=self._below.dtype, out=self._below[1:])

    def paths(self, keys: np.ndarray) -> np.ndarray:
        """Return the concatenated path counts of the keys.

        Entry ``i`` of a key's path counts the occurrences in the same context that share its
        first ``i`` branches, starting from ``i = 0``.
        """
        code, stored_keys = self._code, self._keys
        symbols = (keys & code.mask).view(np.intp)
        lengths = take(code.lengths, symbols) + 1
        if not len(stored_keys):
            return np.zeros(lengths.sum(), self._below.dtype)
        starts = stored_keys.searchsorted(keys)
        ends = starts + (take(stored_keys, starts) == keys)
        exact = take(self._below, ends) - take(self._below, starts)
        counts = np.repeat(exact, lengths)

        # If a context has other symbols, one of them is adjacent to the key in sort order.
        neighbor_xor = np.minimum(
            take(stored_keys, starts - 1) ^ keys, take(stored_keys, ends) ^ keys
        )
        active = np.flatnonzero(neighbor_xor <= code.mask)
        keys, symbols, offsets, exact = _take_rows(
            active, keys, symbols, counts_to_offsets(lengths), exact
        )
        low = self._counts_below(keys & ~code.mask)
        high = self._counts_below(keys | code.mask)
        nodes = code.roots(symbols)
        # Once no other symbol shares a key's prefix, the rest of its path keeps the exact count.
        while len(active := np.flatnonzero(high - low > exact)):
            keys, nodes, offsets, exact = _take_rows(
                active, keys, nodes, offsets, exact
            )
            low, high = _take_rows(active, low, high)
            counts[offsets] = high - low
            split_keys = keys & ~code.mask | nodes.view(np.uint64)
            middle = self._counts_below(split_keys)
            is_right = keys >= split_keys
            low = branchless_where(is_right, middle, low)
            high = branchless_where(is_right, high, middle)
            offsets = offsets + 1
            nodes = take(code.children, 2 * nodes + is_right)
        return counts

    def _counts_below(self, keys: np.ndarray) -> np.ndarray:
        """Return the total count of all smaller keys, searching once per run of equal keys."""
        boundaries = _run_boundaries(keys)
        indices = self._keys.searchsorted(take(keys, boundaries[:-1]))
        return take(self._below, indices).repeat(boundaries[1:] - boundaries[:-1])

    def paths_for_each(self, requests: list[np.ndarray]) -> list[np.ndarray]:
        """Return :meth:`paths` for each key array, using one lookup of the deduplicated keys."""
        distinct_keys, inverse = np.unique(
            np.concatenate(requests), return_inverse=True
        )
        counts = self.paths(distinct_keys)
        starts = _path_offsets(self._code, distinct_keys)
        responses = []
        for key_indices in np.split(
            inverse, counts_to_offsets([*map(len, requests)])[1:-1]
        ):
            ends = take(starts[1:], key_indices)
            lengths = ends - take(starts, key_indices)
            count_indices = (ends - lengths.cumsum()).repeat(lengths)
            count_indices += np.arange(len(count_indices))
            responses.append(take(counts, count_indices))
        return responses


def build_context_keys(
    code: WordCode, symbols: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Build a key for each symbol in each of its contexts."""
    keys = contexts & ~code.mask
    keys |= symbols.astype(np.uint64)
    return keys


@dataclass(frozen=True)
class PathCounts:
    """Counts from :meth:`KeyCounts.paths`, with a start offset for each context and token."""

    counts: np.ndarray
    starts: np.ndarray

    def __call__(self, tokens: np.ndarray, depth: int) -> np.ndarray:
        return self.counts[depth:].take(self.starts.take(tokens, axis=1))

    def __getitem__(self, tokens: slice) -> PathCounts:
        return PathCounts(self.counts, self.starts[:, tokens].copy())


class LayeredCounts:
    """:class:`PathCounts` rearranged into one layer per depth to match the mixer's access pattern.

    Tokens are sorted by descending path length, so those that reach a depth are first in its layer.
    """

    def __init__(self, code: WordCode, symbols: np.ndarray, paths: PathCounts):
        lengths = take(code.lengths, symbols)
        self._code = code
        self._order = np.argsort(-lengths.astype(np.int16), kind="stable")
        self._ranks = np.empty_like(self._order)
        self._ranks[self._order] = np.arange(len(symbols))
        self._widths = np.bincount(lengths)[::-1].cumsum()[::-1]
        starts = take(paths.starts, self._order)
        depths = np.arange(len(self._widths))
        self._counts = np.empty((len(depths), *starts.shape), paths.counts.dtype)
        for first in range(0, len(symbols), _TOKENS_IN_CACHE):
            # Shorter paths are padded with the values that follow them. The padding is never read.
            chunk = slice(first, first + _TOKENS_IN_CACHE)
            num_layers = lengths[self._order[first]] + 1
            indices = starts[:, chunk] + depths[:num_layers, None, None]
            self._counts[:num_layers, :, chunk] = take(paths.counts, indices)

    def __call__(self, tokens: np.ndarray, depth: int) -> np.ndarray:
        return take(self._counts[depth], take(self._ranks, tokens))

    def leave_out_own(self, keys: np.ndarray, documents: np.ndarray) -> None:
        """Subtract the counts contributed by each token's own document (leave-one-out)."""
        code = self._code
        salts = (
            mix64(np.arange(documents[0], documents[-1] + 1, dtype=np.uint64))
            & ~code.mask
        )
        keys = take(keys ^ take(salts, documents - documents[0]), self._order)
        keys, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        inverse = inverse.reshape(self._counts.shape[1:])
        doc_counts = counts.astype(self._counts.dtype)
        prefix_sums = counts_to_offsets(counts)
        indices = np.arange(len(keys))
        child_slots = ((keys & code.mask) >= code.first_byte).astype(np.intp)
        for layer, width in zip(self._counts, self._widths):
            # Sorted keys with the same path prefix are adjacent, so no search is needed.
            if len(indices):
                boundaries = _run_boundaries(keys & ~code.mask, child_slots)
                run_starts = take(indices, boundaries[:-1])
                run_lengths = boundaries[1:] - boundaries[:-1]
                totals = take(prefix_sums, run_starts + run_lengths) - take(
                    prefix_sums, run_starts
                )
                doc_counts[indices] = totals = totals.astype(doc_counts.dtype).repeat(
                    run_lengths
                )
                active = np.flatnonzero(totals > take(counts, indices))
                keys, child_slots, indices = _take_rows(
                    active, keys, child_slots, indices
                )
                nodes = take(code.children, child_slots)
                child_slots = 2 * nodes + ((keys & code.mask).view(np.intp) >= nodes)
            layer[:, :width] -= take(doc_counts, inverse[:, :width])


def to_blocks(docs: DataFrame) -> DataFrame:
    """Pack ``doc_id`` and ``text`` into numbered blocks: compressed rows that each fit in a task."""
    return docs.mapInArrow(_serialize_blocks, _MESSAGE_SCHEMA)


def materialize_blocks(docs: DataFrame) -> DataFrame:
    """Materialize :func:`to_blocks` so that block contents and ids are stable."""
    return materialize(to_blocks(docs), "blocks")


def split_into_waves(blocks: DataFrame) -> list[tuple[DataFrame, int | None]]:
    """Split materialized blocks into waves that use all cores, each paired with its task count.

    Up to ``FEW_BLOCKS`` blocks form a single wave whose task count is left to Spark.
    """
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    num_blocks = blocks.count()
    if num_blocks <= FEW_BLOCKS:
        return [(blocks, None)]
    wave_size = cores * math.ceil(num_blocks / (cores * LOOKUP_WAVES))
    num_tasks = min(
        num_blocks, cores * math.ceil(wave_size / (cores * _BLOCKS_PER_TASK))
    )
    quantiles = [
        (rank + 0.5) / num_blocks for rank in range(wave_size, num_blocks, wave_size)
    ]
    split_points = blocks.approxQuantile("to", quantiles, 1e-4) if quantiles else []
    bounds = pairwise([0, *map(int, split_points), 2**63])
    return [
        (blocks.filter(col("to").between(low, high - 1)), num_tasks)
        for low, high in bounds
    ]


def count_contexts(counter: ContextCounter, blocks: DataFrame) -> DataFrame:
    """Count every key in the blocks and materialize the result, bucketed by shard."""
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    num_waves = min(COUNT_WAVES, math.ceil(counter.shards / cores))
    parts = []
    for wave in range(num_waves):
        shards = range(
            counter.shards * wave // num_waves, counter.shards * (wave + 1) // num_waves
        )
        partial_counts = blocks.mapInArrow(
            partial(counter.send_counts, shards), _MESSAGE_SCHEMA
        )
        parts.append(
            _shuffle_messages(partial_counts, len(shards)).mapInArrow(
                counter.add_up, _MESSAGE_SCHEMA
            )
        )
    return materialize_bucketed(parts, "to", counter.buckets(blocks), "contexts")


@dataclass(frozen=True)
class ContextCounter:
    """Builds and queries sharded counts. ``spell`` encodes texts as symbols and their contexts."""

    code: WordCode
    spell: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    shards: int
    shared: BroadcastValue | None = None

    def broadcast(self, spark: SparkSession) -> ContextCounter:
        """Return a copy of this counter that is broadcast once and reused across waves."""
        return replace(self, shared=BroadcastValue(spark, self))

    def __reduce__(self) -> tuple:
        if self.shared is not None:
            return self.shared.__reduce__()
        return type(self), (self.code, self.spell, self.shards)

    def buckets(self, blocks: DataFrame) -> int:
        """Return the bucket count, which is the number of tasks that serve the shards."""
        cores = blocks.sparkSession.sparkContext.defaultParallelism
        return max(min(self.shards, 3 * cores), self.shards // _SHARDS_PER_TASK)

    def join(
        self, blocks: DataFrame, count_table: DataFrame, num_tasks: int | None = None
    ) -> DataFrame:
        """Join the blocks with their counts, in ``num_tasks`` partitions for :meth:`read`."""
        num_buckets = self.buckets(blocks)
        requests = _shuffle_messages(blocks, num_tasks or num_buckets).mapInArrow(
            self._send_keys, _MESSAGE_SCHEMA
        )
        messages = count_table.union(requests.repartition(num_buckets, "to"))
        # Unlike a repartition, a window does not shuffle rows that are already bucketed correctly.
        row_number = F.row_number().over(Window.partitionBy("to").orderBy("sender"))
        messages = messages.withColumn("place", row_number).sortWithinPartitions(
            "to", "sender"
        )
        responses = messages.mapInArrow(self._answer, _MESSAGE_SCHEMA)
        return _shuffle_messages(blocks.union(responses), num_tasks)

    def read(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, PathCounts]]:
        """Yield the documents, symbols, contexts and counts of each joined block."""
        for _, docs, responses in _deserialize_blocks(batches):
            symbols, contexts = self.spell(docs["text"])
            keys, inverse = self._distinct(symbols, contexts)
            counts = np.concatenate([unpack(response) for response in responses])
            starts = take(_path_offsets(self.code, keys), inverse)
            yield docs, symbols, contexts, PathCounts(counts, starts)

    def _by_shard(
        self, contexts: np.ndarray, wanted: range
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Group flat context indices by shard, in shard order, for the shards in ``wanted``."""
        # In NumPy, division by a scalar is much faster than modulo.
        dtype = np.min_scalar_type(self.shards)
        n = self.shards
        shards = np.hstack(
            [row.astype(dtype) - (row // n).astype(dtype) * n for row in contexts]
        )
        if len(wanted) < self.shards:
            indices = np.flatnonzero((shards >= wanted.start) & (shards < wanted.stop))
            order = take(indices, take(shards, indices).argsort(kind="stable"))
        else:
            order = shards.argsort(kind="stable")
        starts = np.flatnonzero(is_run_start(take(shards, order)))
        return zip(shards[order[starts]].tolist(), np.split(order, starts[1:]))

    def _distinct(
        self, symbols: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys in request order (by shard) and each context's key index."""
        keys = build_context_keys(self.code, symbols, contexts).ravel()
        parts = []
        offset = 0
        key_indices = np.empty(keys.size, np.intp)
        for _, indices in self._by_shard(contexts, range(self.shards)):
            distinct_keys, inverse = np.unique(take(keys, indices), return_inverse=True)
            key_indices[indices] = offset + inverse
            parts.append(distinct_keys)
            offset += len(distinct_keys)
        return np.concatenate(parts), key_indices.reshape(contexts.shape)

    def _counted(self, texts: pa.Array, wanted: range) -> dict[int, np.ndarray]:
        """Return sorted distinct keys (row 0) and their counts (row 1) per shard in ``wanted``."""
        symbols, contexts = self.spell(texts)
        keys = build_context_keys(self.code, symbols, contexts).ravel()
        return {
            shard: np.array(
                np.unique(take(keys, indices), return_counts=True), np.uint64
            )
            for shard, indices in self._by_shard(contexts, wanted)
        }

    def send_counts(
        self, wanted: range, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each block's keys and counts as messages to the shards in ``wanted``."""
        for block_id, docs, _ in _deserialize_blocks(batches):
            shard_counts = self._counted(docs["text"], wanted)
            yield _build_messages(
                [*shard_counts], block_id, [*shard_counts.values()], self._pack_keys
            )

    def add_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum counts by key incrementally, so keys found in every block need no extra memory."""
        for shard, rows in _group_by_destination(batches):
            buffer = [np.empty((2, 0), np.uint64)]
            pending_size = 0
            for *_, data in rows:
                buffer.append(unpack(data).reshape(2, -1))
                pending_size += buffer[-1].size
                if pending_size > 4 * buffer[0].size:
                    buffer = [_sum_counts_by_key(buffer)]
                    pending_size = 0
            totals = _sum_counts_by_key(buffer)
            parts = np.array_split(totals, 1 + totals.shape[1] // _KEYS_PER_ROW, axis=1)
            for part_index, part in enumerate(parts, -len(parts)):
                yield _build_messages([shard], part_index, [part], self._pack_keys)

    def _send_keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, docs, _ in _deserialize_blocks(batches):
            shard_counts = self._counted(docs["text"], range(self.shards))
            yield _build_messages(
                [*shard_counts],
                block_id,
                [keys for keys, _ in shard_counts.values()],
                self._pack_keys,
            )

    def _pack_keys(self, keys: np.ndarray) -> bytes:
        return pack_sorted(keys, int(self.code.mask).bit_length())

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in _group_by_destination(batches):
            shard_parts = [np.empty((2, 0), np.uint64)]
            for is_shard_data, group in groupby(rows, lambda row: row[1] < 0):
                if is_shard_data:
                    shard_parts += (unpack(data).reshape(2, -1) for *_, data in group)
                else:
                    key_counts = KeyCounts(self.code, *np.hstack(shard_parts))
                    for block_ids, requests in _bundle_requests(group):
                        yield _build_messages(
                            block_ids, shard, key_counts.paths_for_each(requests)
                        )


def _bundle_requests(
    rows: Iterator[tuple],
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Yield block ids and requested keys, at most ``_KEYS_PER_BUNDLE`` plus one request at a time."""
    block_ids, requests, num_keys = [], [], 0
    for _, block_id, data in rows:
        block_ids.append(block_id)
        requests.append(unpack(data).astype(np.uint64))
        num_keys += len(requests[-1])
        if num_keys >= _KEYS_PER_BUNDLE:
            yield block_ids, requests
            block_ids, requests, num_keys = [], [], 0
    if block_ids:
        yield block_ids, requests


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 7), use_threads=False)
    for block_id, docs in enumerate(
        slice_batches(batches), TaskContext.get().partitionId() << 32
    ):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, docs.schema, options=options) as writer:
            writer.write_batch(docs)
        yield pa.record_batch(
            [[block_id], [-1], [sink.getvalue().to_pybytes()]], _MESSAGE_ARROW_SCHEMA
        )


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch, list[bytes]]]:
    for block_id, rows in _group_by_destination(batches):
        serialized_docs, *responses = (data for *_, data in rows)
        yield block_id, pa.ipc.open_stream(serialized_docs).read_next_batch(), responses
    release_memory()


def _sum_counts_by_key(parts: list[np.ndarray]) -> np.ndarray:
    keys, counts = np.hstack(parts)
    order = keys.argsort()
    starts = np.flatnonzero(is_run_start(keys[order]))
    return np.array([keys[order[starts]], np.add.reduceat(counts[order], starts)])


def _path_offsets(code: WordCode, keys: np.ndarray) -> np.ndarray:
    return counts_to_offsets(take(code.lengths, (keys & code.mask).view(np.intp)) + 1)


def _run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the end of the last run."""
    return np.flatnonzero(np.append(is_run_start(*columns), True))


def _take_rows(indices: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    return [take(column, indices) for column in columns]


def _build_messages(
    destinations: list[int],
    sender: int,
    parts: list[np.ndarray],
    serializer: Callable[[np.ndarray], bytes] = pack,
) -> pa.RecordBatch:
    return pa.record_batch(
        [destinations, [sender] * len(parts), [*map(serializer, parts)]],
        _MESSAGE_ARROW_SCHEMA,
    )


def _shuffle_messages(messages: DataFrame, num_tasks: int | None) -> DataFrame:
    if num_tasks is None:
        return messages.repartition("to").sortWithinPartitions("to", "sender")
    # Both halves of a destination id are sequential, so their sum gives less skew than a hash.
    partition_id = (shiftright("to", 32) + col("to") % 2**32) % num_tasks
    return messages.repartitionById(
        num_tasks, partition_id.cast("int")
    ).sortWithinPartitions("to", "sender")


def _group_by_destination(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[tuple]]]:
    columns = (
        batch.select(_MESSAGE_ARROW_SCHEMA.names).to_pydict().values()
        for batch in batches
    )
    return groupby((row for batch in columns for row in zip(*batch)), _DESTINATION_KEY)
