"""Vectorized tokenization of text batches with NumPy, avoiding per-word Python loops.

A word is a run of bytes other than ASCII whitespace (space, and tab through carriage return).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Texts are processed in slices of roughly this size to bound per-task memory.
SLICE_BYTES = 2**20

# SplitMix64 increment and multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_PADDING = 8


class Words:
    """A tokenized batch of texts. The words of text ``i`` are at ``first[i]:first[i + 1]``."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        # Pad before lowercasing: Arrow's ascii_lower misreads a slice that has been cast.
        padded = with_suffix(
            texts.cast(pa.large_string()).fill_null(""), " " * _PADDING
        )
        self.data, offsets = bytes_and_offsets(
            pc.ascii_lower(padded) if lower else padded
        )
        self._edges = np.flatnonzero(np.diff(~is_space(self.data), prepend=False))
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.append(self._edges, len(self.data))
        buffers = pa.py_buffer(offsets), pa.py_buffer(self.data)
        words_and_gaps = pa.LargeStringArray.from_buffers(len(self._edges), *buffers)
        return words_and_gaps.take(np.arange(0, len(self._edges), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across tasks."""
        lengths = self.ends - self.starts
        acc = (
            mix64(self._eight_bytes(self.starts, lengths))
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        word_idx, block_idx = expand_counts((lengths[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[word_idx]
        offsets = 8 * block_idx + 8
        blocks = self._eight_bytes(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        np.add.at(
            acc,
            word_idx,
            mix64(mix64(blocks) + offsets.astype(np.uint64) * GOLDEN_GAMMA),
        )
        return mix64(acc)

    def _eight_bytes(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        windows = np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,))
        return windows[starts] << (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)


class SpanHashes:
    """Polynomial prefix hashes for hashing any span of a hash sequence in constant time."""

    def __init__(self, hashes: np.ndarray, base: np.uint64 = GOLDEN_GAMMA):
        inverse = np.uint64(pow(int(base), -1, 2**64))
        self._sums = np.append(
            np.uint64(0), np.cumsum(hashes * np.full(len(hashes), base).cumprod())
        )
        self._scales = np.full(len(hashes) + 1, inverse).cumprod()

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent hash of each span."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._scales[starts])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MULTIPLIERS[1]
    return values ^ (values >> 31)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def with_suffix(texts: pa.LargeStringArray, suffix: str) -> pa.Array:
    """Append ``suffix`` to each text."""
    return pc.binary_join_element_wise(
        texts, *pa.array([suffix, ""], pa.large_string())
    )


def bytes_and_offsets(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of ``texts``, which must not contain nulls."""
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.append(0, np.cumsum(counts, dtype=np.int64))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row, including the first row."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists with the lengths given by ``counts``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def slice_bounds(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column into row slices of at most ``target_bytes`` plus one text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + _PADDING
    starts = np.flatnonzero(
        is_run_start(counts_to_offsets(lengths)[:-1] // target_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column, using :func:`slice_bounds`."""
    for batch in batches:
        yield from (
            batch[bounds] for bounds in slice_bounds(batch["text"], target_bytes)
        )
        release_memory()


def release_memory() -> None:
    """Release unused Arrow memory, which the worker would otherwise hold for its lifetime."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to slices of ``text`` in an Arrow UDF. It must return one value per row."""

    @arrow_udf(return_type)
    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[bounds]) for bounds in slice_bounds(texts)])

    return map_slices(text)
