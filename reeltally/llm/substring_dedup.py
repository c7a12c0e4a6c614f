"""Substring deduplication: use recompression to remove long passages seen earlier in the corpus.

1. Recompress all texts and group their windows into fragments by anchor symbol. Only one record per
   fragment is shuffled, rather than one per window.
2. Compare fragments with the same anchor by content hash. A fragment that matches the earliest is
   entirely a duplicate, and one with a unique anchor is entirely new.
3. If fragments share an anchor but differ in content, e.g. at the ends of a duplicated passage,
   compare their windows individually using 128-bit hashes.

A map-side combine resolves what it can locally and emits only the earliest record under each key,
so even a passage shared by a third of all documents does not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from enum import IntEnum
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    first,
    lit,
    rank,
    struct,
    when,
)

from reeltally.llm.corpus import select_id_and_text, join_with_auto_broadcast, text_hash
from reeltally.llm.recompression import find_anchored_fragments
from reeltally.llm.words import (
    MULTIPLIERS,
    SpanHashes,
    Words,
    expand_counts,
    lists,
    mix64,
    is_run_start,
    slice_batches,
)
from reeltally.sources.scratch import materialize

WINDOW_WORDS = 20

# Maximum number of batch slices whose records are buffered for the map-side combine.
MAX_BUFFERED_SLICES = 16

_DOCUMENT_COLUMNS = ["turn", "text_hash"]
_POSITION_COLUMNS = [*_DOCUMENT_COLUMNS, "start"]
_RECORD_COLUMNS = [*_POSITION_COLUMNS, "windows", "key", "content"]
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, kept_text string, "
    "removed array<struct<start: bigint, end: bigint>>"
)


class _DedupStatus(IntEnum):
    OPEN = 0
    REPEAT = 1
    UNSURE = 2


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window that duplicates an earlier window in the input.

    Earlier means a smaller id, or a smaller start offset in the same document. Words are compared
    without normalization. Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_text`` (joined by single spaces) and ``removed`` (zero-based, end-exclusive word ranges).

    Null text has no words, and null ids sort last. Different texts with the same id are ordered by
    hash; duplicate rows count as the same document and do not remove each other. Long texts are not
    truncated, extra columns are ignored, and empty input returns no rows.
    ``docs`` should be materialized because it is read three times.
    """
    doc_order = coalesce("doc_id", lit(2**63 - 1))
    docs = select_id_and_text(docs).withColumns(
        {"turn": doc_order, "text_hash": text_hash()}
    )
    fragments = materialize(
        _classify_spans(docs, partial(_build_fragment_records, window), ["key"]),
        "fragments",
    )
    unresolved_docs = _with_spans(docs, fragments.filter(~col("is_repeat")), "inner")
    windows = _classify_spans(
        unresolved_docs, partial(_build_window_records, window), ["key", "content"]
    )
    docs_with_spans = _with_spans(
        docs, fragments.union(windows).filter(col("is_repeat")), "left"
    )
    return docs_with_spans.mapInArrow(partial(_remove_spans, window), _RESULT_SCHEMA)


def _classify_spans(
    docs: DataFrame, records_of: Callable, keys: Sequence[str]
) -> DataFrame:
    """Return the spans that are duplicates (``is_repeat``) or need a per-window comparison."""
    schema = ", ".join(f"{name} bigint" for name in [*_RECORD_COLUMNS, "fate"])
    records = docs.mapInArrow(partial(_combine_partition, records_of, keys), schema)
    key_window = Window.partitionBy(*keys).orderBy(*_POSITION_COLUMNS)
    full_frame = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    status, content = col("fate"), col("content")

    candidates = records.withColumn("sharing", F.count("*").over(full_frame))
    candidates = candidates.filter(
        (col("sharing") > 1) | (status != _DedupStatus.OPEN.value)
    )
    matches_earliest = (rank().over(key_window) > 1) & (
        content == first(content).over(full_frame)
    )
    content_differs = F.min(content).over(full_frame) != F.max(content).over(full_frame)
    classified = candidates.select(
        *_POSITION_COLUMNS,
        "windows",
        (matches_earliest | (status == _DedupStatus.REPEAT.value)).alias("is_repeat"),
        (
            content_differs
            | (F.max(status).over(full_frame) == _DedupStatus.UNSURE.value)
        ).alias("is_mixed"),
    )
    return classified.filter(col("is_repeat") | col("is_mixed")).drop("is_mixed")


def _with_spans(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join each document to its ``spans``, merging overlapping or adjacent ones."""
    doc_window = Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy("start")
    end = col("start") + col("windows")
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = prev_max_end.isNull() | (col("start") > prev_max_end)
    by_document = (
        spans.withColumn("opening", when(is_span_start, col("start")))
        .select(
            *_DOCUMENT_COLUMNS,
            F.max("opening").over(doc_window).alias("start"),
            end.alias("end"),
        )
        .groupBy(*_POSITION_COLUMNS)
        .agg((F.max("end") - col("start")).alias("windows"))
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(collect_list(struct("start", "windows")).alias("spans"))
        .transform(materialize, "spans")
    )
    return join_with_auto_broadcast(docs, by_document, _DOCUMENT_COLUMNS, how)


def _build_fragment_records(window: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words(batch["text"])
    doc_idx, offset = expand_counts(np.maximum(words.counts - window + 1, 0))
    starts = words.first[doc_idx] + offset
    fragments = (
        find_anchored_fragments(words.hashes(), starts, window)
        if len(starts)
        else [starts] * 4
    )
    return _build_records(batch, words, *fragments)


def _build_window_records(window: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words(batch["text"])
    starts = np.flatnonzero(_span_mask(batch, words, 0))
    hashes = words.hashes()
    hash_halves = (
        SpanHashes(hashes, base).of(starts, starts + window) for base in MULTIPLIERS
    )
    return _build_records(batch, words, starts, np.ones_like(starts), *hash_halves)


def _build_records(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, *values: np.ndarray
) -> pa.RecordBatch:
    doc_idx = np.searchsorted(words.first, starts, side="right") - 1
    position_columns = [
        *(batch[name].take(doc_idx) for name in _DOCUMENT_COLUMNS),
        starts - words.first[doc_idx],
    ]
    return pa.record_batch(
        [*position_columns, *(value.view(np.int64) for value in values)],
        names=_RECORD_COLUMNS,
    )


def _combine_partition(
    records_of: Callable, keys: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        batch for batch in map(records_of, slice_batches(batches)) if batch.num_rows
    )
    while buffered := list(islice(records, MAX_BUFFERED_SLICES)):
        yield _combine_by_key(pa.concat_batches(buffered), keys)


def _combine_by_key(records: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    """Classify each record against the earliest record with the same key in this batch.

    Only the earliest keeps its key. The rest are merged into longer spans and rekeyed by a hash of
    their position to spread them across partitions.
    """
    values = {name: records[name].to_numpy() for name in _RECORD_COLUMNS}
    order = pc.sort_indices(
        records, [(name, "ascending") for name in [*keys, *_POSITION_COLUMNS]]
    ).to_numpy()
    is_group_start = is_run_start(*(values[name][order] for name in keys))
    earliest_idx = np.empty(len(order), np.intp)
    earliest_idx[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
    is_earliest = earliest_idx == np.arange(len(order))
    is_later = np.logical_or.reduce(
        [values[name] != values[name][earliest_idx] for name in _POSITION_COLUMNS]
    )

    content_differs = values["content"] != values["content"][earliest_idx]
    status = np.where(
        content_differs,
        _DedupStatus.UNSURE,
        np.where(is_later, _DedupStatus.REPEAT, _DedupStatus.OPEN),
    )
    status[earliest_idx[content_differs]] = _DedupStatus.UNSURE
    doc_order, checksum, start = (
        values[name].view(np.uint64) for name in _POSITION_COLUMNS
    )
    position_hash = mix64(mix64(doc_order) + mix64(checksum) + start).view(np.int64)
    values |= {
        "key": np.where(is_earliest, values["key"], position_hash),
        "fate": status,
    }

    gaps = values["start"] + values["windows"] - np.cumsum(values["windows"])
    span_starts = np.flatnonzero(
        is_run_start(doc_order, checksum, gaps, status, is_earliest) | is_earliest
    )
    merged = {name: column[span_starts] for name, column in values.items()}
    merged["windows"] = np.add.reduceat(values["windows"], span_starts)
    return pa.record_batch(merged).filter(
        is_earliest[span_starts] | (status[span_starts] != _DedupStatus.OPEN)
    )


def _span_mask(batch: pa.RecordBatch, words: Words, trailing_words: int) -> np.ndarray:
    """Return a mask of each window's first word in ``spans``, plus the next ``trailing_words``."""
    starts, window_counts = (
        field.to_numpy() for field in batch["spans"].flatten().flatten()
    )
    starts = starts + words.first[pc.list_parent_indices(batch["spans"]).to_numpy()]
    count = partial(np.bincount, minlength=len(words.starts) + 1)
    return (
        np.cumsum(count(starts) - count(starts + window_counts + trailing_words))[:-1]
        > 0
    )


def _remove_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        doc_idx, is_removed = words.owners(), _span_mask(batch, words, window - 1)
        count = partial(np.bincount, minlength=batch.num_rows)
        kept_words = lists(
            words.strings().filter(~is_removed).cast(pa.string()),
            count(doc_idx[~is_removed]),
        )

        runs = np.flatnonzero(is_run_start(doc_idx, is_removed))
        starts, ends = (
            runs[is_removed[runs]],
            np.append(runs, len(doc_idx))[1:][is_removed[runs]],
        )
        bounds = [offsets - words.first[doc_idx[starts]] for offsets in (starts, ends)]
        ranges = pa.StructArray.from_arrays(bounds, ["start", "end"])
        columns = {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": count(doc_idx[is_removed]),
            "kept_text": pc.binary_join(kept_words, " "),
            "removed": lists(ranges, count(doc_idx[starts])),
        }
        yield pa.record_batch(columns)
