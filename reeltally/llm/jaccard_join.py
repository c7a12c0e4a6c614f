"""Near-duplicate detection using the exact Jaccard similarity of word shingles.

All documents with the same shingle set are collapsed into one node. Nodes that share too few of
their longest shingles to reach the threshold are pruned, which removes most nodes in most corpora.
The remaining candidates go through the grouped prefix join of :mod:`reeltally.llm.prefix_join`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    monotonically_increasing_id,
    struct,
)

from reeltally.llm.corpus import (
    doc_key,
    select_id_and_text,
    join_with_auto_broadcast,
    select_kept_rows,
    text_hash,
)
from reeltally.llm.prefix_join import PrefixJoin
from reeltally.llm.shingles import (
    SHINGLE_WORDS,
    SIGNATURE_WORDS,
    build_shingle_sets,
    compute_signatures,
)
from reeltally.llm.words import (
    counts_to_offsets,
    expand_counts,
    lists,
    is_run_start,
    slice_batches,
)
from reeltally.operators.joins import lookup
from reeltally.sources.scratch import materialize

SIMILARITY_PERCENT = 80

# Extra prefix length used for candidate pruning, as a percentage of the set size.
PREFIX_EXTENSION_PERCENT = 4

# Number of text slices a task buffers to pre-aggregate their shingles before the shuffle.
MAX_BUFFERED_SLICES = 16

_SET_SCHEMA = (
    "doc_id bigint, text_hash bigint, size bigint, identity string, linkable boolean, "
    "shingles array<bigint>, signature array<bigint>"
)


def find_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``doc_key`` for each row.

    Two rows match if the Jaccard similarity of their shingles is at least ``percent`` percent. Each
    connected component is identified by its smallest id, and exactly one row with that id is kept.
    A text without words matches nothing, not even its duplicates. Rows with a null id match
    normally, but a component's id is null only if all its ids are. Long texts are compared in full,
    other columns are ignored, and an empty input returns no rows.
    """
    rows, prefix_join = _prepare_prefix_join(docs, width, percent)
    rows = lookup(rows, prefix_join.components(), "node", "left")
    rows = materialize(rows.withColumn("label", coalesce("label", "node")), "labelled")
    canonical_row = F.min(struct(isnull("doc_id"), "doc_id", "text_hash", "row")).alias(
        "first"
    )
    return lookup(rows, rows.groupBy("label").agg(canonical_row), "label").select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        (col("row") == col("first.row")).alias("kept"),
        doc_key("doc_id", "text_hash").alias("doc_key"),
    )


def find_similar_pairs(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    The pairs have ``set_id``, ``other_set_id`` and ``similarity``; the mapping has ``doc_id`` and
    ``set_id``. A cluster of n near duplicates produces up to n(n-1)/2 pairs. To group documents,
    use :func:`find_near_duplicates`, which does not enumerate them.
    """
    rows, prefix_join = _prepare_prefix_join(docs, width, percent)
    pairs = prefix_join.links().toDF("set_id", "other_set_id", "similarity")
    return pairs, rows.select("doc_id", col("node").alias("set_id"))


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Return one full row per component, as selected by :func:`find_near_duplicates`."""
    return select_kept_rows(docs, find_near_duplicates(docs, width, percent))


def _prepare_prefix_join(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, PrefixJoin]:
    """Return every row with its set's ``node`` id, and the prefix join over candidate nodes."""
    if not 0 < percent <= 100:
        raise ValueError("the similarity must be from 1 to 100 percent")
    docs = select_id_and_text(docs).withColumn("text_hash", text_hash())
    flagged_docs = join_with_auto_broadcast(
        docs, _find_candidate_texts(docs, width, percent), "text_hash", "left"
    )
    sets = flagged_docs.mapInArrow(partial(_build_set_records, width), _SET_SCHEMA)
    sets = materialize(sets.withColumn("row", monotonically_increasing_id()), "sets")

    nodes = (
        sets.filter(col("size") > 0).groupBy("identity").agg(F.min("row").alias("node"))
    )
    rows = lookup(sets.drop("shingles", "signature"), nodes, "identity", "left")
    rows = materialize(
        rows.withColumn("node", coalesce("node", "row")).drop("identity"), "rows"
    )
    candidates = rows.filter(col("linkable") & (col("node") == col("row"))).select(
        "node"
    )
    columns = col("row").alias("node"), "size", "shingles", "signature"
    distinct_sets = join_with_auto_broadcast(
        sets.filter("linkable").select(*columns), candidates, "node", "left_semi"
    )
    return rows, PrefixJoin.of(materialize(distinct_sets, "distinct-sets"), percent)


def _find_candidate_texts(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return the ``text_hash`` of every text that may match a different text.

    Extending the prefixes by n shingles guarantees that two matching sets share n more prefix
    shingles. Each text's score is therefore the number of its extended prefix shingles found in
    another text's prefix, minus the required overlap. Texts with a negative score are pruned.
    """
    schema = "token bigint, text_hash bigint, points bigint"
    scores = docs.drop("doc_id").mapInArrow(
        partial(_emit_partial_overlap_scores, width, percent), schema
    )
    token_window = Window.partitionBy("token")
    is_shared = F.min("text_hash").over(token_window) != F.max("text_hash").over(
        token_window
    )
    confirmed_scores = scores.withColumn(
        "due", is_shared | (col("token") == col("text_hash"))
    ).filter("due")
    candidate_flags = confirmed_scores.groupBy("text_hash").agg(
        (F.sum("points") >= 0).alias("linkable")
    )
    return materialize(candidate_flags.filter("linkable"), "linkable")


def _emit_partial_overlap_scores(
    width: int, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's partial score, keyed by its own hash, and its shingles to match globally.

    A shingle shared within the task's buffer is scored map-side and emitted only once, with a
    placeholder text hash, so frequent shingles do not skew the shuffle.
    """
    prefixes = (
        _build_extended_prefixes(batch, width, percent)
        for batch in slice_batches(batches)
    )
    while buffered := list(islice(prefixes, MAX_BUFFERED_SLICES)):
        tokens, prefix_lengths, required_overlaps, hashes = map(
            np.concatenate, zip(*buffered)
        )
        order = np.argsort(tokens)
        tokens = tokens[order]
        text_indices = np.repeat(np.arange(len(hashes)), prefix_lengths)[order]
        is_group_start = is_run_start(tokens)
        group_ids = np.cumsum(is_group_start) - 1
        is_shared = (
            np.bincount(group_ids, is_run_start(tokens, hashes[text_indices])) > 1
        )[group_ids]
        partial_scores = (
            np.bincount(text_indices[is_shared], minlength=len(hashes))
            - required_overlaps
        )
        yield pa.record_batch(
            {"token": hashes, "text_hash": hashes, "points": partial_scores}
        )

        source_hashes = np.where(is_shared, tokens, hashes[text_indices])[
            is_group_start
        ]
        token_scores = np.where(is_shared[is_group_start], -1, np.bincount(group_ids))
        yield pa.record_batch(
            {
                "token": tokens[is_group_start],
                "text_hash": source_hashes,
                "points": token_scores,
            }
        )


def _build_extended_prefixes(
    batch: pa.RecordBatch, width: int, percent: int
) -> tuple[np.ndarray, ...]:
    """Return the concatenated prefixes, their lengths and required overlaps, and the text hashes."""
    shingles, sizes = build_shingle_sets(batch["text"], width)
    min_set_overlaps = -(-sizes * percent // 100)
    prefix_lengths = np.minimum(
        sizes - min_set_overlaps + 1 + sizes * PREFIX_EXTENSION_PERCENT // 100, sizes
    )
    text_indices, positions = expand_counts(prefix_lengths)
    # The smallest set that could match has the shortest extension, which bounds the prefix overlap.
    required_overlaps = 1 + min_set_overlaps * PREFIX_EXTENSION_PERCENT // 100
    tokens = shingles[counts_to_offsets(sizes)[text_indices] + positions].view(np.int64)
    return tokens, prefix_lengths, required_overlaps, batch["text_hash"].to_numpy()


def _build_set_records(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle set's size and digest, with shingles and signatures for candidates only."""
    for batch in slice_batches(batches):
        shingles, sizes = build_shingle_sets(batch["text"], width)
        shingle_sets = np.split(shingles, counts_to_offsets(sizes)[1:-1])
        is_candidate = batch["linkable"].is_valid().to_numpy(zero_copy_only=False)
        candidate_shingles = shingles[np.repeat(is_candidate, sizes)]
        columns = {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "size": sizes,
            "identity": [
                hashlib.sha256(shingle_set).hexdigest()[:32]
                for shingle_set in shingle_sets
            ],
            "linkable": is_candidate,
            "shingles": lists(candidate_shingles.view(np.int64), sizes * is_candidate),
            "signature": lists(
                compute_signatures(candidate_shingles, sizes[is_candidate]),
                SIGNATURE_WORDS * is_candidate,
            ),
        }
        yield pa.record_batch(columns)
