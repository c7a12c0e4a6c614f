import hashlib
from collections import defaultdict
from unittest import mock

import numpy as np
import pytest

from reeltally.llm import exact_dedup
from reeltally.llm.exact_dedup import (
    Snapshot,
    drop_exact_duplicates,
    find_exact_duplicates,
    ingest,
)
from reeltally.llm.fuse_filter import FuseFilter
from tests.llm.support import documents, lower, make_edge_case_rows
from tests.support import assert_rows, collect_sorted_rows


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[lower(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(
        2**64, size=size + 100_000, dtype=np.uint64
    )
    fuse_filter = FuseFilter.of(np.tile(keys[:size], 2))
    assert fuse_filter.may_hold(keys[:size]).all()
    assert fuse_filter.may_hold(keys[size:]).mean() < 0.006
    assert size < 100_000 or 8 * fuse_filter.slots.nbytes / size < 9.6


def test_batched_dedup_handles_edge_cases_and_hot_key(spark, as_if_large):
    rows = make_edge_case_rows() + [
        (i, "Hot" if i % 3 == 0 else f"text {i % 70}") for i in range(-150, 150)
    ]
    assert_rows(
        find_exact_duplicates(documents(spark, rows), batches=3).drop("doc_key"),
        brute_force_dedup(rows),
    )


def test_resolves_hash_collisions_by_comparing_bytes(spark):
    rows = [(i, f"text {i % 90}") for i in range(120)]
    with mock.patch.object(exact_dedup, "KEY_DIGITS", 1):
        assert_rows(
            find_exact_duplicates(documents(spark, rows)).drop("doc_key"),
            brute_force_dedup(rows),
        )


def test_immutable_snapshot_takes_precedence_over_larger_batch(spark, tmp_path):
    existing_docs = documents(spark, [(1, "Known"), (2, "other")])
    path = str(tmp_path / "snapshot")
    new_rows = [(5, "KNOWN"), (6, "known"), (7, "new"), (8, "NEW")] + [
        (i, str(i)) for i in range(9, 99)
    ]
    with mock.patch.object(exact_dedup, "KEYS_PER_SHARD", 3):
        ingest(existing_docs, [], path)
        result = ingest(
            documents(spark, new_rows), [Snapshot.open(existing_docs, path)]
        )
    actual = collect_sorted_rows(result.select("doc_id", "keep_id", "kept"))
    assert actual[:4] == [(5, 1, False), (6, 1, False), (7, 8, False), (8, 8, True)]
    assert actual[4:] == [(i, i, True) for i in range(9, 99)]
    with pytest.raises(FileExistsError):
        ingest(existing_docs, [], path)


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark, as_if_large):
    docs = documents(
        spark,
        [(1, "a"), (2, "A"), (2, "A"), (2, "b"), (None, "c"), (None, "c"), (3, None)],
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [(2, "A"), (2, "b"), (None, "c"), (3, None)],
    )
