import random
from collections import Counter
from itertools import combinations

import pytest

from reeltally.llm import prefix_join
from reeltally.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from tests.llm.support import (
    documents,
    replace_words,
    lower,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_rows, collect_sorted_rows


def shingles(text, width):
    words = split_words(lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(shingle_sets, percent):
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and 100 * overlap >= percent * (
            len(a) + len(b) - overlap
        ):
            yield i, j, overlap / (len(a) + len(b) - overlap)


def brute_force_clusters(rows, width, percent):
    shingle_sets, labels = [shingles(text, width) for _, text in rows], list(
        range(len(rows))
    )
    for i, j, _ in brute_force_similar_pairs(shingle_sets, percent):
        labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), doc_shingles, label in zip(rows, shingle_sets, labels):
        ids = [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        yield doc_id, len(doc_shingles), min(ids, default=None)


def families(seed):
    """Generate near-duplicate clusters by small edits, so many pairs are close to the threshold."""
    rng = random.Random(seed)
    texts = [generate_text(seed + i, rng.randrange(8, 120), 60) for i in range(12)]
    while len(texts) < 250:
        words = rng.choice(texts).split()
        position = rng.randrange(len(words) + 1)
        inserted = generate_text(rng.random(), rng.randrange(3), 60).split()
        words[position : position + rng.randrange(3)] = inserted
        texts.append(" ".join(words))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_components_match_brute_force(spark, as_if_large, width, percent):
    rows = families(percent)
    result = find_near_duplicates(documents(spark, rows), width, percent).toArrow()
    assert_rows(result.select(range(3)), brute_force_clusters(rows, width, percent))


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = families(1)
    edges, members = find_similar_pairs(documents(spark, rows), 2, 75)
    set_id_by_doc = dict(collect_sorted_rows(members))
    pairs = brute_force_similar_pairs([shingles(text, 2) for _, text in rows], 75)
    assert_rows(
        edges,
        {
            (*sorted([set_id_by_doc[i], set_id_by_doc[j]]), jaccard)
            for i, j, jaccard in pairs
            if jaccard < 1
        },
    )


def test_handles_edge_cases_and_pair_exactly_at_threshold(spark):
    rows = make_edge_case_rows() + [
        (n, " ".join(f"t{i}" for i in range(n))) for n in (20, 22, 25)
    ]
    result = find_near_duplicates(documents(spark, rows), 3, 90).toArrow()
    assert_rows(result.select(range(3)), brute_force_clusters(rows, 3, 90))
    assert {(22, 20), (25, 25)} <= set(
        collect_sorted_rows(result.select(["doc_id", "component_id"]))
    )


@pytest.fixture
def stored(monkeypatch):
    """Count the rows that the join materializes, keyed by table label."""
    counts = Counter()
    materialize = prefix_join.materialize

    def materialize_and_count(df, label):
        table = materialize(df, label)
        counts[label] += table.count()
        return table

    monkeypatch.setattr(prefix_join, "materialize", materialize_and_count)
    return counts


def test_deduplicates_large_cluster_without_materializing_all_pairs(spark, stored):
    base_text = generate_text(0, 300)
    rng = random.Random(0)
    rows = [
        (i, replace_words(base_text, *rng.sample(range(300), 2), mark=f"e{i}x"))
        for i in range(1500)
    ]
    docs = documents(spark, rows + [rows[0], (None, base_text), (1500, ""), (1501, "")])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated.select("doc_id")) == [
        (0,),
        (1500,),
        (1501,),
    ]
    assert stored["pairs"] + stored["half-pairs"] < 10 * len(rows)


def test_merges_cluster_with_no_hub_without_materializing_all_pairs(spark, stored):
    # Two documents meet the threshold only if their edits are at most two words apart.
    base_text = " ".join(f"t{position}" for position in range(100))
    rows = [
        (i, replace_words(base_text, 3 + i % 94, mark=f"e{i}x")) for i in range(12_000)
    ]
    result = find_near_duplicates(documents(spark, rows), 3, 90)
    assert collect_sorted_rows(result.groupBy("component_id").count()) == [
        (0, len(rows))
    ]
    assert stored["group-pairs"] < 200 * len(rows) and stored["pairs"] < 50 * len(rows)


def test_deferring_sets_to_later_passes_preserves_components(
    spark, monkeypatch, stored
):
    monkeypatch.setattr(prefix_join, "FIRST_PROBES", 1)
    rows = families(2)
    result = find_near_duplicates(documents(spark, rows), 3, 90).toArrow()
    assert_rows(result.select(range(3)), brute_force_clusters(rows, 3, 90))
    assert stored["labelled"] > stored["members"]
