import itertools
import random
import re

import pytest

from reeltally.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.support import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def max_window_matches(text, item):
    """Return the maximum number of matching words in a 13-word window, over all alignments."""
    doc_words, item_words = (
        re.findall(r"[^\W_]+", part.lower()) for part in (text, item)
    )
    return max(
        sum(
            0 <= i + shift < len(doc_words) and doc_words[i + shift] == item_words[i]
            for i in range(len(item_words))[start:][:13]
        )
        for shift in range(-len(item_words), len(doc_words))
        for start in range(len(item_words))
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("######",))


def test_overlap_allows_at_most_two_substitutions(spark):
    item = " ".join(f"t{i}" for i in range(13))
    edits = [
        positions
        for n in range(4)
        for positions in itertools.combinations(range(13), n)
    ]
    rows = [
        (
            i,
            f"{generate_text(i, i % 4)} {replace_words(item, *positions)} {generate_text(i, i % 3)}",
        )
        for i, positions in enumerate(edits)
    ]
    overlaps = find_overlaps(
        documents(spark, rows), documents(spark, [(0, item)], ITEMS_SCHEMA)
    )
    expected = [
        (i, 13 - len(positions))
        for i, positions in enumerate(edits)
        if len(positions) <= 2
    ]
    assert_rows(overlaps.select("doc_id", "matched_words"), expected)


def test_seed_blocks_match_brute_force_on_repetitive_text(spark, as_if_large):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abc", [3, 2, 1], k=rng.randrange(11, 45)))
        for _ in range(48)
    ]
    rows = list(enumerate(texts[:40]))
    items = list(enumerate(texts[40:]))
    overlaps = find_overlaps(
        documents(spark, rows),
        documents(spark, items, ITEMS_SCHEMA),
        seeds_per_block=120,
    )
    match_counts = [
        (i, j, max_window_matches(text, item)) for i, text in rows for j, item in items
    ]
    expected = [row for row in match_counts if row[2] >= 11]
    assert 10 < len(expected) < len(match_counts)
    assert_rows(overlaps.select("doc_id", "item_id", "matched_words"), expected)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    short_item = "Is this, in just nine words, a whole item?"
    items = [
        (None, generate_text(2, 40)),
        (1, None),
        (2, ""),
        (3, "one"),
        (4, short_item),
        (4, short_item),
    ]
    rows = make_edge_case_rows() + [
        (None, "so IS THIS in just nine words a whole item"),
        (20, replace_words(short_item, 8)),
    ]
    docs = documents(spark, rows)
    benchmark = documents(spark, items, ITEMS_SCHEMA)
    flags = collect_sorted_rows(flag_contaminated(docs, benchmark))
    assert len(flags) == len(rows)
    assert [row for row in flags if row[1]] == [
        (None, True, 1),
        (10, True, 1),
        (12, True, 1),
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert_rows(clean_docs.select("doc_id"), [row[:1] for row in flags if not row[1]])
