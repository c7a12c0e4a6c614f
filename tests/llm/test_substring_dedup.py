import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm.recompression import find_anchored_fragments
from reeltally.llm.substring_dedup import remove_duplicate_substrings
from reeltally.llm.words import Words
from tests.llm.support import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_rows


def brute_force_dedup(rows, window=20):
    """Remove repeated windows. Texts with the same ID must not share one: their order is undefined."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (passage := " ".join(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        kept_text = " ".join(word for i, word in enumerate(words) if i not in removed)
        results[doc_id, text] = (doc_id, len(words), len(removed), kept_text)
    return [results[row] for row in rows]


def get_fragments(words, window):
    starts = np.arange(len(words) - window + 1)
    return find_anchored_fragments(
        Words(pa.array([" ".join(words)])).hashes(), starts, window
    )


@settings(max_examples=300, deadline=None)
@given(
    st.text("abcd", min_size=50, max_size=70),
    st.lists(st.text("abcde"), min_size=3),
    st.integers(1, 50),
)
def test_equal_windows_share_anchor_regardless_of_context(passage, fillers, window):
    words = passage.join(fillers)
    _, window_counts, keys, _ = get_fragments(words, window)
    key_by_window = {}
    for start, key in enumerate(np.repeat(keys, window_counts)):
        assert key_by_window.setdefault(words[start : start + window], key) == key
    assert window_counts.sum() == len(words) - window + 1


def test_shuffles_far_fewer_fragments_than_windows():
    assert len(get_fragments(generate_text(0, 50_000).split(), 20)[0]) < 10_000


@pytest.mark.parametrize("window", [3, 20, 50])
def test_matches_brute_force_on_duplicate_and_periodic_text(spark, as_if_large, window):
    rng = random.Random(window)
    source_words = generate_text(0, 400).split()

    def make_segment():
        start = rng.randrange(340)
        length = rng.randrange(70)
        excerpt = " ".join(source_words[start : start + length])
        periodic = " ".join(
            rng.choices("ab", k=rng.randrange(1, 5)) * rng.randrange(40)
        )
        return rng.choice(
            [
                excerpt,
                replace_words(excerpt, 25),
                periodic,
                generate_text(rng.random(), length),
            ]
        )

    texts = [
        " ".join(make_segment() for _ in range(rng.randrange(5))) for _ in range(200)
    ]
    rows = list(
        zip(rng.sample(range(-500, 500), 300), texts + [" ".join(source_words)] * 100)
    )
    assert_rows(
        remove_duplicate_substrings(documents(spark, rows), window).drop("removed"),
        brute_force_dedup(rows, window),
    )


def test_matches_brute_force_on_edge_case_rows(spark):
    assert_rows(
        remove_duplicate_substrings(documents(spark, make_edge_case_rows())).drop(
            "removed"
        ),
        brute_force_dedup(make_edge_case_rows()),
    )


def test_removed_ranges_match_hand_computed_values(spark):
    rows = [(1, "a b c d"), (2, "b c d x A b c\ny a b c"), (3, "z z z z")]
    deduplicated = sorted(
        remove_duplicate_substrings(documents(spark, rows), 3).collect()
    )
    assert [(row.kept_text, list(map(tuple, row.removed))) for row in deduplicated] == [
        ("a b c d", []),
        ("x A b c y", [(0, 3), (8, 11)]),
        ("z", [(1, 4)]),
    ]
