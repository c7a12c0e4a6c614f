import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from reeltally.llm.corpus import ARROW_BATCH_BYTES, select_id_and_text
from reeltally.llm.shingles import build_shingle_sets
from reeltally.llm.words import SpanHashes, Words, slice_bounds
from tests.llm.support import lower, split_words

TEXTS = st.lists(
    st.none() | st.text("aAbé\x00\x85\u00a0 \t\n", max_size=60), min_size=1
)


@given(TEXTS, st.booleans())
def test_word_splitting_matches_regex_on_sliced_arrays(texts, to_lower):
    words = Words(pa.array(["Skipped text", *texts], pa.string())[1:], to_lower)
    expected = [split_words(lower(text) if to_lower else text) for text in texts]
    assert words.strings().to_pylist() == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))


@given(st.lists(st.text("a\x00", min_size=1, max_size=30)))
def test_hashes_are_equal_iff_words_are_equal(words):
    hashes = Words(pa.array([" ".join(words), *words])).hashes().tolist()
    assert hashes[: len(words)] == hashes[len(words) :]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_span_hashes_depend_on_content_and_order_but_not_position():
    spans = SpanHashes(Words(pa.array(["a b c a b c b a c"])).hashes())
    first, repeated, reordered = spans.of(np.array([0, 3, 6]), np.array([3, 6, 9]))
    assert first == repeated != reordered


@given(TEXTS)
def test_slices_cover_every_text_once(texts):
    column = pa.array(texts, pa.string())
    assert (
        sum((column[bounds].to_pylist() for bounds in slice_bounds(column, 50)), [])
        == texts
    )


def test_short_texts_have_one_shingle_and_blank_texts_have_none():
    _, sizes = build_shingle_sets(
        pa.array([None, " ", "a", "a b", "a b c", "a b c A B C a"]), 3
    )
    assert sizes.tolist() == [0, 0, 1, 1, 1, 3]


def test_arrow_batch_size_is_bounded(spark):
    docs = spark.range(40, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('x', 1e6) AS text"
    )
    batch_sizes = select_id_and_text(docs).mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n bigint",
    )
    assert max(row.n for row in batch_sizes.collect()) < 2 * ARROW_BATCH_BYTES
