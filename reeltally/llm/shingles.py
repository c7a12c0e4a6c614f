"""Word shingle sets, represented as 64-bit hashes.

Words are ASCII-lowercased before comparison. A text shorter than the shingle width yields a single
shingle of all its words, and a text with no words yields none.

The most significant byte of a hash decreases with shingle length. Sorting therefore puts long
shingles first, and those are the rare ones regardless of corpus size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from reeltally.llm.words import (
    SpanHashes,
    Words,
    counts_to_offsets,
    expand_counts,
    is_run_start,
)

SHINGLE_WORDS = 5
SIGNATURE_WORDS = 8


def build_shingle_sets(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted distinct shingles, and the count per text."""
    words = Words(texts, lower=True)
    widths = np.minimum(words.counts, width)
    counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    text_idx, offset = expand_counts(counts)
    starts = words.first[text_idx] + offset
    ends = starts + widths[text_idx]
    cumulative_lengths = counts_to_offsets(words.ends - words.starts)
    inverted_length = np.maximum(
        255 - cumulative_lengths[ends] + cumulative_lengths[starts], 0
    ).astype(np.uint64)
    shingles = (inverted_length << 56) | (
        SpanHashes(words.hashes()).of(starts, ends) >> 8
    )
    for text_shingles in np.split(shingles, counts_to_offsets(counts)[1:-1]):
        text_shingles.sort()
    is_distinct = is_run_start(text_idx, shingles)
    return shingles[is_distinct], np.bincount(
        text_idx[is_distinct], minlength=len(texts)
    )


def least_shingle(texts: pa.Array) -> pa.Array:
    """Return each text's MinHash. The collision probability equals the Jaccard similarity."""
    shingles, sizes = build_shingle_sets(texts)
    min_hashes = np.zeros(len(texts), np.uint64)
    min_hashes[sizes > 0] = np.minimum.reduceat(
        shingles << 8, counts_to_offsets(sizes)[:-1][sizes > 0]
    )
    return pa.array(min_hashes.view(np.int64))


def compute_signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a bitmap of ``SIGNATURE_WORDS`` 64-bit words per set. Each shingle flips one bit."""
    bits = np.zeros(len(sizes) * SIGNATURE_WORDS, np.uint64)
    word_idx = ((shingles >> 6) % SIGNATURE_WORDS).astype(np.intp)
    word_idx += np.repeat(np.arange(len(sizes)) * SIGNATURE_WORDS, sizes)
    np.bitwise_xor.at(bits, word_idx, np.uint64(1) << (shingles & 63))
    return bits.view(np.int64)
