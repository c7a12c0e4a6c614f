"""Recompression (Jeż, 2015): parse identical substrings consistently, regardless of position.

Each round replaces every run of one symbol with a new symbol, then partitions the symbols into left
and right by hash and replaces every left-right pair. A new symbol's name is the hash of its parts,
so names are consistent across tasks without a shared dictionary.

Whether a symbol is formed depends only on its context: its own words and a few neighboring ones. If
a window of words contains the full context of a top-level symbol, every identical window has that
symbol at the same offset. Each window selects one such interior symbol as its anchor.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from reeltally.llm.words import (
    GOLDEN_GAMMA,
    SpanHashes,
    expand_counts,
    mix64,
    is_run_start,
)

_SENTINEL = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Symbols:
    """A sequence of symbols, each with its context as the word range ``[low, high)``."""

    names: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def merged(
        self,
        merge_with_next: np.ndarray,
        extend_left: np.ndarray,
        extend_right: np.ndarray,
    ) -> Symbols:
        """Merge adjacent symbols, extending the context on sides where a merge could continue."""
        first = np.flatnonzero(np.append(True, ~merge_with_next))
        last = np.append(first[1:], len(self.names)) - 1
        length = (last - first).astype(np.uint64)
        combined_hash = self.names[first] * GOLDEN_GAMMA + mix64(
            self.names[last] + length
        )
        return Symbols(
            np.where(first == last, self.names[first], mix64(combined_hash)),
            np.append(-1, self.low)[first + 1 - extend_left[first]],
            np.append(self.high, self.high[-1] + 1)[last + extend_right[last]],
        )


def recompress(word_hashes: np.ndarray, rounds: int) -> Symbols:
    """Return the top-level symbols for a non-empty array of word hashes."""
    symbols = Symbols(
        word_hashes, np.arange(len(word_hashes)), np.arange(len(word_hashes)) + 1
    )
    for round_idx in range(rounds):
        all_true = np.ones(len(symbols.names), bool)
        symbols = symbols.merged(
            symbols.names[1:] == symbols.names[:-1], all_true, all_true
        )
        is_left = (symbols.names >> round_idx) & 1 == 1
        symbols = symbols.merged(is_left[:-1] & ~is_left[1:], ~is_left, is_left)
    return symbols


def rounds_for_window(window: int) -> int:
    """Return the maximum number of rounds that keeps a typical context within half a window.

    Each round makes symbols a third longer and adds about three symbols to a context.
    """
    return int(math.log(1 + window / 2 / 9, 4 / 3))


def find_anchored_fragments(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group the windows at ``starts`` into fragments of consecutive windows with the same anchor.

    Returns each fragment's start offset, window count, anchor key and content hash. Identical
    windows always get the same key. A window with no interior symbol (e.g. inside a long run)
    becomes its own fragment, keyed by its content hash.
    """
    symbols = recompress(word_hashes, rounds_for_window(window))
    span_hashes = SpanHashes(word_hashes)
    anchors = _select_interior_anchors(symbols, len(word_hashes), window)[starts]
    first = np.flatnonzero(
        is_run_start(anchors, starts - np.arange(len(starts))) | (anchors == _SENTINEL)
    )
    start = starts[first]
    window_counts = np.diff(first, append=len(starts))
    anchors = anchors[first]
    content_hash = span_hashes.of(start, start + window_counts - 1 + window)
    key = content_hash.copy()
    anchor_idx = (anchors[anchors != _SENTINEL] & (2**32 - 1)).astype(np.intp)
    context_hash = span_hashes.of(symbols.low[anchor_idx], symbols.high[anchor_idx])
    key[anchors != _SENTINEL] = mix64(symbols.names[anchor_idx]) ^ context_hash
    return start, window_counts, key, content_hash


def _select_interior_anchors(symbols: Symbols, n_words: int, window: int) -> np.ndarray:
    """For each window start, select the interior symbol with minimal (context length, name, index).

    The three fields are packed into one integer, with the index in the low 32 bits.
    """
    context_length = symbols.high - symbols.low
    eligible = np.flatnonzero(
        (symbols.low >= 0) & (symbols.high <= n_words) & (context_length <= window)
    )
    capped_length = np.minimum(context_length[eligible], 255).astype(np.uint64)
    rank = (
        (capped_length << 56)
        | (symbols.names[eligible] >> 40 << 32)
        | eligible.astype(np.uint64)
    )
    min_start = np.maximum(symbols.high[eligible] - window, 0)
    symbol_idx, offset = expand_counts(symbols.low[eligible] - min_start + 1)
    anchors = np.full(n_words, _SENTINEL, np.uint64)
    np.minimum.at(anchors, min_start[symbol_idx] + offset, rank[symbol_idx])
    return anchors
