"""Byte-level BPE tokenization with a per-task cache that avoids re-encoding repeated words.

Byte-level BPE never merges across the start of a word, so a text can be split there and the pieces
encoded separately. The token ids are identical to those from encoding the whole text.
"""

from __future__ import annotations

from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from reeltally.llm.words import (
    counts_to_offsets,
    bytes_and_offsets,
    is_space,
    lists,
    release_memory,
)

# The cache stops growing at this size. Frequent words appear early; the rest are re-encoded.
MAX_CACHED_WORDS = 1_000_000

_WORDS_PER_CALL = 256

# UTF-8 lead bytes that can start a non-ASCII whitespace character.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class CachingEncoder:
    """Encodes batches of texts without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        pre_tokenizer = tokenizer.pre_tokenizer
        splits_words = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if (
            not splits_words
            or pre_tokenizer.add_prefix_space
            or tokenizer.normalizer is not None
        ):
            raise ValueError(
                "a byte-level BPE tokenizer that leaves its input as it is is needed"
            )
        self._tokenizer = tokenizer
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._token_bytes = np.array([len(token) for token in tokens])
        self._words = pa.chunked_array([], pa.large_string())
        self._ids = pa.chunked_array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, offsets = bytes_and_offsets(texts.cast(pa.large_string()).fill_null(""))
        splits = _safe_split_offsets(data, offsets)
        buffers = pa.py_buffer(splits), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(
            len(splits) - 1, *buffers
        ).dictionary_encode()
        release_memory()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(splits, offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # Look up the cached words in the batch, not the reverse, to keep the hash table small.
        batch_idx = pc.index_in(self._words, words)
        cached_idx = batch_idx.drop_null().to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[cached_idx] = False
        new_words = words.filter(is_new)
        new_ids = self._encode_words(new_words)
        ids = pa.concat_arrays(
            [*self._ids.filter(batch_idx.is_valid()).chunks, new_ids]
        )
        if len(self._words) < MAX_CACHED_WORDS:
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._ids = pa.chunked_array([*self._ids.chunks, new_ids])
        return ids.take(np.argsort(np.append(cached_idx, np.flatnonzero(is_new))))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, batching those that never merge with preceding text to halve the time."""
        data, offsets = bytes_and_offsets(words)
        can_batch = _is_word_start(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        can_batch[::_WORDS_PER_CALL] = False
        batch_bounds = pairwise(offsets[np.append(~can_batch, True)].tolist())
        texts = (data[start:end].tobytes().decode() for start, end in batch_bounds)
        encoded = (
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        return lists(
            ids,
            np.diff(
                np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
            ),
        )


def _safe_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find offsets no token can span: between texts, before a word's space, after an ASCII word."""
    is_boundary = np.append(_is_word_start(data), True)
    is_boundary[1:-1] |= is_space(data[1:]) & (data[:-1] > 32) & (data[:-1] < 127)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _is_word_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces followed by a character that cannot be whitespace."""
    is_non_whitespace = np.arange(256) > 32
    is_non_whitespace[list(_WHITESPACE_LEAD_BYTES)] = False
    is_start = np.zeros(len(data), bool)
    space_idx = np.flatnonzero(data[:-1] == 32)
    is_start[space_idx] = is_non_whitespace[data[space_idx + 1]]
    return is_start
