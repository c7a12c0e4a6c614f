"""Language-agnostic document statistics for separating prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from reeltally.llm.words import SpanHashes, Words, bytes_and_offsets, is_run_start

# Byte classes measured as a fraction of each text. Non-ASCII bytes count as lowercase.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_ends": b"\n",
    "blanks": b" \t",
}

# Features where higher values indicate prose, and features left unconstrained. For all others,
# higher means lower quality. This keeps a model from mistaking one corpus's style for quality.
PROSE_FEATURES = {"lower_case", "short_words", "open_with_letter", "close_with_letter"}
NEUTRAL_FEATURES = {"log_bytes", "log_words"}

PHRASE_WORDS = 5
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 25


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute per-text statistics, keyed by name. All are 0 for a null or empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    words = Words(texts)
    return (
        _byte_statistics(texts)
        | _word_statistics(words)
        | _repetition_statistics(words)
    )


def statistics_matrix(texts: pa.Array) -> np.ndarray:
    """Return the statistics as a feature matrix with one row per text."""
    return np.column_stack(list(text_statistics(texts).values()))


def directions() -> np.ndarray:
    """Return each feature's monotonic constraint on quality: 1, -1, or 0 if unconstrained."""
    names = text_statistics(pa.array([""]))
    return np.array(
        [
            1 if name in PROSE_FEATURES else -(name not in NEUTRAL_FEATURES)
            for name in names
        ]
    )


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = bytes_and_offsets(texts)
    counts = np.array(
        [np.bincount(part, minlength=256) for part in np.split(data, offsets[1:-1])]
    )
    byte_lengths = np.diff(offsets)
    return {"log_bytes": np.log1p(byte_lengths)} | {
        name: counts[:, list(byte_values)].sum(axis=1) / np.maximum(byte_lengths, 1)
        for name, byte_values in BYTE_CLASSES.items()
    }


def _word_statistics(words: Words) -> dict[str, np.ndarray]:
    text_idx = words.owners()
    lengths = words.ends - words.starts
    first_bytes = words.data[words.starts]
    last_bytes = words.data[words.ends - 1]
    is_letter = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
    word_features = {
        "word_bytes": lengths,
        "short_words": (lengths <= SHORT_WORD_BYTES) & is_letter[first_bytes],
        "long_words": lengths >= LONG_WORD_BYTES,
        "open_with_letter": is_letter[first_bytes],
        "close_with_letter": is_letter[last_bytes],
        "capitalized": (first_bytes >= ord("A")) & (first_bytes <= ord("Z")),
        "sentence_ends": last_bytes == ord("."),
    }
    return {"log_words": np.log1p(words.counts)} | {
        name: np.bincount(text_idx, values, len(words.counts))
        / np.maximum(words.counts, 1)
        for name, values in word_features.items()
    }


def _repetition_statistics(words: Words) -> dict[str, np.ndarray]:
    text_idx = words.owners()
    hashes = words.hashes()
    num_texts = len(words.counts)
    starts = np.flatnonzero(
        np.arange(len(text_idx)) + PHRASE_WORDS <= words.first[text_idx + 1]
    )
    ngrams = SpanHashes(hashes).of(starts, starts + PHRASE_WORDS)
    counts = {
        "stutters": np.bincount(text_idx, ~is_run_start(text_idx, hashes), num_texts)
    }
    counts["repeated_words"], counts["top_word"] = _count_repeats(
        text_idx, hashes, num_texts
    )
    counts["repeated_phrases"], counts["top_phrase"] = _count_repeats(
        text_idx[starts], ngrams, num_texts
    )
    return {name: count / np.maximum(words.counts, 1) for name, count in counts.items()}


def _count_repeats(
    text_idx: np.ndarray, hashes: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicate hashes per text, both in total and for the most frequent hash."""
    index_bits = num_texts.bit_length()
    keys = np.sort(
        (text_idx.astype(np.uint64) << (64 - index_bits)) | (hashes >> index_bits)
    )
    run_starts = np.flatnonzero(is_run_start(keys))
    repeat_counts = np.diff(run_starts, append=len(keys)) - 1
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, text_idx[run_starts], repeat_counts)
    return np.bincount(text_idx[run_starts], repeat_counts, num_texts), max_repeats
