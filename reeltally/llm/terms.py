"""Term extraction and selection of terms that are predictive of a class.

A term is either a lowercased word stripped of surrounding punctuation, or a stem: a prefix of the
word followed by ``*``, which also matches unseen inflections.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, least, lit, log

from reeltally.llm.words import (
    SLICE_BYTES,
    Words,
    is_run_start,
    slice_batches,
    with_suffix,
)

STEM_LENGTHS = (4, 5, 6, 7)
STEM_MARK = "*"
PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…"

# Approximate number of distinct terms each document adds, for the multiple-testing correction.
TERMS_PER_DOCUMENT = 100

# Hash collisions let extra terms through the prefilter, which costs time but never drops a term.
PREFILTER_SLOTS = 2**24


def find_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the sorted, distinct (text index, term id) pairs as two arrays, and the vocabulary.

    If no vocabulary is given, it is built from all terms in ``texts``.
    """
    words = Words(texts, lower=True)
    encoded = words.strings().dictionary_encode()
    normalized = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), PUNCTUATION)
    stems = (
        with_suffix(pc.utf8_slice_codeunits(normalized, 0, n), STEM_MARK)
        for n in STEM_LENGTHS
    )
    forms = pa.concat_arrays([normalized, *stems])
    vocabulary = forms.unique() if vocabulary is None else vocabulary

    term_ids = pc.index_in(forms, vocabulary).fill_null(-1).to_numpy()
    term_ids = term_ids.reshape(1 + len(STEM_LENGTHS), -1).take(
        encoded.indices.to_numpy(), axis=1
    )
    form_idx, word_idx = np.nonzero(term_ids >= 0)
    pairs = np.sort((words.owners()[word_idx] << 32) | term_ids[form_idx, word_idx])
    pairs = pairs[is_run_start(pairs)]
    return pairs >> 32, pairs & (2**32 - 1), vocabulary


def select_predictive_terms(examples: DataFrame, min_precision: float) -> list[str]:
    """Return the terms associated with a high ``target``, most significant first.

    The mean target of the examples containing a term must reach ``min_precision`` and be
    significantly above the overall mean after correcting for multiple testing.
    """
    num_examples, prior = examples.agg(count("*"), avg("target")).first()
    if not num_examples or not 0 < prior < 1:
        return []
    min_evidence = math.log(num_examples * TERMS_PER_DOCUMENT)
    count_terms = partial(
        _count_candidate_terms, _build_prefilter(examples, prior, min_evidence)
    )
    partial_counts = examples.mapInArrow(
        count_terms, "term string, n bigint, positive double"
    )
    term_stats = partial_counts.groupBy("term").agg(
        F.sum("n").alias("n"), (F.sum("positive") / F.sum("n")).alias("precision")
    )
    selected = (
        term_stats.filter(col("precision") >= max(min_precision, prior))
        .select(
            "term", (col("n") * _kl_divergence("precision", prior)).alias("evidence")
        )
        .filter(col("evidence") >= min_evidence)
        .toArrow()
    )
    return selected.sort_by([("evidence", "descending"), ("term", "ascending")])[
        "term"
    ].to_pylist()


def _kl_divergence(rate_column: str, prior: float) -> Column:
    rate = least(rate_column, lit(1 - 1e-9))
    return rate * log(rate / prior) + (1 - rate) * log((1 - rate) / (1 - prior))


def _build_prefilter(
    examples: DataFrame, prior: float, min_evidence: float
) -> np.ndarray:
    """Build a bitmap of the hash slots that may contain a term reaching ``min_evidence``.

    KL divergence is convex, so a term's evidence is bounded by the summed divergence of its
    examples above the prior. Only those examples are read, and most terms then skip the shuffle.
    """
    above_prior = examples.filter(col("target") > prior)
    above_prior = above_prior.select(
        "text", _kl_divergence("target", prior).alias("target")
    )
    by_slot = above_prior.mapInArrow(
        _emit_slot_bounds, "slot int, bound double"
    ).groupBy("slot")
    passing = by_slot.agg(F.sum("bound").alias("bound")).filter(
        col("bound") >= min_evidence - 1e-3
    )
    slot_mask = np.zeros(PREFILTER_SLOTS, bool)
    slot_mask[passing.select("slot").toArrow()["slot"].to_numpy()] = True
    return np.packbits(slot_mask, bitorder="little")


def _emit_slot_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for slots, counts in _count_terms_with_slots(batches):
        yield pa.record_batch({"slot": slots, "bound": counts["positive"]})


def _count_candidate_terms(
    screen: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for slots, counts in _count_terms_with_slots(batches):
        yield counts.filter((screen[slots >> 3] >> (slots & 7)) & 1 > 0)


def _count_terms_with_slots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    for batch in slice_batches(batches, 4 * SLICE_BYTES):
        text_idx, term_ids, vocabulary = find_terms(batch["text"])
        slots = Words(with_suffix(vocabulary, ".")).hashes() % PREFILTER_SLOTS
        target_sums = np.bincount(
            term_ids, batch["target"].to_numpy()[text_idx]
        ).astype(float)
        columns = [vocabulary.cast(pa.string()), np.bincount(term_ids), target_sums]
        yield slots.astype(np.int32), pa.record_batch(
            columns, names=["term", "n", "positive"]
        )
