"""Document scoring with a context-mixing language model trained on the corpus.

Tokens are ASCII-lowercased words, plus one end-of-text token per text. All training tokens are
counted exactly in a distributed table. The most frequent words are the symbols of a
:class:`ContextMixer`; other words use byte fallback: the symbol ``RARE`` followed by their bytes,
which the mixer also predicts. Contexts always use the original word, even when it is rare.

Per-context symbol counts are stored in a sharded table that is joined with the texts. Each task
trains the mixer's weights online on its partition, predicting each text from leave-one-out counts.
The tasks' weights are averaged after each wave of texts, and the next wave resumes training from
the averaged weights.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
)

from reeltally.llm.context_counts import (
    ContextCounter,
    LayeredCounts,
    to_blocks,
    count_contexts,
    materialize_blocks,
    split_into_waves,
    build_context_keys,
)
from reeltally.llm.context_mixing import (
    END,
    FIRST_WORD,
    NUM_HASHED_PREDICTORS,
    RARE,
    ContextMixer,
    WordCode,
    hash_byte_contexts,
    document_indices,
    take,
)
from reeltally.llm.corpus import select_id_and_text, coalesce_input_splits
from reeltally.llm.shared import BroadcastValue
from reeltally.llm.words import (
    SLICE_BYTES,
    Words,
    counts_to_offsets,
    bytes_and_offsets,
    lists,
    is_run_start,
    slice_bounds,
    slice_batches,
    with_suffix,
)
from reeltally.operators.joins import lookup
from reeltally.sources.scratch import (
    materialize,
    materialize_sequentially,
    materialized,
)

# Limit the words with a dedicated symbol to bound the broadcast size. The rest use byte fallback.
MAX_SYMBOL_WORDS = 2**16

# The context counts get one additional shard per 2**SHARD_BITS occurrences.
SHARD_BITS = 22

# Additive smoothing pseudocount, applied to every token and to one unknown token.
SMOOTHING = 0.5

# Minibatch size: the number of tokens predicted before each weight update.
STEP_TOKENS = 32_768

# Rare words are byte-encoded in slices of this size so that their hashes fit in the CPU cache.
_SPELLING_BYTES = 2**15

_END_WORD = ""
_SCORE_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_tokens bigint, n_known bigint, "
    "count_score double, mixer_score double, rare array<string>"
)


@dataclass(frozen=True)
class Alphabet:
    """The sorted words that have a dedicated symbol, and the count of every symbol."""

    words: pa.Array
    counts: np.ndarray

    def look_up(self, words: Words) -> tuple[np.ndarray, pa.Array]:
        """Return one symbol per word and end-of-text token, along with the rare words."""
        strings = words.strings()
        indices = pc.index_in(strings, self.words)
        symbols = (
            indices.fill_null(RARE - FIRST_WORD).to_numpy().astype(np.intp) + FIRST_WORD
        )
        return np.insert(symbols, words.first[1:], END), strings.filter(
            indices.is_null()
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model. ``total_mass`` is the smoothed count of all tokens."""

    vocabulary: DataFrame
    train_tokens: int
    total_mass: float
    alphabet: Alphabet
    counter: ContextCounter
    context_counts: DataFrame
    mixer: ContextMixer

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every input row regardless of its id. Identical texts get the same score.

        ``score`` is the text's log10 probability and ``bits_per_byte`` is its cross-entropy, with
        the end-of-text token counted as one byte. ``base_score`` is the smoothed unigram log10
        probability. ``n_known`` is how many of the ``n_tokens`` were seen among the
        ``train_tokens``. A null or empty text has only the end-of-text token. Long texts are scored
        in full, other columns are ignored, and an empty input returns no rows.
        """
        alphabet = BroadcastValue(docs.sparkSession, self.alphabet)
        score_blocks = partial(_score_partition, alphabet, self.counter, self.mixer)
        wave_scores = []
        for wave_id, (blocks, num_tasks) in enumerate(
            split_into_waves(materialize_blocks(select_id_and_text(docs)))
        ):
            joined = self.counter.join(blocks, self.context_counts, num_tasks)
            key_columns = {"wave": lit(wave_id), "row": monotonically_increasing_id()}
            wave_scores.append(
                joined.mapInArrow(score_blocks, _SCORE_SCHEMA).withColumns(key_columns)
            )
        scored = materialize_sequentially(wave_scores, "scored")

        rare_words = scored.select("wave", "row", explode("rare").alias("word"))
        rare_counts = lookup(rare_words, self.vocabulary, "word", "left")
        rare_sums = rare_counts.groupBy("wave", "row").agg(
            count("n").alias("rare_known"),
            F.sum(log10(coalesce("n", lit(0)) + SMOOTHING)).alias("rare_score"),
        )
        rows = scored.join(rare_sums, ["wave", "row"], "left").fillna(
            0, rare_sums.columns
        )
        log_normalizer = col("n_tokens") * math.log10(self.total_mass)
        score = col("mixer_score")
        return rows.select(
            "doc_id",
            "n_tokens",
            (col("n_known") + col("rare_known")).alias("n_known"),
            lit(self.train_tokens).cast("bigint").alias("train_tokens"),
            (col("count_score") + col("rare_score") - log_normalizer).alias(
                "base_score"
            ),
            score.alias("score"),
            (-score * math.log2(10) / (col("n_bytes") + 1)).alias("bits_per_byte"),
        )


def fit_language_model(
    docs: DataFrame, symbol_words: int = MAX_SYMBOL_WORDS, table_bits: int = SHARD_BITS
) -> LanguageModel:
    """Train a model on all rows, including duplicates. With empty input, every word is unknown.

    The counts are independent of partitioning; the mixer's weights depend on it slightly.
    ``table_bits`` sets the shard size of the context counts, not how many counts are retained.
    """
    docs = select_id_and_text(docs)
    partial_counts = docs.select("text").mapInArrow(
        _count_tokens, "word string, n bigint"
    )
    vocabulary = materialize(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary"
    )
    vocab_size, num_tokens = vocabulary.agg(
        count("*"), coalesce(F.sum("n"), lit(0))
    ).first()
    alphabet = _build_alphabet(vocabulary, symbol_words)

    total_mass = num_tokens + SMOOTHING * (vocab_size + 1)
    weights = alphabet.counts + SMOOTHING
    weights[RARE] = total_mass - weights[alphabet.counts > 0].sum()
    code = WordCode.of(weights, _count_bytes(vocabulary) + SMOOTHING)
    num_shards = 1 + (
        NUM_HASHED_PREDICTORS
        * (num_tokens + _count_fallback_bytes(vocabulary, alphabet))
        >> table_bits
    )
    counter = ContextCounter(code, partial(_encode_texts, alphabet, code), num_shards)
    counter = counter.broadcast(docs.sparkSession)
    with materialized(to_blocks(docs), "blocks") as blocks:
        context_counts = count_contexts(counter, blocks)
        mixer = _train_mixer(counter, blocks, context_counts)
    return LanguageModel(
        vocabulary, num_tokens, total_mass, alphabet, counter, context_counts, mixer
    )


def _encode_texts(
    alphabet: Alphabet, code: WordCode, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated symbols and contexts, using byte fallback for rare words."""
    words = Words(texts, lower=True)
    symbols, rare_words = alphabet.look_up(words)
    contexts = code.contexts(symbols, np.insert(words.hashes(), words.first[1:], END))
    rare_indices = np.flatnonzero(symbols == RARE)
    widths = np.ones_like(symbols)
    rare_words = with_suffix(rare_words, " ")
    widths[rare_indices] += pc.binary_length(rare_words).to_numpy()
    positions = counts_to_offsets(widths)
    encoded = np.empty((1 + NUM_HASHED_PREDICTORS, positions[-1]), np.uint64)
    _fill(encoded, positions[:-1], symbols, contexts)
    for chunk in slice_bounds(rare_words, _SPELLING_BYTES):
        data, offsets = bytes_and_offsets(rare_words[chunk])
        lengths = np.diff(offsets)
        word_contexts = contexts[0, rare_indices[chunk]]
        byte_positions = np.repeat(
            positions[rare_indices[chunk]] + 1 - offsets[:-1], lengths
        ) + np.arange(len(data))
        byte_symbols = code.first_byte + data.astype(np.uint64)
        _fill(
            encoded,
            byte_positions,
            byte_symbols,
            hash_byte_contexts(data, lengths, word_contexts),
        )
    return encoded[0].view(np.intp), encoded[1:]


def _fill(
    encoded: np.ndarray,
    positions: np.ndarray,
    symbols: np.ndarray,
    contexts: np.ndarray,
) -> None:
    for row, values in zip(encoded, [symbols, *contexts]):
        row[positions] = values


def _decode_symbols(code: WordCode, encoded: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Recover the word-level symbols and rare words, as returned by :meth:`Alphabet.look_up`."""
    is_byte = encoded >= code.first_byte
    rare_bytes = (
        (encoded.compress(is_byte) - code.first_byte).astype(np.uint8).tobytes()
    )
    rare_text = pa.array([rare_bytes], pa.large_binary()).view(pa.large_string())
    return encoded.compress(~is_byte), Words(rare_text).strings()


def _count_bytes(vocabulary: DataFrame) -> np.ndarray:
    """Count byte frequencies across the distinct words, each terminated by a space."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(256, np.int64)
        for batch in batches:
            data, _ = bytes_and_offsets(
                with_suffix(batch["word"].cast(pa.large_string()), " ")
            )
            counts += np.bincount(data, minlength=256)
        yield pa.record_batch({"byte": np.arange(256), "n": counts})

    partial_counts = vocabulary.select("word").mapInArrow(
        count_partition, "byte bigint, n bigint"
    )
    totals = dict(partial_counts.groupBy("byte").sum("n").collect())
    return np.array([totals.get(byte, 0) for byte in range(256)])


def _count_fallback_bytes(vocabulary: DataFrame, alphabet: Alphabet) -> int:
    """Return the number of byte symbols needed to encode the rare training tokens."""
    words = vocabulary.filter(col("word") != _END_WORD)
    total_bytes = (
        words.agg(F.sum(col("n") * (octet_length("word") + 1))).first()[0] or 0
    )
    lengths = pc.binary_length(alphabet.words).to_numpy() + 1
    return total_bytes - int(alphabet.counts[FIRST_WORD:] @ lengths)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 8 * SLICE_BYTES):
        words, counts = (
            Words(batch["text"], lower=True).strings().value_counts().flatten()
        )
        yield pa.record_batch([words.cast(pa.string()), counts], names=["word", "n"])
        yield pa.record_batch([[_END_WORD], [batch.num_rows]], names=["word", "n"])


def _build_alphabet(vocabulary: DataFrame, max_words: int) -> Alphabet:
    """Build the alphabet from the most frequent words.

    Words seen only once stay rare, so that the mixer learns the out-of-vocabulary rate.
    """
    is_end = col("word") == _END_WORD
    eligible = vocabulary.filter(
        is_end | ((col("n") > 1) & (octet_length("word") <= 100))
    )
    top_counts = dict(eligible.orderBy(~is_end, desc("n"), "word").take(max_words + 1))
    end_count = top_counts.pop(_END_WORD, 0)
    words = sorted(top_counts)
    return Alphabet(
        pa.array(words, pa.large_string()),
        np.array([end_count, 0, *map(top_counts.get, words)]),
    )


def _train_mixer(
    counter: ContextCounter, blocks: DataFrame, context_counts: DataFrame
) -> ContextMixer:
    mixer = ContextMixer(counter.code)
    schema = "place bigint, value double"
    for wave, num_tasks in split_into_waves(blocks):
        joined = counter.join(wave, context_counts, num_tasks)
        training_data = coalesce_input_splits(joined) if num_tasks is None else joined
        task_summaries = training_data.mapInArrow(
            partial(_train_partition, counter, mixer), schema
        )
        sums = task_summaries.groupBy("place").agg(F.sum("value").alias("value"))
        with materialized(sums, "weights") as materialized_sums:
            summary = materialized_sums.toArrow().sort_by("place")
        if summary.num_rows:
            mixer.adopt(summary["value"].to_numpy())
    return mixer


def _train_partition(
    counter: ContextCounter, start: ContextMixer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    code, mixer = counter.code, copy.deepcopy(start)
    for _, symbols, contexts, paths in counter.read(batches):
        doc_indices = document_indices(symbols)
        for minibatch in _split_minibatches(symbols):
            counts = LayeredCounts(code, symbols[minibatch], paths[minibatch])
            counts.leave_out_own(
                build_context_keys(code, symbols[minibatch], contexts[:, minibatch]),
                doc_indices[minibatch],
            )
            mixer.learn(symbols[minibatch], counts)
    summary = mixer.summary().astype(float)
    yield pa.record_batch({"place": np.arange(len(summary)), "value": summary})


def _score_partition(
    alphabet: Alphabet,
    counter: ContextCounter,
    mixer: ContextMixer,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    log_counts = np.log10(alphabet.counts + SMOOTHING)
    log_counts[RARE] = 0
    for batch, encoded, _, paths in counter.read(batches):
        symbols, rare_words = _decode_symbols(counter.code, encoded)
        sum_by_text = partial(np.add.reduceat, indices=_text_starts(symbols))
        symbol_log_probs = [
            mixer.log_probabilities(
                encoded[minibatch],
                LayeredCounts(counter.code, encoded[minibatch], paths[minibatch]),
            )
            for minibatch in _split_minibatches(encoded)
        ]
        text_log_probs = np.add.reduceat(
            np.concatenate(symbol_log_probs), _text_starts(encoded)
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            "n_tokens": sum_by_text(np.ones_like(symbols)),
            "n_known": sum_by_text(np.sign(alphabet.counts)[symbols]),
            "count_score": sum_by_text(log_counts[symbols]),
            "mixer_score": text_log_probs / math.log(10),
            "rare": lists(
                rare_words.cast(pa.string()),
                sum_by_text((symbols == RARE).astype(np.int64)),
            ),
        }
        yield pa.record_batch(columns)


def _text_starts(symbols: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.roll(symbols, 1) == END)


def _split_minibatches(symbols: np.ndarray) -> list[slice]:
    """Return slices that split the symbols into minibatches at document boundaries."""
    starts = _text_starts(symbols)
    starts = starts[is_run_start(starts // STEP_TOKENS)].tolist()
    return list(map(slice, starts, [*starts[1:], len(symbols)]))
