import math
import random
from collections import Counter
from itertools import pairwise
from unittest import mock

import numpy as np
import pytest
from pyspark import cloudpickle

from reeltally.llm import context_counts, lm_scoring
from reeltally.llm.context_counts import (
    ContextCounter,
    PathCounts,
    KeyCounts,
    materialize_blocks,
    split_into_waves,
    build_context_keys,
)
from reeltally.llm.context_mixing import END, ContextMixer, WordCode, document_indices
from reeltally.llm.corpus import select_id_and_text
from reeltally.llm.lm_scoring import Alphabet, fit_language_model
from reeltally.llm.shared import BroadcastValue
from reeltally.llm.words import counts_to_offsets
from reeltally.operators.packed import pack, pack_sorted, unpack
from tests.llm.support import (
    documents,
    lower,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_rows, collect_sorted_rows, count_shuffled_rows

BASE_SCORE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


def tokens(text):
    return [*split_words(lower(text)), None]


def brute_force_base_scores(train_rows, rows):
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        base_score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(
            count > 0 for count in token_counts
        ), counts.total(), base_score


def make_markov_text(seed: int, n_words: int = 200) -> str:
    """Generate synthetic text in which each word has only two possible successors."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(n_words):
        state = (2 * state + rng.randrange(2)) % 61
        words.append(f"s{state}")
    return " ".join(words)


def encode_and_count_contexts(code, train_symbols, symbols):
    """Return the symbols and the counts of their contexts in the training symbols."""
    train_keys, query_keys = (
        build_context_keys(code, seq, code.contexts(seq))
        for seq in (train_symbols, symbols)
    )
    counts = KeyCounts(code, *np.unique(train_keys, return_counts=True)).paths(
        query_keys.ravel()
    )
    starts = counts_to_offsets(np.tile(code.lengths[symbols] + 1, len(query_keys)))[:-1]
    return symbols, PathCounts(counts, starts.reshape(query_keys.shape))


def test_untrained_mixer_predicts_normalized_weights():
    weights = np.random.default_rng(0).uniform(0.5, 50, 40)
    symbols = np.array([*range(1, 40), END])
    code = WordCode.of(weights)
    log_probs = ContextMixer(code).log_probabilities(
        *encode_and_count_contexts(code, symbols, symbols)
    )
    assert np.exp(log_probs) == pytest.approx(
        weights[symbols] / weights.sum(), rel=1e-4
    )


def test_probabilities_sum_to_one_and_ignore_other_documents():
    rng = np.random.default_rng(1)
    mixer = ContextMixer(WordCode.of(rng.uniform(1, 9, 12)))
    train_symbols = np.array([END])
    for _ in range(20):
        symbols = np.append(np.repeat(rng.integers(12, size=200), 2), END)
        mixer.learn(*encode_and_count_contexts(mixer.code, train_symbols, symbols))
        train_symbols = np.append(train_symbols, symbols)

    def get_log_probs(*symbols):
        return mixer.log_probabilities(
            *encode_and_count_contexts(mixer.code, train_symbols, np.array(symbols))
        )

    next_symbol_log_probs = [
        get_log_probs(5, 5, 7, symbol, END)[3] for symbol in range(12)
    ]
    assert np.exp(next_symbol_log_probs).sum() == pytest.approx(1, abs=1e-5)
    assert get_log_probs(4, 3, END, 3, 4, END)[3:] == pytest.approx(
        get_log_probs(3, 4, END)
    )


def test_contexts_do_not_collide_when_exceeding_shard_size(spark):
    def make_bigram_text(seed, shift=0):
        word_ids = random.Random(seed).sample(range(2000), 100)
        return " ".join(
            f"a{word_id} b{(word_id + shift) % 2000}" for word_id in word_ids
        )

    rows = [(i, make_bigram_text(i)) for i in range(400)]
    model = fit_language_model(documents(spark, rows), table_bits=10)
    test_docs = documents(
        spark, [(1, make_bigram_text(999)), (2, make_bigram_text(999, shift=777))]
    )
    matched, mismatched = sorted(model.score(test_docs).collect())
    assert matched.score > 0.8 * mismatched.score

    joined = model.counter.join(
        materialize_blocks(select_id_and_text(test_docs)), model.context_counts
    )
    expected_counts = Counter(
        pair for _, text in rows for pair in pairwise([None, *tokens(text)])
    )
    for docs, symbols, _, paths in model.counter.read(joined.toArrow().to_batches()):
        actual_counts = paths.counts[
            paths.starts[0] + model.counter.code.lengths[symbols]
        ]
        block_tokens = [
            token for text in docs["text"].to_pylist() for token in tokens(text)
        ]
        assert actual_counts.tolist() == [
            expected_counts[pair] for pair in pairwise([None, *block_tokens])
        ]


def test_shard_batches_small_lookup_requests(monkeypatch):
    monkeypatch.setattr(context_counts, "_KEYS_PER_BUNDLE", 1000, raising=False)
    rng = np.random.default_rng(2)
    code = WordCode.of(rng.uniform(1, 9, 30))
    symbols = np.append(rng.integers(30, size=900), END)
    keys = build_context_keys(code, symbols, code.contexts(symbols))
    key_counts = np.array(np.unique(keys[:, :600], return_counts=True), np.uint64)
    requests = [
        np.sort(rng.choice(np.unique(keys), 10, replace=False)) for _ in range(250)
    ]
    expected = [
        KeyCounts(code, *key_counts).paths(request).tolist() for request in requests
    ]

    messages = (
        context_counts._build_messages([0], i, [payload])
        for i, payload in enumerate([key_counts, *requests], -1)
    )
    with mock.patch.object(
        KeyCounts, "paths", autospec=True, side_effect=KeyCounts.paths
    ) as paths_spy:
        batches = list(ContextCounter(code, None, 1)._answer(messages))
    responses = [row for batch in batches for row in batch.to_pylist()]
    assert [(row["to"], unpack(row["data"]).tolist()) for row in responses] == [
        *enumerate(expected)
    ]
    assert paths_spy.call_count == 3


@pytest.mark.parametrize("n_known", [0, 1, 2, 25])
def test_paths_returns_subtree_count_for_each_node(n_known):
    rng = np.random.default_rng(5)
    code = WordCode.of(rng.uniform(1, 9, 12))
    query_keys = [
        context << 4 | symbol
        for context in (0, 1, 7, 2**60 - 1)
        for symbol in range(12)
    ]
    known_keys = np.sort(
        rng.choice(np.array(query_keys, np.uint64), n_known, replace=False)
    )
    counts = rng.integers(1, 2**33, size=n_known)
    counts_by_key = Counter(dict(zip(known_keys.tolist(), counts.tolist())))
    expected = []
    for key in query_keys:
        symbol, edge, low, high = key % 16, 0, 0, 12
        for _ in range(code.lengths[symbol] + 1):
            expected.append(
                sum(counts_by_key[key - symbol + other] for other in range(low, high))
            )
            node = code.children[edge]
            edge, low, high = (
                (2 * node, low, node) if symbol < node else (2 * node + 1, node, high)
            )
    assert (
        KeyCounts(code, known_keys, counts)
        .paths(np.array(query_keys, np.uint64))
        .tolist()
        == expected
    )


def test_joined_block_is_tokenized_once_without_count_lookups(spark):
    rows = [(i % 3 or None, generate_text(i % 4, 150)) for i in range(6)] + [
        (7, None),
        (8, "É é " * 9),
    ]
    docs = documents(spark, rows).coalesce(1)
    model = fit_language_model(docs, symbol_words=20, table_bits=12)
    counter, code = model.counter, model.counter.code
    joined = (
        counter.join(materialize_blocks(select_id_and_text(docs)), model.context_counts)
        .toArrow()
        .to_batches()
    )

    [(_, symbols, contexts, paths)] = counter.read(joined)
    keys = build_context_keys(code, symbols, contexts).T
    doc_indices = document_indices(symbols) - 1
    counts_per_doc = []
    for doc_mask in (doc_indices == doc_index for doc_index in range(len(rows))):
        leave_one_out_counts = KeyCounts(
            code, *np.unique(keys[~doc_mask], return_counts=True)
        )
        counts_per_doc.append(leave_one_out_counts.paths(keys[doc_mask].ravel()))
    starts = counts_to_offsets(np.repeat(code.lengths[symbols] + 1, len(contexts)))[
        :-1
    ].reshape(keys.shape)
    expected_mixer = ContextMixer(code)
    expected_mixer.learn(symbols, PathCounts(np.concatenate(counts_per_doc), starts.T))
    expected_scores = np.bincount(
        doc_indices, expected_mixer.log_probabilities(symbols, paths)
    ) / math.log(10)

    with (
        mock.patch.object(
            KeyCounts, "paths", autospec=True, side_effect=KeyCounts.paths
        ) as paths_spy,
        mock.patch.object(
            Alphabet, "look_up", autospec=True, side_effect=Alphabet.look_up
        ) as look_up_spy,
    ):
        [summary] = lm_scoring._train_partition(counter, ContextMixer(code), joined)
        [scored] = lm_scoring._score_partition(
            model.alphabet, counter, expected_mixer, joined
        )
    assert summary["value"].to_pylist() == expected_mixer.summary().tolist()
    assert scored["mixer_score"].to_numpy() == pytest.approx(expected_scores, rel=1e-12)
    assert (paths_spy.call_count, look_up_spy.call_count) == (0, 2)


def test_broadcast_value_is_deserialized_once_across_tasks(spark):
    deserialize, args = BroadcastValue(spark, ["a", "b"]).__reduce__()
    assert deserialize(*args) == ["a", "b"]
    assert deserialize(*args) is deserialize(*args)


@pytest.mark.parametrize("width", range(1, 9))
def test_pack_uses_minimum_byte_width(width):
    for max_value in (256 ** (width - 1), 256**width - 1):
        packed = pack(np.array([0, max_value, max_value // 3], np.uint64))
        assert (packed[0], unpack(packed).tolist()) == (
            width,
            [0, max_value, max_value // 3],
        )


def test_lookup_does_not_shuffle_counts_or_serialize_word_code(spark):
    rows = [(i, generate_text(i, 200)) for i in range(50)]
    model = fit_language_model(documents(spark, rows), table_bits=11)
    query_blocks = materialize_blocks(select_id_and_text(documents(spark, [(1, "")])))
    joined = model.counter.join(query_blocks, model.context_counts)
    assert model.context_counts.count() > 10 > count_shuffled_rows(joined)
    assert len(cloudpickle.dumps(model.counter)) < 2000
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("scratch")
    ]


def test_counts_and_scores_are_independent_of_wave_count(spark, monkeypatch):
    def fit_with_waves(n_waves):
        monkeypatch.setattr(context_counts, "COUNT_WAVES", n_waves)
        monkeypatch.setattr(context_counts, "LOOKUP_WAVES", n_waves)
        return fit_language_model(docs, symbol_words=30, table_bits=10)

    monkeypatch.setattr(context_counts, "FEW_BLOCKS", 0)
    parallelism = spark.sparkContext.defaultParallelism
    rows = [(i % 5 or None, make_markov_text(i)) for i in range(6 * parallelism)]
    docs = documents(spark, rows).coalesce(1).repartition(2 * parallelism)
    one_wave_model = fit_with_waves(1)
    expected = collect_sorted_rows(one_wave_model.score(docs))
    two_wave_model = fit_with_waves(2)
    assert [
        wave.count()
        for wave, _ in split_into_waves(materialize_blocks(select_id_and_text(docs)))
    ] == [parallelism, parallelism]
    assert sorted(collect_sorted_rows(two_wave_model.context_counts)) == sorted(
        collect_sorted_rows(one_wave_model.context_counts)
    )
    assert_rows(one_wave_model.score(docs), expected)


def test_mixer_resumed_from_summary_matches_uninterrupted_training():
    rng = np.random.default_rng(3)
    code = WordCode.of(rng.uniform(1, 9, 12))
    first, second = (
        np.append(np.repeat(rng.integers(12, size=200), 2), END) for _ in range(2)
    )
    uninterrupted = ContextMixer(code)
    resumed = ContextMixer(code)
    uninterrupted.learn(*encode_and_count_contexts(code, second, first))
    resumed.adopt(uninterrupted.summary())
    resumed.adopt(ContextMixer(code).summary())
    for mixer in (uninterrupted, resumed):
        mixer.learn(*encode_and_count_contexts(code, first, second))
    assert resumed.weights == pytest.approx(uninterrupted.weights, abs=1e-6)


@pytest.mark.parametrize("n_contexts", [1, 3, 5000])
def test_pack_sorted_compresses_keys_losslessly(n_contexts):
    rng = np.random.default_rng(4)
    contexts = (
        rng.choice(rng.integers(2**47, size=n_contexts, dtype=np.uint64), 9000) << 17
    )
    keys = contexts | rng.integers(2**17, size=9000, dtype=np.uint64)
    keys = np.unique(np.append(keys, np.array([0, 2**64 - 1], np.uint64)))
    rows = np.array([keys, rng.integers(2**40, size=len(keys), dtype=np.uint64)])
    for values in (rows, rows[:, 1:-1], keys, keys[-1:]):
        assert unpack(pack_sorted(values, 17)).tolist() == values.ravel().tolist()
    assert len(pack_sorted(keys, 17)) < 0.8 * len(pack(keys))


def test_counts_are_exact_for_edge_cases_with_mostly_rare_words(spark, as_if_large):
    train_rows = make_edge_case_rows()[3:]
    rows = [*make_edge_case_rows(), (20, "never seen " * 300)]
    model = fit_language_model(
        documents(spark, train_rows), symbol_words=20, table_bits=12
    )
    scores = model.score(documents(spark, rows)).toArrow()
    assert_rows(
        scores.select(BASE_SCORE_COLUMNS), brute_force_base_scores(train_rows, rows)
    )
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())


def test_learned_contexts_generalize_to_unseen_texts(spark):
    model = fit_language_model(
        documents(spark, [(i, make_markov_text(i, 4000)) for i in range(150)])
    )
    shuffled_text = " ".join(
        random.Random(0).sample(make_markov_text(999).split(), 200)
    )
    scores = model.score(
        documents(
            spark,
            [
                (1, make_markov_text(999)),
                (2, shuffled_text),
                (3, generate_text(0, 200)),
            ],
        )
    )
    fluent, shuffled, out_of_vocab = sorted(scores.collect())
    assert 200 * math.log10(1 / 2) > fluent.score > fluent.base_score / 3
    assert fluent.score > shuffled.score / 3 and out_of_vocab.n_known == 1
    assert fluent.bits_per_byte * (len(make_markov_text(999)) + 1) == pytest.approx(
        -fluent.score / math.log10(2)
    )


def test_words_outside_alphabet_are_scored_by_order_and_length(spark):
    train_docs = documents(spark, [(i, make_markov_text(i, 1000)) for i in range(150)])
    shuffled_text = " ".join(
        random.Random(0).sample(make_markov_text(999).split(), 200)
    )
    random_hex = random.Random(0).randbytes(500).hex()  # Synthetic test data.
    test_docs = documents(
        spark,
        list(
            enumerate(
                [make_markov_text(999), shuffled_text, random_hex[:10], random_hex]
            )
        ),
    )
    scores = fit_language_model(train_docs, symbol_words=0).score(test_docs)
    fluent, shuffled, short, long = sorted(scores.collect())
    assert fluent.score > shuffled.score / 2
    assert long.score < 20 * short.score and long.bits_per_byte > 4


def test_empty_training_set_has_no_known_tokens(spark):
    scores = fit_language_model(documents(spark, [])).score(
        documents(spark, [(1, "a b")])
    )
    assert collect_sorted_rows(scores.select(BASE_SCORE_COLUMNS)) == [(1, 3, 0, 0, 0.0)]
