import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reeltally.llm import packing
from reeltally.llm.grouping_genetic import Island
from reeltally.llm.tokenizing import CachingEncoder
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows, collect_sorted_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_JSON = (TOKENIZER_DIR / packing.TOKENIZER_FILE).read_text(encoding="utf-8")
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
ENCODER = CachingEncoder(TOKENIZER_JSON)
FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u2003\u3000'!1aé漢🙂",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


def ids_of(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def brute_force_pieces(rows, capacity=2048):
    for doc_id, text in rows:
        token_ids = np.array([*ids_of(text), 0], "<u4")
        for piece_index, end in enumerate(range(len(token_ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, zlib.crc32(
                token_ids[start:end]
            )


def validate_and_count_sequences(packed: pa.Table, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed.select(["sequence_id", "offset", "length"])
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_caching_encoder_matches_full_text_tokenization(texts):
    token_ids, offsets = ENCODER.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert [
        text_tokens.tolist() for text_tokens in np.split(token_ids, offsets[1:-1])
    ] == list(map(ids_of, texts))


def test_rejects_tokenizer_not_splittable_at_word_boundaries():
    with pytest.raises(ValueError):
        CachingEncoder(
            (TOKENIZER_DIR / "word_bpe_49k.json").read_text(encoding="utf-8")
        )


def test_genetic_algorithm_outperforms_best_fit_decreasing():
    rng = np.random.default_rng(0)
    length_pairs = rng.integers(26, 38, size=(60, 2))
    island = Island(np.append(length_pairs, 100 - length_pairs.sum(axis=1)), 100, rng)
    initial_population = island.founders(4)
    best = island.evolve(initial_population, 4, 1500)[0]
    assert np.bincount(best.bins, island.lengths).tolist() == best.loads.tolist()
    assert best.loads.max() <= 100 and 60 <= len(best.loads) < len(
        initial_population[0].loads
    )
    assert best.fitness() > max(
        individual.fitness() for individual in initial_population
    )


def test_edge_case_rows_are_split_and_packed_without_loss(spark):
    rows = make_edge_case_rows() + [(n, " a" * n) for n in (2046, 2047, 2048, 4095)]
    plan = packing.build_packing_plan(documents(spark, rows)).toArrow()
    assert_rows(plan.select(range(5)), brute_force_pieces(rows))
    assert (
        validate_and_count_sequences(plan, 2048)
        <= sum(plan["length"].to_pylist()) // 2048 + 2
    )


def test_sharded_packing_stays_close_to_lower_bound(spark, as_if_large):
    lengths = np.random.default_rng(1).integers(1, 65, 3000).tolist() + [7] * 1500
    pieces = spark.createDataFrame(
        [(n, "x", "y") for n in lengths], "length long, position string, offset string"
    )
    packed = packing.pack_sequences(
        pieces, 64, packing.EvolutionParams(shard_pieces=500)
    ).toArrow()
    assert sorted(packed["length"].to_pylist()) == sorted(lengths)
    assert validate_and_count_sequences(packed, 64) <= 1.02 * sum(lengths) / 64


def test_assembled_sequences_contain_every_document(spark):
    rows = [(i, generate_text(i, 1 + i % 9)) for i in range(30)]
    packed = packing.pack_sequences(
        packing.tokenize_and_split(documents(spark, rows), capacity=64), 64
    )
    actual = [
        piece.tolist()
        for row in packing.assemble_sequences(packed).collect()
        for piece in np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
    ]
    assert sorted(actual) == sorted([*ids_of(text), 0] for _, text in rows)
