"""Bin-pack tokenized documents into training sequences, splitting only oversized documents.

Pieces are sorted by length and assigned round-robin to bounded-size shards, so every shard has the
same length distribution as the corpus. Each shard is packed by an island-model grouping genetic
algorithm, with islands running as separate tasks. Between epochs, a shuffle migrates each island's
best packing to the next island.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    explode,
    lit,
    make_valid_utf8,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from reeltally.llm.corpus import select_id_and_text, coalesce_input_splits
from reeltally.llm.grouping_genetic import Island
from reeltally.llm.tokenizing import CachingEncoder
from reeltally.llm.words import (
    SLICE_BYTES,
    counts_to_offsets,
    expand_counts,
    release_memory,
    slice_batches,
)
from reeltally.operators.ranking import number_rows
from reeltally.session import shuffle_partitions
from reeltally.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_INDIVIDUAL_SCHEMA = (
    "shard bigint, island bigint, lengths array<bigint>, bins array<bigint>, "
    "fitness array<bigint>, is_elite boolean"
)


@dataclass(frozen=True)
class EvolutionParams:
    """Genetic algorithm settings for each shard. ``births`` is per island and epoch."""

    shard_pieces: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    births: int = 40
    seed: int = 0


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str | None = None, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. A document
    is encoded as its token ids followed by ``END_ID``, in little-endian uint32. When it is split,
    only the first piece may be shorter than ``capacity``. Null or empty text yields a single
    one-token piece. Every row is processed regardless of its id. The tokenizer is read on the
    driver, by default from the directory named by ``TOKENIZER_DIR``.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    definition = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    texts = coalesce_input_splits(
        select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))
    )
    return texts.mapInArrow(
        partial(_tokenize_and_split_partition, definition, capacity), _PIECE_SCHEMA
    )


def pack_sequences(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    params: EvolutionParams = EvolutionParams(),
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, replacing those columns if present.

    Every ``length`` must be between 1 and ``capacity``. Sequences are filled contiguously from
    offset 0. Duplicate rows are packed individually.
    """
    pieces = pieces.drop("sequence_id", "offset")
    materialized = materialize(
        pieces.select("length", struct("*").alias("piece")), "pieces"
    )
    by_length = materialized.withColumn("split", spark_partition_id())
    by_length = by_length.orderBy("length", xxhash64("piece"), "split").drop("split")
    numbered = number_rows(by_length).withColumn("position", col("position") - 1)

    # Full-length pieces sort last, so their positions are safe to use as unique sequence ids.
    assignments = _assign_sequences(
        numbered.filter(col("length") < capacity), capacity, params
    )
    packed = numbered.join(assignments, "position", "left")
    packed = packed.withColumn("sequence_id", coalesce("sequence_id", "position"))
    running_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("position"))
    )
    return packed.select(
        "piece.*", "sequence_id", (running_length - col("length")).alias("offset")
    )


def build_packing_plan(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return each piece's sequence and offset, with its token ids replaced by their CRC-32.

    Every row is packed, including duplicates and null ids. Extra columns are ignored, and empty
    input returns no rows.
    """
    pieces = tokenize_and_split(docs, tokenizer_path)
    return pack_sequences(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and the ``offsets`` of attention boundaries."""
    pieces = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate(pieces["ids"], lit(b""), lambda left, right: concat(left, right))
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"), pieces["offset"].alias("offsets")
    )


def _tokenize_and_split_partition(
    definition: Broadcast, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = CachingEncoder(definition.value)
    for batch in slice_batches(batches, 3 * SLICE_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], END_ID).astype("<u4")
        sizes = np.diff(offsets) + 1
        doc_idx, piece_idx = expand_counts((sizes - 1) // capacity + 1)
        end = (sizes[doc_idx] - 1) % capacity + 1 + piece_idx * capacity
        start = np.maximum(end - capacity, 0)
        buffers = [
            None,
            pa.py_buffer(4 * counts_to_offsets(end - start)),
            pa.py_buffer(ids),
        ]
        token_bytes = pa.Array.from_buffers(
            pa.large_binary(), len(doc_idx), buffers
        ).cast(pa.binary())
        columns = [
            batch["doc_id"].take(doc_idx),
            piece_idx.astype(np.int32),
            start,
            end - start,
            token_bytes,
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "piece", "start", "length", "ids"]
        )
    del encoder
    release_memory()


def _assign_sequences(
    items: DataFrame, capacity: int, params: EvolutionParams
) -> DataFrame:
    """Map each ``position`` to a ``sequence_id``. Item k of shard s is position k * shards + s."""
    num_shards = max(math.ceil(items.count() / params.shard_pieces), 1)
    num_partitions = min(
        num_shards * params.islands, shuffle_partitions(items.sparkSession)
    )
    individuals = (
        items.groupBy((col("position") % num_shards).alias("shard"))
        .agg(sort_array(collect_list(col("length").cast("bigint"))).alias("lengths"))
        .withColumn("island", explode(sequence(lit(0), lit(params.islands - 1))))
    )
    island = col("island")
    next_island = (col("island") + 1) % params.islands
    destinations = when(col("is_elite"), array(island, next_island)).otherwise(
        array(island)
    )
    for epoch in range(params.epochs):
        if epoch:
            individuals = individuals.withColumn("island", explode(destinations))
        islands = individuals.repartition(num_partitions, "shard", "island").groupBy(
            "shard", "island"
        )
        individuals = islands.applyInArrow(
            _make_epoch_fn(capacity, params, epoch), _INDIVIDUAL_SCHEMA
        )

    best = individuals.groupBy("shard").agg(
        F.max(struct("fitness", "bins")).alias("best")
    )
    return best.select("shard", posexplode("best.bins").alias("item", "bin")).select(
        (col("item").cast("bigint") * num_shards + col("shard")).alias("position"),
        (col("bin") * num_shards + col("shard")).alias("sequence_id"),
    )


def _make_epoch_fn(capacity: int, params: EvolutionParams, epoch: int):
    """Build the function that evolves one island for one epoch.

    The seed is fixed so that task retries produce the same result.
    """

    def evolve(individuals: pa.Table) -> pa.Table:
        shard_id, island_id = (
            individuals[name][0].as_py() for name in ("shard", "island")
        )
        lengths = individuals["lengths"][0].values.to_numpy()
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([params.seed, shard_id, island_id, epoch]),
        )
        if epoch:
            bin_assignments = sorted(individuals["bins"].to_pylist())
            population = [island.packing(np.array(bins)) for bins in bin_assignments]
        else:
            population = island.founders(params.population)
        fittest = island.evolve(population, params.population, params.births)
        common_fields = {"shard": shard_id, "island": island_id, "lengths": lengths}
        return pa.Table.from_pylist(
            [
                common_fields
                | {
                    "bins": packing.bins,
                    "fitness": packing.fitness(),
                    "is_elite": rank == 0,
                }
                for rank, packing in enumerate(fittest)
            ]
        )

    return evolve
