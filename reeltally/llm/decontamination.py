"""Finding benchmark passages in documents by spaced seeds, with built-in functions only.

A document overlaps an item if, in some alignment of their words, a window of 13 positions has at
most 2 that differ. Words are runs of letters and digits, in lower case.

A seed is the hash of the words that a mask picks, so it survives a change to the words that the
mask ignores. The masks are chosen so that every such window holds an intact seed: no overlap is
missed. The benchmark's seeds screen the corpus as it is scanned, in blocks of a size that can be
broadcast. Only the hits, with the few words around them, are shuffled and verified.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    when,
    xxhash64,
)

from reeltally.llm.corpus import (
    doc_key,
    select_id_and_text,
    join_with_auto_broadcast,
    text_hash,
)
from reeltally.operators.joins import lookup
from reeltally.sources.scratch import materialize

SEEDS_PER_BLOCK = 4_000_000

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"


def _mask_positions(mask: str) -> list[int]:
    return [place for place, sign in enumerate(mask) if sign == "#"]


@dataclass(frozen=True)
class SpacedSeeds:
    """What counts as an overlap, and the masks that find it: ``#`` is picked and ``-`` ignored.

    An item with fewer words than an overlap needs must occur in full. One that is shorter than
    every mask cannot be told from chance, and overlaps nothing.
    """

    masks: tuple[str, ...] = ("####-#-#", "#-##--###")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if any(mask[0] != "#" or mask[-1] != "#" for mask in self.masks):
            raise ValueError("a mask must pick its first and last word")
        placements = [
            {start + place for place in _mask_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(f"these masks miss a window with changes at {changed}")

    @property
    def margin(self) -> int:
        """How far before a seed a window that holds it can start."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    seeds_per_block: int = SEEDS_PER_BLOCK,
) -> DataFrame:
    """One row per document and overlapping item of ``benchmark`` (item_id, text).

    The columns are ``doc_id``, ``doc_key``, ``item_id``, ``first_word`` and ``last_word`` (where
    verified seeds start in the document, from 0) and ``matched_words`` (in the best window). Null
    and empty texts overlap nothing. Null ids count like any other; a repeated row is listed once.
    Long texts are searched whole, other columns are ignored, and an empty table gives no rows.
    """
    items = _explode_seeds(benchmark.select("item_id", "text"), seeds)
    least = F.least("n_words", lit(seeds.window - seeds.substitutions)).alias("least")
    items = items.select(
        "seed", "item_id", least, _seed_context(seeds).alias("item_words")
    )
    items = materialize(items.distinct(), "item-seeds")

    blocks = max(math.ceil(items.count() / seeds_per_block), 1)
    positions = _explode_seeds(
        select_id_and_text(docs).withColumn("doc_key", doc_key()), seeds
    )
    screens = (
        items.filter(pmod("seed", lit(blocks)) == block) for block in range(blocks)
    )
    hits = (
        positions.join(
            broadcast(screen.select("seed").distinct()), "seed", "left_semi"
        ).select(
            "seed",
            "doc_id",
            "doc_key",
            "place",
            _seed_context(seeds).alias("doc_words"),
        )
        for screen in screens
    )
    paired = lookup(materialize(reduce(DataFrame.union, hits), "hits"), items, "seed")

    agree = [
        when(get("doc_words", place) == get("item_words", place), 1).otherwise(0)
        for place in range(seeds.margin + seeds.window)
    ]
    windows = (
        sum(agree[start : start + seeds.window]) for start in range(seeds.margin + 1)
    )
    verified = paired.withColumn("matched", array_max(array(*windows)))
    return (
        verified.filter(col("matched") >= col("least"))
        .groupBy("doc_id", "doc_key", "item_id")
        .agg(
            F.min("place").alias("first_word"),
            F.max("place").alias("last_word"),
            F.max("matched").alias("matched_words"),
        )
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every row: ``doc_id``, ``contaminated`` and the ``n_items`` that it overlaps."""
    counts = (
        find_overlaps(docs, benchmark)
        .groupBy("doc_key")
        .agg(count("*").alias("n_items"))
    )
    keyed = select_id_and_text(docs).select("doc_id", doc_key().alias("doc_key"))
    joined = join_with_auto_broadcast(
        keyed, materialize(counts, "overlaps"), "doc_key", "left"
    )
    n_items = coalesce("n_items", lit(0))
    return joined.select(
        "doc_id", (n_items > 0).alias("contaminated"), n_items.alias("n_items")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The whole rows that overlap no item, with their repeats and all their columns."""
    found = materialize(
        find_overlaps(docs, benchmark).select("doc_key").distinct(), "contaminated"
    )
    own_key = doc_key(docs["doc_id"], text_hash(docs["text"]))
    return join_with_auto_broadcast(
        docs, found, own_key == found["doc_key"], "left_anti"
    )


def _explode_seeds(texts: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """One row per mask and ``place``, with its ``seed`` and the text's ``words`` after a margin.

    Generated code reads the words in place, so they must be cut down before any shuffle.
    """
    words = regexp_extract_all(lower(coalesce("text", lit(""))), lit(_WORD_PATTERN), 0)
    margin = array_repeat(lit(None).cast("string"), seeds.margin)
    split = texts.withColumn("words", concat(margin, words)).drop("text")
    split = split.withColumn("n_words", size("words") - seeds.margin)
    places = split.withColumn("place", explode(sequence(lit(0), "n_words")))

    def seed(mask: str) -> Column:
        picked = (
            get("words", col("place") + (seeds.margin + at))
            for at in _mask_positions(mask)
        )
        fits = col("place") + len(mask) <= col("n_words")
        return when(fits, xxhash64(lit(seeds.masks.index(mask)), *picked))

    seeded = places.withColumn("seed", explode(array(*map(seed, seeds.masks))))
    return seeded.filter(col("seed").isNotNull())


def _seed_context(seeds: SpacedSeeds) -> Column:
    """The words of all windows that can hold the seed at ``place``."""
    return F.slice("words", col("place") + 1, seeds.margin + seeds.window)
