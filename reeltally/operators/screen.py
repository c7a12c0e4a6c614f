"""Bloom filtering to drop rows with no join match at scan time, before any shuffle."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, call_function, lit, shiftright, xxhash64

# A filter has one 64-bit word per key, capped at MAX_WORDS. Each key sets BITS_PER_KEY bits.
MAX_WORDS = 2**22
BITS_PER_KEY = 5


def bloom_might_contain(keys: DataFrame, *values: Column) -> Column:
    """Return a predicate that tests ``values`` against a Bloom filter built from ``keys``.

    ``values`` must match the column types of ``keys`` and default to the columns of the same
    names. There are no false negatives, and the false positive rate is about 1 in 10,000. The
    filter is capped at 32 MB, so that rate rises with tens of millions of keys.
    """
    hashed = xxhash64(*keys.columns)
    masks = (
        keys.groupBy(hashed.bitwiseAND(MAX_WORDS - 1))
        .agg(bit_or(_bit_mask(hashed)))
        .toArrow()
    )

    words = np.zeros(min(2 ** masks.num_rows.bit_length(), MAX_WORDS), np.int64)
    np.bitwise_or.at(words, masks[0].to_numpy() % len(words), masks[1].to_numpy())
    bitset = keys.sparkSession.createDataFrame(pa.table({"words": [words]})).scalar()
    probe_hash = xxhash64(*values) if values else hashed
    word = bitset[probe_hash.bitwiseAND(len(words) - 1).cast("int")]
    mask = _bit_mask(probe_hash)
    return word.bitwiseAND(mask) == mask


def _bit_mask(hashed: Column) -> Column:
    """Build a key's bit mask from the high bits of its hash. The low bits select the word."""
    one = lit(1).cast("bigint")
    positions = (
        shiftright(hashed, 58 - 6 * i).bitwiseAND(63) for i in range(BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
