"""Find users with near-identical sets of rated movies using MinHash LSH and exact verification."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from reeltally.operators.aggregates import count_by
from reeltally.operators.joins import lookup
from reeltally.operators.skew import (
    SALT,
    repartition_salted,
    find_hot_keys,
    materialize_unless_small,
    partition_count,
    replicate_for_salts,
)
from reeltally.plans.dimensions import rated_pairs
from reeltally.sources.scratch import materialize

# Two users are candidates if all four MinHash values in a band match. A band must cover at least
# three distinct movies; otherwise a movie that everyone rated would make everyone a candidate.
HASHES_PER_BAND = 4
MOVIES_PER_BAND = 3

# Number of users in a bucket that one task compares against the rest of the bucket.
USERS_PER_SUB_BUCKET = 100

# Number of low bits in a MinHash value that identify its movie.
_MOVIE_BITS = 16


def find_similar_users(
    ratings: DataFrame,
    threshold: float = 0.7,
    min_movies: int = 8,
    false_negative_rate: float = 0.01,
) -> DataFrame:
    """Return user pairs with at least ``min_movies`` each and Jaccard similarity >= ``threshold``.

    There are no false positives and the metrics are exact. A pair exactly at the threshold is
    missed with probability at most ``false_negative_rate``, and more similar pairs far less often.
    """
    edges = materialize(rated_pairs(ratings), "links")
    n_bands = required_band_count(threshold, min_movies, false_negative_rate)
    buckets = materialize(_assign_lsh_buckets(edges, min_movies, n_bands), "buckets")
    candidates = materialize(_find_candidate_pairs(buckets, threshold), "candidates")

    user_a_movies = lookup(edges.toDF("user_a", "movie_id"), candidates, "user_a")
    shared_movies = user_a_movies.join(
        edges.toDF("user_b", "movie_id"), ["user_b", "movie_id"]
    )
    union_size = col("size_a") + col("size_b") - col("n_shared")
    return (
        count_by(shared_movies, candidates.columns, "n_shared")
        .select(
            "user_a",
            "user_b",
            "n_shared",
            (col("n_shared") / union_size).alias("similarity"),
        )
        .filter(col("similarity") >= threshold)
    )


def required_band_count(
    threshold: float, min_movies: int, false_negative_rate: float
) -> int:
    """Return the band count that meets ``false_negative_rate`` for the smallest, least similar match."""
    min_shared = math.ceil(2 * min_movies * threshold / (1 + threshold))
    if min_shared < MOVIES_PER_BAND:
        raise ValueError(f"lookalikes must share at least {MOVIES_PER_BAND} movies")
    p_too_few_movies = (
        min_shared + math.comb(min_shared, 2) * (2**HASHES_PER_BAND - 2)
    ) / min_shared**HASHES_PER_BAND
    p_band_match = threshold**HASHES_PER_BAND * (1 - p_too_few_movies)
    return math.ceil(math.log(false_negative_rate) / math.log(1 - p_band_match))


def _assign_lsh_buckets(edges: DataFrame, min_movies: int, n_bands: int) -> DataFrame:
    """Return each user's movie count (``size``), movie set hash (``whole``) and ``bucket`` per band.

    The set hash is an extra bucket for exact duplicates. Movies are never collected per user.
    """
    mask = 2**_MOVIE_BITS - 1
    minhash_exprs = (
        f"min(shiftleft(xxhash64(movie ^ {seed}), {_MOVIE_BITS}) | (movie & {mask}))"
        for seed in range(n_bands * HASHES_PER_BAND)
    )
    band_hashes = [
        get("picks", col("band") * HASHES_PER_BAND + i) for i in range(HASHES_PER_BAND)
    ]
    movies_in_band = size(
        array_distinct(array(*(minhash.bitwiseAND(mask) for minhash in band_hashes)))
    )
    is_duplicate_band = col("band") == n_bands
    bucket = when(is_duplicate_band, col("whole")).otherwise(xxhash64(*band_hashes))
    return (
        # Shuffle the edges, which are much narrower than partially aggregated MinHash signatures.
        repartition_salted(edges, "user_id", find_hot_keys(edges, "user_id"))
        .select("user_id", xxhash64("movie_id").alias("movie"))
        .groupBy("user_id")
        .agg(
            count("*").alias("size"),
            bit_xor("movie").alias("whole"),
            expr(f"array({', '.join(minhash_exprs)})").alias("picks"),
        )
        .filter(col("size") >= min_movies)
        .withColumn("band", explode(sequence(lit(0), lit(n_bands))))
        .filter(is_duplicate_band | (movies_in_band >= MOVIES_PER_BAND))
        .select("user_id", "size", "whole", bucket.alias("bucket"))
    )


def _find_candidate_pairs(buckets: DataFrame, threshold: float) -> DataFrame:
    """Return user pairs that share a bucket and pass the size filter. Large buckets are salted.

    Exact duplicates collide in every band, so they are paired only in their dedicated bucket.
    """
    is_duplicate_bucket = col("bucket") == F.min("whole")
    shared_buckets = (
        buckets.groupBy("bucket")
        .agg(
            count("*").alias("n"),
            (is_duplicate_bucket | (F.min("whole") < F.max("whole"))).alias("due"),
        )
        .filter(col("due") & (col("n") > 1))
    )
    members = materialize(
        lookup(
            buckets,
            materialize_unless_small(shared_buckets, "shared-buckets"),
            "bucket",
        ),
        "members",
    )
    n_salts = ceil(col("n") / USERS_PER_SUB_BUCKET).cast("int")

    def select_with_suffix(df: DataFrame, suffix: str) -> DataFrame:
        selected = df.select("bucket", SALT, "user_id", "size", "whole")
        return selected.toDF(
            "bucket", SALT, f"user_{suffix}", f"size_{suffix}", f"whole_{suffix}"
        )

    left = select_with_suffix(
        members.withColumn(SALT, pmod(F.hash("user_id"), n_salts)), "a"
    )
    right = select_with_suffix(replicate_for_salts(members, n_salts), "b")
    size_cols = ("size_a", "size_b")
    return (
        left.repartition(partition_count(members), "bucket", SALT)
        .join(right.hint("merge"), ["bucket", SALT])
        .filter(col("user_a") < col("user_b"))
        .filter((col("whole_a") != col("whole_b")) | (col("whole_a") == col("bucket")))
        .filter(least(*size_cols) / greatest(*size_cols) >= threshold)
        .select("user_a", "user_b", *size_cols)
        .distinct()
    )
