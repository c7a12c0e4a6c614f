"""Scalable substring search for catalog titles in free text.

A prefix index avoids a cross join between texts and titles. Wherever a text contains an indexed
prefix, a candidate substring is extracted for each title length under that prefix and equi-joined
to the titles. The cost per text position therefore depends on the number of distinct title
lengths, not on how many titles share a prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    left,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    substr,
    substring,
    when,
)

from reeltally.functions.tags import tag_list
from reeltally.operators.joins import lookup
from reeltally.operators.skew import materialize_unless_small, partition_count

# Each title is indexed using the largest of these prefix lengths that fits within it.
PREFIX_LENGTHS = (12, 4, 1)


def genres_of_title_requests(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the count and genres of the catalog records whose title occurs in each request.

    Matching is literal and ignores separators and word boundaries. Requests whose matches have
    no genres are omitted. Request texts are deduplicated before searching.
    """
    valid_requests = requests.filter(col("titles").isNotNull())
    texts = materialize_unless_small(
        valid_requests.groupBy("titles").agg(F.min("request_id").alias("text_id")),
        "texts",
    )
    titles = materialize_unless_small(_aggregate_titles(movies), "titles")

    matches = lookup(
        materialize_unless_small(_candidate_substrings(texts, titles), "stretches"),
        titles,
        "title",
    ).distinct()
    genres_by_text = (
        matches.groupBy("text_id")
        .agg(
            F.sum("n_records").alias("n_matches"),
            sort_array(array_distinct(flatten(collect_list("tags")))).alias("tags"),
        )
        .filter(size("tags") > 0)
        .join(texts, "text_id")
        .select("titles", "n_matches", array_join("tags", ",").alias("genres"))
    )
    return lookup(valid_requests, genres_by_text, "titles").select(
        "request_id", "n_matches", "genres"
    )


def _aggregate_titles(movies: DataFrame) -> DataFrame:
    """Return the record count and distinct tags for each title."""
    return (
        movies.filter(col("title").isNotNull())
        .select("title", posexplode_outer(tag_list("genres")).alias("place", "tag"))
        .groupBy("title")
        .agg(
            count_if(coalesce("place", lit(0)) == 0).alias("n_records"),
            sort_array(collect_set("tag")).alias("tags"),
        )
    )


def _candidate_substrings(texts: DataFrame, titles: DataFrame) -> DataFrame:
    """Extract the substrings of each text that could match a title, including the empty string."""
    title_len = F.length("title")
    prefix_len = coalesce(
        *(when(title_len >= length, length) for length in PREFIX_LENGTHS)
    )
    nonempty_titles = titles.filter(title_len > 0)
    used_lengths = [
        row[0] for row in nonempty_titles.select(prefix_len).distinct().collect()
    ] or [1]
    prefix_index = nonempty_titles.groupBy(
        left("title", prefix_len).alias("opening")
    ).agg(collect_set(title_len).alias("lengths"))

    # The regex lookahead captures the substring at every position in a single pass over the text.
    ngrams = regexp_extract_all(
        "titles", lit(f"(?s)(?=(.{{1,{max(used_lengths)}}}))."), 1
    )
    texts = texts.repartition(partition_count(texts), "text_id")
    candidate_prefixes = texts.select(
        "text_id", posexplode(ngrams).alias("place", "ahead")
    ).select(
        "text_id",
        "place",
        explode(
            array(*(substring("ahead", 1, length) for length in used_lengths))
        ).alias("opening"),
    )
    candidates = (
        lookup(candidate_prefixes, prefix_index, "opening")
        .join(texts.hint("merge"), "text_id")
        .withColumn("length", explode("lengths"))
        .select("text_id", substr("titles", col("place") + 1, "length").alias("title"))
    )
    return candidates.unionByName(texts.select("text_id", lit("").alias("title")))
