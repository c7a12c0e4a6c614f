"""Predefined queries over a directory containing the tables in :mod:`reeltally.llm.tables`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, lit, sha2

from reeltally.llm import (
    capture_index,
    decontamination,
    exact_dedup,
    jaccard_join,
    lm_scoring,
    packing,
    quality,
    substring_dedup,
    toxicity,
    url_filter,
    warc,
)
from reeltally.llm.tables import (
    CLASSIFIER_TEST_FOLD,
    LANGUAGE_MODEL_TEST_FOLD,
    in_fold,
    read_table,
    read_training_labels,
)
from reeltally.sources.scratch import scratch_output

# Allow and block rules for crawled domains and path prefixes.
SITE_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        docs, read_training_labels(spark, data_dir, "quality")
    )
    return _predict(docs, model.score(), quality.QUALITY_THRESHOLD)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical copy and the number of documents with the same text."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).drop("doc_key")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(LANGUAGE_MODEL_TEST_FOLD)
    scores = lm_scoring.fit_language_model(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece in the 2048-token training sequences."""
    return packing.build_packing_plan(read_table(spark, data_dir, "documents"))


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, then read them back to build the capture index."""
    archive_dir = scratch_output(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    index = capture_index.merge_index(
        warc.read_archives(spark, archive_dir, payloads=False)
    )
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(*record_columns, "url_key", "date", "index_part", "index_row")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(
        docs, read_training_labels(spark, data_dir, "toxic")
    )
    return _predict(docs, model.score(), toxicity.TOXICITY_THRESHOLD)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the spam patterns."""
    blocklist = dict.fromkeys(url_filter.BLOCKLIST_PATTERNS, "block")
    sites = url_filter.compile_site_rules(_build_rule_table(spark, SITE_RULES))
    patterns = url_filter.compile_pattern_rules(_build_rule_table(spark, blocklist))
    return url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), sites.union(patterns)
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and count the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier passage and hash the remaining text."""
    cleaned = substring_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity over three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_join.find_near_duplicates(docs, width=3, percent=90).drop("doc_key")


def _predict(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    held_out = in_fold(CLASSIFIER_TEST_FOLD).alias("held_out")
    scored = docs.select("doc_id", held_out, score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _build_rule_table(spark: SparkSession, verdicts: dict[str, str]) -> DataFrame:
    rules = create_map(*(lit(text) for pair in verdicts.items() for text in pair))
    return spark.range(1, numPartitions=1).select(
        explode(rules).alias("rule", "verdict")
    )
