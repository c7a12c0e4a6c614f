"""Per-rater line counts, computed once and shared by reports that are published together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from reeltally.functions.fields import first_token, parse_number
from reeltally.ingest.layouts import (
    AggregationResult,
    split_aggregates,
    materialize_aggregates,
)
from reeltally.operators.skew import (
    HotKeys,
    find_hot_keys,
    max_hot_keys,
    summarize_counts,
)
from reeltally.reports.rating_band import rater
from reeltally.reports.top_raters import RATING_LAYOUT
from reeltally.sources.scratch import materialize
from reeltally.sources.text import Paths, read_lines, scan_routed


class RaterCounts:
    """Counts from a single scan of the rating files. Each report parses the user id differently."""

    def __init__(self, spark: SparkSession, ratings: Paths):
        self._lines = read_lines(spark, ratings)
        key_columns = {"token": first_token("line"), "rater": rater()}
        validated = RATING_LAYOUT.validate(self._lines).withColumns(key_columns)
        self._groups = materialize_aggregates(
            validated, list(key_columns), count("*").alias("n")
        )

    def by_text(self) -> AggregationResult:
        """Return line counts by first token (ignoring other fields) and lines with no token."""
        is_empty_token = col("token") == ""
        valid = self._groups.filter(~is_empty_token).withColumn("user_id", col("token"))
        _, rejected = split_aggregates(self._groups.filter(is_empty_token))
        return _sum_rating_counts(valid, "user_id"), rejected

    def by_number(self) -> AggregationResult:
        """Return valid line counts by numeric user id, and the rejected lines."""
        valid, rejected = split_aggregates(self._groups)
        counts = _sum_rating_counts(
            valid.withColumn("user_id", parse_number(col("token"))), "user_id"
        )
        # Materialize the counts because ranking reads them more than once.
        return materialize(counts, "raters"), rejected

    def hot_raters(self, other_inputs: Paths) -> HotKeys:
        """Find the hot user keys in these files and in any rating files under ``other_inputs``."""
        totals = _sum_rating_counts(self._groups, "rater")
        max_keys = max_hot_keys(self._lines)
        (counts,) = summarize_counts(totals, "rater", "n_ratings", keep=max_keys)
        extra_lines = scan_routed(totals.sparkSession, other_inputs)["ratings"]
        return {
            **find_hot_keys(extra_lines, rater()),
            **find_hot_keys(self._lines, rater(), counts),
        }


def _sum_rating_counts(groups: DataFrame, key: str) -> DataFrame:
    return groups.groupBy(key).agg(F.sum("n").alias("n_ratings"))
