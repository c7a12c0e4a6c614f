"""Report of users with more than N ratings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from reeltally.functions.fields import first_token
from reeltally.ingest.layouts import OK, SHORT, AggregationResult, tally
from reeltally.operators.aggregates import having_count_above
from reeltally.operators.filters import filter_nonblank
from reeltally.operators.ranking import text_key
from reeltally.operators.reshape import with_computed
from reeltally.reports.output import publish_report
from reeltally.sources.files import raise_if_exists
from reeltally.sources.sinks import write_tsv
from reeltally.sources.text import Paths, read_lines

DEFAULT_THRESHOLD = 50


def active_users(ratings: DataFrame, n: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Return the users with strictly more than ``n`` rating rows, with their ``n_ratings``."""
    ratings_with_user_id = ratings.filter(col("user_id").isNotNull())
    return having_count_above(ratings_with_user_id, ["user_id"], n, "n_ratings")


def publish(
    spark: SparkSession,
    ratings: Paths,
    output: str,
    n: int = DEFAULT_THRESHOLD,
    count: Callable[[], AggregationResult] | None = None,
) -> DataFrame:
    """Publish ``user<TAB>count`` lines, sorted lexicographically by user id within each file.

    The user id is the line's first token as a string, so ``01`` and ``1`` are different users.
    If given, ``count`` supplies precomputed per-user line counts and the files are not read.
    """
    raise_if_exists(spark, output)
    counts, rejected = count() if count else _count_lines(spark, ratings)
    return publish_report(
        output, lambda: counts.filter(col("n_ratings") > n), _write, rejected
    )


def _count_lines(spark: SparkSession, ratings: Paths) -> AggregationResult:
    lines = with_computed(
        filter_nonblank(read_lines(spark, ratings)), user_id=first_token("line")
    )
    validated = lines.withColumn(
        "status", when(col("user_id") == "", SHORT).otherwise(OK)
    )
    return tally(validated, ["user_id"], F.count("*").alias("n_ratings"))


def _write(rows: DataFrame, folder: str) -> None:
    write_tsv(rows.sortWithinPartitions(text_key("user_id")), folder, mode="append")
