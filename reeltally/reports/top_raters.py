"""Report of the top users by rating count."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string

from reeltally.functions.formatting import format_as_string
from reeltally.ingest.layouts import (
    Field,
    Layout,
    AggregationResult,
    split_valid_invalid,
    tally,
)
from reeltally.operators.aggregates import count_by
from reeltally.operators.ranking import (
    number_rows,
    sort_by_measure,
    text_key,
    top_k_with_ties,
)
from reeltally.plans.dimensions import join_current_records
from reeltally.reports.output import publish_report
from reeltally.session import run_concurrently
from reeltally.sources.files import raise_if_exists
from reeltally.sources.sinks import write_report
from reeltally.sources.text import Paths, read_lines

DEFAULT_SIZE = 10

# Report file format: a header, then lines of user id, age, gender and count.
HEADER = "UserId Age Gender \tCount\t"
LINE_FORMAT = "%s %s\t\t%s \t%s"

RATING_LAYOUT = Layout((Field("user_id", "bigint"), Field()), tokenized=True)

_COLUMNS = ("user_id", "age", "gender", "n_ratings")
_USER_LAYOUT = Layout((Field("user_id", "bigint"), Field("gender"), Field("age")))


def top_raters(
    ratings: DataFrame, users: DataFrame, k: int = DEFAULT_SIZE
) -> DataFrame:
    """Return the top ``k`` raters by rating count, including ties, with their age and gender.

    Raters missing from ``users`` are still ranked. ``position`` is ordered by count, then
    lexicographically by id. Aggregation precedes the join, so only the top raters are looked up.
    """
    counts = count_by(
        ratings.filter(col("user_id").isNotNull()), ["user_id"], "n_ratings"
    )
    return _rank_top_raters(counts, users, k)


def _rank_top_raters(counts: DataFrame, users: DataFrame, k: int) -> DataFrame:
    top_counts = top_k_with_ties(counts, "n_ratings", k)
    enriched = join_current_records(top_counts, users, "user_id").select(*_COLUMNS)
    return number_rows(sort_by_measure(enriched, "n_ratings", [text_key("user_id")]))


def publish(
    spark: SparkSession,
    ratings: Paths,
    users: Paths,
    output: str,
    k: int = DEFAULT_SIZE,
    count: Callable[[], AggregationResult] | None = None,
) -> DataFrame:
    """Publish the top raters as one sorted file with a header. Ages are written verbatim.

    If given, ``count`` supplies precomputed per-user line counts and the rating files are not read.
    """
    raise_if_exists(spark, output)
    rating_lines = RATING_LAYOUT.validate(read_lines(spark, ratings))
    (counts, rejected_ratings), (valid_users, rejected_users) = run_concurrently(
        spark,
        count
        or (lambda: tally(rating_lines, ["user_id"], F.count("*").alias("n_ratings"))),
        lambda: split_valid_invalid(
            _USER_LAYOUT.validate(read_lines(spark, users)), keep_order=True
        ),
    )
    rejected = rejected_ratings.unionByName(rejected_users)
    return publish_report(
        output, lambda: _rank_top_raters(counts, valid_users, k), _write, rejected
    )


def _write(rows: DataFrame, folder: str) -> None:
    line = format_string(
        LINE_FORMAT, *(format_as_string(col(name)) for name in _COLUMNS)
    )
    write_report(rows, folder, line, ["position"], HEADER, mode="append")
