"""Report of movies in selected genres whose mean rating from an audience falls within a band."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, substring_index, when

from reeltally.functions.fields import FIELD_SEPARATOR
from reeltally.functions.formatting import fixed_decimals, to_tsv_line
from reeltally.ingest.layouts import OK, Field, Layout, split_valid_invalid, tally
from reeltally.operators.aggregates import having_between
from reeltally.operators.joins import lookup
from reeltally.operators.ranking import number_rows, sort_by_text_key
from reeltally.operators.skew import HotKeys, fits_broadcast
from reeltally.plans.dimensions import Band
from reeltally.reports.output import publish_report
from reeltally.session import run_concurrently
from reeltally.sources.files import raise_if_exists
from reeltally.sources.sinks import write_report
from reeltally.sources.text import Paths, scan_routed

# The report is sorted lexicographically by movie id plus this suffix, e.g. 100, 10, 1, 2.
ORDER_SUFFIX = "M"

_COLUMNS = ("movie_id", "title", "genres", "avg_rating")
_LINE_LAYOUTS = {
    "users": Layout((Field("user_id"), Field("gender"))),
    "movies": Layout((Field("movie_id"), Field("title"), Field("genres"))),
    "ratings": Layout((Field("user_id"), Field("movie_id"), Field("rating", "double"))),
}


def movies_in_rating_band(
    users: DataFrame, movies: DataFrame, ratings: DataFrame, band: Band = Band()
) -> DataFrame:
    """Return the movies in the band, with ``position`` and a two-decimal ``avg_rating`` string.

    Filtering uses the unrounded mean, with no minimum rating count. Ratings are aggregated per
    movie before joining the catalog, so popular movies do not skew the join.
    """
    means = having_between(
        band.votes(ratings, users), ["movie_id"], "rating", band.low, band.high
    )
    return _build_report_rows(means, movies, band)


def _build_report_rows(means: DataFrame, movies: DataFrame, band: Band) -> DataFrame:
    rows = (
        means.join(band.catalog(movies), "movie_id")
        .withColumn("avg_rating", fixed_decimals(col("mean")))
        .select(*_COLUMNS)
    )
    return number_rows(sort_by_text_key(rows, "movie_id", ORDER_SUFFIX))


def publish(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    band: Band = Band(),
    single_file: bool = True,
    find_hot: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Publish the movies in the band as sorted tab-separated lines.

    Files under ``inputs`` are routed by base name, and ids are compared as strings. The rating
    files are sampled to detect hot user keys unless ``find_hot`` provides a cheaper alternative.
    """
    raise_if_exists(spark, output)
    routed = scan_routed(spark, inputs)

    def compute_audience_means() -> tuple[DataFrame, DataFrame, DataFrame]:
        users, rejected_users = split_valid_invalid(
            _LINE_LAYOUTS["users"].validate(routed["users"])
        )
        return rejected_users, *_audience_means(
            routed["ratings"], band.audience(users), find_hot
        )

    (rejected_users, means, rejected_ratings), (movies, rejected_movies) = (
        run_concurrently(
            spark,
            compute_audience_means,
            lambda: split_valid_invalid(
                _LINE_LAYOUTS["movies"].validate(routed["movies"]), keep_order=True
            ),
        )
    )
    in_band = means.filter(band.holds(col("mean")))
    rejected = rejected_users.unionByName(rejected_movies).unionByName(rejected_ratings)
    write_text = partial(
        write_report,
        line=to_tsv_line(*_COLUMNS),
        order_by=["position"],
        mode="append",
        single_file=single_file,
    )
    return publish_report(
        output, lambda: _build_report_rows(in_band, movies, band), write_text, rejected
    )


def rater() -> Column:
    """Extract the first field of a rating ``line`` as a string, even if the line is invalid."""
    return substring_index("line", FIELD_SEPARATOR, 1)


def _audience_means(
    lines: DataFrame, audience: DataFrame, find_hot: Callable[[], HotKeys] | None
) -> tuple[DataFrame, DataFrame]:
    """Parse the ratings once and return the audience's ``mean`` per movie and rejected lines."""
    audience_lookup = audience.select("user_id", lit(True).alias("counts")).distinct()
    # Invalid lines keep their first field as the join key; null keys would all hash to one task.
    keyed = _LINE_LAYOUTS["ratings"].validate(lines).withColumn("user_id", rater())
    # The join may shuffle, so keep the source location and raw text only for invalid lines.
    is_invalid = col("status") != OK
    pruned = keyed.withColumns(
        {name: when(is_invalid, col(name)) for name in lines.columns}
    )
    hot_keys = find_hot() if find_hot and not fits_broadcast(audience_lookup) else None
    join_keys = lines.select(rater().alias("user_id"))
    joined = lookup(
        pruned, audience_lookup, "user_id", "left", hot_keys, like=join_keys
    )
    audience_or_invalid = joined.filter(col("counts") | is_invalid)
    return tally(audience_or_invalid, ["movie_id"], avg("rating").alias("mean"))
