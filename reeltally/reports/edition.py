"""Publish all five reports in a single resumable run."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from reeltally.operators.reshape import union_tagged
from reeltally.plans.dimensions import Band
from reeltally.reports import (
    active_users,
    rating_band,
    title_genres,
    top_raters,
    zip_ages,
)
from reeltally.reports.rater_counts import RaterCounts
from reeltally.session import run_concurrently
from reeltally.sources.files import exists, make_folder, glob_paths

REPORTS = (
    "active_users",
    "genres_of_titles",
    "youngest_zipcodes",
    "top_raters",
    "movies_in_rating_band",
)
_RATING_REPORTS = ("active_users", "top_raters", "movies_in_rating_band")


@dataclass(frozen=True)
class Edition:
    """Input directories and parameters for one set of reports."""

    users: str
    movies: str
    ratings: str
    titles: str
    threshold: int = active_users.DEFAULT_THRESHOLD
    n_zipcodes: int = zip_ages.DEFAULT_SIZE
    n_raters: int = top_raters.DEFAULT_SIZE
    band: Band = Band()


def publish_edition(
    spark: SparkSession, edition: Edition, root: str, reports: Sequence[str] = REPORTS
) -> DataFrame:
    """Publish any of ``reports`` missing from ``root`` and return line counts for all of them.

    A report's directory appears only once it is complete, so resuming needs no other state.
    Reports run concurrently, and a failure in one does not block the others. If several reports
    read the rating files, the per-rater line counts are computed once and shared.
    """
    _claim_output_folder(spark, edition, root)
    inputs = [edition.users, edition.movies, edition.ratings]
    jobs = {
        "active_users": partial(
            active_users.publish, ratings=edition.ratings, n=edition.threshold
        ),
        "genres_of_titles": partial(
            title_genres.publish, movies=edition.movies, titles=edition.titles
        ),
        "youngest_zipcodes": partial(
            zip_ages.publish, users=edition.users, k=edition.n_zipcodes
        ),
        "top_raters": partial(
            top_raters.publish,
            ratings=edition.ratings,
            users=edition.users,
            k=edition.n_raters,
        ),
        "movies_in_rating_band": partial(
            rating_band.publish, inputs=inputs, band=edition.band
        ),
    }
    missing = [name for name in reports if not exists(spark, f"{root}/{name}")]
    pending = {
        name: partial(jobs[name], spark, output=f"{root}/{name}") for name in missing
    }
    rating_jobs = {
        name: job for name, job in pending.items() if name in _RATING_REPORTS
    }
    if len(rating_jobs) > 1:
        other_jobs = (job for name, job in pending.items() if name not in rating_jobs)
        run_concurrently(
            spark,
            partial(_publish_from_counts, spark, edition, rating_jobs),
            *other_jobs,
        )
    else:
        run_concurrently(spark, *pending.values())

    n_lines = count("*").alias("n_lines")
    counts = {name: spark.read.text(f"{root}/{name}").agg(n_lines) for name in reports}
    return union_tagged(counts).withColumnRenamed("tag", "report")


def _publish_from_counts(
    spark: SparkSession, edition: Edition, jobs: Mapping[str, Callable[..., DataFrame]]
) -> None:
    """Compute per-rater line counts once, then run the jobs concurrently using those counts."""
    rater_counts = RaterCounts(spark, edition.ratings)
    find_hot = partial(rater_counts.hot_raters, [edition.users, edition.movies])
    job_kwargs = {
        "active_users": {"count": rater_counts.by_text},
        "top_raters": {"count": rater_counts.by_number},
        "movies_in_rating_band": {"find_hot": find_hot},
    }
    run_concurrently(
        spark, *(partial(job, **job_kwargs[name]) for name, job in jobs.items())
    )


def _claim_output_folder(spark: SparkSession, edition: Edition, root: str) -> None:
    """Create an edition marker in ``root`` so a resumed run cannot use different parameters."""
    marker_path = f"{root}/_edition-{sha256(repr(edition).encode()).hexdigest()[:16]}"
    if not exists(spark, marker_path) and glob_paths(spark, f"{root}/_edition-*"):
        raise FileExistsError(
            f"{root} already exists, for other input folders or parameters"
        )
    make_folder(spark, marker_path)
