"""Entry points that run each analysis with default parameters on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.plans import (
    audiences,
    catalog,
    estimates,
    history,
    quality,
    raters,
    title_search,
)
from reeltally.sources.scratch import materialize
from reeltally.sources.tables import read_table, read_tables


def join_user_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each rating with the rater's age and gender."""
    return raters.ratings_with_raters(*read_tables(spark, data_dir, "ratings", "users"))


def count_with_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rater's rating count, distinct movie count, age and gender."""
    return raters.rater_activity(*read_tables(spark, data_dir, "ratings", "users"))


def activity_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users and ratings above each possible activity threshold."""
    return raters.activity_thresholds(read_table(spark, data_dir, "ratings"))


def rater_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly user retention, with cohorts defined by month of first rating."""
    return raters.rater_cohorts(read_table(spark, data_dir, "ratings"))


def contrarian_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each active user's ratings deviate from other users' ratings."""
    return raters.contrarian_raters(read_table(spark, data_dir, "ratings"))


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings of Action or Drama movies by male users."""
    return audiences.band_ratings(
        *read_tables(spark, data_dir, "ratings", "users", "movies")
    )


def rating_band_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Action or Drama movies averaging 4.4 to 4.7, per gender and age decade."""
    tables = read_tables(spark, data_dir, "ratings", "users", "movies")
    return audiences.rating_band_by_audience(*tables)


def youngest_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 105 movies with the youngest raters."""
    return audiences.youngest_audiences(
        *read_tables(spark, data_dir, "ratings", "users", "movies")
    )


def gender_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare male and female users' ratings of each movie."""
    return audiences.gender_rating_gap(
        *read_tables(spark, data_dir, "ratings", "users", "movies")
    )


def sort_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all zip codes by average age, descending."""
    return audiences.zip_age_ranking(read_table(spark, data_dir, "users"))


def zip_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up user, age and rating metrics by zip code, district and region, with a grand total."""
    return audiences.zip_rollup(*read_tables(spark, data_dir, "users", "ratings"))


def sum_count_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, count and mean of each movie's ratings."""
    return catalog.movie_totals(read_table(spark, data_dir, "ratings"))


def movie_rating_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, mode and standard deviation of each movie's ratings."""
    return catalog.movie_rating_distribution(read_table(spark, data_dir, "ratings"))


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies listed under multiple ids and show how their ratings are split."""
    return catalog.duplicate_titles(*read_tables(spark, data_dir, "movies", "ratings"))


def release_year_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movies and their ratings by release year."""
    return catalog.release_year_ratings(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def rating_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating history of each user-movie pair."""
    return history.rating_revisions(read_table(spark, data_dir, "ratings"))


def means_at_rating_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each rating with its movie's and user's count and mean of prior ratings."""
    return history.means_at_rating_time(read_table(spark, data_dir, "ratings"))


def band_entries_and_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months when movies entered or left the 4.4 to 4.7 band among male users."""
    tables = read_tables(spark, data_dir, "ratings", "users", "movies")
    return history.band_entries_and_exits(*tables)


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each movie's daily rating count."""
    return history.rating_bursts(read_table(spark, data_dir, "ratings"))


def table_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, distinct and invalid values in each column."""
    return quality.table_quality_checks(
        *read_tables(spark, data_dir, "users", "movies", "ratings")
    )


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the ratings, and users and movies with no ratings."""
    return quality.unmatched_keys(
        *read_tables(spark, data_dir, "ratings", "users", "movies")
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late, undated and resent rows in each daily load."""
    return quality.late_arrivals(read_table(spark, data_dir, "ratings"))


def genres_of_title_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genres of the titles found in each free-text request."""
    tables = read_tables(spark, data_dir, "title_requests", "movies")
    return title_search.genres_of_title_requests(*tables)


def approx_audience_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of rater age over each genre's ratings."""
    tables = read_tables(spark, data_dir, "ratings", "users", "movies")
    return estimates.audience_age_quantiles(*tables)


def approx_heavy_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 100 most rated movies using a fixed-size sketch."""
    return estimates.approx_top_movies(read_table(spark, data_dir, "ratings"))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct raters per genre from stored monthly sketches."""
    sketches = estimates.rater_sketches(
        *read_tables(spark, data_dir, "ratings", "movies")
    )
    return estimates.distinct_raters(materialize(sketches, "rater-sketches"))


def sampled_genre_means(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Estimate each genre's mean rating and standard error from a reproducible 10% sample."""
    tables = read_tables(spark, data_dir, "ratings", "movies")
    return estimates.sampled_genre_means(*tables, seed=seed)
