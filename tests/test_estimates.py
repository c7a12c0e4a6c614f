"""Tests comparing approximate aggregations with exact results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from reeltally.plans import estimates, queries
from reeltally.session import settings
from tests.support import (
    assert_rows,
    get_final_plan,
    get_latest_movie_genres,
    collect_sorted_rows,
    table,
)


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def tagged(sample_dir):
    return pd.read_parquet(f"{sample_dir}/ratings.parquet").merge(
        get_latest_movie_genres(sample_dir)
    )


def test_approx_distinct_raters_within_tolerance(spark, sample_dir, tagged):
    ratings = tagged.dropna(subset="user_id")
    ratings = ratings.assign(
        month=ratings.load_date.map(lambda date: date.replace(day=1))
    )
    exact = ratings.groupby(["genre", "month"]).user_id.agg(["size", "nunique"])
    first_ratings = ratings.sort_values("month").drop_duplicates(["genre", "user_id"])
    new_raters = (
        first_ratings.groupby(["genre", "month"])
        .size()
        .reindex(exact.index, fill_value=0)
    )
    cumulative_raters = new_raters.groupby("genre").cumsum()

    result = queries.approx_distinct_raters(spark, sample_dir).toPandas()
    result = result.set_index(["genre", "month"]).sort_index()
    assert result.n_ratings.to_dict() == exact["size"].to_dict()
    assert np.allclose(result.raters, exact["nunique"], rtol=0.04, atol=1)
    assert np.allclose(result.raters_to_date, cumulative_raters, rtol=0.04, atol=1)


@pytest.mark.parametrize("n_heavy", [0, 5, 40])
def test_heavy_hitters_within_error_bound_on_sketch_overflow(spark, n_heavy):
    counts = {-movie: 100 * movie for movie in range(1, n_heavy + 1)}
    heavy_hitter_rows = [
        (movie,) for movie, count in counts.items() for _ in range(count)
    ] + [(None,)] * 9000
    long_tail = spark.range(200_000).select(col("id").alias("movie_id"))
    ratings = long_tail.union(
        table(spark, "movie_id bigint", heavy_hitter_rows)
    ).repartition(5)
    max_error = 0.005 * (200_000 + sum(counts.values()))

    top_k = dict(
        collect_sorted_rows(estimates.approx_top_movies(ratings, k=10, error=0.005))
    )
    assert len(top_k) == 10 and None not in top_k
    assert all(abs(n - counts.get(movie, 1)) <= max_error for movie, n in top_k.items())
    min_count = min(counts.get(movie, 1) for movie in top_k)
    assert all(
        n <= min_count + 2 * max_error
        for movie, n in counts.items()
        if movie not in top_k
    )


def test_sampled_means_within_standard_error_bounds(spark, sample_dir, tagged):
    exact = (
        tagged[tagged.rating.between(1, 5)]
        .groupby("genre")
        .rating.agg(["size", "mean", "std"])
    )
    exact = exact[exact["size"] >= 1000]
    result = (
        queries.sampled_genre_means(spark, sample_dir).toPandas().set_index("genre")
    )
    result = result.loc[exact.index]
    std_error = exact["std"] / np.sqrt(result.n_sampled)
    assert (
        abs(result.n_sampled - exact["size"] / 10) <= 1.5 * np.sqrt(exact["size"])
    ).all()
    assert (abs(result["mean"] - exact["mean"]) <= 5 * std_error).all()
    assert np.allclose(result.std_error, std_error, rtol=0.4)


def test_sample_depends_on_seed_not_partitioning(spark, sample_dir):
    baseline = collect_sorted_rows(
        queries.sampled_genre_means(spark, sample_dir, seed=1)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500k"}):
        assert_rows(queries.sampled_genre_means(spark, sample_dir, seed=1), baseline)
    assert (
        collect_sorted_rows(queries.sampled_genre_means(spark, sample_dir, seed=2))
        != baseline
    )


def test_approx_top_movies_avoids_aggregation_on_long_tail(spark):
    ratings = spark.range(3_000_000).selectExpr("if(id % 10 = 0, -1, id) AS movie_id")
    result = estimates.approx_top_movies(ratings)
    top_k = dict(collect_sorted_rows(result))
    assert (
        len(top_k) == 100
        and abs(top_k.pop(-1) - 300_000) <= 300
        and set(top_k.values()) == {1}
    )
    assert "Aggregate" not in get_final_plan(result)
