"""Tests for the models, using brute-force references and accuracy on held-out ratings."""

import datetime as dt
import math
import random
import shutil
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from reeltally.models import biases, queries, recommendations, segments
from tests.awkward import edge_case_tables
from tests.support import (
    assert_rows,
    get_latest_movie_genres,
    collect_sorted_rows,
    table,
    write_tables,
)

KEY_COLUMNS = ["user_id", "movie_id"]


@pytest.fixture(scope="module", params=[None, "user_id", "movie_id"])
def sample_dir(request, data_root, tmp_path_factory):
    """Provide the sample data, unchanged or with a third of ratings skewed to one user or movie."""
    source_dir = f"{data_root}/sf0.01"
    if request.param is None:
        return source_dir
    skewed_dir = tmp_path_factory.mktemp("skewed")
    shutil.copy(f"{source_dir}/movies.parquet", skewed_dir)
    rows = pq.read_table(f"{source_dir}/ratings.parquet")
    key = request.param
    skewed_keys = pc.if_else(
        np.arange(len(rows)) % 3 == 0, pc.mode(rows[key])[0]["mode"], rows[key]
    )
    pq.write_table(
        rows.drop_columns(key).append_column(key, skewed_keys),
        skewed_dir / "ratings.parquet",
    )
    return str(skewed_dir)


@pytest.fixture(scope="module")
def ratings(sample_dir):
    return pd.read_parquet(f"{sample_dir}/ratings.parquet").dropna(subset=KEY_COLUMNS)


def split(ratings):
    is_training = ratings.load_date < queries.HOLDOUT_START
    return ratings[is_training], ratings[~is_training]


def test_biases_match_reference_alternating_least_squares(spark, as_if_large):
    rows = edge_case_tables()["ratings"]
    valid_rows = [row[:3] for row in rows if None not in row[:3] and 1 <= row[2] <= 5]
    global_mean = sum(row[2] for row in valid_rows) / len(valid_rows)
    counts = [Counter(row[axis] for row in valid_rows) for axis in (0, 1)]
    bias_terms = [defaultdict(float), defaultdict(float)]
    for axis in (1, 0) * 10:
        bias_terms[axis] = defaultdict(float)
        for row in valid_rows:
            residual = row[2] - global_mean - bias_terms[1 - axis][row[1 - axis]]
            bias_terms[axis][row[axis]] += residual / (counts[axis][row[axis]] + 10)
    expected = [
        (kind, entity_id, n, global_mean + bias_terms[axis][entity_id])
        for axis, kind in enumerate(["user", "movie"])
        for entity_id, n in counts[axis].items()
    ]
    assert_rows(
        biases.fit_biases(table(spark, "ratings", rows)).adjusted_means(), expected
    )


@pytest.mark.parametrize("sample_dir", [None], indirect=True)
def test_predictions_outperform_movie_mean_baseline(spark, sample_dir, ratings):
    training, holdout = split(ratings[ratings.rating.between(1, 5)])
    predictions = queries.predict_ratings(spark, sample_dir).toPandas()
    assert len(predictions) == len(holdout[KEY_COLUMNS].drop_duplicates())

    scored = holdout.merge(predictions, on=KEY_COLUMNS, how="left")
    assert scored.prediction.between(1, 5).all()
    is_warm_start = scored.user_id.isin(training.user_id) & scored.movie_id.isin(
        training.movie_id
    )
    assert (scored.cold == ~is_warm_start).all()
    movie_mean = scored.movie_id.map(training.groupby("movie_id").rating.mean())
    baseline_error = np.linalg.norm(
        movie_mean.fillna(training.rating.mean()) - scored.rating
    )
    assert np.linalg.norm(scored.prediction - scored.rating) <= 0.95 * baseline_error


def test_holdout_ratings_do_not_leak_into_predictions(spark, tmp_path):
    train_date = queries.HOLDOUT_START - dt.timedelta(1)
    holdout_date = queries.HOLDOUT_START
    training = [
        (1, 1, 5.0, None, train_date),
        (2, 1, 3.0, None, train_date),
        (2, 2, 1.0, None, train_date),
    ]

    def predict_with_holdout(rating):
        holdout = [
            (user, movie, rating, None, holdout_date)
            for user in (1, 2**40)
            for movie in (2, 3)
        ]
        data_dir = write_tables(tmp_path / str(rating), {"ratings": training + holdout})
        return collect_sorted_rows(queries.predict_ratings(spark, data_dir))

    predictions = predict_with_holdout(1.0)
    assert predictions == predict_with_holdout(5.0)
    assert [row[3] for row in predictions] == [False, True, True, True]
    assert predictions[-1][2] == 3.0


def test_recommendations_are_personalized_and_meet_baseline_hit_rate(
    spark, sample_dir, ratings
):
    training, holdout = split(ratings)
    seen = training.groupby("user_id").movie_id.agg(set)
    holdout_movies = holdout.groupby("user_id").movie_id.agg(set)
    rater_counts = training.groupby("movie_id").user_id.nunique()
    most_popular = sorted(
        rater_counts.index, key=lambda movie: (-rater_counts[movie], movie)
    )
    baseline = seen.map(
        lambda rated: set(islice((m for m in most_popular if m not in rated), 10))
    )

    result = queries.recommend_movies(spark, sample_dir).toPandas()
    recs = result.groupby("user_id").movie_id.agg(set)
    assert list(recs.index) == list(seen.index)
    assert result.position.value_counts().to_dict() == dict.fromkeys(
        range(1, 11), len(seen)
    )
    assert all(len(recs[user] - seen[user]) == 10 for user in recs.index)

    def count_users_with_hits(recs_by_user):
        hits = (
            movies & holdout_movies.get(user, set())
            for user, movies in recs_by_user.items()
        )
        return sum(bool(movies - {most_popular[0]}) for movies in hits)

    assert count_users_with_hits(recs) >= count_users_with_hits(baseline)
    assert sum(len(recs[user] & baseline[user]) for user in recs.index) <= 0.75 * len(
        result
    )


def test_short_recommendation_lists_are_padded_with_unseen_movies(spark, as_if_large):
    rows = [(1, movie) for movie in range(37)] + [(2, movie) for movie in range(40)]
    rows += [(3, 39), (3, 39), (None, 50), (4, None)]
    recs = defaultdict(list)
    for user, _, movie in collect_sorted_rows(
        recommendations.recommend_movies(table(spark, "ratings", rows))
    ):
        recs[user].append(movie)
    assert recs == {1: [39, 37, 38], 3: list(range(10))}


def test_recommendations_match_brute_force_scoring(spark, as_if_large, monkeypatch):
    communities = {
        -1: range(130),
        **{c: range(200 * c, 200 * c + 12) for c in range(1, 6)},
    }
    user_counts = {-1: 3, 1: 20, 2: 20, 3: 20, 4: 20, 5: 3}
    communities[5] = communities[5][:2]
    seen = {
        100 * c + i: set(communities[c])
        for c, n in user_counts.items()
        for i in range(n)
    }
    # User 0 has rated all of a community's top movies; user 1's best match is in a fifth community.
    seen |= {0: set(range(115)), 1: {200, 201, 400, 401, 600, 601, 800, 801, 1000}}
    labels = {movie: c for c, movies in communities.items() for movie in movies}
    labels_df = table(spark, "movie_id bigint, label bigint", list(labels.items()))
    monkeypatch.setattr(recommendations, "label_movies", lambda edges: labels_df)

    rater_counts = Counter(movie for movies in seen.values() for movie in movies)
    weights = {
        m: math.ceil(1000 * (1 - n / (len(seen) + 1))) for m, n in rater_counts.items()
    }
    volumes = {
        c: sum(rater_counts[m] * weights[m] for m in movies)
        for c, movies in communities.items()
    }
    prior = 1000 * recommendations.PRIOR_RATINGS / sum(volumes.values())
    expected = []
    for user, rated in seen.items():
        affinity = {
            c: sum(weights[m] for m in rated if labels[m] == c) / volumes[c]
            for c in communities
        }
        ranked = sorted(
            (-(affinity[labels[m]] + prior) * rater_counts[m], m)
            for m in set(labels) - rated
        )
        expected += [(user, rank, m) for rank, (_, m) in enumerate(ranked[:10], 1)]
    assert {(0, 1, 115), (1, 1, 1001)} <= set(expected)
    rows = [(user, movie) for user, rated in seen.items() for movie in rated]
    assert_rows(
        recommendations.recommend_movies(table(spark, "ratings", rows)), expected
    )


def test_segments_converge_and_explain_profile_variance(spark, sample_dir, ratings):
    genre_ratings = ratings.merge(get_latest_movie_genres(sample_dir))
    genre_counts = pd.crosstab(genre_ratings.user_id, genre_ratings.genre)
    genre_counts = genre_counts[genre_counts.sum(axis=1) >= 20]
    result = queries.taste_segments(spark, sample_dir).toPandas().sort_values("user_id")
    assert list(zip(result.user_id, result.n_points)) == list(
        genre_counts.sum(axis=1).items()
    )
    assert set(result.segment) == set(range(8))

    profiles = genre_counts.div(genre_counts.sum(axis=1), axis=0).to_numpy()
    labels = result.segment.to_numpy()
    centroids = np.array(
        [profiles[labels == segment].mean(axis=0) for segment in range(8)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    residuals = profiles - centroids[labels]
    centered_profiles = profiles - profiles.mean(axis=0)
    assert (residuals**2).sum() <= 0.7 * (centered_profiles**2).sum()


def test_segments_separate_distinct_genre_preferences(spark):
    movies = table(
        spark, "movies", [(1, 1, "A", "a.b`c"), (2, 2, "B", "it's|it's"), (3, 3, "C")]
    )
    rows = [(user, user % 2 + 1) for user in range(6) for _ in range(20 + user)]
    rows += [(9, 1)] * 19 + [(9, 3), (9, None)] + [(None, 1)] * 30
    result = collect_sorted_rows(
        segments.taste_segments(table(spark, "ratings", rows), movies, k=2)
    )
    assert [row[:2] for row in result] == [(user, 20 + user) for user in range(6)]
    assert [row[2] for row in result] in ([0, 1] * 3, [1, 0] * 3)


def test_no_empty_segments_with_high_cardinality_genres(spark):
    common_genres = "|".join(f"common {i}" for i in range(255))
    movies = [
        (0, 0, "T", common_genres),
        *((m, m, "T", f"rare {m}") for m in range(1, 8)),
    ]
    rows = [(user, 0 if user < 1200 else user % 7 + 1) for user in range(1240)] * 20
    result = segments.taste_segments(
        table(spark, "ratings", rows), table(spark, "movies", movies)
    )
    assert sorted(Counter(row[2] for row in collect_sorted_rows(result)).values()) == [
        5,
        5,
        *[6] * 5,
        1200,
    ]


def test_fit_biases_runs_to_convergence_when_iterations_is_none(spark):
    # Users who rate higher only rate later movies, which confounds the biases and slows convergence.
    rows = [
        (user, user + step, 1.5 + user / 4) for user in range(12) for step in (0, 1)
    ] * 5
    ratings = table(spark, "ratings", rows)

    def fit_user_biases(iterations):
        return np.array(
            collect_sorted_rows(biases.fit_biases(ratings, 1.0, iterations).users)
        )[:, 2]

    converged = fit_user_biases(20)
    assert (
        abs(fit_user_biases(None) - converged).max()
        < 0.03
        < abs(fit_user_biases(2) - converged).max() / 5
    )


def test_damping_is_estimated_from_rating_noise(spark):
    rng = np.random.default_rng(0)
    rating_matrix = 3 + rng.normal(0, 0.2, (800, 1)) + rng.normal(0, 0.4, (800, 10))
    rows = [
        (user, movie, rating) for (movie, user), rating in np.ndenumerate(rating_matrix)
    ]
    assert biases.estimate_damping(table(spark, "ratings", rows)) == pytest.approx(
        4, rel=0.2
    )
