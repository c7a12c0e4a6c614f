"""Test queries on small datasets against hand-calculated expected results."""

import datetime as dt

import pytest

from reeltally.models.queries import also_liked_recommendations
from reeltally.plans import queries
from tests.support import assert_rows, write_tables

DAY = 86_400
JANUARY, FEBRUARY, MARCH, APRIL = (dt.date(1970, month, 1) for month in range(1, 5))


def day(offset):
    return JANUARY + dt.timedelta(offset)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def test_contrarian_raters(run):
    high_variance_ratings = [(1, 7, 5.0)] * 40 + [
        (2, 7, 1.0),
        (3, 7, 3.0),
        (4, 7, 50.0),
    ]
    low_variance_ratings = [(1, 8, 2.0)] * 20 + [(5, 8, 3.5)] * 50
    result = run(
        queries.contrarian_raters,
        ratings=high_variance_ratings
        + low_variance_ratings
        + [(1, 9, 1.0), (5, 6, 1.0)],
    )
    assert_rows(result, [(1, 60, 4.0, 2.5, 2.5)])


def test_rating_revisions(run):
    history = [
        (3.0, 10),
        (3.0, 20),
        (1.0, 30),
        (4.0, 30),
        (3.0, 40),
        (5.0, 0),
        (5.0, 2**32),
        (None, 35),
    ]
    result = run(
        queries.rating_revisions, ratings=[(1, 7, *row) for row in history * 2]
    )
    assert_rows(
        result,
        [(1, 7, 1, 3.0, 10, 30), (1, 7, 2, 4.0, 30, 40), (1, 7, 3, 3.0, 40, None)],
    )


def test_late_arrivals(run):
    null_row = (None, None, None, None)
    late_row = (1, 7, 3.0, 9 * DAY - 1)
    first_load = [
        null_row,
        late_row,
        late_row,
        (1, 7, 3.0, 9 * DAY),
        (1, 7, 3.0, 11 * DAY),
    ]
    loads = {10: first_load, 11: [null_row, null_row, (1, 7, 3.0, 0)], 12: [late_row]}
    result = run(
        queries.late_arrivals,
        ratings=[(*row, day(n)) for n in loads for row in loads[n]],
    )
    assert_rows(
        result,
        [
            (day(10), 5, 1, 1, 2, 2, 0),
            (day(11), 3, 3, 0, 0, None, 2),
            (day(12), 1, 0, 0, 1, 4, 1),
        ],
    )


def test_genres_of_title_requests(run):
    result = run(
        queries.genres_of_title_requests,
        movies=[
            (1, 1, "Harbor", "War||Drama|"),
            (2, None, "Iron Harbor", "Action|War"),
            (3, 1, "100%", None),
            (4, 2, None, "Comedy"),
            (5, 3, "", ""),
        ],
        title_requests=[
            (1, "Iron Harbor;Harbor 100%"),
            (2, "Harbors"),
            (3, "harbor 100%"),
            (4, None),
        ],
    )
    assert_rows(result, [(1, 4, ",Action,Drama,War"), (2, 2, ",Drama,War")])


def test_also_liked_recommendations(run):
    shared_likes = [
        (user_id, movie_id, 4.0) for user_id in (1, 2, 3) for movie_id in (10, 20, 30)
    ]
    other_ratings = [
        (4, 10, 5.0),
        (4, 20, 5.0),
        (4, 20, 5.0),
        (5, 10, 4.5),
        (5, 30, None),
        (6, 10, 50.0),
    ]
    low_support_ratings = [(1, 40, 5.0), (2, 40, 5.0), (3, 40, 3.5)]
    result = run(
        also_liked_recommendations,
        ratings=shared_likes + other_ratings + low_support_ratings + [(7, 30, 4.0)],
    )
    assert_rows(result, [(4, 1, 30, 6), (5, 1, 20, 4), (7, 1, 10, 3), (7, 2, 20, 3)])


def test_gender_rating_gap(run):
    result = run(
        queries.gender_rating_gap,
        users=[(1, 1, "F"), (2, 1, "M"), (3, 2, "F"), (4, 3, "f")],
        movies=[(1, 8, "Too few women")],
        ratings=[(1, 7, 2.0), (2, 7, 4.5), (3, 7, 1.0), (1, 8, 3.0)] * 10
        + [(2, 8, 3.0)] * 9,
    )
    assert_rows(result, [(7, None, 10, 10, 2.0, 4.5, -2.5)])


def test_rater_cohorts(run):
    events = [
        (1, 1),
        (1, 59 * DAY),
        (1, 60 * DAY),
        (2, 31 * DAY - 1),
        (3, 31 * DAY),
        (3, 0),
    ]
    result = run(
        queries.rater_cohorts,
        ratings=[(user_id, None, None, ts) for user_id, ts in events],
    )
    assert_rows(
        result, [(JANUARY, 0, 2, 1.0), (JANUARY, 2, 1, 0.5), (FEBRUARY, 0, 1, 1.0)]
    )


def test_band_entries_and_exits(run):
    loads = [(4.0, JANUARY), (5.0, FEBRUARY), (4.5, MARCH), (0.5, APRIL)]
    result = run(
        queries.band_entries_and_exits,
        users=[(1, 1, "M"), (2, 1, "F")],
        movies=[(1, 7, "T", "Live-Action"), (2, 7, "T", "War")],
        ratings=[
            (user_id, 7, rating, None, month)
            for user_id in (1, 2)
            for rating, month in loads
        ],
    )
    assert_rows(result, [(7, FEBRUARY, "entered", 2, 4.5), (7, APRIL, "left", 4, 3.5)])


def test_rating_bursts(run):
    daily_counts = {(7, 1): 56, (7, 29): 10, (8, 1): 56, (8, 30): 10, (9, 1): 9}
    rows = [
        (None, movie_id, 2.0, n * DAY)
        for (movie_id, n), count in daily_counts.items()
        for _ in range(count)
    ]
    assert_rows(
        run(queries.rating_bursts, ratings=rows),
        [(7, day(1), 56, 0, 2.0), (8, day(1), 56, 0, 2.0), (8, day(30), 10, 0, 2.0)],
    )


def test_zip_rollup(run):
    result = run(
        queries.zip_rollup,
        users=[
            (1, 1, "M", 20, 0, "01234-5678"),
            (2, 2, "M", None, 0, "01999"),
            (3, 3, "M", 9, 0, "0123"),
        ],
        ratings=[(1, 7, 1.0), (1, None, 4.0), (2, 7, None), (3, 7, 5.0)],
    )
    assert_rows(
        result,
        [
            *((prefix, 2, 20.0, 2, 2.5) for prefix in ("", "0")),
            *((prefix, 1, 20.0, 2, 2.5) for prefix in ("012", "01234")),
            *((prefix, 1, None, 0, None) for prefix in ("019", "01999")),
        ],
    )


def test_activity_thresholds(run):
    result = run(
        queries.activity_thresholds,
        ratings=[(u,) for u in (1, 2, 2, 3, 3, 4, 4, 4, 4, None)],
    )
    assert_rows(result, [(1, 1, 3, 8), (2, 2, 1, 4), (4, 1, 0, 0)])


def test_unmatched_keys(run):
    result = run(
        queries.unmatched_keys,
        users=[(1, 1), (2, 2), (3, 2), (4, None)],
        movies=[(1, 7), (2, 8), (3, None)],
        ratings=[(1, 9), (3, 7), (3, None), (None, 7)],
    )
    assert_rows(
        result,
        [
            ("unknown_user", 3, 2),
            ("unknown_movie", 9, 1),
            ("idle_user", 2, 2),
            ("unrated_movie", 8, 1),
        ],
    )


def test_movie_rating_spread(run):
    rows = [(1, 7, rating) for rating in (1.0, 2.0, 4.0, 5.0, 10.0)] + [(1, 8, 3.0)]
    assert_rows(
        run(queries.movie_rating_spread, ratings=rows),
        [
            (7, 4, 1.75, 3.0, 4.25, 1.0, (10 / 3) ** 0.5),
            (8, 1, 3.0, 3.0, 3.0, 3.0, None),
        ],
    )
