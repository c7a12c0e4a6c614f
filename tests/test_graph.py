"""Tests for graph algorithms, using brute-force Python references and synthetic graphs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations
from unittest import mock

import pytest

from reeltally.graph import (
    communities,
    components,
    core,
    lookalikes,
    overlap,
    rings,
    tile,
    walk,
)
from tests.awkward import edge_case_tables
from tests.support import assert_rows, collect_sorted_rows, table

NULL_ROWS = [(None, 1, 5.0, 1), (1, None, 5.0, 1), (None, None, None, None)]
HOUR = 3600


def grouped(pairs):
    values_by_key = defaultdict(set)
    for key, value in pairs:
        if key is not None and value is not None:
            values_by_key[key].add(value)
    return values_by_key


def build_adjacency(rows):
    edges = [
        (("user", row[0]), ("movie", row[1])) for row in rows if None not in row[:2]
    ]
    return grouped(edges + [edge[::-1] for edge in edges])


@pytest.mark.parametrize(
    ("min_shared", "tile_links"), [(1, 300), (3, 300), (5, 300), (3, 36)]
)
def test_similar_movies_are_exact_with_many_tiles_and_hot_keys(
    spark, as_if_large, monkeypatch, min_shared, tile_links
):
    monkeypatch.setattr(overlap, "TILE_LINKS", tile_links)
    monkeypatch.setattr(tile, "SLICE_PRODUCTS", 40)
    rng = random.Random(2)
    movies = [*range(-3, 45), 2**62]
    rows = [
        (user, rng.choice(movies))
        for user in range(90)
        for _ in range(rng.randint(1, 12))
    ]
    rows += [(user, 7) for user in range(90)]
    rows += [(-user, movie) for user in range(1, 7) for movie in rng.sample(movies, 44)]

    users_by_movie = grouped((movie, user) for user, movie in rows)
    candidates = defaultdict(list)
    for (movie, a), (other, b) in permutations(users_by_movie.items(), 2):
        if len(a & b) >= min_shared:
            candidates[movie].append((other, len(a & b), len(a & b) / len(a | b)))
    expected = [
        (movie, rank, *neighbor)
        for movie, neighbors in candidates.items()
        for rank, neighbor in enumerate(
            sorted(neighbors, key=lambda n: (-n[2], n[0]))[:4], 1
        )
    ]
    ratings = table(spark, "ratings", rows + NULL_ROWS)
    assert_rows(overlap.similar_movies(ratings, 4, min_shared), expected)


def test_high_degree_user_does_not_cause_pair_explosion(spark):
    hot_user_ratings = spark.range(300_000).selectExpr(
        "0L AS user_id", "id AS movie_id"
    )
    other_rows = [(user, movie) for user in range(1, 5) for movie in (10, 20)]
    ratings = hot_user_ratings.union(
        table(spark, "user_id bigint, movie_id bigint", other_rows)
    )
    assert_rows(
        overlap.similar_movies(ratings), [(10, 1, 20, 5, 1.0), (20, 1, 10, 5, 1.0)]
    )


def test_connected_components_handle_long_paths(spark, as_if_large):
    rng = random.Random(3)
    ids = rng.sample(range(10_000, 20_000), 301)
    rows = [(ids[i], ids[i + step]) for i in range(300) for step in (0, 1)]
    rows += [(30_000 + i, 30_000 + i + step) for i in range(200) for step in (0, 1)]
    rows += [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(170)]
    rows += edge_case_tables()["ratings"]

    graph, expected = build_adjacency(rows), []
    unvisited = set(graph)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += graph[node] & unvisited
            unvisited -= graph[node]
        movies = [node_id for kind, node_id in component if kind == "movie"]
        expected += [
            (m, min(movies), len(movies), len(component) - len(movies)) for m in movies
        ]
    assert_rows(
        components.find_rating_components(table(spark, "ratings", rows)), expected
    )


def test_k_core_prunes_until_convergence(spark):
    biclique = [(user, movie) for user in range(2) for movie in range(2)]
    chain = [(i, i - step) for i in range(2, 6) for step in (0, 1)]
    result = core.find_rating_k_core(
        table(spark, "ratings", biclique * 2 + chain + NULL_ROWS), k=2
    )
    assert_rows(
        result,
        [(kind, node_id, 2) for kind in ("user", "movie") for node_id in range(2)],
    )
    assert_rows(core.find_rating_k_core(table(spark, "ratings", chain), k=2), [])


@pytest.mark.parametrize("iterations", [3, 20])
def test_pagerank_matches_synchronous_power_iteration(spark, as_if_large, iterations):
    rows = edge_case_tables()["ratings"]
    graph = build_adjacency([row for row in rows if 4 <= (row[2] or 0) <= 5])
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(graph)
            + 0.85 * sum(scores[n] / len(graph[n]) for n in neighbors)
            for node, neighbors in graph.items()
        }
    expected = [
        (n[1], len(graph[n]), score) for n, score in scores.items() if n[0] == "movie"
    ]
    assert_rows(
        walk.compute_movie_pagerank(table(spark, "ratings", rows), iterations), expected
    )


def test_similar_users_have_high_recall_and_no_false_positives(spark, as_if_large):
    rng = random.Random(4)
    rows = []
    for pair in range(200):
        # Worst case for recall: seven of ten movies are shared, and every user rated one of them.
        movies = [0, *rng.sample(range(1, 3000), 9)]
        rows += [(2 * pair, movie) for movie in movies[:8]]
        rows += [(2 * pair + 1, movie) for movie in movies[:7] + movies[8:]]
    rows += [(1000 + i, movie) for i in range(120) for movie in range(8)]
    rows += [(2000 + i, movie) for i in range(5) for movie in range(7)]

    movie_sets = {
        user: movies for user, movies in grouped(rows).items() if len(movies) >= 8
    }
    expected = {
        (a, b, len(movie_sets[a] & movie_sets[b]), jaccard)
        for a, b in combinations(sorted(movie_sets), 2)
        if (
            jaccard := len(movie_sets[a] & movie_sets[b])
            / len(movie_sets[a] | movie_sets[b])
        )
        >= 0.7
    }
    actual = collect_sorted_rows(
        lookalikes.find_similar_users(table(spark, "ratings", rows * 2 + NULL_ROWS))
    )
    assert len(actual) == len(set(actual))
    assert set(actual) <= expected
    assert len(expected - set(actual)) <= 0.05 * 200


def test_community_detection_recovers_planted_partition(spark):
    rng = random.Random(5)
    rows = []
    for user in range(600):
        community_movies = range(100 * (user % 4 + 1), 100 * (user % 4 + 1) + 15)
        noise_movie = 100 * rng.randint(1, 4) + rng.randrange(15)
        rows += [
            (user, movie)
            for movie in (*rng.sample(community_movies, 5), noise_movie, 7)
        ]
    ratings = table(spark, "ratings", [*rows, (-1, 9), *NULL_ROWS])
    result = collect_sorted_rows(communities.detect_movie_communities(ratings))

    members = grouped((community, movie) for movie, _, community, _ in result)
    expected = [list(range(start, start + 15)) for start in (100, 200, 300, 400)]
    assert sorted(sorted(movies - {7}) for movies in members.values()) == [
        [9],
        *expected,
    ]
    assert all(size == len(members[community]) for _, _, community, size in result)
    assert 7 in members


def test_disjoint_communities_are_not_merged_when_exceeding_seed_count(spark):
    starts = range(-100, 700, 10)
    rows = [
        (s + user, s + movie) for s in starts for user in range(4) for movie in range(3)
    ]
    assert len(starts) > communities.NUM_SEED_LABELS
    result = communities.detect_movie_communities(table(spark, "ratings", rows))
    assert_rows(result, [(s + movie, 4, s, 3) for s in starts for movie in range(3)])


def test_detects_rating_rings_despite_popular_movies_and_bursts(spark, as_if_large):
    rng = random.Random(6)
    start, span = 1_600_000_000, 90 * 24 * HOUR
    rows = [
        (
            rng.randrange(400),
            rng.randrange(60),
            rng.randint(1, 5),
            start + rng.randrange(span),
        )
        for _ in range(3000)
    ]
    for user in range(3000, 3900):
        # A steady rate of top ratings for the same three movies must not be flagged as a ring.
        ts = start + rng.randrange(span)
        rows += [(user, movie, 5.0, ts) for movie in (70, 71, 72)]
    rows += [(user, 80, 1.0, start + span // 2 + user) for user in range(100)]

    def make_ring_ratings(users, upvoted, downvoted, ts):
        scores = [(movie, 5.0) for movie in upvoted] + [
            (movie, 1.0) for movie in downvoted
        ]
        return [
            (u, *score, ts + rng.randrange(10 * HOUR))
            for u in users
            for score in scores
        ]

    rows += make_ring_ratings(range(1000, 1008), [1, 2], [3, 4], start + 200 * HOUR)
    rows += make_ring_ratings(range(2000, 2005), [1, 5, 6], [], start + 900 * HOUR) * 2
    rows += make_ring_ratings(range(2500, 2504), [7, 8, 9], [], start + 1500 * HOUR) * 3

    actual = collect_sorted_rows(
        rings.detect_rating_rings(table(spark, "ratings", rows + NULL_ROWS))
    )
    assert [row[1] for row in actual] == [*range(1000, 1008), *range(2000, 2005)]
    assert Counter((row[0], *row[2:5]) for row in actual) == {
        (1000, 8, 2, 2): 8,
        (2000, 5, 3, 0): 5,
    }


@pytest.mark.parametrize("links_per_task", [10_000, 1500])
def test_k_core_prunes_long_chains_in_few_iterations(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(core, "LINKS_PER_TASK", links_per_task)
    biclique = [(user, movie) for user in range(2) for movie in range(2)]
    chain = [(i, i - step) for i in range(2, 102) for step in (0, 1)]
    starts = range(0, 10_000, 1000)
    rows = [
        (start + user, start + movie)
        for start in starts
        for user, movie in biclique + chain
    ]
    with mock.patch.object(core, "store_apart", wraps=core.store_apart) as store_spy:
        result = core.find_rating_k_core(table(spark, "ratings", rows), k=2)
    assert_rows(
        result,
        [
            (kind, s + i, 2)
            for kind in ("user", "movie")
            for s in starts
            for i in (0, 1)
        ],
    )
    assert store_spy.call_count <= 8


def test_k_core_matches_naive_pruning_on_random_graph(spark, as_if_large):
    rng = random.Random(8)
    rows = [(rng.randrange(400), rng.randrange(400)) for _ in range(1400)] + [
        (0, m) for m in range(60)
    ]
    graph = build_adjacency(rows)
    while pruned := {node for node, neighbors in graph.items() if len(neighbors) < 3}:
        graph = {
            node: neighbors - pruned
            for node, neighbors in graph.items()
            if node not in pruned
        }
    expected = [(*node, len(neighbors)) for node, neighbors in graph.items()]
    assert expected
    assert_rows(core.find_rating_k_core(table(spark, "ratings", rows), k=3), expected)
