"""Tests that task sizes and shuffle volumes stay low as tables grow. All data is synthetic."""

import datetime as dt
import random
from contextlib import contextmanager
from unittest import mock
from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, spark_partition_id

from reeltally.graph import blocks, communities, overlap
from reeltally.models import recommendations
from reeltally.operators import skew
from reeltally.plans.dimensions import current_users
from reeltally.registry import all_queries, get_query_sql
from reeltally.reports import rating_band
from reeltally.reports.edition import publish_edition
from reeltally.reports.output import read_rejected
from reeltally.reports.rater_counts import RaterCounts
from reeltally.session import settings, shuffle_partitions
from reeltally.sources.archive import unpack_lines
from reeltally.sources.tables import SCHEMAS, read_table
from reeltally.sources.text import read_lines
from reeltally.streaming.current_means import MovieMeans
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    table,
    write_files,
    write_tables,
)

QUERIES = all_queries()
N_USERS, N_MOVIES, N_RATINGS = 3000, 200, 40_000

PARTITIONED_QUERIES = [
    "youngest_audiences",
    "also_liked_recommendations",
    "taste_segments",
    "rating_revisions",
    "rating_band_by_audience",
    "band_entries_and_exits",
    "all_reports_resumable",
    "movies_in_rating_band",
    "refresh_movie_totals",
    "count_with_attrs",
    "gender_rating_gap",
]


@pytest.fixture(scope="module")
def even_dir(tmp_path_factory):
    """Write tables with ratings uniformly distributed across users and movies."""
    rng = random.Random(0)
    genres = ["Action", "Drama", "Comedy", "Horror", "War"]
    users = [
        (i, rng.choice("MF"), rng.randint(10, 70), 1, "12345") for i in range(N_USERS)
    ]
    movies = [
        (i, f"Film {i} (2000)", "|".join(rng.sample(genres, 2)))
        for i in range(N_MOVIES)
    ]
    ratings = [
        (
            rng.randrange(N_USERS),
            rng.randrange(N_MOVIES),
            rng.randint(4, 5),
            1_650_000_000 + i,
        )
        for i in range(N_RATINGS)
    ]
    tables = {
        "users": [(i, *row) for i, row in enumerate(users)],
        "movies": [(i, *row) for i, row in enumerate(movies)],
        "ratings": [(*row, dt.date(2022, rng.randint(5, 12), 1)) for row in ratings],
        "movie_files": [],
        "title_requests": [],
    }
    for kind, rows in (("user", users), ("movie", movies), ("rating", ratings)):
        lines = ("::".join(map(str, row)) for row in rows)
        tables[f"{kind}_lines"] = [
            (i, f"in/{kind}s.dat", line) for i, line in enumerate(lines)
        ]
    return write_tables(tmp_path_factory.mktemp("even"), tables)


@pytest.fixture(scope="module")
def hot_dir(spark, even_dir, tmp_path_factory):
    """Write skewed tables where one user has a third of the ratings and one movie has a quarter."""
    tables = {
        name: collect_sorted_rows(read_table(spark, even_dir, name))
        for name in ("users", "movies")
    }
    skewed_ids = {
        "user_id": expr("if(ts % 3 = 0, 7L, user_id)"),
        "movie_id": expr("if(ts % 4 = 0, 0L, movie_id)"),
    }
    tables["ratings"] = collect_sorted_rows(
        read_table(spark, even_dir, "ratings").withColumns(skewed_ids)
    )
    return write_tables(
        tmp_path_factory.mktemp("hot"), dict.fromkeys(SCHEMAS, []) | tables
    )


@pytest.fixture(params=["even_dir", "hot_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_tasks(spark, even_dir, as_if_large, monkeypatch):
    """Lower the task size so even the edge list needs more tasks than cores or partitions."""
    num_tasks = 5 * max(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    )
    size_bytes = skew.input_bytes(read_table(spark, even_dir, "ratings"))
    monkeypatch.setattr(skew, "TASK_BYTES", size_bytes // num_tasks)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 0.1)


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    stages += map(store.lastStageAttempt, stage_ids)


def assert_no_large_stage_has_few_tasks(spark, data_dir, name):
    """Assert that a query matches its SQL and large stages have more tasks than shuffle partitions.

    A stage is large if it reads more than twice as many shuffle records as there are users.
    """
    with stages_run(spark) as stages:
        result = QUERIES[name](spark, data_dir).toArrow()
    assert result.num_rows > 0
    assert_matches_sql(result, data_dir, get_query_sql(QUERIES[name]))
    large_stages = [
        stage for stage in stages if stage.shuffleReadRecords() > 2 * N_USERS
    ]
    assert min(stage.numTasks() for stage in large_stages) > shuffle_partitions(spark)


def test_als_block_count_matches_cores_not_shuffle_partitions(
    spark, even_dir, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_PARTITION_BYTES", 100)
    edges = read_table(spark, even_dir, "ratings").select("user_id", "movie_id")
    cores = spark.sparkContext.defaultParallelism
    with (
        settings(spark, {"spark.sql.shuffle.partitions": str(4 * cores)}),
        mock.patch.object(
            communities.ALS, "fit", autospec=True, side_effect=EOFError
        ) as fit,
        pytest.raises(EOFError),
    ):
        communities.label_movies(edges)
    als = fit.call_args.args[0]
    assert als.getNumUserBlocks() == als.getNumItemBlocks() == cores
    assert als.getCheckpointInterval() < als.getMaxIter()


@pytest.mark.parametrize("user", ["user_id", "if(ts % 3 = 0, 7L, user_id)"])
def test_block_propagation_matches_plain_joins(spark, even_dir, as_if_large, user):
    edges = read_table(spark, even_dir, "ratings").selectExpr(
        f"{user} AS user_id", "movie_id"
    )
    movies = spark.range(N_MOVIES - 5).selectExpr("id AS movie_id", "id AS value")
    total = F.sum("value").alias("value")
    users = edges.join(movies, "movie_id").groupBy("user_id").agg(total)
    expected = collect_sorted_rows(
        edges.join(users, "user_id").groupBy("movie_id").agg(total)
    )
    with blocks.link_blocks(edges) as edge_blocks:
        assert_rows(edge_blocks.step(users, [total]), expected)
        assert_rows(
            edge_blocks.step(edge_blocks.step(movies, [total]), [total]), expected
        )


def test_task_count_is_none_for_unknown_input_size(spark, many_tasks):
    df = spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "key bigint")
    assert skew.task_count(df) is None


def test_similar_movies_uses_one_task_per_tile_and_packed_edges(
    spark, even_dir, monkeypatch
):
    monkeypatch.setattr(overlap, "TILE_LINKS", N_RATINGS // 5)
    query = QUERIES["similar_movies"]
    with stages_run(spark) as stages:
        result = query(spark, even_dir).toArrow()
    assert_matches_sql(result, even_dir, get_query_sql(query))
    tile_stage = max(stages, key=lambda stage: stage.numCompleteTasks())
    assert tile_stage.numTasks() > 4 * shuffle_partitions(spark)
    assert tile_stage.shuffleReadBytes() < 20 * N_RATINGS


@pytest.mark.parametrize("name", PARTITIONED_QUERIES)
def test_shuffle_parallelism_scales_with_input_size(spark, even_dir, many_tasks, name):
    with stages_run(spark) as stages:
        result = QUERIES[name](spark, even_dir).toArrow()
    assert result.num_rows > 0
    if sql := get_query_sql(QUERIES[name]):
        assert_matches_sql(result, even_dir, sql)
    large_stages = [
        stage for stage in stages if stage.shuffleReadRecords() > 0.75 * N_RATINGS
    ]
    assert min(stage.numTasks() for stage in large_stages) > shuffle_partitions(spark)


def test_repartition_skewed_splits_hot_key_and_preserves_counts(
    spark, even_dir, many_tasks
):
    df = read_table(spark, even_dir, "ratings").selectExpr(
        "if(ts % 2 = 0, NULL, user_id) AS key"
    )
    partitioned = skew.repartition_skewed(df, "key")
    assert_rows(
        partitioned.groupBy("key").count(),
        collect_sorted_rows(df.groupBy("key").count()),
    )
    sizes = (
        partitioned.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(size for _, size in sizes.collect()) < N_RATINGS / 2


def test_recommendation_candidates_are_shuffled_in_pages(
    spark, even_dir, as_if_large, monkeypatch
):
    labels = spark.range(N_MOVIES).selectExpr("id AS movie_id", "id % 4 AS label")
    monkeypatch.setattr(recommendations, "label_movies", lambda edges: labels)
    with stages_run(spark) as stages:
        assert (
            QUERIES["recommend_movies"](spark, even_dir).toArrow().num_rows
            == 10 * N_USERS
        )
    assert max(stage.shuffleWriteRecords() for stage in stages) < 2 * N_RATINGS


def test_fitting_biases_shuffles_ratings_only_once(spark, even_dir, as_if_large):
    with stages_run(spark) as stages:
        result = QUERIES["user_movie_biases"](spark, even_dir).toArrow()
    assert result.num_rows == N_USERS + N_MOVIES
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 3 * N_RATINGS


def test_current_users_deduplicates_in_parallel(
    spark, even_dir, as_if_large, monkeypatch
):
    users = read_table(spark, even_dir, "users").withColumn(
        "user_id", col("user_id") % 1000
    )
    expected = collect_sorted_rows(
        users.filter(col("line_no") >= N_USERS - 1000).drop("line_no")
    )
    num_tasks = 2 * max(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    )
    monkeypatch.setattr(skew, "TASK_BYTES", skew.input_bytes(users) // num_tasks)
    current = current_users(users)
    assert_rows(current, expected)
    assert current.rdd.getNumPartitions() >= num_tasks


def test_band_entries_and_exits_scales_parallelism(spark, any_dir, many_tasks):
    assert_no_large_stage_has_few_tasks(spark, any_dir, "band_entries_and_exits")


def test_refresh_movie_totals_scales_parallelism(spark, any_dir, many_tasks):
    assert_no_large_stage_has_few_tasks(spark, any_dir, "refresh_movie_totals")


def test_gender_rating_gap_scales_parallelism(spark, any_dir, many_tasks):
    assert_no_large_stage_has_few_tasks(spark, any_dir, "gender_rating_gap")


def test_invalid_rating_lines_do_not_cause_partition_skew(spark, many_tasks, tmp_path):
    files = {
        "users.dat": "".join(f"{user}::M\n" for user in range(N_USERS)),
        "movies.dat": "1::Film (2000)::Drama\n",
        # Every second rating is intentionally malformed.
        "ratings.dat": "".join(
            f"{user}::1::4.5\n{user}::1::?\n" for user in range(N_USERS)
        ),
    }
    inputs = write_files(tmp_path / "in", files)
    output = str(tmp_path / "out")
    with mock.patch.object(rating_band, "tally", wraps=rating_band.tally) as tally:
        report = rating_band.publish(spark, inputs, output)
    assert_rows(report, [("1", "Film (2000)", "Drama", "4.50", 1)])
    assert read_rejected(spark, output).count() == N_USERS
    partitioned = tally.call_args.args[0].withColumn("task", spark_partition_id())
    invalid_counts = partitioned.groupBy("task").agg(count_if(col("rating").isNull()))
    assert max(count for _, count in invalid_counts.collect()) < N_USERS / 2


def test_unpack_lines_distributes_input_split_across_tasks(spark, even_dir, many_tasks):
    lines = read_table(spark, even_dir, "rating_lines")
    unpacked = read_lines(spark, unpack_lines(lines))
    assert sorted(unpacked.select("line").collect()) == sorted(
        lines.select("line").collect()
    )
    assert (
        max(size for _, size in unpacked.groupBy("file_path").count().collect())
        < N_RATINGS / 10
    )


def test_ordered_lines_are_unpacked_in_parallel(spark, even_dir, many_tasks):
    lines = read_table(spark, even_dir, "rating_lines")
    with stages_run(spark) as stages:
        folder = unpack_lines(lines, keep_order=lit(True))
    unpacked = read_lines(spark, folder).orderBy("line_no").select("line")
    assert unpacked.collect() == lines.orderBy("line_no").select("line").collect()
    large_stages = [
        stage for stage in stages if stage.shuffleReadRecords() >= N_RATINGS
    ]
    assert min(stage.numTasks() for stage in large_stages) > shuffle_partitions(spark)


def test_ratings_batch_is_aggregated_once_for_both_tables(spark, even_dir, tmp_path):
    job = MovieMeans(spark, str(tmp_path))
    ratings = read_table(spark, even_dir, "ratings")
    job._apply(ratings.filter("user_id < 10"), 0)
    with stages_run(spark) as stages:
        job._apply(ratings, 1)
    sql = get_query_sql(QUERIES["stream_current_movie_means"])
    assert_matches_sql(job.result().toArrow(), even_dir, sql)
    # The batch and its deduplicated ratings are each scanned once for keys and once for values.
    assert sum(stage.inputRecords() for stage in stages) < 4.5 * N_RATINGS


def test_also_liked_counts_pairs_once_by_user_and_once_by_movie(
    spark, any_dir, many_tasks
):
    query = QUERIES["also_liked_recommendations"]
    with stages_run(spark) as stages:
        result = query(spark, any_dir).toArrow()
    assert_matches_sql(result, any_dir, get_query_sql(query))
    # Ratings are scanned for sampling and to build user-movie pairs. The pairs are counted per user
    # and per movie, then scanned for the tiles, the candidates and the movies already seen.
    assert sum(stage.inputRecords() for stage in stages) < 7 * N_RATINGS


def test_workload_stats_detect_hot_user_and_movie(spark, hot_dir, as_if_large):
    edges = read_table(spark, hot_dir, "ratings").select("user_id", "movie_id")
    stats = overlap.compute_workload_stats(edges, min_shared=2)
    assert stats.flagged == list(stats.hot_users) == [7] and list(stats.hot_movies) == [
        0
    ]
    assert stats.hot_users == skew.find_hot_keys(edges, "user_id")
    assert stats.hot_movies == skew.find_hot_keys(edges, "movie_id")


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(None, 1, 5.0), (1, None, 5.0), (1, 1, None), (1, 2, 1.0)], []),
        (
            [(user, movie, 4.0) for user in (1, 2, 3) for movie in (1, 2)] * 2
            + [(4, 1, 5.0), (4, 1, None), (5, 1, 5.0), (5, 2, None), (None, 1, 5.0)],
            [(4, 1, 2, 3)],
        ),
    ],
)
def test_also_liked_handles_nulls_duplicates_and_empty_input(
    spark, as_if_large, rows, expected
):
    assert_rows(
        recommendations.recommend_also_liked(table(spark, "ratings", rows)), expected
    )


def test_edition_scans_rating_files_twice(spark, edition, tmp_path, as_if_large):
    lines = "".join(f"{number % 50}::1::4::1\n" for number in range(N_RATINGS))
    write_files(tmp_path / "ratings", {"more.ratings.dat": lines})
    with stages_run(spark) as stages:
        publish_edition(spark, edition, str(tmp_path / "out"))
    assert (
        2 * N_RATINGS < sum(stage.inputRecords() for stage in stages) < 2.5 * N_RATINGS
    )


def test_hot_raters_includes_empty_ids_and_additional_folders(
    spark, tmp_path, as_if_large
):
    lines = "".join(f"{n}::1::4\n7::{n}::4\n::{n}::4\nx::{n}\n" for n in range(100))
    ratings = write_files(tmp_path / "ratings", {"ratings.dat": lines})
    users = write_files(
        tmp_path / "users", {"ratings.dat": "8::1::4\n" * 100, "users.dat": "9::M"}
    )
    assert set(RaterCounts(spark, ratings).hot_raters([users])) == {"7", "", "x", "8"}


def test_valid_rating_lines_are_shuffled_without_raw_text(spark, as_if_large, tmp_path):
    # The last line is intentionally malformed.
    lines = (
        "".join(f"{n % 50}::1::4.5::{uuid4().hex}\n" for n in range(N_RATINGS))
        + "1::1::?\n"
    )
    files = {
        "users.dat": "1::M\n",
        "movies.dat": "1::Film::Drama\n",
        "ratings.dat": lines,
    }
    inputs = write_files(tmp_path / "in", files)
    output = str(tmp_path / "out")
    with stages_run(spark) as stages:
        report = rating_band.publish(spark, inputs, output)
    assert_rows(report, [("1", "Film", "Drama", "4.50", 1)])
    (rejected,) = read_rejected(spark, output).collect()
    assert (
        rejected.line == "1::1::?" and rejected.line_no.file_path == rejected.file_path
    )
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 20 * N_RATINGS
