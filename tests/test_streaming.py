"""Per-batch tests for streaming jobs: corrections, side tables, and failure recovery."""

import datetime as dt
import os
import time
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reeltally.registry import get_query_sql
from reeltally.sources import files
from reeltally.streaming import queries, tables
from reeltally.streaming.activity import ActiveUsers, MonthlyTopRaters
from reeltally.streaming.band import RatingBand
from reeltally.streaming.current_means import MovieMeans, ZipAges
from reeltally.streaming.job import StreamJob, line_stream, table_stream
from reeltally.streaming.sessions import RatingSessions
from reeltally.streaming.windows import GenreWindows
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    count_shuffled_rows,
    table,
    write_files,
)

DAY = 86_400


def day(offset):
    return dt.date(1970, 1, 1) + dt.timedelta(offset)


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that writes rows to a new file, runs the job, and returns its result."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_batch(job, rows, table_name="ratings"):
        pq.write_table(
            make_arrow_table(table_name, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        job.run(table_stream(spark, str(input_dir), table_name))
        return job.result()

    return run_batch


@pytest.mark.parametrize(
    ("query", "written"),
    [
        (queries.stream_active_users, "counts"),
        (queries.stream_rating_band, "listed"),
        (queries.stream_monthly_top_raters, "updates"),
        (queries.stream_dedupe_ratings, "records"),
        (queries.stream_genre_windows, "windows"),
        (queries.stream_rating_sessions, "sessions"),
        (queries.stream_current_movie_means, "records"),
        (queries.stream_zip_ages, "means"),
    ],
)
def test_batch_retry_after_write_is_idempotent(spark, awkward_dir, query, written):
    original_move = files.move
    original_run = StreamJob.run
    failures = []

    def move_then_fail(session, source, target):
        original_move(session, source, target)
        if f"/{written}/" in target and target.endswith(("1", "2")):
            failures.append(target)
            raise OSError("made-up failure")

    def run_with_retries(job, stream, **options):
        try:
            original_run(job, stream, **options)
        except StreamingQueryException as error:
            assert "made-up failure" in str(error)
            run_with_retries(job, stream, **options)

    with (
        mock.patch.object(files, "move", move_then_fail),
        mock.patch.object(StreamJob, "run", run_with_retries),
    ):
        result = query(spark, awkward_dir)
    assert len(failures) == 2
    assert_matches_sql(result.toArrow(), awkward_dir, get_query_sql(query))


def test_keyed_table_reads_are_consistent_across_snapshots(spark, store, monkeypatch):
    monkeypatch.setattr(tables, "BATCHES_PER_SNAPSHOT", 2)
    keyed_table = tables.KeyedTable(spark, store, "id int, value int", ["id"])
    batches = [
        [(1, 10, False), (2, 20, False), (3, 30, False)],
        [(1, 11, False), (2, None, True)],
        [(3, None, True)],
        [],
        [(2, 22, False)],
    ]
    for batch_id, rows in enumerate(batches):
        keyed_table.upsert(
            table(spark, "id int, value int, removed boolean", rows), batch_id
        )
    assert keyed_table.snapshots.batches() == [1, 3]
    assert_rows(keyed_table.read(), [(1, 11), (2, 22)])
    assert_rows(keyed_table.read(before=3), [(1, 11)])
    assert_rows(
        keyed_table.read(before=1, wanted=table(spark, "id int", [(2,), (2,)])),
        [(2, 20)],
    )
    assert_rows(keyed_table.read(before=0), [])


def test_emits_one_notification_per_active_user(spark, store, feed):
    job = ActiveUsers(spark, store, threshold=2)

    def make_ratings(user_id, *load_days):
        return [(user_id, None, None, None, day(offset)) for offset in load_days]

    assert_rows(
        feed(
            job,
            make_ratings(1, 1, 1) + make_ratings(2, 1) + make_ratings(None, 1, 1, 1),
        ),
        [],
    )
    assert_rows(
        feed(job, make_ratings(1, 3, 2) + make_ratings(2, 2, 3)),
        [(1, 4, day(2)), (2, 3, day(3))],
    )
    assert_rows(feed(job, make_ratings(1, 4)), [(1, 5, day(2)), (2, 3, day(3))])
    assert_rows(job.notices.read(), [(1, day(2)), (2, day(3))])


def test_movies_leave_and_reenter_rating_band(spark, store, feed):
    users = table(spark, "users", [(1, 1, "M")])
    movies = table(spark, "movies", [(1, 7, "T", "Drama")])
    job = RatingBand(spark, store, users, movies)
    assert_rows(feed(job, [(1, 7, 4.5), (2, 7, 1.0)]), [(7, "T", "Drama", 1, 4.5)])
    assert_rows(feed(job, [(1, 7, 5.0)]), [])
    assert_rows(feed(job, [(1, 7, 4.0)]), [(7, "T", "Drama", 3, 4.5)])


def test_late_rows_extend_and_merge_sessions(spark, store, feed):
    job = RatingSessions(spark, store)
    initial_result = feed(
        job, [(1, 1, 2.0, 5000), (1, 1, None, 8600), (1, 1, 1.0, 10_401)]
    )
    last_session = (1, 10_401, 10_401, 1, 1.0)
    assert_rows(
        initial_result,
        [(1, 5000, 5000, 1, 2.0), (1, 8600, 8600, 1, None), last_session],
    )
    assert_rows(feed(job, [(1, 1, 4.0, 6800)]), [(1, 5000, 8600, 3, 3.0), last_session])
    assert_rows(feed(job, [(1, 1, 3.0, 3200)]), [(1, 3200, 8600, 4, 3.0), last_session])


def test_removes_zip_code_with_no_remaining_users(spark, store, feed):
    job = ZipAges(spark, store)
    initial_result = feed(
        job, [(5, 1, "M", 20, 0, "A"), (6, 2, "M", 40, 0, "B")], "users"
    )
    assert_rows(initial_result, [("A", 1, 20.0), ("B", 1, 40.0)])
    updated_result = feed(
        job, [(7, 1, "M", 30, 0, "B"), (1, 2, "M", 99, 0, "C")], "users"
    )
    assert_rows(updated_result, [("B", 2, 35.0)])
    assert_rows(feed(job, [(8, 2, "M", None, 0, "B")], "users"), [("B", 1, 30.0)])


def test_watermark_keeps_row_at_max_allowed_lateness(spark, store, feed):
    job = GenreWindows(
        spark, store, table(spark, "movies", [(1, 7, "T", "War")]), length=2
    )
    feed(job, [(1, 7, 1.0, 101 * DAY - 1, day(100))])
    rejected_rows = [
        (1, 7, 5.0, ts, day(100)) for ts in (93 * DAY - 1, 101 * DAY, 0, None)
    ]
    result = feed(job, [(1, 7, 3.0, 93 * DAY, day(100)), *rejected_rows])
    expected_means = {92: 3.0, 93: 3.0, 99: 1.0, 100: 1.0}
    assert_rows(
        result, [("War", day(start), 1, mean) for start, mean in expected_means.items()]
    )
    assert_rows(job.untimely.read(), rejected_rows)


def test_leaderboard_updates_when_new_files_arrive(spark, store, tmp_path):
    job = MonthlyTopRaters(spark, store, k=1)
    input_dir = write_files(
        tmp_path / "in", {"a": "1::::::5\n1::x::y::6\n2::1::1::7\n\n3::1::1\n"}
    )
    job.run(line_stream(spark, input_dir))
    assert_rows(job.result(), [(day(0), 1, 2, 1)])
    write_files(tmp_path / "in", {"b": "02::1::1::8\n2::1::1::9\n2::1::1::0\n"})
    job.run(line_stream(spark, input_dir))
    assert_rows(job.result(), [(day(0), 2, 3, 1)])
    rejected = job.rejected.read().select("line", "status")
    assert_rows(rejected, [("3::1::1", "short"), ("2::1::1::0", "bad_time")])


def test_replacing_large_rating_preserves_mean_precision(spark, store, feed):
    job = MovieMeans(spark, store)
    assert_rows(feed(job, [(1, 7, 1e17, 1), (2, 7, 3.0, 1)]), [(7, 2, 5e16)])
    assert_rows(feed(job, [(1, 7, 4.0, 2)]), [(7, 2, 3.5)])


def test_movie_means_ignore_null_keys_null_ratings_and_duplicates(spark, store, feed):
    job = MovieMeans(spark, store)
    invalid_ratings = [(None, 7, 1.0, 9), (1, None, 1.0, 9), (1, 7, None, 9)]
    assert_rows(feed(job, invalid_ratings), [])
    ratings = [(1, 7, 2.0, None), (2, 7, 4.0, 5), (2, 7, 4.0, 5), (2, 8, 1.0, 5)]
    assert_rows(feed(job, ratings + invalid_ratings), [(7, 2, 3.0), (8, 1, 1.0)])
    assert_rows(feed(job, ratings), [(7, 2, 3.0), (8, 1, 1.0)])
    assert_rows(feed(job, [(1, 7, 1.0, 0), (2, 7, 4.0, 6)]), [(7, 2, 2.5), (8, 1, 1.0)])
    assert_rows(job.counts.read(), [(7, 1.0, 1), (7, 4.0, 1), (8, 1.0, 1)])


def test_table_and_line_streams_ingest_month_old_file_exactly_once(spark, tmp_path):
    table_job = MovieMeans(spark, f"{tmp_path}/a")
    line_job = MonthlyTopRaters(spark, f"{tmp_path}/b")
    (tmp_path / "rows").mkdir()
    for user_id, file_age in [(1, 0), (2, 30 * DAY), (3, 0)]:
        pq.write_table(
            make_arrow_table("ratings", [(user_id, 7, 3.0)]),
            tmp_path / f"rows/{user_id}",
        )
        write_files(tmp_path / "lines", {str(user_id): "1::7::3::5\n"})
        for input_dir in ("rows", "lines"):
            os.utime(tmp_path / f"{input_dir}/{user_id}", (0, time.time() - file_age))
        table_job.run(table_stream(spark, f"{tmp_path}/rows", "ratings"))
        line_job.run(line_stream(spark, f"{tmp_path}/lines"))
    assert_rows(table_job.result(), [(7, 3, 3.0)])
    assert_rows(line_job.result(), [(day(0), 1, 3, 1)])


@pytest.mark.parametrize("history", [20_000, 200_000])
def test_batch_shuffle_size_does_not_grow_with_history(
    spark, store, as_if_large, history
):
    keyed_table = tables.KeyedTable(spark, store, "id bigint", ["id"])
    for batch_id in range(2):
        keyed_table.upsert(spark.range(history), batch_id)
    assert (
        1000 <= count_shuffled_rows(keyed_table.read(wanted=spark.range(1000))) < 2100
    )
