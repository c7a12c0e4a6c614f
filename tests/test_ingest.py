"""Tests for ingest job output, crash recovery and idempotency."""

import datetime as dt
import gzip
import os
import re

import pytest

from reeltally.ingest import encoded, export, merges, routing, totals
from reeltally.ingest.layouts import RATING_LAYOUT
from reeltally.ingest.loads import load_files
from reeltally.sources.publish import VersionedFolder
from reeltally.sources.tables import read_table, read_tables
from tests.support import (
    assert_rows,
    collect_sorted_rows,
    count_shuffled_rows,
    stopped_before_publishing,
    table,
    read_text_files,
    write_files,
)


@pytest.fixture
def store(spark, tmp_path):
    return VersionedFolder(spark, str(tmp_path / "store"))


def make_user_lines_df(spark, *lines):
    return table(
        spark, "user_lines", [(i, "in/file", line) for i, line in enumerate(lines)]
    )


def test_files_are_loaded_exactly_once_after_crash(spark, tmp_path, store):
    input_dir = write_files(tmp_path / "in", {"a": "1::2::3\n1::2::3\n\n1::2\n"})
    load_files(spark, input_dir, RATING_LAYOUT, store.root)
    write_files(tmp_path / "in", {"b": "4::5::0.5::60\n4::5::x\n"})
    with stopped_before_publishing("store"):
        load_files(spark, input_dir, RATING_LAYOUT, store.root)
    assert store.read_all("rows").count() == 2

    assert load_files(spark, input_dir, RATING_LAYOUT, store.root).count() == 2
    assert load_files(spark, input_dir, RATING_LAYOUT, store.root).count() == 0
    loaded = store.read_all("rows").select(RATING_LAYOUT.names)
    assert_rows(loaded, [(1, 2, 3.0, None), (1, 2, 3.0, None), (4, 5, 0.5, 60)])
    assert_rows(
        store.read_all("quarantine").select("file_path", "line", "status"),
        [
            (f"file:{input_dir}/a", "1::2", "short"),
            (f"file:{input_dir}/b", "4::5::x", "bad_number"),
        ],
    )


def test_merge_users_is_atomic_and_idempotent(spark, store):
    existing = [
        (1, "M", 30, 1, "11111"),
        (2, "F", None, 2, None),
        (3, "F", None, 2, ""),
    ]
    merges.store_users(
        table(spark, "users", [(i, *row) for i, row in enumerate(existing)]), store.root
    )
    lines = make_user_lines_df(
        spark, "2::F::::2::", "03::F::::2::", "4::M::1::1::a", "4::X::2::::b", "4::?"
    )
    with stopped_before_publishing("store"):
        merges.merge_users(lines, store.root)
    assert_rows(store.read_latest("users"), existing)

    expected = [existing[0], (2, "F", None, 2, ""), existing[2], (4, "X", 2, None, "b")]
    actions = ["kept", "updated", "unchanged", "inserted"]
    assert_rows(
        merges.merge_users(lines, store.root),
        [(*r, a) for r, a in zip(expected, actions)],
    )
    assert_rows(merges.merge_users(lines, store.root).drop("action"), expected)
    assert_rows(store.read_latest("quarantine").select("line"), [("4::?",)])


def test_replace_catalog_applies_snapshot_and_returns_changes(spark, store):
    existing = [
        (1, 1, "Same", "A"),
        (2, 2, "Gone", "A"),
        (3, 3, "Null", None),
        (4, 5, None, None),
    ]
    merges.store_catalog(table(spark, "movies", existing), store.root)
    lines = make_user_lines_df(
        spark, "1::Same::A", "3::Null::", "4::First::B", "4::New::B", "x::Bad::C"
    )
    changes = merges.replace_catalog(lines, store.root).select("movie_id", "change")
    assert_rows(changes, [(2, "removed"), (3, "changed"), (4, "added"), (5, "removed")])
    assert_rows(
        store.read_latest("movies"),
        [(1, "Same", "A"), (3, "Null", ""), (4, "New", "B")],
    )
    assert merges.replace_catalog(lines, store.root).count() == 0


def test_late_and_duplicate_ratings_do_not_overwrite_newer_records(spark, store):
    existing = [(1, 1, 3.0, 100), (1, 2, 3.0, None), (1, 3, 3.0, 100), (1, 4, 3.0, 100)]
    merges.store_latest_ratings(table(spark, "ratings", existing), store.root)
    lines = make_user_lines_df(
        spark, "1::1::5::99", "1::1::5", "1::2::1::-5", "1::3::3::100", "1::4::4::100"
    )
    with stopped_before_publishing("store"):
        merges.merge_ratings(lines, store.root)
    expected = [
        (1, 1, 3.0, 100, "stored"),
        (1, 2, 1.0, -5, "new"),
        (1, 3, 3.0, 100, "stored"),
        (1, 4, 4.0, 100, "new"),
    ]
    assert_rows(merges.merge_ratings(lines, store.root), expected)
    assert_rows(merges.merge_ratings(lines, store.root), expected)


def test_incremental_refreshes_match_full_refresh(spark, awkward_dir, tmp_path, store):
    ratings, users = read_tables(spark, awkward_dir, "ratings", "users")
    months = totals.list_load_months(ratings)
    expected = collect_sorted_rows(
        totals.refresh_totals(ratings, users, months, str(tmp_path / "at-once"))
    )

    totals.refresh_totals(ratings, users, months[1:4:2], store.root)
    with stopped_before_publishing("store"):
        totals.refresh_totals(ratings, users, months[:3], store.root)
    totals.refresh_totals(ratings, users, months[:3] * 2, store.root)
    new_ratings = ratings.filter(ratings.load_date >= months[4])
    assert_rows(totals.refresh_totals(new_ratings, users, months, store.root), expected)

    rerun_dates = [month + dt.timedelta(days=3) for month in months]
    assert_rows(
        totals.refresh_totals(ratings, users, rerun_dates, store.root), expected
    )
    assert_rows(store.read_latest("months"), [(month,) for month in months])
    assert store.versions() == [0, 1, 2]


@pytest.mark.parametrize("sample", [False, True])
def test_encoded_files_match_python_decoding(
    spark, awkward_dir, data_root, tmp_path, sample
):
    files = read_table(
        spark, f"{data_root}/sf0.01" if sample else awkward_dir, "movie_files"
    )
    valid, invalid = [], []
    for file_id, charset, data in files.collect():
        text = data.decode(
            "latin-1" if charset == "ISO-8859-1" else "utf-8-sig", "replace"
        )
        for line_no, line in enumerate(re.split("\r\n|\r|\n", text), 1):
            fields = line.split("::")
            if len(fields) >= 3 and re.fullmatch("[+-]?[0-9]{1,18}", fields[0]):
                has_decode_error = "\N{REPLACEMENT CHARACTER}" in line
                valid.append(
                    (file_id, line_no, int(fields[0]), *fields[1:3], has_decode_error)
                )
            elif line:
                invalid.append((file_id, line_no, line))

    assert_rows(encoded.load_encoded_movies(files, str(tmp_path / "out")), valid)
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine")).drop("status"), invalid
    )


def test_routing_writes_one_table_per_route(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"users.dat_movies.dat": "a\n\n \n", "notes": "b\n"}
    )
    manifest = routing.route_files(spark, input_dir, str(tmp_path / "out"))
    assert_rows(
        manifest.drop("file_path"),
        [("users", 2, 1), ("movies", 2, 1), ("ignored", 1, 0)],
    )
    for route, lines in {
        "users": ["a", " "],
        "movies": ["a", " "],
        "ratings": [],
    }.items():
        route_df = spark.read.parquet(str(tmp_path / "out" / route))
        assert_rows(route_df.select("line"), [(line,) for line in lines])


def test_export_is_unquoted_and_not_overwritten(spark, tmp_path):
    ratings = table(spark, "ratings", [(None, 1, 4.5), (2, 9, 1.0)])
    movies = table(spark, "movies", [(1, 1, ' "A"\tB\r\n\\ ')])
    export.export_ratings(ratings, movies, str(tmp_path / "out"))
    with pytest.raises(FileExistsError):
        export.export_ratings(ratings, movies, str(tmp_path / "out"))
    assert "".join(read_text_files(tmp_path / "out")) == '\t1\t4.5\t "A" B  \\ \n'


def test_routing_manifest_includes_hidden_files(spark, tmp_path):
    files = {
        "ratings.dat": "a\n",
        "_ratings.dat": "b\n",
        "deep/er/.users.dat": "c\n",
        "_SUCCESS": "",
    }
    input_dir = write_files(tmp_path / "in", files)
    manifest = routing.route_files(spark, input_dir, str(tmp_path / "out"))
    hidden_rows = [
        (f"file:{input_dir}/{name}", "hidden", None, None) for name in list(files)[1:3]
    ]
    assert_rows(
        manifest, [(f"file:{input_dir}/ratings.dat", "ratings", 1, 0), *hidden_rows]
    )


def test_load_skips_processed_files_older_than_all_new_files(spark, tmp_path, store):
    input_dir = write_files(tmp_path / "in", {"a.gz": gzip.compress(b"1::2::3\n")})
    load_files(spark, input_dir, RATING_LAYOUT, store.root)
    # The archive is corrupted on purpose: opening it would fail the load.
    write_files(tmp_path / "in", {"a.gz": "not gzip", "b": "4::5::1\n"})
    os.utime(tmp_path / "in/a.gz", (0, 0))
    assert load_files(spark, input_dir, RATING_LAYOUT, store.root).count() == 1


def test_small_upsert_shuffles_only_matching_stored_rows(spark, store, as_if_large):
    columns = "id AS user_id", "xxhash64(id) AS movie_id", "3D AS rating", "id AS ts"
    merges.store_latest_ratings(spark.range(20_000).selectExpr(*columns), store.root)
    merges.merge_ratings(
        make_user_lines_df(spark, "1::1::5::9", "2::1::5::9"), store.root
    )
    merged = merges.merge_ratings(
        make_user_lines_df(spark, "1::1::2::10", "2::1::1::8"), store.root
    )
    assert_rows(
        merged.filter("source = 'new'"), [(1, 1, 2.0, 10, "new"), (2, 1, 5.0, 9, "new")]
    )
    assert merged.count() == 20_002 and count_shuffled_rows(merged) < 20
    assert store.read_latest("changes").count() == 2
