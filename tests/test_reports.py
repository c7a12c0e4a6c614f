"""Tests for the five reports: text output, edge cases and recovery from interrupted runs."""

from dataclasses import replace
from unittest import mock

import pytest

from reeltally.plans.dimensions import Band
from reeltally.registry import get_query_sql
from reeltally.reports import (
    active_users,
    queries,
    rating_band,
    title_genres,
    top_raters,
    zip_ages,
)
from reeltally.reports.edition import REPORTS, publish_edition
from reeltally.reports.output import read_rejected
from reeltally.session import settings
from reeltally.sources import scratch
from reeltally.sources.tables import MOVIE_FIELDS, RATING_FIELDS, USER_FIELDS
from reeltally.sources.text import scan_delimited
from tests import small_export
from tests.support import (
    assert_rows,
    collect_sorted_rows,
    run_sql,
    stopped_before_publishing,
    table,
    read_text_files,
    write_files,
)

JOBS = {
    "active_users": lambda s, e, out: active_users.publish(
        s, e.ratings, out, e.threshold
    ),
    "genres_of_titles": lambda s, e, out: title_genres.publish(
        s, e.movies, out, e.titles
    ),
    "youngest_zipcodes": lambda s, e, out: zip_ages.publish(s, e.users, out),
    "top_raters": lambda s, e, out: top_raters.publish(s, e.ratings, e.users, out),
    "movies_in_rating_band": lambda s, e, out: rating_band.publish(
        s, [e.ratings, e.users, e.movies], out
    ),
}


def write_one_file_per_line(folder, name, text):
    lines = text.splitlines(keepends=True)
    return write_files(
        folder, {f"site{i % 2}/{name}.{i:02d}": s for i, s in enumerate(lines)}
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_writes_expected_text_and_rejects_overwrite(
    spark, edition, tmp_path, name
):
    JOBS[name](spark, edition, str(tmp_path / "out"))
    with pytest.raises(FileExistsError):
        JOBS[name](spark, edition, str(tmp_path / "out"))
    assert read_text_files(tmp_path / "out") == [small_export.EXPECTED_REPORTS[name]]


def test_reports_are_independent_of_input_file_layout(spark, edition, tmp_path):
    multi_file_edition = replace(
        edition,
        users=write_one_file_per_line(tmp_path / "u", "users.dat", small_export.USERS),
        movies=write_one_file_per_line(
            tmp_path / "m", "movies.dat", small_export.MOVIES
        ),
        ratings=write_one_file_per_line(
            tmp_path / "r", "ratings.dat", small_export.RATINGS
        ),
    )
    publish_edition(spark, multi_file_edition, str(tmp_path / "out"))
    published = {
        name: "".join(read_text_files(tmp_path / "out" / name)) for name in REPORTS
    }
    assert published == small_export.EXPECTED_REPORTS


@pytest.mark.parametrize("interrupted", ["top_raters", "youngest_zipcodes"])
def test_restart_resumes_edition_and_skips_completed_reports(
    spark, edition, tmp_path, interrupted
):
    root = tmp_path / "out"
    with stopped_before_publishing(f"out/{interrupted}"):
        publish_edition(spark, edition, str(root))
    assert not (root / interrupted).exists()
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in root.glob("[a-z]*/part-*")
    }
    assert len(mtimes_before) >= 4

    counts = publish_edition(spark, edition, str(root))
    assert_rows(
        counts,
        [
            (name, text.count("\n"))
            for name, text in small_export.EXPECTED_REPORTS.items()
        ],
    )
    assert {
        name: "".join(read_text_files(root / name)) for name in REPORTS
    } == small_export.EXPECTED_REPORTS
    assert mtimes_before == {path: path.stat().st_mtime_ns for path in mtimes_before}
    with pytest.raises(FileExistsError, match="other input folders or parameters"):
        publish_edition(spark, replace(edition, threshold=3), str(root))


@pytest.mark.parametrize("empty", [False, True])
def test_reports_with_shared_counts_match_standalone_reports(
    spark, edition, tmp_path, as_if_large, empty
):
    # These lines are intentionally irregular or malformed.
    edge_cases = "\n:::\n::1::5\n1\n01::1::5\n+1:2\nx::1::4,5\n \n1::1::5::1\n" * 3
    files = (
        {"ratings.dat": ""}
        if empty
        else {"ratings.dat": edge_cases, "other.txt": edge_cases}
    )
    edition = replace(edition, ratings=write_files(tmp_path / "odd", files))
    names = ["active_users", "top_raters", "movies_in_rating_band"]
    publish_edition(spark, edition, str(tmp_path / "together"), names)
    for name in names:
        shared, standalone = str(tmp_path / "together" / name), str(tmp_path / name)
        JOBS[name](spark, edition, standalone)
        assert read_text_files(shared) == read_text_files(standalone)
        rejected = (
            read_rejected(spark, folder).drop("line_no")
            for folder in (shared, standalone)
        )
        assert_rows(next(rejected), collect_sorted_rows(next(rejected)))


def test_edition_returns_row_count_per_report(spark, awkward_dir):
    rows = {
        name: run_sql(awkward_dir, get_query_sql(getattr(queries, name)))
        for name in REPORTS
    }
    expected = [(name, len(rows[name]) + (name == "top_raters")) for name in REPORTS]
    assert_rows(queries.all_reports_resumable(spark, awkward_dir), expected)


def test_zip_report_resumes_from_staged_means(spark, edition, tmp_path):
    zip_ages.stage_means(spark, edition.users, str(tmp_path / "outtemp"))
    zip_ages.publish(spark, str(tmp_path / "no-such-input"), str(tmp_path / "out"))
    assert read_text_files(tmp_path / "out") == [
        small_export.EXPECTED_REPORTS["youngest_zipcodes"]
    ]


def test_zip_report_does_not_reuse_means_from_completed_run(spark, edition, tmp_path):
    zip_ages.publish(spark, edition.users, str(tmp_path / "out"))
    (tmp_path / "out").rename(tmp_path / "last-month")
    with pytest.raises(FileExistsError, match="outtemp"):
        zip_ages.publish(spark, edition.users, str(tmp_path / "out"))


def test_zip_report_leaves_no_output_when_staging_is_interrupted(
    spark, edition, tmp_path
):
    with stopped_before_publishing("outtemp"):
        zip_ages.publish(spark, edition.users, str(tmp_path / "out"))
    assert not list(tmp_path.glob("out*"))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("active_users", [(":::", "short")]),
        ("genres_of_titles", [("9::Cut", "short")]),
        (
            "youngest_zipcodes",
            [
                ("7::M::old::1::5", "bad_number"),
                ("8::M::9::1::5\t5", "tab_in_zip"),
                (" ", "short"),
            ],
        ),
        ("top_raters", [(":::", "short"), ("x::1::4,5", "bad_number"), (" ", "short")]),
        (
            "movies_in_rating_band",
            [
                (":::", "short"),
                ("x::1::4,5", "bad_number"),
                (" ", "short"),
                ("9::Cut", "short"),
            ],
        ),
    ],
)
def test_malformed_lines_are_quarantined(spark, edition, tmp_path, name, expected):
    # These lines are intentionally malformed.
    write_files(
        tmp_path / "users", {"x.users.dat": "\n7::M::old::1::5\n8::M::9::1::5\t5\n \n"}
    )
    write_files(tmp_path / "movies", {"x.movies.dat": "\n9::Cut\n"})
    write_files(tmp_path / "ratings", {"x.ratings.dat": "\n:::\nx::1::4,5\n"})
    JOBS[name](spark, edition, str(tmp_path / "out"))
    assert read_text_files(tmp_path / "out") == [small_export.EXPECTED_REPORTS[name]]
    assert_rows(
        read_rejected(spark, str(tmp_path / "out")).select("line", "status"), expected
    )


def test_top_raters_writes_header_for_empty_input(spark, edition, tmp_path):
    ratings = write_files(tmp_path / "none", {"ratings.dat": ""})
    top_raters.publish(spark, ratings, edition.users, str(tmp_path / "out"))
    assert read_text_files(tmp_path / "out") == ["UserId Age Gender \tCount\t\n"]


def test_top_raters_uses_last_user_record_across_input_splits(spark, tmp_path):
    users = "".join(f"01::F::{age}\n" for age in range(2000))
    users = write_files(tmp_path / "users", {"a": "1::M::first\n", "b": users})
    ratings = write_files(tmp_path / "ratings", {"r": "1::5\n+1:6\n2::5\n"})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        top_raters.publish(spark, ratings, users, str(tmp_path / "out"))
    assert read_text_files(tmp_path / "out")[0].splitlines()[1:] == [
        "1 1999\t\tF \t2",
        "2 \t\t \t1",
    ]


def test_top_raters_includes_all_tenth_place_ties_and_no_lower_ranks(spark):
    counts = [*range(20, 11, -1), 5, 5, 5, 4, 3, 2, 1, 1]
    rows = [(user, 1) for user, count in enumerate(counts) for _ in range(count)]
    result = top_raters.top_raters(
        table(spark, "ratings", rows), table(spark, "users", [])
    )
    ranked_users = enumerate(
        [*range(9), 10, 11, 9], 1
    )  # Ties sort lexicographically by user ID.
    assert_rows(
        result, [(user, None, None, counts[user], rank) for rank, user in ranked_users]
    )


@pytest.mark.parametrize(
    ("titles", "expected"),
    [
        ("Long Road (1972);Unseen (2000)", [("Action,Western",)]),
        ("Iron Harbor", []),
        ("iron harbor (1995)", []),
    ],
)
def test_genres_of_titles_requires_exact_title_match(spark, edition, titles, expected):
    movies = scan_delimited(spark, edition.movies, MOVIE_FIELDS)
    assert_rows(title_genres.genres_of_titles(movies, titles), expected)


def test_youngest_zipcodes_sorts_numerically_and_breaks_ties_by_zip(spark):
    rows = [(i, "M", 18, 0, f"{i:05d}") for i in range(110)] + [(0, "F", 9, 0, "99999")]
    expected = [(f"{i:05d}", 18.0, i + 1) for i in range(104)] + [("99999", 9.0, 105)]
    assert_rows(zip_ages.youngest_zipcodes(table(spark, USER_FIELDS, rows)), expected)


def test_rating_band_is_inclusive_and_uses_unrounded_mean(spark):
    scores = {1: [4] * 3 + [5] * 2, 10: [4] * 3 + [5] * 7, 2: [4] * 151 + [5] * 99}
    rows = [
        (1, movie, float(score)) for movie, values in scores.items() for score in values
    ]
    tables = (
        table(spark, USER_FIELDS, [(1, "M"), (1, "M"), (1, "F")]),
        table(spark, MOVIE_FIELDS, [(movie, "T", "Live-Action") for movie in scores]),
        table(spark, RATING_FIELDS, rows),
    )
    default_result = rating_band.movies_in_rating_band(*tables).drop("title", "genres")
    assert_rows(default_result, [(10, "4.70", 1), (1, "4.40", 2)])
    custom_result = rating_band.movies_in_rating_band(
        *tables, Band("F", ["Live"], 4.0, 4.399)
    )
    assert_rows(custom_result.drop("title", "genres"), [(2, "4.40", 1)])


def test_staging_preserves_leading_bom_in_zip_code(spark, tmp_path):
    zip_code = "\N{BYTE ORDER MARK}12345"
    users = write_files(tmp_path / "users", {"u": f"1::M::20::0::{zip_code}\n"})
    assert_rows(
        zip_ages.publish(spark, users, str(tmp_path / "out")), [(zip_code, 20.0, 1)]
    )


@pytest.mark.parametrize(
    "name", ["active_users", "top_raters", "movies_in_rating_band"]
)
def test_unaggregated_ratings_are_not_materialized(
    spark, edition, tmp_path, as_if_large, name
):
    write_files(tmp_path / "ratings", {"more.ratings.dat": "1::1::5::1\n" * 5000})
    with mock.patch.object(scratch, "store_table", wraps=scratch.store_table) as store:
        JOBS[name](spark, edition, str(tmp_path / "out"))
    assert (
        0
        < max(spark.read.parquet(call.args[1]).count() for call in store.call_args_list)
        < 100
    )
