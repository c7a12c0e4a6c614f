"""End-to-end tests for the command-line interface."""

import pytest

from reeltally.cli import main
from reeltally.registry import all_queries
from reeltally.sources.publish import VersionedFolder
from reeltally.streaming.band import RatingBand
from tests import small_export
from tests.support import assert_rows, read_text_files, write_tables


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.mark.parametrize(
    ("report", "arguments"),
    [
        ("active_users", "active-users {ratings} {out} {threshold}"),
        ("genres_of_titles", "genres-of-titles {movies} {out} {titles}"),
        ("youngest_zipcodes", "youngest-zipcodes {users} {out}/"),
        ("top_raters", "top-raters {ratings}/ratings.dat {users} {out}"),
        ("movies_in_rating_band", "rating-band {movies} {ratings} {users} {out}"),
    ],
)
def test_report_is_published_and_not_overwritten(
    spark, edition, out, capsys, report, arguments
):
    argv = [arg.format(**vars(edition), out=out) for arg in arguments.split()]
    main(argv)
    assert read_text_files(out) == [small_export.EXPECTED_REPORTS[report]]
    with pytest.raises(SystemExit) as exc_info:
        main(argv)
    assert exc_info.value.code == 1
    assert "already exists" in capsys.readouterr().err


def test_load(spark, edition, out):
    main(["load", "movies", edition.movies, out])
    assert VersionedFolder(spark, out).read_all("rows").count() == 6


def test_merge_initializes_store_from_tables(spark, edition, out, tmp_path):
    data_dir = write_tables(tmp_path / "tables", {"users": [(1, 1, "F"), (2, 99, "F")]})
    main(["merge", "users", edition.users, out, "--data-dir", data_dir])
    action_counts = (
        VersionedFolder(spark, out).read_latest("users").groupBy("action").count()
    )
    assert_rows(action_counts, [("inserted", 5), ("kept", 1), ("updated", 1)])


def test_stream_joins_static_tables(spark, out, tmp_path):
    static_tables = {"users": [(1, 1, "M")], "movies": [(1, 7, "T", "Drama")]}
    data_dir = write_tables(tmp_path / "tables", static_tables)
    input_dir = write_tables(tmp_path / "inbox", {"ratings": [(1, 7, 4.5)]})
    with pytest.raises(SystemExit):
        main(["stream", "rating-band", input_dir, out])
    main(["stream", "rating-band", input_dir, out, "--data-dir", data_dir])
    static_dfs = (
        spark.read.parquet(f"{data_dir}/{name}.parquet") for name in static_tables
    )
    assert_rows(
        RatingBand(spark, out, *static_dfs).result(), [(7, "T", "Drama", 1, 4.5)]
    )


def test_queries_are_listed_and_run_by_name(spark, awkward_dir, out, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    main(["query", "table_quality_checks", awkward_dir, "--output", out])
    assert spark.read.parquet(out).count() == 12
