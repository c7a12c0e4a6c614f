"""Tests for text readers and writers, archives, publishing and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, lit

from reeltally.sources import sinks, text
from reeltally.sources.archive import dump_lines, unpack_lines, with_archived_paths
from reeltally.sources.files import exists, publishing
from reeltally.sources.publish import VersionedFolder
from reeltally.sources.scratch import CHECKPOINT_SETTING, RollingScratch, scratch_folder
from reeltally.sources.tables import MOVIE_FIELDS, RATING_FIELDS, read_table
from tests.support import (
    assert_rows,
    collect_sorted_rows,
    table,
    read_text_files,
    write_files,
)

THREE_STRINGS_SCHEMA = "a string, b string, c string"


def test_delimited_and_tokenized_scans_differ_on_single_colons_and_empty_fields(
    spark, tmp_path
):
    folder = write_files(tmp_path, {"f": "1::::a:b::\n\n"})
    assert_rows(
        text.scan_delimited(spark, folder, THREE_STRINGS_SCHEMA), [("1", "", "a:b")]
    )
    assert_rows(
        text.scan_tokenized(spark, folder, THREE_STRINGS_SCHEMA), [("1", "a", "b")]
    )


@pytest.mark.parametrize("line", ["1::2::x::", "1::2"])
def test_malformed_field_raises_only_when_selected(spark, tmp_path, line):
    folder = write_files(tmp_path, {"f": line})
    ratings = text.scan_delimited(spark, folder, RATING_FIELDS)
    assert_rows(ratings.select("user_id"), [(1,)])
    with pytest.raises(PySparkException, match=f"cannot read rating from line: {line}"):
        ratings.select("rating").collect()
    lenient = text.scan_delimited(spark, folder, RATING_FIELDS, strict=False)
    assert_rows(lenient, [(1, 2, None, None)])


def test_latin_1_requires_explicit_encoding(spark, tmp_path):
    folder = write_files(tmp_path, {"f": '4::"Café"::\r\n'.encode("latin-1")})
    misdecoded_rows = [(4, '"Caf\N{REPLACEMENT CHARACTER}"', "")]
    assert_rows(text.scan_delimited(spark, folder, MOVIE_FIELDS), misdecoded_rows)
    decoded = text.scan_delimited(spark, folder, MOVIE_FIELDS, encoding="ISO-8859-1")
    assert_rows(decoded, [(4, '"Café"', "")])


def test_scan_routed_matches_basename_and_skips_unmatched_files(spark, tmp_path):
    folder = write_files(
        tmp_path / "a", {"old_users.dat": "u", "users.dat_ratings.dat": "both"}
    )
    # The gzip file is intentionally corrupt: opening it would fail the scan.
    unmatched_files = {
        "RATINGS.DAT": "no",
        "ratings.dat.d/chunk": "no",
        "notes.gz": "not gzip",
    }
    routed = text.scan_routed(
        spark, [write_files(tmp_path / "b", unmatched_files), folder]
    )
    actual = {
        route: collect_sorted_rows(lines.select("line"))
        for route, lines in routed.items()
    }
    assert actual == {
        "users": [("both",), ("u",)],
        "movies": [],
        "ratings": [("both",)],
    }


def test_tsv_round_trip_preserves_values(spark, tmp_path):
    schema = "id bigint, x double, name string"
    rows = [(2**63 - 1, 1 / 3, ' "a" \\N '), (None, 1e-300, None), (None, None, None)]
    sinks.write_tsv(table(spark, schema, rows), str(tmp_path / "out"))
    assert_rows(text.scan_tsv(spark, str(tmp_path / "out"), schema), rows)
    with pytest.raises(PySparkException, match="already exists"):
        sinks.write_tsv(table(spark, schema, rows), str(tmp_path / "out"))


@pytest.mark.parametrize("single_file", [True, False])
def test_report_contains_header_then_sorted_rows(
    spark, tmp_path, as_if_large, single_file
):
    line = col("id").cast("string")
    out = str(tmp_path / "out")
    sinks.write_report(
        spark.range(5000), out, line, [desc("id")], "n", single_file=single_file
    )
    assert (len(read_text_files(out)) == 1) == single_file
    assert "".join(read_text_files(out)).split() == [
        "n",
        *map(str, range(4999, -1, -1)),
    ]


def test_unpack_lines_preserves_content_and_order(spark, awkward_dir, as_if_large):
    lines = read_table(spark, awkward_dir, "rating_lines")
    unpacked = text.read_lines(spark, unpack_lines(lines, keep_order=lit(True)))

    def collect_ordered(df):
        return df.orderBy("line_no").select("file_path", "line").collect()

    assert collect_ordered(with_archived_paths(unpacked, lines)) == collect_ordered(
        lines
    )


def test_failed_publish_cleans_up_staging_dir(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), publishing(
        spark, str(tmp_path / "out")
    ) as staging_dir:
        spark.range(1).write.parquet(f"{staging_dir}/rows")
        raise ZeroDivisionError
    assert not list(tmp_path.iterdir())


def test_versioned_folder_retains_previous_versions(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path / "store"))
    with pytest.raises(FileNotFoundError):
        folder.read_latest("rows")
    first_version = folder.publish(rows=spark.range(1))["rows"]
    folder.publish(rows=spark.range(5, 6))
    assert_rows(first_version, [(0,)])
    assert_rows(folder.read_latest("rows"), [(5,)])
    assert_rows(folder.read_all("rows"), [(0,), (5,)])


def test_scratch_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    assert Path(scratch_folder(session, "work")).parent == tmp_path


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(sparkContext=sc, conf={}), "work")


def test_rolling_scratch_retains_only_last_two_folders(spark):
    scratch = RollingScratch(spark, "steps")
    folders = [scratch.next_folder() for _ in range(4)]
    assert [exists(spark, folder) for folder in folders] == [False, False, True, True]


def test_dump_lines_preserves_order(spark, awkward_dir, as_if_large):
    lines = read_table(spark, awkward_dir, "rating_lines")
    dumped = text.read_lines(spark, dump_lines(lines, in_order=True))
    actual, expected = (
        df.orderBy("line_no").select("line").collect() for df in (dumped, lines)
    )
    assert actual == expected
