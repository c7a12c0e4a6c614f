import base64
import datetime as dt
import gzip
import hashlib
import io
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reeltally.llm.capture_index import loser_tree_merge, merge_index, url_key
from reeltally.llm.warc import read_archives, write_archives
from reeltally.llm.warc_format import Fetch, encode_record, read_records
from tests.llm.support import documents
from tests.support import assert_rows, collect_sorted_rows, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORD_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]

# Synthetic pages, including two values that attempt to inject WARC record syntax.
EDGE_CASE_PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (7, "http://b.example/é x", "<p>same</p>"),
    (7, "http://b.example/é x", "<p>same</p>"),
    (None, "http://c.example/", "<p>same</p>"),
    (None, None, "only without an id"),
    (2, None, None),
    (0, "", ""),
    (
        -3,
        "http://d.example/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (4, "no scheme", "漢字 \x00" * 300_000),
]


def brute_force_records(rows, min_bytes=0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        matching_ids = [
            i
            for i, _, other_html in rows
            if (other_html or "") == (html or "") and i is not None
        ]
        canonical_id = (
            max(matching_ids, default=None) if len(payload) >= min_bytes else page_id
        )
        record_fields = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *record_fields


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=13))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(sum(runs, []))


def test_revisit_record_references_response_and_has_no_payload():
    original = Fetch(2, "http://a.example/", 86_400)
    archive = encode_record(original, b"abc") + encode_record(
        Fetch(1, None, 0), b"abc", original
    )
    response, revisit = read_records(io.BytesIO(archive))
    assert gzip.decompress(archive).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert (response.payload, revisit.payload) == (b"abc", b"")
    assert revisit.headers["warc-refers-to"] == response.headers["warc-record-id"]
    assert revisit.headers["warc-refers-to-date"] == "1970-01-02T00:00:00Z"
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(archive[:-5])))


@pytest.mark.parametrize("min_bytes", [0, 1])
def test_edge_case_pages_round_trip(spark, tmp_path, as_if_large, min_bytes):
    archive_dir = str(tmp_path / "two words")
    write_archives(
        documents(spark, EDGE_CASE_PAGES, PAGES_SCHEMA),
        archive_dir,
        None,
        min_bytes,
        archive_bytes=700,
    )
    # Simulate an orphaned file from a lost task attempt.
    Path(archive_dir, "lost.warc.gz").write_bytes(
        encode_record(Fetch(99, None, 0), b"")
    )
    captures = read_archives(spark, archive_dir).toArrow()
    assert_rows(
        captures.select(RECORD_COLUMNS), brute_force_records(EDGE_CASE_PAGES, min_bytes)
    )
    assert set(captures["payload"].to_pylist()) == {
        None,
        *((page[2] or "").encode() for page in EDGE_CASE_PAGES),
    }
    for file, offset, size in collect_sorted_rows(
        captures.select(["file", "offset", "stored_bytes"])
    ):
        gzip_member = Path(archive_dir, file).read_bytes()[offset : offset + size]
        assert gzip.decompress(gzip_member).startswith(b"WARC/1.1")
    with pytest.raises(FileExistsError):
        write_archives(documents(spark, [], PAGES_SCHEMA), archive_dir)


def test_index_is_sorted_and_splits_skewed_url_across_partitions(spark, tmp_path):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)
    rows = [
        (
            i,
            f"http://site{i % 3 and i % 41}.example/",
            f"page {i}",
            start + dt.timedelta(i * 7 % 50),
        )
        for i in range(600)
    ]
    write_archives(
        documents(spark, rows, f"{PAGES_SCHEMA}, fetched timestamp"),
        f"{tmp_path}/a",
        "fetched",
    )
    index = merge_index(
        read_archives(spark, f"{tmp_path}/a"), captures_per_part=40
    ).toArrow()
    index = index.sort_by(
        [("index_part", "ascending"), ("index_row", "ascending")]
    ).to_pandas()
    sort_keys = list(zip(index.url_key, index.date))
    assert sort_keys == sorted(sort_keys) and sorted(index.page_id) == list(range(600))
    assert index.date.min() == "2024-01-01T00:00:00Z"
    assert index.index_part.value_counts().max() < 100


def test_url_keys(spark):
    expected_keys = {
        "https://user@WWW.Blog.Example.com:443/A?b=2&a=1#top": "com,example,blog)/a?a=1&b=2",
        "http://example.com:8080": "com,example:8080)/",
        "about:blank": "about:blank)/",
    }
    assert_rows(
        table(spark, "url string", zip(expected_keys)).select("url", url_key("url")),
        expected_keys.items(),
    )
