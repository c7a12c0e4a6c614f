"""Tests for monthly archive compaction, failure recovery and idempotent appends."""

import datetime as dt
import random
from itertools import combinations
from reeltally.ingest.monthly_archive import MonthlyArchive
from tests.support import assert_rows, stopped_before_publishing, table


def test_archive_compacts_small_files_and_recovers_from_interruptions(spark, tmp_path):
    april = dt.date(2022, 4, 1)
    may = dt.date(2022, 5, 1)
    rows = [
        (1, 1, 4.0, 1_650_000_000, load_date, april)
        for load_date in (april, april, may)
    ]
    rows.append((None, 2, None, 0, may, None))
    ratings = table(spark, "ratings", rows)
    archive = MonthlyArchive(spark, str(tmp_path))
    archive.append(ratings, [may])
    with stopped_before_publishing("version="):
        archive.append(ratings, [april])
    archive.append(ratings, [april, may])
    undated_files, small_files = (
        archive.read([month]).inputFiles() for month in (None, april)
    )
    with stopped_before_publishing("version="):
        archive.compact()
    assert_rows(archive.read(), rows)

    archive.compact()
    archive.append(ratings, [april])
    assert_rows(MonthlyArchive(spark, str(tmp_path)).read(), rows)
    assert len(small_files) > len(archive.read([april]).inputFiles()) == 1
    assert archive.read([None]).inputFiles() == undated_files
    assert not any(
        uri.endswith(str(path))
        for uri in small_files
        for path in tmp_path.rglob("*.parquet")
    )
