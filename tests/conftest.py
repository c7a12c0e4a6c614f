from __future__ import annotations

import os

import pytest

from reeltally.reports.edition import Edition
from reeltally.session import build_session
from reeltally.sources.tables import SCHEMAS
from tests import small_export
from tests.awkward import edge_case_tables, null_tables
from tests.support import nothing_is_small, write_files, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), edge_case_tables())


@pytest.fixture(scope="session")
def null_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("nulls"), null_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))


@pytest.fixture
def edition(tmp_path) -> Edition:
    """Write the small export to three directories and return it with its report parameters."""
    return Edition(
        users=write_files(tmp_path / "users", {"users.dat": small_export.USERS}),
        movies=write_files(tmp_path / "movies", {"movies.dat": small_export.MOVIES}),
        ratings=write_files(
            tmp_path / "ratings", {"ratings.dat": small_export.RATINGS}
        ),
        titles=small_export.TITLES,
        threshold=small_export.THRESHOLD,
    )


@pytest.fixture
def as_if_large(spark):
    with nothing_is_small(spark):
        yield
