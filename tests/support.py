"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from reeltally.operators import skew
from reeltally.session import settings
from reeltally.sources import files
from reeltally.sources.tables import SCHEMAS

LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.files.openCostInBytes": "8k",
}


@contextmanager
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Force large-input code paths by disabling automatic broadcasts and splitting hot keys."""
    with (
        settings(spark, LARGE_INPUT_CONF),
        mock.patch.multiple(skew, SAMPLE_FRACTION=1.0, MIN_SAMPLED_ROWS=2),
    ):
        yield


class SimulatedCrash(BaseException):
    """Simulates a process being killed before it can clean up."""


@contextmanager
def stopped_before_publishing(part_of_path: str) -> Iterator[None]:
    """Simulate a crash just before a matching directory is published and assert that it occurs."""
    original_move = files.move

    def move_or_crash(spark: SparkSession, source: str, target: str) -> None:
        if part_of_path in target:
            raise SimulatedCrash("made-up stop")
        original_move(spark, source, target)

    with mock.patch.object(files, "move", move_or_crash), pytest.raises(SimulatedCrash):
        yield


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a table name or a DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from rows, filling omitted trailing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_sorted_rows(df: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    arrow_table = df if isinstance(df, pa.Table) else df.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding errors cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (False, 0) if v is None or isinstance(v, float) else (True, v) for v in row
        ]
        return exact_key, [
            (isinstance(v, float), v if isinstance(v, float) else 0) for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(df: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: pa.Table, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of the reference SQL query."""
    expected = run_sql(data_dir, sql)
    got, wanted = (
        from_arrow_schema(tbl.schema).simpleString() for tbl in (result, expected)
    )
    assert got == wanted, f"{got} != {wanted}"
    assert_rows(result, collect_sorted_rows(expected))


def get_latest_movie_genres(data_dir: str) -> pd.DataFrame:
    """Return distinct (movie_id, genre) pairs from each movie's latest record, without Spark."""
    movies = pd.read_parquet(f"{data_dir}/movies.parquet").dropna(subset="movie_id")
    latest = movies.sort_values("line_no").drop_duplicates("movie_id", keep="last")
    movie_genres = latest.assign(genre=latest.genres.fillna("").str.split("|")).explode(
        "genre"
    )
    return movie_genres.loc[
        movie_genres.genre != "", ["movie_id", "genre"]
    ].drop_duplicates()


def write_tables(directory: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as a Parquet file and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(name, rows),
            directory / f"{name}.parquet",
            row_group_size=500,
        )
    return str(directory)


def write_files(directory: Path, contents_by_path: dict[str, str | bytes]) -> str:
    """Write files at paths relative to ``directory`` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for path, content in contents_by_path.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def read_text_files(directory: Path | str) -> list[str]:
    """Return the text of each part file in the directory, sorted by file name."""
    return [
        path.read_bytes().decode() for path in sorted(Path(directory).glob("part-*"))
    ]


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = (node.children().apply(i) for i in range(node.children().size()))
        return sum(map(sum_shuffle_records, children)) + (
            metric.get().value() if metric.isDefined() else 0
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
