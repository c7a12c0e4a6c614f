"""Output directory layout and atomic publishing for reports.

Alongside the text files, each directory holds two Parquet tables that are hidden from text
readers: the report's typed ``rows`` and the ``rejected`` input lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reeltally.session import run_concurrently
from reeltally.sources.files import publishing
from reeltally.sources.tables import store_table

_ROWS_PATH = "_tables/rows"
_REJECTED_PATH = "_tables/rejected"


def publish_report(
    output: str,
    compute_rows: Callable[[], DataFrame],
    write_text: Callable[[DataFrame, str], None],
    rejected_lines: DataFrame,
) -> DataFrame:
    """Publish a report atomically and return its stored rows.

    ``write_text`` receives the rows and an existing directory to append its text files to.
    """
    spark = rejected_lines.sparkSession

    def write_rows(folder: str) -> DataFrame:
        rows = store_table(compute_rows(), f"{folder}/{_ROWS_PATH}")
        write_text(rows, folder)
        return rows

    with publishing(spark, output) as temp_dir:
        written_rows, _ = run_concurrently(
            spark,
            lambda: write_rows(temp_dir),
            lambda: write_rejected(rejected_lines, temp_dir),
        )
    return spark.read.schema(written_rows.schema).parquet(f"{output}/{_ROWS_PATH}")


def write_rejected(rejected_lines: DataFrame, folder: str) -> None:
    """Write rejected lines to a report's directory."""
    rejected_lines.write.parquet(f"{folder}/{_REJECTED_PATH}")


def read_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Read a report's rejected lines, with their source location and rejection reason."""
    return spark.read.parquet(f"{folder}/{_REJECTED_PATH}")
