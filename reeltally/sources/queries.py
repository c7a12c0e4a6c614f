"""Queries that run the text readers and writers on stored tables, using scratch files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from reeltally.functions.formatting import to_tsv_line
from reeltally.operators.aggregates import count_by
from reeltally.operators.ranking import number_rows
from reeltally.reports.zip_ages import STAGED_SCHEMA, stage_means
from reeltally.sources import sinks, text
from reeltally.sources.archive import dump_lines
from reeltally.sources.scratch import scratch_output
from reeltally.sources.tables import MOVIE_FIELDS, read_table


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's movie files into a typed table, with nulls for malformed fields."""
    movies_dir = dump_lines(read_table(spark, data_dir, "movie_lines"))
    return text.scan_delimited(spark, movies_dir, MOVIE_FIELDS, strict=False)


def scan_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's mean age per zip code, read from the zip report's staged TSV."""
    staging_dir = scratch_output(spark, "zip-means")
    stage_means(
        spark, dump_lines(read_table(spark, data_dir, "user_lines")), staging_dir
    )
    return text.scan_tsv(spark, staging_dir, STAGED_SCHEMA)


def sink_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rating count per user ID as TSV and return the output lines."""
    output_dir = scratch_output(spark, "user-counts")
    sinks.write_tsv(
        count_by(read_table(spark, data_dir, "ratings"), ["user_id"]), output_dir
    )
    return text.read_lines(spark, output_dir).select("line")


def sink_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write row counts per load date to one file, newest first, and return its numbered lines."""
    counts_df = count_by(read_table(spark, data_dir, "ratings"), ["load_date"])
    path = scratch_output(spark, "load-sizes")
    line = to_tsv_line("load_date", "n")
    sinks.write_report(counts_df, path, line, [desc("load_date")], header="Day\tRows")
    return number_rows(text.read_lines(spark, path).orderBy("line_no")).select(
        "position", "line"
    )
