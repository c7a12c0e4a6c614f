"""Schemas and I/O helpers for the rating service's Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from reeltally.sources.files import exists, move

# Fields of the three text record types, in the order they appear on a line.
USER_FIELDS = "user_id bigint, gender string, age int, occupation int, zip string"
MOVIE_FIELDS = "movie_id bigint, title string, genres string"
RATING_FIELDS = "user_id bigint, movie_id bigint, rating double, ts bigint"

LINE_COLUMNS = "line_no bigint, file_path string, line string"

SCHEMAS = {
    "users": f"line_no bigint, {USER_FIELDS}",
    "movies": f"line_no bigint, {MOVIE_FIELDS}",
    "ratings": f"{RATING_FIELDS}, load_date date",
    "user_lines": LINE_COLUMNS,
    "movie_lines": LINE_COLUMNS,
    "rating_lines": LINE_COLUMNS,
    "movie_files": "file_id bigint, declared_charset string, file_bytes binary",
    "title_requests": "request_id bigint, titles string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_apart(
    df: DataFrame, condition: Column, folder: str, names: tuple[str, str]
) -> list[DataFrame]:
    """Write rows matching ``condition`` and all other rows to two new tables in a single pass."""
    spark = df.sparkSession
    staging_dir = f"{folder}/_parts"
    df.withColumn("met", condition.eqNullSafe(True)).write.partitionBy("met").parquet(
        staging_dir
    )
    for name, partition_dir in zip(
        names, (f"{staging_dir}/met=true", f"{staging_dir}/met=false")
    ):
        if exists(spark, partition_dir):
            move(spark, partition_dir, f"{folder}/{name}")
        else:
            df.limit(0).write.parquet(f"{folder}/{name}")
    return [spark.read.schema(df.schema).parquet(f"{folder}/{name}") for name in names]
