"""Restore text files from an export that was archived as a line table.

This lets file-based jobs rerun on any past export. Each task writes its own partition. Archived
file names are never used in paths, as they may be too long or contain invalid characters. Where
names matter, part files are named ``<place>_<file key>_<routes>_<number>.txt``.
"""

from __future__ import annotations

import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lag,
    lit,
    pmod,
    spark_partition_id,
    split_part,
    struct,
    when,
    xxhash64,
)

from reeltally.operators.skew import partition_count, task_count, tasks_filled
from reeltally.session import run_concurrently, shuffle_partitions
from reeltally.sources.files import make_folder, glob_paths, move
from reeltally.sources.scratch import scratch_folder, scratch_output
from reeltally.sources.sinks import write_lines
from reeltally.sources.tables import read_table
from reeltally.sources.text import BYTE_ORDER_MARK, ROUTES, base_name

MAX_CONCURRENT_RENAMES = 64

# Spark's part file names sort in partition order for up to this many files.
MAX_ORDERED_FILES = 100_000

_MIN_LONG = -(2**63)


def dump_lines(lines: DataFrame, in_order: bool = False, shares: int = 1) -> str:
    """Write only the line text to a new scratch directory, for jobs that ignore file names.

    ``in_order`` requires a sort, so use it only when later lines supersede earlier ones.
    Otherwise each partition is split by hash into ``shares`` files.
    """
    spark = lines.sparkSession
    if in_order:
        num_files = min(shuffle_partitions(spark), MAX_ORDERED_FILES)
        lines = lines.repartitionByRange(num_files, "line_no").sortWithinPartitions(
            "line_no"
        )
    elif shares > 1:
        bucket = pmod(F.hash("line_no"), shares)
        lines = reduce(
            DataFrame.union, [lines.filter(bucket == i) for i in range(shares)]
        )
    output_dir = scratch_output(spark, "unpacked")
    write_lines(lines, col("line"), output_dir)
    return output_dir


def unpack_lines(
    lines: DataFrame, keep_order: Column | None = None, per_file: bool = True
) -> str:
    """Write a line table to a new scratch directory, preserving routing by file name.

    Lines matching ``keep_order`` are read back in ``line_no`` order.
    If ``per_file`` is false, source files with the same routes are merged into shared part files.
    """
    spark = lines.sparkSession
    routes = (
        when(base_name("file_path").contains(route), route) for route in ROUTES.values()
    )
    file_key = xxhash64("file_path") if per_file else lit(0)
    lines = lines.withColumn("name", concat_ws("_", file_key, *routes))
    unordered_df = lines if keep_order is None else lines.filter(~keep_order)
    if num_tasks := task_count(unordered_df):
        # A full split of compressed lines is too large for one task to sort into files.
        unordered_df = unordered_df.repartitionByRange(num_tasks, "name", "line_no")
    parts_df = unordered_df.withColumn("place", lit(_MIN_LONG))
    if keep_order is not None:
        parts_df = parts_df.unionByName(_assign_runs(lines.filter(keep_order)))

    # Readers strip a file's leading byte order mark (BOM), so a line that starts with one is
    # written to its own part file with an extra BOM.
    has_bom = col("line").startswith(BYTE_ORDER_MARK)
    start = when(has_bom, col("line_no")).otherwise(col("place"))
    line = concat(when(has_bom, BYTE_ORDER_MARK).otherwise(""), "line").alias("line")
    ordered = parts_df.withColumn("place", start).sortWithinPartitions(
        "name", "place", "line_no"
    )

    root = scratch_folder(spark, "unpacked")
    ordered.select("name", "place", line).write.partitionBy("name", "place").text(
        f"{root}/pieces"
    )
    _rename_part_files(spark, f"{root}/pieces", f"{root}/files")
    return f"{root}/files"


def unpack_tables(
    spark: SparkSession,
    data_dir: str,
    per_file: bool = False,
    **keep_order: Column | None,
) -> list[str]:
    """Run :func:`unpack_lines` concurrently for each line table named by a keyword argument."""

    def unpack(name: str) -> str:
        return unpack_lines(
            read_table(spark, data_dir, name), keep_order[name], per_file
        )

    return run_concurrently(spark, *(partial(unpack, name) for name in keep_order))


def with_archived_paths(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Map each unpacked part file's ``file_path`` back to its original path in ``lines``."""
    paths_df = (
        lines.select("file_path").distinct().withColumn("key", xxhash64("file_path"))
    )
    file_key = split_part(base_name("file_path"), lit("_"), lit(2)).cast("bigint")
    return (
        df.withColumn("key", file_key)
        .drop("file_path")
        .join(paths_df, "key")
        .drop("key")
    )


def _assign_runs(lines: DataFrame) -> DataFrame:
    """Set ``place`` to the first ``line_no`` of each run of lines with the same ``name``."""
    range_window = Window.partitionBy("range").orderBy("line_no")
    bom_line_no = when(col("line").startswith(BYTE_ORDER_MARK), col("line_no"))
    run_key = struct("name", bom_line_no)
    run_start = when(
        ~run_key.eqNullSafe(lag(run_key).over(range_window)), col("line_no")
    )
    return (
        _assign_ranges(lines)
        .withColumn("start", run_start)
        .select(*lines.columns, F.max("start").over(range_window).alias("place"))
    )


def _assign_ranges(lines: DataFrame) -> DataFrame:
    """Range-partition by ``line_no`` and add a ``range`` ID. Large tables get a task per range."""
    partition_id = spark_partition_id()
    if tasks_filled(lines) <= 1:
        return lines.repartitionByRange("line_no").withColumn("range", partition_id)
    num_tasks = task_count(lines) or partition_count(lines)
    ranges_df = lines.repartitionByRange(num_tasks, "line_no").withColumn(
        "range", partition_id
    )
    return ranges_df.repartitionById(num_tasks, "range")


def _rename_part_files(spark: SparkSession, source_dir: str, target_dir: str) -> None:
    """Rename part files after writing, since Spark does not support custom output file names."""

    def rename(indexed_paths: list[tuple[int, str]]) -> None:
        for index, path in indexed_paths:
            name, start = (
                segment.partition("=")[2] for segment in path.split("/")[-3:-1]
            )
            file_name = f"{int(start) - _MIN_LONG:020d}_{name}_{index:06d}.txt"
            move(spark, path, f"{target_dir}/{file_name}")

    make_folder(spark, target_dir)
    paths = list(enumerate(glob_paths(spark, f"{source_dir}/*/*/part-*")))
    num_threads = min(math.isqrt(len(paths)), MAX_CONCURRENT_RENAMES)
    run_concurrently(
        spark, *(partial(rename, paths[i::num_threads]) for i in range(num_threads))
    )
