"""Plain-text writers for DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, monotonically_increasing_id, when

from reeltally.functions.formatting import to_tsv_line
from reeltally.sources.text import BYTE_ORDER_MARK


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write all columns as tab-separated lines in parallel, without quoting or trimming."""
    write_lines(df, to_tsv_line(*df.columns), path, mode)


def write_lines(
    df: DataFrame, line: Column, path: str, mode: str = "errorifexists"
) -> None:
    """Write one text file per partition so that each ``line`` round-trips unchanged.

    Readers strip a file's leading byte order mark (BOM), so a BOM on the first line is doubled.
    """
    is_first_row = monotonically_increasing_id() % 2**33 == 0
    bom = when(
        is_first_row & line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    df.select(concat(bom, line)).write.mode(mode).option("maxRecordsPerFile", 0).text(
        path
    )


def write_report(
    df: DataFrame,
    path: str,
    line: Column,
    order_by: Sequence[Column | str],
    header: str | None = None,
    mode: str = "errorifexists",
    single_file: bool = True,
) -> None:
    """Write one ``line`` per row in sorted order. Any header is written even for empty input.

    A single file is written by one task, which suits human-readable reports. For larger results,
    disable ``single_file``: files are then written in parallel and ordered by file name.
    """
    lines = df.withColumns({"_section": lit(1), "_line": line})
    if header is not None:
        header_df = df.sparkSession.range(1, numPartitions=1).select(
            lit(0).alias("_section"), lit(header).alias("_line")
        )
        lines = lines.unionByName(header_df, allowMissingColumns=True)
    if single_file:
        ordered = lines.repartition(1).sortWithinPartitions("_section", *order_by)
    else:
        ordered = lines.orderBy("_section", *order_by)
    ordered.select("_line").write.mode(mode).text(path)
