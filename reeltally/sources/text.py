"""Read text files as tables of raw lines or typed fields.

A *line table* has the columns ``line_no``, ``file_path`` and ``line``. Jobs use ``line_no`` only
for comparisons: it is unique and sorts in read order. In an archived export it is a number; for
files read here it is a struct, which avoids both a shuffle and a counting pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    decode,
    get,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    raise_error,
    struct,
    substring_index,
    unix_micros,
    when,
)
from pyspark.sql.types import StringType, StructType

from reeltally.functions.fields import (
    FIELD_SEPARATOR,
    TOKEN_DELIMITERS,
    split_fields,
    tokens,
)

Paths = str | Sequence[str]

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Maps each table to the base name substring that identifies its files.
ROUTES = {"users": "users.dat", "movies": "movies.dat", "ratings": "ratings.dat"}


def base_name(path: Column | str) -> Column:
    """Return the part of a path after the last slash."""
    return substring_index(path, "/", -1)


def list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """List the ``file_path`` and ``modified`` time of every non-empty file under the paths.

    Times are in microseconds since the Unix epoch. No files are opened.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    modified = unix_micros("_metadata.file_modification_time").alias("modified")
    return reader.load(as_list(paths)).select("_metadata.file_path", modified)


def read_lines(
    spark: SparkSession, paths: Paths, encoding: str = "UTF-8", since: int | None = None
) -> DataFrame:
    """Recursively read files into a line table, optionally only those modified ``since`` a time.

    Read order is by input path, then file name, then line position. Invalid UTF-8 bytes are
    replaced with U+FFFD, unless ``encoding`` is a single-byte encoding.
    """
    raw_df = _open_text(spark, paths)
    if since is not None:
        raw_df = raw_df.filter(unix_micros("file_modification_time") >= since)
    return _with_reading_order(raw_df, encoding)


def decoded(data: Column, encoding: str) -> Column:
    """Decode bytes to text. In UTF-8, each maximal ill-formed subpart becomes one U+FFFD."""
    if encoding.upper() == "UTF-8":
        return make_valid_utf8(data.cast("string"))
    return decode(data, encoding)


def scan_routed(
    spark: SparkSession, paths: Paths, routes: Mapping[str, str] = ROUTES
) -> dict[str, DataFrame]:
    """Return a line table per route, matched by base name. Each scan opens only matching files."""
    raw_df = _open_text(spark, paths)
    return {
        route: _with_reading_order(
            raw_df.filter(col("file_name").contains(substring)), "UTF-8"
        )
        for route, substring in routes.items()
    }


def scan_delimited(
    spark: SparkSession,
    paths: Paths,
    schema: str,
    separator: str = FIELD_SEPARATOR,
    encoding: str = "UTF-8",
    strict: bool = True,
) -> DataFrame:
    """Parse non-empty lines into a typed table, splitting on the full separator without quoting.

    Empty strings are preserved and empty numeric fields become null. A missing field or malformed
    number fails any query that reads the column, or becomes null if ``strict`` is false. To
    quarantine such lines instead, see :mod:`reeltally.ingest.loads`.
    """
    lines = read_lines(spark, paths, encoding).filter(col("line") != "")
    return _cast_fields(lines, split_fields("line", separator), schema, strict)


def scan_tokenized(
    spark: SparkSession,
    paths: Paths,
    schema: str,
    delimiters: str = TOKEN_DELIMITERS,
    strict: bool = True,
) -> DataFrame:
    """Like :func:`scan_delimited`, but treat consecutive delimiter characters as one separator."""
    lines = read_lines(spark, paths).filter(col("line") != "")
    return _cast_fields(lines, tokens("line", delimiters), schema, strict)


def scan_tsv(spark: SparkSession, paths: Paths, schema: str) -> DataFrame:
    """Read the output of :func:`reeltally.sources.sinks.write_tsv`. Empty fields become null."""
    df = _cast_fields(
        read_lines(spark, paths), split_fields("line", "\t"), schema, strict=True
    )
    return df.replace("", None)


def as_list(paths: Paths) -> list[str]:
    """Normalize a path or sequence of paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def _open_text(spark: SparkSession, paths: Paths) -> DataFrame:
    reader = spark.read.option("recursiveFileLookup", True)
    metadata_cols = [
        f"_metadata.file_{name}"
        for name in ("path", "name", "block_start", "modification_time")
    ]
    input_dfs = (
        reader.text(path).select(lit(index).alias("input"), *metadata_cols, "value")
        for index, path in enumerate(as_list(paths))
    )
    return reduce(DataFrame.union, input_dfs)


def _with_reading_order(raw_df: DataFrame, encoding: str) -> DataFrame:
    row_id = monotonically_increasing_id().alias("row")
    return raw_df.select(
        struct("input", "file_path", "file_block_start", row_id).alias("line_no"),
        "file_path",
        decoded(col("value").cast("binary"), encoding).alias("line"),
    )


def _cast_fields(
    lines: DataFrame, fields: Column, schema: str, strict: bool
) -> DataFrame:
    columns = []
    for index, field in enumerate(StructType.fromDDL(schema)):
        raw_value = get("fields", index)
        value = (
            raw_value
            if field.dataType == StringType()
            else raw_value.try_cast(field.dataType)
        )
        if strict:
            message = concat(lit(f"cannot read {field.name} from line: "), "line")
            value = coalesce(
                value, when(~raw_value.eqNullSafe(""), raise_error(message))
            )
        columns.append(value.alias(field.name))
    return lines.select("line", fields.alias("fields")).select(columns)
