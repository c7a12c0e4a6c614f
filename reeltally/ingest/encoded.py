"""Load many small movie files from raw bytes with mixed encodings and line endings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, regexp_replace, split, when

from reeltally.ingest.layouts import MOVIE_LAYOUT, OK
from reeltally.sources.publish import publish_tables
from reeltally.sources.text import BYTE_ORDER_MARK, decoded

LATIN_1 = "ISO-8859-1"


def decode_lines(files: DataFrame) -> DataFrame:
    """Decode files into one row per line: ``file_id``, 1-based ``line_in_file`` and ``line``.

    Files are decoded as UTF-8 unless declared as Latin-1. Incorrect declarations are not detected.
    """
    file_bytes = col("file_bytes")
    utf8_text = regexp_replace(
        decoded(file_bytes, "UTF-8"), rf"\A{BYTE_ORDER_MARK}", ""
    )
    text = when(
        col("declared_charset") == LATIN_1, decoded(file_bytes, LATIN_1)
    ).otherwise(utf8_text)
    lines = files.select(
        "file_id", posexplode(split(text, r"\r\n|\n|\r")).alias("pos", "line")
    )
    return lines.select(
        "file_id", (col("pos").cast("bigint") + 1).alias("line_in_file"), "line"
    )


def load_encoded_movies(files: DataFrame, output: str) -> DataFrame:
    """Publish the ``movies`` and ``quarantine`` tables under ``output`` and return the movies.

    ``damaged`` flags lines that contain a Unicode replacement character after decoding.
    """
    validated = MOVIE_LAYOUT.validate(decode_lines(files))
    has_replacement_char = (
        col("line").contains("\N{REPLACEMENT CHARACTER}").alias("damaged")
    )
    is_valid = col("status") == OK
    return publish_tables(
        output,
        movies=validated.filter(is_valid).select(
            "file_id", "line_in_file", *MOVIE_LAYOUT.names, has_replacement_char
        ),
        quarantine=validated.filter(~is_valid).drop(*MOVIE_LAYOUT.names),
    )["movies"]
