"""Field splitting and strict numeric parsing for delimited text lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, regexp_extract_all, split, when

FIELD_SEPARATOR = "::"
TOKEN_DELIMITERS = ":"

# Accepted format for each numeric type. The digit limits prevent overflow.
NUMBER_PATTERNS = {
    "int": "[+-]?[0-9]{1,9}",
    "bigint": "[+-]?[0-9]{1,18}",
    "double": "[+-]?[0-9]{1,18}([.][0-9]+)?",
}


def split_fields(line: Column | str, separator: str = FIELD_SEPARATOR) -> Column:
    """Split a line on a literal separator from left to right, keeping empty fields."""
    return split(line, re.escape(separator))


def tokens(line: Column | str, delimiters: str = TOKEN_DELIMITERS) -> Column:
    """Split a line on any of the delimiter characters, dropping empty tokens."""
    return regexp_extract_all(line, lit(_token_pattern(delimiters)), 0)


def first_token(line: Column | str, delimiters: str = TOKEN_DELIMITERS) -> Column:
    """Return the first of :func:`tokens`, or an empty string, without scanning any further."""
    return regexp_extract(line, _token_pattern(delimiters), 0)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire text, including a trailing line separator."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse the text as a number, returning null if it is invalid.

    This is stricter than a cast, which also accepts padding, exponents and ``NaN``.
    """
    return when(
        is_full_match(text, NUMBER_PATTERNS[data_type]), text.try_cast(data_type)
    )


def _token_pattern(delimiters: str) -> str:
    return f"[^{re.escape(delimiters)}]+"
