"""Parsing for delimited tag strings, such as the genres ``Action|Drama``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    regexp_replace,
    when,
)

from reeltally.functions.fields import split_fields

TAG_SEPARATOR = "|"


def tag_list(text: Column | str, separator: str = TAG_SEPARATOR) -> Column:
    """Split into tags, dropping trailing empty ones. Null or empty input gives an empty array."""
    stripped = regexp_replace(text, rf"(?:{re.escape(separator)})++\z", "")
    return when(stripped != "", split_fields(stripped, separator)).otherwise(array())


def tag_set(text: Column | str, separator: str = TAG_SEPARATOR) -> Column:
    """Return distinct non-empty tags, keeping case and whitespace. Null gives an empty array."""
    tags = array_distinct(array_remove(split_fields(text, separator), ""))
    return coalesce(tags, array())
