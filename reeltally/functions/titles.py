"""Parsing for catalog titles of the forms ``Name (year)`` and ``Name, The (year)``."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, translate, trim, when


def release_year(title: Column | str) -> Column:
    """Extract the four-digit year from the title's trailing parentheses, or null if absent."""
    year = regexp_extract(title, r"\(([0-9]{4})\) *\z", 1)
    return when(year != "", year.try_cast("int"))


def normalized_title(title: Column | str) -> Column:
    """Normalize a title's ASCII case and spacing, and move a trailing "The" to the front."""
    lowercased = translate(title, ascii_uppercase, ascii_lowercase)
    trimmed = trim(regexp_replace(lowercased, " {2,}", " "))
    return regexp_replace(trimmed, r"(?s)\A(.*), the (\([0-9]{4}\))\z", "the $1 $2")
