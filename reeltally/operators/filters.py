"""Row filters. All string comparisons are exact and case-sensitive."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists, lit

from reeltally.functions.tags import TAG_SEPARATOR, tag_list


def filter_nonblank(df: DataFrame, column: str = "line") -> DataFrame:
    """Drop rows where ``column`` is null or empty. Whitespace-only strings are kept."""
    return df.filter(col(column) != "")


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Keep rows where ``column`` equals ``value``."""
    return df.filter(col(column) == lit(value))


def filter_contained_in(df: DataFrame, column: str, text: str) -> DataFrame:
    """Keep rows where ``column`` is a substring of ``text``. The empty string always matches."""
    return df.filter(lit(text).contains(col(column)))


def filter_any_tag(
    df: DataFrame,
    column: str,
    substrings: Sequence[str],
    separator: str = TAG_SEPARATOR,
) -> DataFrame:
    """Keep rows where any tag contains any of ``substrings``, without duplicating rows."""

    def contains_any(tag: Column) -> Column:
        return reduce(
            or_, (tag.contains(substring) for substring in substrings), lit(False)
        )

    # Prefilter on the unsplit string, since this predicate can be pushed down to the scan.
    prefiltered = df.filter(contains_any(col(column)))
    return prefiltered.filter(exists(tag_list(column, separator), contains_any))
