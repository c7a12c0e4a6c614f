"""Operators that change the columns or the shape of a table without a shuffle."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, posexplode, struct

from reeltally.functions.formatting import fixed_decimals
from reeltally.functions.tags import TAG_SEPARATOR, tag_list


def project_cast(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and cast columns in the order given by a mapping of name to data type."""
    return df.select([col(name).cast(data_type) for name, data_type in columns.items()])


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however many downstream filters use them.

    Spark inlines a regular column's expression into every pushed-down predicate, which makes a
    parse-then-validate step about four times as slow. Using a generator blocks that pushdown.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))


def explode_tags(
    df: DataFrame, column: str, alias: str, separator: str = TAG_SEPARATOR
) -> DataFrame:
    """Explode tags into rows with a 1-based ``position``. Only trailing empty tags are dropped."""
    tags = posexplode(tag_list(column, separator)).alias("position", alias)
    return df.select("*", tags).withColumn("position", col("position") + 1)


def union_tagged(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, allowing missing columns, and add each row's source ``tag``."""
    tagged = (table.select(lit(tag).alias("tag"), "*") for tag, table in tables.items())
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def format_measures(df: DataFrame, formats: Mapping[str, str | None]) -> DataFrame:
    """Format numeric columns with a pattern such as ``0.00``, or at full precision for ``None``."""
    return df.withColumns(
        {
            name: (
                fixed_decimals(col(name), pattern)
                if pattern
                else col(name).cast("string")
            )
            for name, pattern in formats.items()
        }
    )
