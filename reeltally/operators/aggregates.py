"""Aggregation operators. All use map-side partial aggregation, so hot keys add no extra cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_join,
    array_repeat,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)


def count_by(
    df: DataFrame, keys: Sequence[str], alias: str = "n", **conditions: Column
) -> DataFrame:
    """Count rows per key, including duplicates, plus the rows matching each of ``conditions``."""
    conditional_counts = (
        count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return df.groupBy(*keys).agg(count("*").alias(alias), *conditional_counts)


def avg_by(
    df: DataFrame, keys: Sequence[str], measure: str, alias: str = "mean"
) -> DataFrame:
    """Average the non-null values per key, regardless of how they are split across files."""
    return df.groupBy(*keys).agg(avg(measure).alias(alias))


def sum_count_avg(
    df: DataFrame, keys: Sequence[str], measure: str, count_alias: str = "n"
) -> DataFrame:
    """Compute the ``total``, count and ``mean`` of the non-null values per key in one pass."""
    return (
        df.groupBy(*keys)
        .agg(F.sum(measure).alias("total"), count(measure).alias(count_alias))
        .withColumn("mean", try_divide("total", count_alias))
    )


def count_with_attrs(
    df: DataFrame, keys: Sequence[str], attrs: Sequence[str], alias: str = "n"
) -> DataFrame:
    """Count rows per key and retain ``attrs``, which must be constant within each key."""
    attr_aggs = (any_value(attr).alias(attr) for attr in attrs)
    return df.groupBy(*keys).agg(*attr_aggs, count("*").alias(alias))


def having_count_above(
    df: DataFrame, keys: Sequence[str], n: int, alias: str = "n"
) -> DataFrame:
    """Return the keys with strictly more than ``n`` rows in total, with their row counts."""
    return count_by(df, keys, alias).filter(col(alias) > n)


def having_between(
    df: DataFrame, keys: Sequence[str], measure: str, low: float, high: float
) -> DataFrame:
    """Return the keys whose unrounded ``mean`` is in ``[low, high]``, with value count ``n``."""
    return (
        sum_count_avg(df, keys, measure)
        .filter(col("mean").between(low, high))
        .drop("total")
    )


def collect_by(
    df: DataFrame, keys: Sequence[str], column: str, alias: str = "items"
) -> DataFrame:
    """Collect each key's non-null values into a sorted array, including duplicates.

    Duplicates are shuffled as counts and only expanded in the final array, so a key's task
    receives one row per distinct value.
    """
    value_counts = count_by(
        df.filter(col(column).isNotNull()), [*keys, column], "_times"
    )
    runs = sort_array(
        collect_list(struct(column, col("_times").cast("int").alias("n")))
    )
    items = flatten(transform(runs, lambda run: array_repeat(run[column], run["n"])))
    return value_counts.groupBy(*keys).agg(items.alias(alias))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of values in ``columns``."""
    return df.select(*columns).distinct()


def string_agg_distinct(
    df: DataFrame, column: str, alias: str = "items", separator: str = ","
) -> DataFrame:
    """Concatenate the distinct values in code point order into one row (none without values).

    The result is a single string, so use this only for low-cardinality columns such as genre.
    """
    return (
        df.agg(sort_array(collect_set(column)).alias("values"))
        .filter(size("values") > 0)
        .select(array_join("values", separator).alias(alias))
    )


def dedupe_last(
    df: DataFrame, keys: Sequence[str], order_by: str, count_alias: str | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the entire row with the greatest ``order_by``, nulls included.

    ``order_by`` must be non-null and unique within a key. If set, ``count_alias`` names an extra
    column with the key's row count before deduplication.
    """
    latest_aggs = [
        max_by(name, order_by).alias(name) for name in df.columns if name not in keys
    ]
    count_aggs = [count("*").alias(count_alias)] if count_alias else []
    return df.groupBy(*keys).agg(*latest_aggs, *count_aggs)
