"""Data quality checks on loaded tables: invalid values, late and resent rows, unmatched keys."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    min_by,
    when,
)

from reeltally.functions.fields import is_full_match, split_fields
from reeltally.functions.tags import TAG_SEPARATOR
from reeltally.functions.times import is_usable_time, utc_date
from reeltally.operators.aggregates import count_by
from reeltally.plans.dimensions import GENDERS, MAX_RATING, MIN_RATING

# Rows that match on these columns (using null-safe equality) are duplicates of the same record.
RECORD_COLUMNS = ("user_id", "movie_id", "rating", "ts")

# Validation rules for non-null values, by table and column.
RULES: dict[str, dict[str, Callable[[Column], Column]]] = {
    "users": {
        "user_id": lambda value: value > 0,
        "gender": lambda value: value.isin(*GENDERS),
        "age": lambda value: value.between(1, 120),
        "occupation": lambda value: value.between(0, 20),
        "zip": lambda value: is_full_match(value, "[0-9]{5}(-[0-9]{4})?"),
    },
    "movies": {
        "movie_id": lambda value: value > 0,
        "title": lambda value: value != "",
        "genres": lambda value: ~array_contains(split_fields(value, TAG_SEPARATOR), ""),
    },
    "ratings": {
        "user_id": lambda value: value > 0,
        "movie_id": lambda value: value > 0,
        "rating": lambda value: value.between(MIN_RATING, MAX_RATING),
        "ts": is_usable_time,
    },
}


def table_quality_checks(
    users: DataFrame, movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return row, null, exact distinct and invalid counts for each column in :data:`RULES`."""
    tables = {"users": users, "movies": movies, "ratings": ratings}
    profiles = (
        _profile_column(tables[table], table, column, rule)
        for table, rules in RULES.items()
        for column, rule in rules.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def unmatched_keys(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the keys that an inner join would drop from either side, with their row counts."""
    return _find_unmatched_keys(
        ratings, users, "user_id", "unknown_user", "idle_user"
    ).unionByName(
        _find_unmatched_keys(
            ratings, movies, "movie_id", "unknown_movie", "unrated_movie"
        )
    )


def late_arrivals(ratings: DataFrame, min_delay_days: int = 2) -> DataFrame:
    """Count undated (no usable timestamp), future-dated, late and resent rows per daily load.

    The resent count is the load's total row count minus the rows whose record first appeared
    in that load, which avoids a self-join on the ratings.
    """
    delay_days = datediff("load_date", utc_date(col("ts")))
    load_stats = ratings.groupBy("load_date").agg(
        count("*").alias("n_rows"),
        count_if(delay_days.isNull()).alias("n_no_time"),
        count_if(delay_days < 0).alias("n_ahead"),
        count_if(delay_days >= min_delay_days).alias("n_late"),
        F.max(delay_days).alias("max_delay"),
    )
    first_seen = (
        count_by(ratings, [*RECORD_COLUMNS, "load_date"])
        .groupBy(*RECORD_COLUMNS)
        .agg(F.min("load_date").alias("load_date"), min_by("n", "load_date").alias("n"))
        .groupBy("load_date")
        .agg(F.sum("n").alias("n_first"))
    )
    resent_count = col("n_rows") - coalesce("n_first", lit(0))
    joined = load_stats.join(first_seen, "load_date", "left")
    return joined.select(*load_stats.columns, resent_count.alias("n_resent"))


def _profile_column(
    df: DataFrame, table: str, column: str, rule: Callable[[Column], Column]
) -> DataFrame:
    value = col(column)

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("n"))), lit(0))

    return count_by(df, [column]).agg(
        lit(table).alias("table_name"),
        lit(column).alias("column_name"),
        count_rows_where(lit(True)).alias("n_rows"),
        count_rows_where(value.isNull()).alias("n_null"),
        count(value).alias("n_distinct"),
        count_rows_where(value.isNotNull() & ~rule(value)).alias("n_implausible"),
    )


def _find_unmatched_keys(
    ratings: DataFrame,
    dim_df: DataFrame,
    key: str,
    unknown_label: str,
    unused_label: str,
) -> DataFrame:
    fact_counts = count_by(ratings, [key], "n_rated")
    dim_counts = count_by(dim_df, [key], "n_listed")
    problem = when(col("n_listed").isNull(), unknown_label).when(
        col("n_rated").isNull(), unused_label
    )
    return (
        fact_counts.join(dim_counts, key, "full")
        .select(
            problem.alias("problem"),
            col(key).alias("id"),
            coalesce("n_rated", "n_listed").alias("n_rows"),
        )
        .dropna()
    )
