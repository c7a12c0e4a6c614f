"""Rating sums and counts per movie and gender, updated incrementally by load month."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, last_day, lit

from reeltally.functions.times import month_start
from reeltally.operators.joins import join_lookup
from reeltally.operators.skew import aggregate_skewed
from reeltally.plans.dimensions import current_users, gender_group
from reeltally.sources.publish import VersionedFolder


def list_load_months(ratings: DataFrame) -> list[dt.date]:
    """Return the first day of each month in which ratings were loaded, oldest first."""
    months = (
        ratings.select("load_date")
        .distinct()
        .select(month_start("load_date"))
        .distinct()
    )
    return sorted(row[0] for row in months.collect())


def refresh_totals(
    ratings: DataFrame, users: DataFrame, months: Iterable[dt.date], store: str
) -> DataFrame:
    """Add ratings loaded in the given completed months to the stored totals and return the totals.

    Months already applied are skipped, so only new loads are read. The ``totals`` and the
    applied ``months`` are published atomically, so a failure can neither lose nor
    double-count a month.
    """
    spark = ratings.sparkSession
    folder = VersionedFolder(spark, store)
    initialized = bool(folder.versions())
    applied = (
        {row.month for row in folder.read_latest("months").collect()}
        if initialized
        else set()
    )
    new_months = sorted({month.replace(day=1) for month in months} - applied)
    if initialized and not new_months:
        return folder.read_latest("totals")

    new_ratings = filter_by_load_months(ratings, new_months).dropna(
        subset=["movie_id", "rating"]
    )
    partial_totals = _to_totals_rows(new_ratings, users)
    if initialized:
        partial_totals = partial_totals.unionByName(
            folder.read_latest("totals").drop("mean")
        )
    aggregations = {
        "n_ratings": (F.sum("n_ratings"), F.sum),
        "total": (F.sum("total"), F.sum),
        "last_load_date": (F.max("last_load_date"), F.max),
    }
    sums = aggregate_skewed(
        partial_totals, "movie_id", aggregations, like=new_ratings, gender=col("gender")
    )
    mean = (col("total") / col("n_ratings")).alias("mean")
    totals = sums.select(
        "movie_id", "gender", "n_ratings", "total", mean, "last_load_date"
    )
    all_months = lit(sorted(applied.union(new_months))).cast("array<date>")
    months_df = spark.range(1, numPartitions=1).select(
        explode(all_months).alias("month")
    )
    return folder.publish(totals=totals, months=months_df)["totals"]


def filter_by_load_months(ratings: DataFrame, months: list[dt.date]) -> DataFrame:
    """Return the ratings loaded in ``months``, which must be sorted month start dates."""
    if not months:
        return ratings.filter(lit(False))
    # The plain range predicate is pushed down to the scan so it can skip other loads.
    in_range = col("load_date").between(months[0], last_day(lit(months[-1])))
    return ratings.filter(in_range & month_start("load_date").isin(months))


def _to_totals_rows(ratings: DataFrame, users: DataFrame) -> DataFrame:
    return join_lookup(ratings, current_users(users), "user_id").select(
        "movie_id",
        gender_group("gender").alias("gender"),
        lit(1).cast("bigint").alias("n_ratings"),
        col("rating").alias("total"),
        col("load_date").alias("last_load_date"),
    )
