"""Analyses of how ratings and their derived metrics change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lag,
    lit,
    try_divide,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from reeltally.functions.times import (
    SECONDS_PER_DAY,
    is_usable_time,
    month_start,
    utc_date,
)
from reeltally.operators.aggregates import sum_count_avg
from reeltally.operators.sequences import with_lag_lead
from reeltally.operators.skew import (
    repartition_by_size,
    aggregate_skewed,
    find_hot_keys,
    task_count,
)
from reeltally.plans.dimensions import Band, drop_null_ids, filter_valid_ratings


def rating_revisions(ratings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 rating history per user and movie, with each version's validity period.

    For ratings in the same second, the highest is kept. An unchanged rating does not create a new
    version. User-movie pairs with too many rows for one task are bucketed by day.
    """
    keys = ["user_id", "movie_id"]
    events = drop_null_ids(ratings).filter(
        col("rating").isNotNull() & is_usable_time(col("ts"))
    )
    hot = find_hot_keys(events, xxhash64(*keys))
    if hot:
        day_bucket = when(
            xxhash64(*keys).isin(*hot), floor(col("ts") / SECONDS_PER_DAY)
        )
    else:
        # Without hot keys, the aggregation and both windows share a single shuffle.
        day_bucket = None
        events = (
            repartition_by_size(events, *keys)
            if task_count(events)
            else events.repartition(*keys)
        )

    deduplicated = events.groupBy(*keys, "ts").agg(F.max("rating").alias("rating"))
    changes = (
        with_lag_lead(deduplicated, keys, "ts", "rating", day_bucket)
        .filter(~col("rating").eqNullSafe(col("previous")))
        .select(*deduplicated.columns)
    )
    return with_lag_lead(changes, keys, "ts", "ts", day_bucket).select(
        *keys,
        col("place").cast("int").alias("version"),
        "rating",
        col("ts").alias("valid_from"),
        col("next").alias("valid_to"),
    )


def band_entries_and_exits(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, band: Band = Band()
) -> DataFrame:
    """Find the months in which a movie's cumulative mean ``entered`` or ``left`` the band."""
    audience_ratings = band.votes(ratings, users)
    aggs = {"total": (F.sum("rating"), F.sum), "n": (count("*"), F.sum)}
    cumulative_window = Window.partitionBy("movie_id").orderBy("month")
    in_band = band.holds(col("mean"))
    return (
        aggregate_skewed(
            audience_ratings,
            "movie_id",
            aggs,
            like=drop_null_ids(ratings),
            month=month_start("load_date"),
        )
        .join(band.catalog(movies), "movie_id", "left_semi")
        .withColumn("n_ratings", F.sum("n").over(cumulative_window))
        .withColumn("mean", F.sum("total").over(cumulative_window) / col("n_ratings"))
        .withColumn("was_inside", lag(in_band, default=False).over(cumulative_window))
        .filter(in_band != col("was_inside"))
        .withColumn("event", when(in_band, "entered").otherwise("left"))
        .select("movie_id", "month", "event", "n_ratings", "mean")
    )


def rating_bursts(
    ratings: DataFrame, min_ratings: int = 10, factor: int = 5, days: int = 28
) -> DataFrame:
    """Find days when a movie's rating count exceeds ``factor`` times its trailing daily average."""
    with_day = (
        ratings.dropna(subset=["movie_id", "rating"])
        .filter(is_usable_time(col("ts")))
        .withColumn("day", utc_date(col("ts")))
    )
    lookback = (
        Window.partitionBy("movie_id").orderBy(unix_date("day")).rangeBetween(-days, -1)
    )
    n = col("n_ratings")
    return (
        sum_count_avg(with_day, ["movie_id", "day"], "rating", "n_ratings")
        .withColumn("n_before", coalesce(F.sum(n).over(lookback), lit(0)))
        .filter((n >= min_ratings) & (days * n > factor * col("n_before")))
        .select("movie_id", "day", "n_ratings", "n_before", "mean")
    )


def means_at_rating_time(ratings: DataFrame) -> DataFrame:
    """Add the movie's and user's prior rating count and mean to each valid, timestamped rating."""
    events = filter_valid_ratings(drop_null_ids(ratings)).filter(
        is_usable_time(col("ts"))
    )
    df = events.select("user_id", "movie_id", "rating", "ts")
    for entity in ("movie", "user"):
        df = _with_prior_stats(df, entity, list(find_hot_keys(events, f"{entity}_id")))
    return df


def _with_prior_stats(df: DataFrame, entity: str, hot: list) -> DataFrame:
    """Add the count and mean of earlier ratings for each ``entity`` (movie or user).

    Hot keys are bucketed by day, with the totals of previous days carried forward.
    """
    key = f"{entity}_id"
    day = floor(col("ts") / SECONDS_PER_DAY)
    is_hot = col(key).isin(hot)
    bucketed = df.withColumn("day", when(is_hot, day).otherwise(-1))
    prior_rows_window = Window.partitionBy(key, "day").orderBy("ts")
    prior_rows_window = prior_rows_window.rangeBetween(Window.unboundedPreceding, -1)
    prior_days_window = (
        Window.partitionBy(key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = sum_count_avg(
        bucketed.filter(is_hot), [key, "day"], "rating"
    ).select(
        key,
        "day",
        *(F.sum(name).over(prior_days_window).alias(name) for name in ("n", "total")),
    )
    n = count("*").over(prior_rows_window) + zeroifnull("n")
    total = zeroifnull(F.sum("rating").over(prior_rows_window)) + zeroifnull("total")
    joined = repartition_by_size(bucketed, key, "day").join(
        prior_totals, [key, "day"], "left"
    )
    return joined.select(
        *df.columns, n.alias(f"{entity}_n"), total.alias("sum")
    ).select(
        *df.columns,
        f"{entity}_n",
        try_divide("sum", f"{entity}_n").alias(f"{entity}_mean"),
    )
