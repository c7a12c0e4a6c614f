"""User-level analyses: rating activity, cohort retention and deviation from consensus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    try_divide,
)

from reeltally.functions.times import is_usable_time, month_index, month_start, utc_date
from reeltally.operators.aggregates import count_by, having_count_above, sum_count_avg
from reeltally.operators.joins import join_lookup, join_star
from reeltally.operators.skew import materialize_unless_small, repartition_skewed
from reeltally.plans.dimensions import (
    current_users,
    drop_null_ids,
    filter_valid_ratings,
)


def ratings_with_raters(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Enrich each rating with the rater's age and gender, flagging matched users as ``known``."""
    user_lookup = current_users(users).select(
        "user_id", "age", "gender", lit(True).alias("known")
    )
    rating_facts = ratings.select("user_id", "movie_id", "rating")
    return join_lookup(rating_facts, user_lookup, "user_id").fillna({"known": False})


def rater_activity(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return each rater's age, gender, rating row count and distinct movie count."""
    activity = (
        repartition_skewed(ratings.filter(col("user_id").isNotNull()), "user_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_ratings"), count_distinct("movie_id").alias("n_movies")
        )
    )
    enriched = activity.join(current_users(users), "user_id", "left")
    return enriched.select("user_id", "age", "gender", "n_ratings", "n_movies")


def activity_thresholds(ratings: DataFrame) -> DataFrame:
    """For each distinct per-user rating count, count the users above it and their ratings.

    This shows what the active-user report would keep at any threshold. The unpartitioned window
    stays small because N ratings yield fewer than sqrt(2N) distinct counts.
    """
    user_counts = count_by(
        ratings.filter(col("user_id").isNotNull()), ["user_id"], "n_ratings"
    )
    cumulative_window = Window.orderBy(desc("n_ratings"))
    n_users = col("n_users")
    total_ratings = col("n_users") * col("n_ratings")
    return count_by(user_counts, ["n_ratings"], "n_users").withColumns(
        {
            "users_above": F.sum(n_users).over(cumulative_window) - n_users,
            "ratings_above": F.sum(total_ratings).over(cumulative_window)
            - total_ratings,
        }
    )


def rater_cohorts(ratings: DataFrame) -> DataFrame:
    """Compute monthly active users and retention rate for each cohort (month of first rating)."""
    active_months = (
        ratings.filter(col("user_id").isNotNull() & is_usable_time(col("ts")))
        .groupBy("user_id")
        # Valid timestamps span 1,634 months, which bounds the size of each user's set.
        .agg(collect_set(month_start(utc_date(col("ts")))).alias("months"))
        .select(array_min("months").alias("cohort"), explode("months").alias("month"))
    )
    cohort_size = F.max("n_users").over(Window.partitionBy("cohort"))
    return count_by(active_months, ["cohort", "month"], "n_users").select(
        "cohort",
        (month_index("month") - month_index("cohort")).alias("months_since"),
        "n_users",
        (col("n_users") / cohort_size).alias("share"),
    )


def contrarian_raters(ratings: DataFrame, threshold: int = 50) -> DataFrame:
    """Compute each active user's mean absolute deviation from other users' per-movie means.

    The leave-one-out mean is derived by subtracting the user's contribution from the movie's
    totals, which avoids a pairwise self-join. Movies with no other raters are excluded.
    """
    valid_ratings = filter_valid_ratings(drop_null_ids(ratings)).select(
        "user_id", "movie_id", "rating"
    )
    active_users = materialize_unless_small(
        having_count_above(valid_ratings, ["user_id"], threshold), "active"
    )
    movie_totals = materialize_unless_small(
        sum_count_avg(valid_ratings, ["movie_id"], "rating").drop("mean"),
        "movie-totals",
    )
    active_user_ratings = join_star(
        valid_ratings,
        semi=[(active_users, "user_id")],
        inner=[(movie_totals, "movie_id")],
    )

    user_movie_window = Window.partitionBy("user_id", "movie_id")
    rating = col("rating")
    frequency = col("times")
    consensus = col("consensus")
    others_total = col("total") - F.sum(rating * frequency).over(user_movie_window)
    others_count = col("n") - F.sum(frequency).over(user_movie_window)
    return (
        count_by(
            active_user_ratings,
            ["user_id", "movie_id", "rating", "total", "n"],
            "times",
        )
        .withColumn("consensus", try_divide(others_total, others_count))
        .filter(consensus.isNotNull())
        .groupBy("user_id")
        .agg(
            F.sum(frequency).alias("n_compared"),
            (F.sum(rating * frequency) / F.sum(frequency)).alias("own_mean"),
            (F.sum(consensus * frequency) / F.sum(frequency)).alias("others_mean"),
            (F.sum(F.abs(rating - consensus) * frequency) / F.sum(frequency)).alias(
                "distance"
            ),
        )
        .filter(col("n_compared") > threshold)
    )
