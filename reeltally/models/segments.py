"""User segmentation by genre distribution."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct, transform
from pyspark.sql.types import StructType

from reeltally.operators.joins import lookup
from reeltally.operators.ranking import number_rows
from reeltally.operators.skew import task_count
from reeltally.plans.genres import genre_points
from reeltally.session import run_concurrently
from reeltally.sources.scratch import materialize, scratch_output


def taste_segments(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = 8,
    min_points: int = 20,
    seeds: Sequence[int] = (0, 1, 2),
) -> DataFrame:
    """Assign a k-means ``segment`` from 0 to ``k - 1`` to each user with enough genre points.

    A single run can converge to a poor local optimum, so one model is fitted per seed and the one
    with the lowest training cost is used.
    """
    profiles = build_taste_profiles(ratings, movies, min_points)
    if profiles.isEmpty():
        return profiles.select("user_id", "n_points", lit(0).alias("segment"))
    features = profiles.withColumnRenamed("profile", "features")

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=k, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment"
        ).fit(features)

    models = run_concurrently(
        ratings.sparkSession, *(partial(fit, seed) for seed in seeds)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).select("user_id", "n_points", "segment")


def build_taste_profiles(
    ratings: DataFrame, movies: DataFrame, min_points: int
) -> DataFrame:
    """Compute each user's ``n_points`` (one per rating and genre) and genre-share ``profile``.

    A profile is a sparse vector with one dimension per genre in use. The result is materialized.
    """
    spark = ratings.sparkSession
    points = materialize(genre_points(ratings, movies), "points")
    genres = number_rows(points.select("genre").distinct().orderBy("genre"))
    entry = struct((col("position") - 1).cast("int").alias("dimension"), "n_ratings")
    indexed = lookup(points, genres, "genre")
    # The materialized points compress too well to derive a partition count from their size.
    if n_partitions := task_count(ratings):
        indexed = indexed.repartition(n_partitions, "user_id")
    users = (
        indexed.groupBy("user_id")
        .agg(
            F.sum("n_ratings").alias("n_points"),
            sort_array(collect_list(entry)).alias("own"),
        )
        .filter(col("n_points") >= min_points)
    )
    # No built-in function creates a sparse vector, so write its struct and read it as VectorUDT.
    vector = struct(
        lit(0).cast("tinyint").alias("type"),
        lit(genres.count()).alias("size"),
        col("own.dimension").alias("indices"),
        transform("own.n_ratings", lambda n: n / col("n_points")).alias("values"),
    )
    path = scratch_output(spark, "profiles")
    users.select("user_id", "n_points", vector.alias("profile")).write.parquet(path)
    schema = StructType(users.schema.fields[:2]).add("profile", VectorUDT())
    return spark.read.schema(schema).parquet(path)
