"""Movie community detection based on shared audiences, independent of catalog metadata.

All steps operate on user-movie edges, so movie pairs are never enumerated and each step is linear
in the number of edges.
"""

from __future__ import annotations

from itertools import cycle

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    min_by,
    posexplode,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from reeltally.graph.blocks import EdgeBlocks, choose_block_count, link_blocks
from reeltally.graph.components import with_component_labels
from reeltally.operators.aggregates import count_by
from reeltally.operators.joins import join_star, lookup
from reeltally.operators.skew import materialize_unless_small, repartition_skewed
from reeltally.plans.dimensions import rated_pairs
from reeltally.sources.scratch import RollingScratch, materialize

# Initial label count for propagation. Each label can split into any number of communities.
NUM_SEED_LABELS = 32

# Propagation has converged when a step improves modularity by less than this.
TOLERANCE = 1e-3

# ALS holds all of a node's edges in one task. Higher-degree nodes are labelled by propagation.
MAX_FACTORIZED_DEGREE = 1_000_000


def detect_movie_communities(
    ratings: DataFrame, num_seeds: int = NUM_SEED_LABELS
) -> DataFrame:
    """Return each rated movie's rater count, ``community`` and community size in movies.

    A community's id is that of its most rated movie. Isolated movies form singleton communities.
    """
    links = materialize(rated_pairs(ratings), "links")
    members = count_by(links, ["movie_id"], "n_raters")
    members = materialize_unless_small(
        members.join(label_movies(links, num_seeds), "movie_id", "left"), "members"
    )
    most_rated = min_by("movie_id", struct(-col("n_raters"), "movie_id"))
    communities = members.groupBy("label").agg(
        most_rated.alias("name"), count("*").alias("size")
    )
    return lookup(members, communities, "label", "left").select(
        "movie_id",
        "n_raters",
        coalesce("name", "movie_id").alias("community"),
        coalesce("size", lit(1)).alias("n_movies"),
    )


def label_movies(links: DataFrame, num_seeds: int = NUM_SEED_LABELS) -> DataFrame:
    """Assign a community ``label`` to each movie with a shared audience, given materialized edges.

    The label is the id of a member movie. Any two members are connected by a path of shared viewers
    within the community, so unrelated audiences stay separate regardless of how many there are.
    """
    coarse_labels = _propagate_labels(links, num_seeds)
    labelled_links = lookup(links, coarse_labels, "movie_id")
    viewer_key = concat_ws(":", "user_id", "label").alias("viewer")
    labelled_links = materialize(
        labelled_links.select(viewer_key, "movie_id"), "grouped"
    )
    anchors = (
        repartition_skewed(labelled_links, "viewer")
        .groupBy("viewer")
        .agg(F.min("movie_id").alias("anchor"))
    )
    movie_edges = materialize(
        lookup(labelled_links, anchors, "viewer").drop("viewer").distinct(), "ties"
    )
    labels = with_component_labels(
        coarse_labels.select(col("movie_id").alias("node")), movie_edges
    )
    return materialize(
        labels.select(col("node").alias("movie_id"), "label"), "communities"
    )


def _propagate_labels(links: DataFrame, num_seeds: int) -> DataFrame:
    """Assign movies a coarse ``label`` below ``num_seeds``, which unrelated audiences may share.

    Users and movies alternately adopt the label whose edge count most exceeds the count expected
    from its volume. Labels with more edges between them than expected are merged. Both operations
    increase bipartite modularity (Barber, 2007), and iteration stops when it no longer improves.
    """
    labels = _initialize_labels(links, num_seeds)
    volumes = np.zeros(num_seeds)
    for label, volume in labels.groupBy("label").sum("degree").collect():
        volumes[label] = volume
    if not volumes.any():
        return labels.drop("degree")

    scratch = RollingScratch(links.sparkSession, "labels")
    modularity_history = []
    with link_blocks(links) as blocks:
        for key in cycle(["user_id", "movie_id"]):
            updated = scratch.materialize(
                _update_labels(blocks, labels, volumes / volumes.sum())
            )
            label_map, volumes, modularity = _merge_communities(
                _count_edges_between_labels(updated, num_seeds)
            )
            labels = updated.select(
                key, lit(label_map.tolist())[col("label")].alias("label")
            )
            modularity_history.append(modularity)
            if (
                key == "movie_id"
                and modularity < max(modularity_history[:-1]) + TOLERANCE
            ):
                return labels


def _initialize_labels(links: DataFrame, num_seeds: int) -> DataFrame:
    """Cluster movies with multiple raters by k-means on their normalized implicit ALS factors."""
    movies, users = (
        count_by(links, [key], "degree") for key in ("movie_id", "user_id")
    )
    movies = materialize(
        movies.filter(col("degree").between(2, MAX_FACTORIZED_DEGREE)), "movies"
    )
    users = users.filter(col("degree") <= MAX_FACTORIZED_DEGREE)
    eligible_links = join_star(links, semi=[(movies, "movie_id"), (users, "user_id")])

    # ALS requires 32-bit ids. Hash collisions only add initial noise, which propagation corrects.
    user = F.hash("user_id").alias("user")
    item = F.hash("movie_id").alias("item")
    train_df = materialize(
        eligible_links.select(user, item, lit(1.0).alias("rating")), "rated"
    )
    if train_df.isEmpty():
        return movies.withColumn("label", lit(0)).limit(0)
    als = ALS(rank=16, maxIter=6, regParam=0.01, alpha=5.0, implicitPrefs=True, seed=0)
    # Checkpointing frees earlier shuffle files, which would otherwise accumulate on disk.
    factors = (
        als.setNumBlocks(choose_block_count(train_df))
        .setCheckpointInterval(1)
        .fit(train_df)
        .itemFactors
    )
    embeddings = movies.join(factors, F.hash("movie_id") == col("id"))
    embeddings = embeddings.select(
        "movie_id", "degree", array_to_vector("features").alias("factors")
    )
    embeddings = (
        Normalizer(inputCol="factors", outputCol="features")
        .transform(embeddings)
        .drop("factors")
    )
    embeddings = materialize(
        embeddings.withColumn("weight", sqrt("degree")), "directions"
    )
    kmeans = KMeans(
        k=num_seeds, seed=0, tol=0.02, weightCol="weight", predictionCol="label"
    )
    return (
        kmeans.fit(embeddings)
        .transform(embeddings)
        .select("movie_id", "degree", "label")
    )


def _update_labels(
    blocks: EdgeBlocks, labels: DataFrame, volume_shares: np.ndarray
) -> DataFrame:
    """Return each node's edge ``counts`` per label and the ``label`` of highest modularity gain."""
    count_exprs = ", ".join(
        f"count_if(label = {label})" for label in range(len(volume_shares))
    )
    nodes = blocks.step(
        labels,
        [expr(f"array({count_exprs})").alias("counts"), count("*").alias("degree")],
    )
    expected_counts = transform(
        lit(volume_shares.tolist()), lambda share: share * col("degree")
    )
    gains = zip_with(
        "counts", expected_counts, lambda n, expected: when(n > 0, n - expected)
    )
    label = array_position(gains, array_max(gains)).cast("int") - 1
    return nodes.select(nodes.columns[0], "counts", label.alias("label"))


def _count_edges_between_labels(nodes: DataFrame, num_seeds: int) -> np.ndarray:
    """Return the matrix of edge counts from these nodes' labels to the other side's labels."""
    entries = nodes.select("label", posexplode("counts").alias("other", "n"))
    edge_counts = np.zeros((num_seeds, num_seeds))
    for label, other_label, n in entries.groupBy("label", "other").sum("n").collect():
        edge_counts[label, other_label] = n
    return edge_counts


def _merge_communities(edge_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Greedily merge labels by modularity gain. Return the mapping, new volumes and modularity."""
    edge_shares = edge_counts / edge_counts.sum()
    modularity_matrix = edge_shares - np.outer(
        edge_shares.sum(axis=1), edge_shares.sum(axis=0)
    )
    label_map = np.arange(len(edge_counts))
    while True:
        membership = np.eye(len(edge_counts))[label_map]
        merged_matrix = membership.T @ modularity_matrix @ membership
        gains = np.triu(merged_matrix + merged_matrix.T, 1)
        if gains.max() < TOLERANCE / len(edge_counts):
            return (
                label_map,
                edge_counts.sum(axis=1) @ membership,
                float(merged_matrix.trace()),
            )
        target_label, source_label = np.unravel_index(gains.argmax(), gains.shape)
        label_map[label_map == source_label] = target_label
