"""Connected components by randomized contraction.

Each step orders the nodes by a fresh hash and assigns every node to the minimum among itself and
its neighbors. These groups become the nodes of the next step. Each step eliminates a constant
fraction of the nodes, so the step count is logarithmic in the graph's size, regardless of its
diameter (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
All nodes connected by one task's edges are treated as neighbors, which saves most of those steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from reeltally.operators.aggregates import count_by
from reeltally.operators.joins import lookup
from reeltally.operators.skew import materialize_unless_small
from reeltally.plans.dimensions import drop_null_ids
from reeltally.session import register_module_by_value
from reeltally.sources.scratch import materialize

register_module_by_value(__name__)

# Arrow batches hold 10,000 rows by default, so a task buffers up to a million edges at a time.
MAX_BUFFERED_BATCHES = 100


def find_rating_components(ratings: DataFrame) -> DataFrame:
    """Return each rated movie's component, identified by its lowest movie id, and its size."""
    links = drop_null_ids(ratings).select("user_id", "movie_id")

    # Connecting each user's movies to their lowest id preserves connectivity without user nodes.
    anchors = materialize(
        links.groupBy("user_id").agg(F.min("movie_id").alias("node")), "anchors"
    )
    movie_edges = materialize(
        lookup(links, anchors, "user_id").drop("user_id").distinct(), "ties"
    )
    movies = movie_edges.select(col("movie_id").alias("node")).distinct()
    movies = movies.join(count_by(anchors, ["node"], "anchored"), "node", "left")

    members = materialize(
        with_component_labels(materialize_unless_small(movies, "movies"), movie_edges),
        "members",
    )
    component_sizes = members.groupBy("label").agg(
        F.min("node").alias("component"),
        count("*").alias("n_movies"),
        F.sum("anchored").alias("n_users"),
    )
    joined = lookup(
        members, materialize_unless_small(component_sizes, "components"), "label"
    )
    return joined.select(
        col("node").alias("movie_id"), "component", "n_movies", "n_users"
    )


def with_component_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``label`` column that identifies the connected component of each ``node``.

    ``edges`` is a materialized two-column table. Direction, duplicates and self-loops are ignored.
    """
    edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    mappings = []
    while not edges.isEmpty():
        mappings.append(materialize(_groups(edges, len(mappings)), "groups"))
        edges = materialize(_contract_edges(edges, mappings[-1]), "edges")

    # Compose the mappings in reverse, starting with the smallest, so each table is joined once.
    labels = None
    for mapping in reversed([nodes.withColumn("label", col("node")), *mappings]):
        if labels is not None:
            joined = lookup(mapping, labels.toDF("label", "later"), "label", "left")
            mapping = joined.withColumn("label", coalesce("later", "label")).select(
                mapping.columns
            )
        labels = mapping
    return labels


def _groups(edges: DataFrame, step: int) -> DataFrame:
    """Set each node's ``label`` to the lowest-hash node it is connected to within any task."""

    def hash_order(node_col: str) -> Column:
        return xxhash64(node_col, lit(step)).alias(f"order_{node_col}")

    hashed_edges = edges.select("a", "b", hash_order("a"), hash_order("b"))
    roots = hashed_edges.mapInArrow(_find_local_roots, "node bigint, root bigint")
    return roots.groupBy("node").agg(min_by("root", hash_order("root")).alias("label"))


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on a partition's edges, up to ``MAX_BUFFERED_BATCHES`` batches at a time."""
    while buffered := list(islice(batches, MAX_BUFFERED_BATCHES)):
        a, b, order_a, order_b = (
            column.to_numpy() for column in pa.Table.from_batches(buffered)
        )
        nodes, first_idx, endpoints = np.unique(
            np.append(a, b), return_index=True, return_inverse=True
        )
        sort_idx = np.argsort(np.append(order_a, order_b)[first_idx])
        nodes = nodes[sort_idx]
        endpoints = np.argsort(sort_idx)[endpoints].reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch([nodes, nodes[root]], names=["node", "root"])


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint in ("a", "b"):
        relabelled = lookup(
            relabelled,
            mapping.toDF(endpoint, f"group_{endpoint}"),
            endpoint,
            like=edges,
        )
    group_cols = ("group_a", "group_b")
    cross_edges = relabelled.filter(col("group_a") != col("group_b"))
    return cross_edges.select(
        least(*group_cols).alias("a"), greatest(*group_cols).alias("b")
    ).distinct()
