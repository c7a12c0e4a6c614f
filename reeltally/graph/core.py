"""K-core computation for bipartite graphs."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, when, xxhash64, zeroifnull

from reeltally.graph.components import with_component_labels
from reeltally.operators.aggregates import count_by
from reeltally.operators.joins import lookup
from reeltally.operators.skew import HotKeys, find_hot_keys
from reeltally.plans.dimensions import rated_pairs
from reeltally.session import register_module_by_value
from reeltally.sources.scratch import RollingScratch, materialize
from reeltally.sources.tables import store_apart

register_module_by_value(__name__)

# Peeling rounds between compactions, which shrink the edge table and cascade removals in tasks.
ROUNDS_PER_COMPACTION = 3

# In-task cascades only cover nodes whose degree exceeds the minimum by at most this much.
LOW_SLACK_THRESHOLD = 16

LINKS_PER_TASK = 2_000_000

_NODE_KEY_COLUMNS = ["kind", "id"]


def find_rating_k_core(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Return the users and movies in the ``k``-core, with their ``degree`` within it."""
    links = materialize(rated_pairs(ratings).toDF("user", "movie"), "links")
    return find_k_core(links, {"user": k, "movie": k})


def find_k_core(links: DataFrame, min_degrees: Mapping[str, int]) -> DataFrame:
    """Return the nodes of the largest subgraph in which each meets its kind's minimum degree.

    ``links`` is a materialized table of distinct edges, with one column per node kind. The result
    has ``kind``, ``id`` and ``degree``. Nodes below the minimum are peeled until none remain. A
    regular round removes one layer and only decrements its neighbors' degrees. Every few rounds,
    the edges of removed nodes are dropped and tasks peel the low-slack subgraph to a local fixed
    point, however many layers that takes.
    """
    left, right = min_degrees
    hot = {kind: find_hot_keys(links, kind) for kind in min_degrees}
    min_degree = when(col("kind") == left, min_degrees[left]).otherwise(
        min_degrees[right]
    )
    node_scratch, link_scratch = (
        RollingScratch(links.sparkSession, "core") for _ in range(2)
    )

    def get_endpoints(df: DataFrame, kind: str) -> DataFrame:
        return df.select(lit(kind).alias("kind"), col(kind).alias("id"))

    def get_neighbors(removed: DataFrame, kind: str, other_kind: str) -> DataFrame:
        return get_endpoints(
            lookup(links, select_node_ids(removed, kind), kind, "left_semi", hot[kind]),
            other_kind,
        )

    def compute_degrees() -> DataFrame:
        return count_by(
            get_endpoints(links, left).union(get_endpoints(links, right)),
            _NODE_KEY_COLUMNS,
            "degree",
        )

    nodes = compute_degrees()
    for round_num in count(1):
        folder = node_scratch.next_folder()
        removed, remaining = store_apart(
            nodes, col("degree") < min_degree, folder, ("weak", "strong")
        )
        if removed.isEmpty():
            return remaining
        if round_num % ROUNDS_PER_COMPACTION == 0:
            slack = remaining.union(removed).select(
                *_NODE_KEY_COLUMNS, (col("degree") - min_degree).alias("slack")
            )
            links_with_slack = link_scratch.materialize(
                _with_degree_slack(links, slack, hot)
            )
            links = link_scratch.materialize(_peel_low_slack_edges(links_with_slack))
            nodes = compute_degrees()
        else:
            neighbors = get_neighbors(removed, left, right).union(
                get_neighbors(removed, right, left)
            )
            degree = (col("degree") - zeroifnull("lost")).alias("degree")
            nodes = remaining.join(
                count_by(neighbors, _NODE_KEY_COLUMNS, "lost"),
                _NODE_KEY_COLUMNS,
                "left",
            ).select(*_NODE_KEY_COLUMNS, degree)


def select_node_ids(nodes: DataFrame, kind: str) -> DataFrame:
    """Select the ids of one node kind, aliased to match its column in the edge table."""
    return nodes.filter(col("kind") == kind).select(col("id").alias(kind))


def _with_degree_slack(
    links: DataFrame, nodes: DataFrame, hot: Mapping[str, HotKeys]
) -> DataFrame:
    """Keep the edges among ``nodes`` and add each endpoint's slack (degree minus the minimum)."""
    for kind in hot:
        slack = nodes.filter(col("kind") == kind).select("id", "slack")
        links = lookup(links, slack.toDF(kind, f"{kind}_slack"), kind, hot=hot[kind])
    return links.select(*hot, *(f"{kind}_slack" for kind in hot))


def _peel_low_slack_edges(links: DataFrame) -> DataFrame:
    """Peel low-slack edges, range-partitioned by component, and return all remaining edges."""
    endpoint_cols = links.columns[:2]
    slack_cols = links.columns[2:]
    is_low_slack = greatest(*slack_cols) <= LOW_SLACK_THRESHOLD
    low_slack = links.filter(is_low_slack)
    a, b = (xxhash64(lit(kind), kind) for kind in endpoint_cols)
    keyed = low_slack.withColumns({"node": a, "label": lit(0)})
    num_partitions = max(math.ceil(low_slack.count() / LINKS_PER_TASK), 1)
    if num_partitions > 1:
        labels = with_component_labels(
            keyed.select("node").distinct(), low_slack.select(a, b)
        )
        keyed = keyed.drop("label").join(materialize(labels, "components"), "node")
    partitioned = keyed.repartitionByRange(num_partitions, "label", "node").select(
        links.columns
    )
    high_slack = links.filter(~is_low_slack).select(endpoint_cols)
    return high_slack.union(partitioned.mapInArrow(_peel_partition, high_slack.schema))


def _peel_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Iteratively drop the edges of nodes with negative slack within one partition.

    A node that loses more edges here than its slack is outside the core, whatever other tasks find.
    """
    if not (buffered := list(batches)):
        return
    links = pa.concat_batches(buffered)
    a, b = (links[side].dictionary_encode().indices.to_numpy() for side in (0, 1))
    endpoints = np.array([a, b + len(a)], np.intp)
    slack = np.zeros(endpoints.size, np.int64)
    slack[endpoints] = [links[2].to_numpy(), links[3].to_numpy()]
    edges_by_node = np.argsort(endpoints, axis=None) % len(a)
    offsets = np.searchsorted(
        np.sort(endpoints, axis=None), np.arange(endpoints.size + 1)
    )

    is_active, frontier = np.ones(len(a), bool), np.flatnonzero(slack < 0)
    while len(frontier):
        incident_edges = np.concatenate(
            [edges_by_node[offsets[node] : offsets[node + 1]] for node in frontier]
        )
        removed_edges = np.unique(incident_edges[is_active[incident_edges]])
        is_active[removed_edges] = False
        neighbors = endpoints[:, removed_edges][slack[endpoints[:, removed_edges]] >= 0]
        np.subtract.at(slack, neighbors, 1)
        frontier = np.unique(neighbors[slack[neighbors] < 0])
    yield links.select([0, 1]).filter(is_active)
