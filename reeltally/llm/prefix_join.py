"""Exact Jaccard self-join using grouped prefix filtering (after Bouros, Ge and Mamoulis, 2012).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their
prefixes. Sets with the same size and prefix form a group. Candidate pairs are generated and
filtered at the group level, then expanded to individual members for verification.

The input is a materialized table of ``node``, ``size``, ``shingles`` and ``signature``, and must
not contain duplicate sets. The threshold is an integer percentage, so all comparisons are exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    md5,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from reeltally.graph.components import with_component_labels
from reeltally.llm.corpus import join_with_auto_broadcast
from reeltally.llm.shingles import SIGNATURE_WORDS
from reeltally.operators.joins import lookup
from reeltally.operators.reshape import with_computed
from reeltally.operators.screen import bloom_might_contain
from reeltally.sources.scratch import materialize

# Shingles with a frequency from 2 to this value are treated as equally rare to skip count lookups.
FREQUENT_SHINGLE_THRESHOLD = 8

# Number of probe sets per shingle in the first pass, and its growth factor for each later pass.
FIRST_PROBES = 64
PROBE_GROWTH = 8


@dataclass(frozen=True)
class PrefixJoin:
    """Self-join over ``sets``. ``members`` holds the grouped sets with a shared prefix shingle."""

    sets: DataFrame
    members: DataFrame
    percent: int

    @classmethod
    def of(cls, sets: DataFrame, percent: int) -> PrefixJoin:
        """Sort shingles by frequency and extract each set's prefix.

        Shingles that occur once count toward the prefix length but are not stored in the prefix,
        so sets that differ only in such shingles fall into the same group.
        """
        enriched = sets.join(
            _find_unique_and_frequent_shingles(sets).hint("merge"), "node", "left"
        )
        unique_or_frequent = coalesce("unusual", array())
        enriched = enriched.withColumn(
            "frequent", F.filter(unique_or_frequent, lambda x: x["n"] > 1)
        )
        rare = array_except("shingles", unique_or_frequent["token"])
        median = try_element_at("frequent.n", -ceil(col("size") / 2).cast("int"))
        enriched = with_computed(
            enriched, shared=concat(rare, "frequent.token"), median=median
        )

        # Shingles much rarer than the set's median make it an outlier in its cluster (``oddness``).
        num_shared, median = size("shared"), col("median")
        prefix_length = num_shared - ceil(col("size") * percent / 100) + 1
        num_above_half_median = size(F.filter("frequent.n", lambda n: 2 * n > median))
        num_typical = when(median.isNull(), num_shared).otherwise(num_above_half_median)
        members = enriched.filter(prefix_length > 0).select(
            "node",
            "size",
            "signature",
            num_shared.alias("reach"),
            F.slice("shared", 1, prefix_length.cast("int")).alias("prefix"),
            (col("size") - num_typical).alias("oddness"),
        )
        group_key = md5(to_json(struct("size", "reach", "prefix")))
        return cls(
            sets,
            materialize(members.withColumn("group", group_key), "members"),
            percent,
        )

    def links(self) -> DataFrame:
        """Return all pairs that meet the threshold, as ``a`` < ``b`` with their ``similarity``."""
        unlabelled = {"label": lit(None).cast("bigint"), "lot": lit(0.0)}
        return self._pass(self.members.withColumns(unlabelled), FIRST_PROBES)[0]

    def components(self) -> DataFrame:
        """Return the connected component ``label`` of each member ``node``.

        Pairs that are already connected are never generated. After linking to pivots, each pass
        probes more of the unconnected sets, until no shingle has any pending. Dense clusters
        therefore merge while the cost is still linear, and no link is missed.
        """
        nodes = self.members.select("node")
        labels = materialize(
            with_component_labels(nodes, self._pivot_links().select("a", "b")), "labels"
        )
        pending_tokens = None
        for iteration in count():
            sample_value = pmod(xxhash64("node", lit(iteration)), lit(2**53)) / 2**53
            pass_columns = {
                "group": concat_ws(":", "group", "label"),
                "lot": sample_value,
            }
            members = materialize(
                self.members.join(labels, "node").withColumns(pass_columns), "labelled"
            )
            links, pending_tokens = self._pass(
                members, FIRST_PROBES * PROBE_GROWTH**iteration, pending_tokens
            )
            if not links.isEmpty():
                edges = links.select("a", "b").union(labels)
                labels = materialize(with_component_labels(nodes, edges), "labels")
            if pending_tokens.isEmpty():
                return labels

    def _pivot_links(self) -> DataFrame:
        """Find links between each set and the pivot (most typical set) of each prefix shingle.

        These connect most of a near-duplicate cluster at a cost linear in its size.
        """
        representative = F.min(struct("oddness", "node", "signature")).alias("leader")
        postings = materialize(
            _build_postings(self.members, representative), "postings"
        )
        pivot = F.min(struct("leader.*", "size", "rest")).alias("pivot")
        pivots = postings.groupBy("token").agg(pivot).select("token", "pivot.*")
        candidates = lookup(
            postings.drop("leader"), _add_other_prefix(pivots, "token"), "token"
        )
        candidates = candidates.filter(self._may_reach())
        groups = candidates.select(
            "group", "other_node", "other_size", "other_signature"
        )
        return self._verify(
            lookup(self.members, materialize(groups.distinct(), "pivots"), "group")
        )

    def _pass(
        self, members: DataFrame, num_probes: int, tokens: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return cross-label links for ``tokens`` (default: all) and the tokens still pending.

        For each token, only groups outside its most common label probe the others. If they have
        more than ``num_probes`` members, those with a high sample value (``lot``) are deferred to
        a later pass.
        """
        postings = self._contested_postings(members, tokens)
        by_label = postings.groupBy("token", "label").agg(F.sum("n").alias("n"))
        largest = F.max(struct("n", "label"))
        sample_rate = lit(num_probes) / greatest(F.sum("n") - largest["n"], lit(1))
        sample_rates = by_label.groupBy("token").agg(
            largest["label"].alias("main"), sample_rate.alias("share")
        )
        sample_rates = materialize(sample_rates, "shares")

        is_probe = _labels_differ("label", "main") & (col("lot") < col("share"))
        probes = lookup(postings, sample_rates, "token").filter(is_probe)
        candidates = lookup(postings, _add_other_prefix(probes, "token"), "token")
        candidates = candidates.filter(
            _labels_differ("label", "other_label") & self._may_reach()
        )
        group_pairs = candidates.groupBy("group", "other_group").agg(
            F.max("other_share").alias("share")
        )

        members = members.select("group", "node", "size", "signature", "label", "lot")
        partial_pairs = lookup(
            _add_other_prefix(members),
            materialize(group_pairs, "group-pairs"),
            "other_group",
        )
        partial_pairs = materialize(
            partial_pairs.filter(col("other_lot") < col("share")), "half-pairs"
        )
        pending_tokens = sample_rates.filter(col("share") < 1).select("token")
        # If a token gets another pass, one candidate per (probe, label) is enough for this one.
        probe_label_key = struct(col("other_node").alias("a"), col("label").alias("b"))
        dedup_key = when(col("share") < 1, probe_label_key)
        return (
            self._verify(lookup(members, partial_pairs, "group"), dedup_key),
            pending_tokens,
        )

    def _contested_postings(
        self, members: DataFrame, tokens: DataFrame | None
    ) -> DataFrame:
        """Return the postings of multi-label tokens that could match the token's smallest set."""
        label = first("label").alias("label")
        min_sample_value = F.min("lot").alias("lot")
        postings = materialize(
            _build_postings(members, label, min_sample_value, F.count("*").alias("n")),
            "postings",
        )
        token_stats = postings.groupBy("token").agg(
            F.min("size").alias("smallest"),
            F.min("label").alias("low"),
            F.max("label").alias("high"),
        )
        token_stats = token_stats.filter(_labels_differ("low", "high")).drop(
            "low", "high"
        )
        if tokens is not None:
            token_stats = token_stats.join(tokens, "token", "left_semi")
        active_postings = lookup(
            postings, materialize(token_stats, "contested"), "token"
        )
        return materialize(
            active_postings.filter(self._suffices(col("rest"), "smallest")), "live"
        )

    def _suffices(self, overlap: Column, other_size: str = "other_size") -> Column:
        return overlap * (100 + self.percent) >= self.percent * (
            col("size") + col(other_size)
        )

    def _may_reach(self) -> Column:
        """Positional filter: two groups can overlap only from their first common shingle onward."""
        return self._suffices(least("rest", "other_rest"))

    def _verify(
        self, candidates: DataFrame, dedup_key: Column | None = None
    ) -> DataFrame:
        """Return candidates that meet the threshold, checking only the likeliest per ``dedup_key``.

        Each differing signature bit implies a shingle that is in only one of the two sets, which
        prunes most candidates before their shingles are fetched.
        """
        signature = col("signature")
        other_signature = col("other_signature")
        hamming_distance = sum(
            bit_count(signature[i].bitwiseXOR(other_signature[i]))
            for i in range(SIGNATURE_WORDS)
        )
        max_overlap = floor((col("size") + col("other_size") - hamming_distance) / 2)
        filtered = candidates.filter(
            (col("node") != col("other_node")) & self._suffices(max_overlap)
        )
        use_pair_key = lit(True) if dedup_key is None else dedup_key.isNull()
        grouped = filtered.groupBy(
            use_pair_key,
            when(use_pair_key, _unordered_pair("node")).otherwise(dedup_key),
        )
        best = F.min(
            struct(hamming_distance.alias("apart"), "node", "other_node")
        ).alias("best")
        pairs = materialize(
            grouped.agg(best).select("best.node", "best.other_node"), "pairs"
        )

        sets = self.sets.select("node", "size", "shingles")
        other_sets = join_with_auto_broadcast(
            _add_other_prefix(sets),
            pairs.select("other_node"),
            "other_node",
            "left_semi",
        )
        partial_pairs = join_with_auto_broadcast(sets, pairs, "node", "inner")
        set_pairs = lookup(partial_pairs, other_sets, "other_node", like=pairs)
        overlap = size(array_intersect("shingles", "other_shingles")).cast("bigint")
        links = set_pairs.withColumn("overlap", overlap).filter(
            self._suffices(col("overlap"))
        )
        similarity = col("overlap") / (col("size") + col("other_size") - col("overlap"))
        links = links.select(
            _unordered_pair("node").alias("ends"), similarity.alias("similarity")
        )
        return materialize(links.select("ends.*", "similarity"), "links")


def _find_unique_and_frequent_shingles(sets: DataFrame) -> DataFrame:
    """Return each node's unique and frequent shingles, sorted by count ``n`` and ``token``."""
    entries = sets.select("node", explode("shingles").alias("token"))
    counts = entries.groupBy("token").agg(
        F.count("*").alias("n"), F.min("node").alias("node")
    )
    counts = materialize(
        counts.filter(~col("n").between(2, FREQUENT_SHINGLE_THRESHOLD)),
        "shingle-counts",
    )
    frequent = counts.filter(col("n") > 1).drop("node")
    frequent_entries = lookup(
        entries.filter(bloom_might_contain(frequent.select("token"))), frequent, "token"
    )
    sorted_shingles = sort_array(collect_list(struct("n", "token"))).alias("unusual")
    unique_or_frequent = frequent_entries.unionByName(counts.filter(col("n") == 1))
    return unique_or_frequent.repartition("node").groupBy("node").agg(sorted_shingles)


def _build_postings(members: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return one row per group and prefix ``token``; ``rest`` counts shingles from it onward."""
    group_columns = (first(name).alias(name) for name in ("size", "reach", "prefix"))
    groups = members.groupBy("group").agg(*group_columns, *agg_exprs)
    exploded = groups.select("*", posexplode("prefix").alias("place", "token"))
    num_remaining = (col("reach") - col("place")).cast("bigint")
    return exploded.withColumn("rest", num_remaining).drop("reach", "prefix", "place")


def _add_other_prefix(df: DataFrame, *exclude: str) -> DataFrame:
    return df.toDF(
        *(name if name in exclude else f"other_{name}" for name in df.columns)
    )


def _unordered_pair(name: str) -> Column:
    columns = name, f"other_{name}"
    return struct(least(*columns).alias("a"), greatest(*columns).alias("b"))


def _labels_differ(label: str, other: str) -> Column:
    """Return whether two labels differ. A null label differs from every label, including null."""
    return coalesce(col(label) != col(other), lit(True))
