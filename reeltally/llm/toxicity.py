"""A toxicity classifier trained by weak supervision.

1. Voters (lexicon and regex labeling functions) are applied to every document. If labels are
   available, additional lexicons are mined from them.
2. A generative label model estimates voter accuracies and correlations from the counts of all vote
   combinations.
3. Its posteriors serve as soft labels for a logistic regression over terms. That classifier also
   learns terms that no voter covers, and it alone produces the final score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    make_valid_utf8,
    struct,
    xxhash64,
)

from reeltally.llm.boosting import sigmoid
from reeltally.llm.corpus import select_id_and_text, join_with_auto_broadcast
from reeltally.llm.label_model import LabelModel, fit_label_model
from reeltally.llm.shingles import least_shingle
from reeltally.llm.terms import find_terms, select_predictive_terms
from reeltally.llm.voters import Voters
from reeltally.llm.words import lists, map_texts
from reeltally.operators.joins import lookup
from reeltally.operators.skew import decoded_bytes
from reeltally.sources.scratch import materialize

MIN_TERM_PRECISION = 0.8
TOXICITY_THRESHOLD = 0.5

WEIGHT_PENALTY = 0.003
TOLERANCE = 1e-3

# Feature tables up to this size are fitted on the driver. Above it, each iteration is a Spark job.
LOCAL_FIT_BYTES = 64 * 2**20

# Maps a weight vector to the gradient of the log-likelihood.
GradientFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier, with the voters and label model used to train it.

    ``weights`` has one entry per term of ``vocabulary``, then one per pattern, then the bias.
    """

    voters: Voters
    label_model: LabelModel
    vocabulary: pa.Array
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that any part of a text is toxic, regardless of its length.

        A null or empty text scores the same as one with no predictive terms. No other column is
        read, so duplicate rows get the same score.
        """
        featurize = partial(_extract_features, self.voters, self.vocabulary)
        weights = self.weights

        def predict(texts: pa.Array) -> pa.Array:
            row_idx, col_idx, values = _build_design_matrix(
                featurize(texts), len(weights)
            )
            return pa.array(sigmoid(np.bincount(row_idx, values * weights[col_idx])))

        return map_texts(predict, "double", make_valid_utf8(text))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, voters: Voters = Voters()
) -> ToxicityModel:
    """Fit the model on the votes for all documents and any ``labels`` (doc_id, label).

    Terms and weights are learned from all documents, counting exact and near duplicates once. Null
    labels are ignored. If there are no documents, every text scores 0.5.
    """
    docs = select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))
    docs = docs.withColumn("key", xxhash64("doc_id", "text"))
    deduped = _select_representatives(docs, labels)
    labeled = deduped.dropna(subset="label").withColumnRenamed("label", "target")
    voters = voters.with_mined(
        select_predictive_terms(
            _build_training_examples(docs, labeled), MIN_TERM_PRECISION
        )
    )

    votes = docs.select("key", map_texts(voters.vote, "bigint", "text").alias("votes"))
    votes = materialize(votes, "votes")
    deduped = deduped.join(votes.distinct(), "key")
    label_model = _fit_label_model(voters, votes, deduped.dropna(subset="label"))

    @arrow_udf("double")
    def posterior(vote_masks: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(vote_masks.to_numpy()))

    target = coalesce("label", posterior("votes")).alias("target")
    examples = _build_training_examples(
        docs, materialize(deduped.select("key", "repeated", target), "targets")
    )
    terms = {*voters.terms(), *select_predictive_terms(examples, MIN_TERM_PRECISION)}
    vocabulary = pa.array(sorted(terms), pa.large_string())

    features = map_texts(
        partial(_extract_features, voters, vocabulary), "array<bigint>", "text"
    )
    by_features = examples.select(features.alias("features"), "target").groupBy(
        "features"
    )
    rows = by_features.agg(count("*").alias("n"), F.sum("target").alias("positive"))
    width = len(vocabulary) + len(voters.patterns) + 1
    weights = _fit_weights(
        _distributed_gradient_fn(materialize(rows, "features"), width), width
    )
    return ToxicityModel(voters, label_model, vocabulary, weights)


def _select_representatives(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Materialize one ``key``, nullable ``label`` and ``repeated`` flag per near-duplicate cluster.

    Texts are deduplicated by their minimum shingle. Otherwise a heavily duplicated toxic text would
    make its harmless words look predictive. Multiple labels for the same id are averaged.
    """
    valid_labels = labels.filter(col("label").isin(0, 1))
    avg_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    cluster_key = map_texts(least_shingle, "bigint", "text").alias("family")
    members = materialize(docs.select("doc_id", "key", cluster_key), "families")
    members = (
        lookup(members, avg_labels, "doc_id", "left")
        .groupBy("family", "label", "key")
        .count()
    )
    member = struct("label", "key", (col("count") > 1).alias("repeated"))
    representatives = members.groupBy("family").agg(F.max(member).alias("member"))
    return materialize(representatives.select("member.*"), "picks")


def _build_training_examples(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one deduplicated (``text``, ``target``) row per key in materialized ``targets``."""
    joined = join_with_auto_broadcast(
        docs.select("key", "text"), targets, "key", "inner"
    )
    deduped = materialize(joined.filter("repeated").distinct(), "repeats")
    return joined.filter(~col("repeated")).union(deduped).select("text", "target")


def _fit_label_model(
    voters: Voters, votes: DataFrame, labeled_votes: DataFrame
) -> LabelModel:
    """Fit the label model on vote counts.

    If labels exist, the corpus is scaled to the same total weight so that it cannot dominate them.
    """
    corpus = votes.groupBy("votes").count().toArrow()
    labeled = labeled_votes.groupBy("votes", "label").count().toArrow()
    corpus_counts = corpus["count"].to_numpy()
    labeled_counts = labeled["count"].to_numpy()
    scale = labeled_counts.sum() / corpus_counts.sum() if labeled.num_rows else 1.0
    return fit_label_model(
        np.append(corpus["votes"].to_numpy(), labeled["votes"].to_numpy()),
        np.append(scale * corpus_counts, labeled_counts),
        np.append(np.full(corpus.num_rows, np.nan), labeled["label"].to_numpy()),
        len(voters.names()),
    )


def _extract_features(
    voters: Voters, vocabulary: pa.Array, texts: pa.Array
) -> pa.ListArray:
    """Return the feature ids of the terms and patterns found in each text."""
    text_idx, term_ids, _ = find_terms(texts, vocabulary)
    hits = voters.pattern_hits(texts)
    pattern_ids = np.repeat(
        len(vocabulary) + np.arange(len(hits)), [len(hit) for hit in hits]
    )
    text_idx = np.concatenate([text_idx, *hits])
    feature_ids = np.append(term_ids, pattern_ids)[np.argsort(text_idx, kind="stable")]
    return lists(feature_ids, np.bincount(text_idx, minlength=len(texts)))


def _build_design_matrix(
    features: pa.ListArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a COO matrix (rows, columns, values) of L2-normalized features plus a bias of 1."""
    counts = features.value_lengths().to_numpy()
    num_rows = len(features)
    row_idx = np.repeat(np.arange(num_rows), counts)
    return (
        np.append(row_idx, np.arange(num_rows)),
        np.append(features.flatten().to_numpy(), np.full(num_rows, width - 1)),
        np.append(counts[row_idx] ** -0.5, np.ones(num_rows)),
    )


def _local_gradient_fn(rows: pa.RecordBatch | pa.Table, width: int) -> GradientFn:
    """Build the log-likelihood gradient function for in-memory rows.

    Each row holds the ``features`` shared by ``n`` texts, whose targets sum to ``positive``.
    """
    features, counts, target_sums = (
        column.combine_chunks() for column in pa.table(rows).columns
    )
    row_idx, col_idx, values = _build_design_matrix(features, width)
    counts, target_sums = counts.to_numpy(), target_sums.to_numpy()

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        residuals = target_sums - counts * sigmoid(
            np.bincount(row_idx, values * weights[col_idx])
        )
        return np.bincount(col_idx, values * residuals[row_idx], width)

    return compute_gradient


def _distributed_gradient_fn(rows: DataFrame, width: int) -> GradientFn:
    """Like :func:`_local_gradient_fn`, but for a materialized table of any size."""
    if decoded_bytes(rows) <= LOCAL_FIT_BYTES:
        return _local_gradient_fn(rows.toArrow(), width)

    def sum_partition(
        weights: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        gradient = sum(
            (_local_gradient_fn(batch, width)(weights) for batch in batches),
            np.zeros(width),
        )
        yield pa.record_batch(
            {"place": np.flatnonzero(gradient), "slope": gradient[gradient != 0]}
        )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        partials = rows.mapInArrow(
            partial(sum_partition, weights), "place bigint, slope double"
        )
        indices, sums = partials.groupBy("place").sum("slope").toArrow().columns
        return np.bincount(indices.to_numpy(), sums.to_numpy(), width)

    return compute_gradient


def _fit_weights(gradient_fn: GradientFn, width: int) -> np.ndarray:
    """Fit L2-regularized logistic regression with Rprop, shrinking steps on gradient sign flips."""
    weights = np.zeros(width)
    steps = np.full(width, 0.1)
    prev_gradient = np.zeros(width)
    while True:
        gradient = gradient_fn(weights) - WEIGHT_PENALTY * weights
        if np.all((np.abs(gradient) < TOLERANCE) | (steps < TOLERANCE**2)):
            return weights
        flipped = gradient * prev_gradient < 0
        steps = np.minimum(
            steps * np.where(flipped, 0.5, np.where(prev_gradient != 0, 1.2, 1)), 1
        )
        prev_gradient = np.where(flipped, 0, gradient)
        weights += steps * np.sign(prev_gradient)
