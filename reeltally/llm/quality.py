"""Quality classifier using histogram gradient-boosted trees over full-text statistics.

The model is fitted on a bounded sample of labelled documents. It is only a few kilobytes of arrays,
so scoring takes one pass over the corpus with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from reeltally.llm.boosting import BoostingParams, Forest, fit_forest
from reeltally.llm.corpus import select_id_and_text, sample_labels
from reeltally.llm.text_statistics import directions, statistics_matrix
from reeltally.llm.words import lists, map_texts

MAX_TRAINING_ROWS = 100_000
QUALITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Scores depend only on the text, so identical texts score the same."""

    forest: Forest

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality, without truncating long texts.

        Null text is scored as empty text, whose features are all 0. No other column is read.
        """
        forest = self.forest

        def predict(texts: pa.Array) -> pa.Array:
            return pa.array(forest.predict(statistics_matrix(texts)))

        return map_texts(predict, "double", text)

    def accepted(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, including duplicates and null ids."""
        return docs.filter(self.score(docs["text"].cast("string")) >= threshold)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> QualityModel:
    """Fit the classifier on at most ``max_rows`` documents found in ``labels`` (doc_id, label).

    Null ids and labels are ignored, and duplicate rows count once. With no labelled documents,
    every text scores 0.5.
    """
    labelled = select_id_and_text(docs).join(sample_labels(labels, max_rows), "doc_id")
    features = map_texts(_compute_feature_arrays, "array<double>", "text").alias(
        "statistics"
    )
    examples = labelled.select("doc_id", "label", features).distinct()
    sample = (
        examples.orderBy(xxhash64("doc_id", "statistics")).limit(max_rows).toArrow()
    )
    signs = directions()
    feature_matrix = (
        sample["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(signs))
    )
    return QualityModel(
        fit_forest(feature_matrix, sample["label"].to_numpy(), params, signs)
    )


def _compute_feature_arrays(texts: pa.Array) -> pa.Array:
    feature_matrix = statistics_matrix(texts)
    return lists(
        feature_matrix.ravel(), np.full(len(feature_matrix), feature_matrix.shape[1])
    )
