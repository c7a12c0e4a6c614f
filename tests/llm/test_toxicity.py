"""Tests for toxicity scoring. All abusive sentences are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reeltally.llm import toxicity
from reeltally.llm.label_model import fit_label_model
from reeltally.llm.toxicity import fit_toxicity_model
from reeltally.llm.voters import Voters
from tests.llm.support import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_rows, table

LABELS_SCHEMA = "doc_id bigint, label int"


def get_scores(spark, model, *texts):
    scored = documents(spark, list(enumerate(texts))).select("doc_id", model.score())
    return [score for _, score in collect_sorted_rows(scored)]


def test_label_model_learns_accuracies_and_correlated_voters_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(100_000) < 0.2
    flag_rates = np.where(
        true_labels[:, None], [0.7, 0.6, 0.5, 0.6, 0.5], [0.01, 0.02, 0.02, 0.01, 0.05]
    )
    flags = rng.random(flag_rates.shape) < flag_rates
    flags = np.column_stack([flags, flags[:, 4] & (rng.random(len(true_labels)) < 0.9)])
    votes, counts = np.unique(flags @ (1 << np.arange(6)), return_counts=True)
    model = fit_label_model(votes, counts.astype(float), np.full(len(votes), np.nan), 6)
    assert model.accuracies() == pytest.approx(
        [true_labels[voter_flags].mean() for voter_flags in flags.T], abs=0.03
    )
    assert model.parents[4] == 5 or model.parents[5] == 4
    correlated, independent = model.posterior(np.array([0b110000, 0b010001]))
    assert correlated < 0.5 < independent


def test_voters_ignore_case_and_punctuation_but_respect_word_boundaries():
    voters = Voters()
    votes = voters.vote(
        pa.array(["IDIOT! Go to hell", "idiomatic scumble", None])
    ).to_pylist()
    assert [name for bit, name in enumerate(voters.names()) if votes[0] >> bit & 1] == [
        "stupidity",
        "wishing_harm",
    ]
    assert votes[1:] == [0, 0]


def test_learns_term_unknown_to_voters_without_labels(spark):
    def make_toxic_text(seed):
        return " ".join(
            random.Random(seed).sample(["idiot", "loser", "vile", "scum", "zorg"], 3)
        )

    rows = [
        (i, generate_text(i, 40) + ("" if i % 5 else " " + make_toxic_text(i)))
        for i in range(400)
    ]
    model = fit_toxicity_model(
        documents(spark, rows + make_edge_case_rows()), table(spark, LABELS_SCHEMA, [])
    )
    toxic_suffix, novel_term, clean, empty, null = get_scores(
        spark,
        model,
        generate_text(0, 250_000) + " Idiot, loser!",
        "zorg",
        generate_text(999, 40),
        "",
        None,
    )
    assert min(toxic_suffix, novel_term) > 0.5 > max(clean, empty) and empty == null
    assert len(
        collect_sorted_rows(
            documents(spark, make_edge_case_rows()).select(model.score())
        )
    ) == len(make_edge_case_rows())


def test_learns_stems_from_labels_without_near_duplicate_bias(spark):
    rows = [
        (i, generate_text(i, 40) + ("" if i % 5 else f" blarg{i}")) for i in range(400)
    ]
    duplicated_text = generate_text(500, 300) + " harmless blarg0"
    rows += [
        (5 * i, replace_words(duplicated_text, i, mark=f"v{i}x"))
        for i in range(100, 160)
    ]
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(i, int(i % 5 == 0)) for i, _ in rows] + [(None, 1), (1, None)],
    )
    model = fit_toxicity_model(documents(spark, rows), labels)
    inflected, harmless = get_scores(spark, model, "w1 blargish w2", "w1 harmless w2")
    assert inflected > 0.5 > harmless


def get_weights(model):
    return dict(zip(model.vocabulary.to_pylist(), model.weights))


def test_thousands_of_predictive_terms_all_get_positive_weights(spark):
    toxic_terms = [f"zorg{term_id}" for term_id in range(5000)]
    rows = [
        (
            i,
            (
                generate_text(i, 40)
                if i % 5
                else " ".join(random.Random(i).sample(toxic_terms, 2500))
            ),
        )
        for i in range(300)
    ]
    labels = table(spark, LABELS_SCHEMA, [(i, int(i % 5 == 0)) for i, _ in rows])
    weights = get_weights(fit_toxicity_model(documents(spark, rows), labels))
    assert all(weights.get(term, 0) > 0 for term in toxic_terms)


def test_rare_term_in_large_unlabelled_corpus_gets_positive_weight(spark):
    toxic_suffix_sql = (
        "if(id % 5 = 0, ' idiot loser scum', ''), if(id % 10000 = 0, ' zorg', '')"
    )
    docs = spark.range(200_000).selectExpr(
        "id AS doc_id", f"concat('w', id, {toxic_suffix_sql}) AS text"
    )
    assert (
        get_weights(fit_toxicity_model(docs, table(spark, LABELS_SCHEMA, []))).get(
            "zorg", 0
        )
        > 0
    )


def test_distributed_gradient_matches_local_gradient(spark, monkeypatch):
    rows = [([], 50, 1.5), ([0], 3, 2.0), ([0, 2], 7, 6.5), ([2], 1, 0.0)]
    rows = spark.createDataFrame(
        rows, "features array<bigint>, n bigint, positive double"
    )
    weights = np.array([0.5, 1.0, -2.0, 0.25])
    local_gradient = toxicity._distributed_gradient_fn(rows, 4)(weights)
    monkeypatch.setattr(toxicity, "LOCAL_FIT_BYTES", 0)
    assert toxicity._distributed_gradient_fn(rows, 4)(weights) == pytest.approx(
        local_gradient
    )
