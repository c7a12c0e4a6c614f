import numpy as np
import pyarrow as pa
import pytest

from reeltally.llm.boosting import BoostingParams, fit_forest, sigmoid
from reeltally.llm.corpus import sample_labels
from reeltally.llm.quality import fit_quality_model
from reeltally.llm.text_statistics import text_statistics
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import collect_sorted_rows, table

LABELS_SCHEMA = "doc_id bigint, label int"


def make_spam_text(seed: int) -> str:
    """Generate synthetic spam: one repeated word, or uppercase text with exclamation marks."""
    return (
        f"w{seed} " * 80
        if seed % 2
        else generate_text(seed, 80).upper().replace(" ", "!! ")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 30 + i) if i % 3 else make_spam_text(i))
        for i in range(150)
    ]
    labels = [(i, int(i % 3 > 0)) for i in range(150)] + [
        (None, 0),
        (1, None),
        (2, 7),
        (4, 1),
    ]
    return fit_quality_model(
        documents(spark, rows), table(spark, LABELS_SCHEMA, labels)
    )


def test_forest_learns_interaction_and_matches_manual_tree_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)).astype(float)
    forest = fit_forest(features[:2000], labels[:2000], BoostingParams(feature_share=1))
    assert np.mean((forest.predict(features[2000:]) > 0.5) == labels[2000:]) > 0.97

    def get_leaf_value(tree, row, node=0):
        if node >= forest.features.shape[1]:
            return forest.leaves[tree, node - forest.features.shape[1]]
        goes_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return get_leaf_value(tree, row, 2 * node + 1 + goes_right)

    leaf_sums = [
        sum(get_leaf_value(tree, row) for tree in range(len(forest.leaves)))
        for row in features[:20]
    ]
    assert forest.predict(features[:20]) == pytest.approx(
        sigmoid(forest.bias + np.array(leaf_sums))
    )


def test_text_statistics_match_hand_computed_values():
    statistics = text_statistics(pa.array(["Go go go go.", None]))
    assert all(values[1] == 0 for values in statistics.values())
    expected = {
        "upper_case": 1 / 12,
        "stutters": 1 / 4,
        "repeated_words": 1 / 4,
        "word_bytes": 9 / 4,
    }
    assert {name: statistics[name][0] for name in expected} == pytest.approx(expected)


def test_rejects_unseen_spam_even_at_end_of_text(spark, model):
    rows = [
        (1, generate_text(901, 90)),
        (1, generate_text(901, 90)),
        (None, generate_text(902, 60)),
        (2, make_spam_text(903)),
    ]
    docs = documents(
        spark, [*rows, (3, generate_text(904, 100) + " " + make_spam_text(905) * 200)]
    )
    accepted = model.accepted(docs)
    assert accepted.columns == docs.columns
    assert collect_sorted_rows(accepted.select("doc_id")) == [(None,), (1,), (1,)]


def test_scores_all_edge_case_rows_and_treats_null_as_empty(spark, model):
    scores = collect_sorted_rows(
        documents(spark, make_edge_case_rows()).select("doc_id", model.score())
    )
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2]


def test_score_defaults_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, "text")])
    model = fit_quality_model(docs, table(spark, LABELS_SCHEMA, []))
    assert collect_sorted_rows(docs.select(model.score())) == [(0.5,)]


def test_sample_labels_limits_size_and_averages_conflicts(spark):
    labels = table(
        spark, LABELS_SCHEMA, [(i, label) for i in range(500) for label in (0, 1)]
    )
    sample = collect_sorted_rows(sample_labels(labels, 100))
    assert 25 <= len(sample) <= 100 and {label for _, label in sample} == {0.5}


def test_splits_respect_monotonic_constraints():
    features = np.linspace(0, 1, 200)[:, None]
    labels = (features[:, 0] > 0.5).astype(float)
    increasing, decreasing = (
        fit_forest(features, labels, directions=np.array([d])) for d in (1, -1)
    )
    assert increasing.predict(features).round().tolist() == labels.tolist()
    assert decreasing.predict(features) == pytest.approx(0.5)
