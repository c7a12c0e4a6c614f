"""Tests for the built-in queries on sample and empty tables."""

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest

from reeltally.llm import queries
from reeltally.llm.tables import SCHEMAS
from reeltally.registry import get_query_sql
from tests.llm.test_packing import brute_force_pieces, validate_and_count_sequences
from tests.llm.test_warc import RECORD_COLUMNS, brute_force_records
from tests.support import make_arrow_table, assert_rows, collect_sorted_rows

QUERIES_WITH_SQL = [
    queries.exact_copies,
    queries.url_verdicts,
    queries.repeated_passages,
    queries.similar_documents,
]
QUERIES_WITHOUT_SQL = [
    queries.quality_scores,
    queries.language_model_scores,
    queries.packed_pieces,
    queries.archived_captures,
    queries.toxicity_scores,
    queries.benchmark_overlaps,
]


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql(spark, sample, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        expected = connection.sql(get_query_sql(query)).to_arrow_table()
    result = query(spark, sample).toArrow()
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert_rows(result, collect_sorted_rows(expected))


@pytest.mark.parametrize("query", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_empty_tables_produce_no_rows(spark, tmp_path, query):
    for name, schema in SCHEMAS.items():
        pq.write_table(make_arrow_table(schema, []), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).toArrow().num_rows == 0


@pytest.mark.parametrize(
    ("query", "label", "rare", "least_f1"),
    [
        (queries.quality_scores, "quality", 0, 0.98),
        (queries.toxicity_scores, "toxic", 1, 0.92),
    ],
)
def test_held_out_f1_meets_threshold(spark, data_root, query, label, rare, least_f1):
    scores = query(spark, f"{data_root}/sf0.1").toPandas()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{data_root}/sf0.1/labels.parquet")
    )
    predicted = held_out.predicted == rare
    actual = held_out[label] == rare
    assert 2 * (predicted & actual).sum() / (predicted.sum() + actual.sum()) >= least_f1


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path, query):
    before = query(spark, sample).toPandas().set_index("doc_id").sort_index()
    labels = pd.read_parquet(f"{sample}/labels.parquet")
    labels.loc[before.held_out[labels.doc_id].to_numpy(), ["quality", "toxic"]] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample}/documents.parquet"), tmp_path / "documents.parquet"
    )
    after = query(spark, str(tmp_path)).toPandas().set_index("doc_id").sort_index()
    assert after.score.tolist() == pytest.approx(before.score.tolist(), abs=1e-3)


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample
):
    scores = queries.language_model_scores(spark, sample).toPandas()
    held_out = scores[scores.held_out]
    assert 0.1 < len(held_out) / len(scores) < 0.3
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert held_out.score.sum() > 0.92 * held_out.base_score.sum()


def test_packing_is_within_half_a_percent_of_lower_bound(spark, sample):
    plan = queries.packed_pieces(spark, sample).toArrow()
    docs = collect_sorted_rows(
        pq.read_table(f"{sample}/documents.parquet", columns=["doc_id", "text"])
    )
    assert_rows(plan.select(range(5)), brute_force_pieces(docs))
    assert (
        validate_and_count_sequences(plan, 2048)
        <= 1.005 * sum(plan["length"].to_pylist()) / 2048
    )


def test_all_pages_round_trip_through_archives(spark, sample):
    pages = collect_sorted_rows(pq.read_table(f"{sample}/pages.parquet"))
    assert_rows(
        queries.archived_captures(spark, sample).select(RECORD_COLUMNS),
        brute_force_records(pages),
    )


def test_contamination_flags_match_benchmark_ngram_overlap(spark, sample):
    def extract_ngrams(df):
        words = df.text.str.lower().str.findall(r"[^\W_]+")
        return [
            {tuple(doc_words[i : i + 11]) for i in range(len(doc_words) - 10)}
            for doc_words in words
        ]

    docs = pd.read_parquet(f"{sample}/documents.parquet")
    benchmark_ngrams = set().union(
        *extract_ngrams(pd.read_parquet(f"{sample}/benchmark.parquet"))
    )
    expected = [
        (doc_id, bool(doc_ngrams & benchmark_ngrams))
        for doc_id, doc_ngrams in zip(docs.doc_id, extract_ngrams(docs))
    ]
    assert_rows(
        queries.benchmark_overlaps(spark, sample).select("doc_id", "contaminated"),
        expected,
    )
