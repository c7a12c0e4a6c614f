import pandas as pd
import pytest

import corpus_pipeline
from reeltally.sources.scratch import materialize
from tests.llm.support import documents, make_edge_case_rows
from tests.support import collect_sorted_rows


def ids_after_each_stage(spark, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, data_dir), name)
        assert stage is corpus_pipeline.pack_sequences or result.dtypes == docs.dtypes
        docs = result
        yield [doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))]


def test_each_stage_drops_expected_documents(spark, data_root):
    sample_dir = f"{data_root}/sf0.01"
    labelled = pd.read_parquet(f"{sample_dir}/documents.parquet").merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    benchmark_items = pd.read_parquet(f"{sample_dir}/benchmark.parquet").text
    high_quality_texts = labelled[
        (labelled.quality == 1) & labelled.n_chars.between(1500, 3000)
    ].text.unique()
    a, b, c, d = [
        text
        for text in high_quality_texts
        if not any(item[:30] in text for item in benchmark_items)
    ][:4]
    rows = [
        (1, "Buy " * 300),
        (2, a),
        (3, a),
        (3, a),
        (4, b),
        (5, f"{b} The end."),
        (6, f"{c} {benchmark_items[0]}"),
        (7, d),
    ]
    assert list(ids_after_each_stage(spark, documents(spark, rows), sample_dir)) == [
        [2, 3, 3, 4, 5, 6, 7],
        [3, 4, 5, 6, 7],
        [3, 4, 6, 7],
        [3, 4, 7],
        [3, 4, 7],
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, data_root, name, stage):
    result = stage(
        spark, documents(spark, make_edge_case_rows()), f"{data_root}/sf0.001"
    )
    assert set(collect_sorted_rows(result.select("doc_id"))) <= {
        row[:1] for row in make_edge_case_rows()
    }


def test_empty_input_produces_no_rows(spark, data_root):
    assert not any(
        ids_after_each_stage(spark, documents(spark, []), f"{data_root}/sf0.001")
    )


def test_pipeline_packs_most_sample_documents(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert 140 < packed.select("doc_id").distinct().count() < 190
