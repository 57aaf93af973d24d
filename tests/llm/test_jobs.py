"""End-to-end tests for the corpus jobs and pipeline on the sample corpus."""

from collections import Counter
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from reelsync.llm import jobs
from reelsync.llm.__main__ import main
from reelsync.llm.corpus import read_corpus_table
from reelsync.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    extra_columns_preserved,
    read_sample_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def docs(sample):
    return {doc["doc_id"]: doc for doc in read_sample_rows(sample, "documents")}


@pytest.fixture(scope="module")
def leaking(sample, docs):
    items = [item["text"] for item in read_sample_rows(sample, "benchmark")]
    return {
        doc_id
        for doc_id, doc in docs.items()
        if any(item in doc["text"] for item in items)
    }


def test_language_id_accuracy_on_held_out_set(spark, sample, docs):
    rows = jobs.document_languages(spark, sample.path).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows)
    is_correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert np.mean(is_correct) > 0.98


def test_toxicity_f1_on_held_out_set(spark, sample):
    labels = {
        label["doc_id"]: label["toxic"] for label in read_sample_rows(sample, "labels")
    }
    rows = jobs.toxicity_scores(spark, sample.path).where("held_out").collect()
    confusion = Counter(
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.8
    )


def test_detects_all_license_notices(spark, sample, docs):
    notices = {
        "MIT": "under the MIT License",
        "Apache-2.0": "under the Apache License, Version 2.0",
    }
    rows = jobs.document_licenses(spark, sample.path).collect()
    for name, notice in notices.items():
        expected_ids = {doc_id for doc_id, doc in docs.items() if notice in doc["text"]}
        assert expected_ids and expected_ids == {
            row.doc_id for row in rows if name in row.licenses
        }


def test_flags_verbatim_leaks_with_few_extra_matches(spark, sample, leaking):
    rows = jobs.benchmark_leaks(spark, sample.path).collect()
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert leaking and leaking <= flagged_ids and len(flagged_ids) <= 1.1 * len(leaking)


def test_training_mix_matches_domain_weights(spark, sample):
    token_counts = dict(
        jobs.training_mix(spark, sample.path)
        .groupBy("domain")
        .sum("n_tokens")
        .collect()
    )
    shares = {
        domain: count / sum(token_counts.values())
        for domain, count in token_counts.items()
    }
    assert shares == pytest.approx(
        {"web": 0.5, "books": 0.3, "reference": 0.2}, abs=0.03
    )


def test_shards_preserve_all_texts_after_rerun(spark, sample, docs, work_dir):
    jobs.shuffled_shards(spark, sample.path, work_dir)
    texts = {doc_id: doc["text"].encode() for doc_id, doc in docs.items()}
    actual = [
        row[:3] for row in jobs.shuffled_shards(spark, sample.path, work_dir).collect()
    ]
    assert sorted(actual) == [
        (doc_id, len(text) + 8, crc32(text)) for doc_id, text in sorted(texts.items())
    ]


def test_returns_ten_neighbors_per_query_vector(spark, sample):
    vec_ids = [row["vec_id"] for row in read_sample_rows(sample, "embeddings")]
    query_ids = [vec_id for vec_id in vec_ids if vec_id % 100 == 0]
    actual = (
        jobs.nearest_embeddings(spark, sample.path).select("query_id", "rank").collect()
    )
    assert sorted(actual) == [
        (query_id, rank) for query_id in sorted(query_ids) for rank in range(1, 11)
    ]


def test_cli_writes_output(spark, sample, docs, work_dir):
    main(["benchmark_leaks", "--data", sample.path, "--output", work_dir])
    assert spark.read.parquet(work_dir).count() == len(docs)


def test_each_pipeline_stage_takes_effect(spark, sample, docs, leaking):
    df, stage_ids = read_corpus_table(spark, sample.path, "documents"), {}
    input_columns = df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == input_columns
        df = materialize(stage(spark, df, sample.path))
        stage_ids[name] = Counter(row.doc_id for row in df.select("doc_id").collect())

    assert (
        Counter(docs.keys())
        > stage_ids["toxicity"]
        > stage_ids["near_duplicates"]
        > stage_ids["decontamination"]
    )
    assert (
        len({docs[doc_id]["text"] for doc_id in stage_ids["near_duplicates"]})
        == stage_ids["near_duplicates"].total()
    )
    assert len(stage_ids["decontamination"]) > 0.65 * len(docs)
    assert not leaking & set(stage_ids["decontamination"])
    assert (
        set(stage_ids["mixing"]) < set(stage_ids["decontamination"])
        and stage_ids["sharding"] == stage_ids["mixing"]
    )
    assert df.columns == [*input_columns, "shard", "slot"]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, rows):
    tables = {
        "documents": with_conflicting_columns(documents(spark, rows)),
        "labels": spark.createDataFrame([(6, 0), (7, None)], "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([(1, None)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in result} == (
        {4, 5, 6, None, -8, 9, 10} if rows else set()
    )
    assert extra_columns_preserved(result, "shard", "slot")
