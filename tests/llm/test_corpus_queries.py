"""The corpus queries and the pipeline as they are registered, over small tables that the tests write."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from ratewise.llm.language_id import document_languages, keep_identified
from ratewise.llm.token_shards import read_token_table


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """The sample documents with a Russian text among them."""
    folder = str(tmp_path_factory.mktemp("tables"))
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    russian = "Все люди рождаются свободными и равными в своем достоинстве и правах."
    more = spark.createDataFrame([(-1, russian, None, "new", len(russian))], docs.schema)
    docs.unionByName(more).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{source}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_a_text_with_letters_always_gets_a_learned_language(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    learned = {r["lang"] for r in docs.where("lang is not null").select("lang").distinct().collect()}
    found = {r["doc_id"]: r["lang_pred"] for r in document_languages(spark, tables).collect()}
    assert found[-1] in learned
    assert keep_identified(docs).where("doc_id = -1").count() == 0


def test_pipeline_keeps_clean_documents_and_ends_in_token_ids(spark, tables):
    docs, counts = spark.read.parquet(f"{tables}/documents.parquet"), []
    columns, folder = docs.columns, f"{tables}/steps"
    for number, (name, step) in enumerate(corpus_pipeline.STAGES):
        step(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns, name
            counts.append(docs.count())
    assert counts[0] >= counts[1] >= counts[2] > 100
    tokens = read_token_table(spark, f"{folder}/{len(counts)}")
    assert tokens.count() == counts[-1]
    assert corpus_pipeline.run(spark, tables).count() > 0
