"""Every operator and pipeline step on empty tables and on rows with nulls, copies and extra columns."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lexicount.llm import fingerprints, huffman_tokens, languages, licenses, line_quality, mixing, packing, perplexity, secret_scan, simhash, toxicity

QUERIES = [
    languages.identify_documents,
    fingerprints.fingerprint_documents,
    perplexity.score_documents,
    line_quality.judge_documents,
    huffman_tokens.encode_documents,
    mixing.mix_documents,
    licenses.find_document_licenses,
    packing.pack_documents,
    simhash.group_documents,
    toxicity.score_documents,
    secret_scan.find_document_secrets,
]


@pytest.fixture(scope="module")
def empty(write_tables):
    return write_tables([])


@pytest.fixture(scope="module")
def repeated(write_tables):
    row = (1, "some words here and there", "en", "a", 25)
    return write_tables([row, row, (1, "other text", None, None, None), (None, None, None, None, None), (None, "no id", "en", "a", 5)])


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_empty_table(spark, empty, query):
    assert query(spark, empty).count() == 0


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_repeated_and_null_rows_keep_their_place(spark, repeated, query):
    assert query(spark, repeated).count() == 5


def test_steps_keep_columns(spark, root, empty, repeated):
    for folder in (root, empty, repeated):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        docs = docs.withColumn("fingerprint", F.lit(1)).withColumn("score", F.lit("x")).withColumn("size", F.lit(None).cast("int"))
        for _, step in corpus_pipeline.STAGES[:-1]:
            assert step(spark, docs, folder).columns == docs.columns
            step(spark, docs, folder).count()
    assert corpus_pipeline.run(spark, root).count() > 0
