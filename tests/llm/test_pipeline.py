"""The corpus pipeline, stage by stage, on a small table."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_every_stage_keeps_columns_and_documents_of_the_one_before(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lines_removed", F.lit(7))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count() and kept.join(docs, "doc_id", "left_anti").isEmpty(), name
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
