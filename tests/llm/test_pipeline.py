"""Stages of the corpus pipeline on repeated rows, rows without doc_id and clashing column names."""

import os
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from clickstar.session import write_shared

SCHEMA = "doc_id bigint, text string, lang string, source string, copies int"


def test_exact_stage_keeps_one_row_of_each_text(spark):
    docs = spark.createDataFrame([(1, "a b", "x", "s", 7), (2, "a b", "x", "s", 7), (2, "a b", "x", "s", 7),
                                  (3, "c", None, None, None), (4, None, None, "s", 1), (5, "", None, "s", 1)], SCHEMA)
    got = corpus_pipeline.first_copies(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(r["doc_id"] for r in got.collect()) == [2, 3, 5]


def test_mix_stage_returns_whole_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x", "s", 7), (3, "c d e", None, "s", 9), (None, "f g", None, "s", 0)], SCHEMA)
    got = corpus_pipeline.mixed_sources(spark, docs, "")
    assert got.columns == docs.columns
    assert Counter(got.collect()) == Counter(docs.collect())


def test_all_stages_on_odd_rows(spark, data_dir, scratch):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    last = docs.agg({"doc_id": "max"}).first()[0]
    long = docs.where("lang IS NOT NULL").orderBy("doc_id").first()["text"]
    texts = [None, "", " \n", "12 34 !", "same words here", "same words here", (long + "\n") * 400]
    odd = spark.createDataFrame([(last + 1 + i, t, None, None if i % 2 else "odd", 0, i) for i, t in enumerate(texts)],
                                "doc_id bigint, text string, lang string, source string, n_chars bigint, copies int")
    docs.unionByName(odd, allowMissingColumns=True).write.parquet(os.path.join(scratch, "documents.parquet"))
    kept, left = spark.read.parquet(os.path.join(scratch, "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES:
        columns = kept.columns
        kept = write_shared(stage(spark, kept, scratch), spark, "stage")
        left.append({r[0] - last for r in kept.select("doc_id").where(f"doc_id > {last}").distinct().collect()})
        assert name == "packing" or kept.columns == columns
    assert left[0] == {5, 6, 7}  # texts without letters have no language
    assert left[1] == {6, 7}
    pieces = kept.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert pieces.where("used > 2048 OR used != end").count() == 0 and kept.count() > 0


def test_all_stages_without_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = write_shared(stage(spark, docs, ""), spark, "stage")
        assert docs.count() == 0
