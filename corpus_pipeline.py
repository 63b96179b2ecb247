"""From raw documents to packed training sequences, in five stages.

Each stage works on all documents the one before it kept. Its result is written
as Parquet and read again, so a lost executor costs at most the current stage.

Documents are told apart by doc_id. A row repeated with the same doc_id and text
is a copy like any other. Rows without a doc_id cannot be named by a stage that
drops documents, so they stay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm import exact_text, language, mixing, near_text, packing
from clickstar.llm.queries import language_model
from clickstar.session import write_shared


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: no text, or no letters in it."""
    found = language.label_languages(spark, docs, language_model(spark, docs))
    rejected = found.where(F.col("lang") == language.UNDETERMINED).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with identical text."""
    found = write_shared(exact_text.exact_duplicates(spark, docs).select("doc_id", "kept"), spark, "exact-copies")
    kept = docs.join(found.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    repeated = write_shared(found.where("kept").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                            .select("doc_id"), spark, "repeated-rows")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    found = near_text.near_duplicates(spark, docs, shingle_words=3, max_bits=2)
    dropped = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    taken = mixing.mix_sources(spark, docs).groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies"))
    rows = docs.select(F.col("doc_id").alias("id"), F.struct(*docs.columns).alias("row"))
    return (rows.join(taken.where("copies > 0"), F.col("id").eqNullSafe(F.col("taken_id")))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the mix and pack it into sequences of 2,048 tokens."""
    return packing.pack(spark, packing.token_pieces(docs), packing.balanced_capacity(tokens=2048))


STAGES = [("language", known_language), ("exact copies", first_copies), ("near copies", distinct_texts),
          ("source mix", mixed_sources), ("packing", packed)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the packed pieces."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in STAGES:
        docs = write_shared(stage(spark, docs, folder), spark, name.replace(" ", "-"))
    return docs
