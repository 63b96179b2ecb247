"""The operators applied to whole tables: functions of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm import (alignment, archives, embeddings, exact_text, language, licenses, mixing, near_text, packing,
                           subwords, target_draw, urls)
from clickstar.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose 3-word SimHash fingerprints differ in two bits or less, grouped over such links."""
    found = near_text.near_duplicates(spark, _table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families found in each document."""
    return licenses.license_scan(spark, _table(spark, folder, "documents"))


def held_out_of_training() -> F.Column:
    """A quarter of the documents, picked by identifier, that no language model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def language_model(spark: SparkSession, docs: DataFrame) -> language.Model:
    texts, labels = language.labelled_sample(docs.where(~held_out_of_training()).select("doc_id", "text", "lang"))
    return language.fit(texts, labels)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by a model that has not seen the held-out quarter."""
    docs = _table(spark, folder, "documents")
    found = language.label_languages(spark, docs, language_model(spark, docs))
    return found.select("doc_id", held_out_of_training().alias("held_out"), F.col("lang").alias("lang_pred"), "score",
                        "segments")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked at a cosine of 0.95 or more."""
    return embeddings.near_vectors(spark, _table(spark, folder, "embeddings"), threshold=0.95)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read those back and describe each page's record."""
    path = scratch_path(spark, "archives")
    archives.write_archives(spark, _table(spark, folder, "pages"), path)
    return archives.archived_pages(spark, path, whole=True)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    return mixing.mix_sources(spark, _table(spark, folder, "documents"), weights=(5, 2, 1), most=3.0)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as token pieces packed into sequences of 2,048 tokens."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), tokens=2048)
    return packing.pack(spark, pieces, packing.balanced_capacity(tokens=2048))


def exact_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical text; the largest doc_id of each stays."""
    return exact_text.exact_duplicates(spark, _table(spark, folder, "documents")).withColumnRenamed("digest",
                                                                                                   "text_sha256")


URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that fits each page's address and whether it lets the page in."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(spark, _table(spark, folder, "pages"), rules)


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids under the piece model, and of the text that they decode to."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    coded = subwords.encode_texts(docs, decoded=True)
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents by likeness to the benchmark texts."""
    return target_draw.draw_like(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of the byte-level and the piece tokenizer match in each document."""
    found = alignment.align_texts(_table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.count_links(spark, found.withColumn("groups_sha256", digest).drop("groups"))
