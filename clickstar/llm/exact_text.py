"""Exact deduplication of texts as a streaming job with keyed state that never expires.

Rows arrive as ``(doc_id, digest, place)``: the SHA-256 of the text, the row's
identifier and where its text lies. A streaming aggregation keeps one state row
per digest, held on disk by RocksDB and checkpointed to the shared folder: the
largest identifier seen, its place, and how many rows had the digest. The state
has no watermark, so a copy that arrives years later still meets its original,
and a restarted stream goes on where it stopped.

A digest only announces a copy. The full texts behind every digest hit are then
compared byte by byte, and should two different texts ever share a digest, they
are kept apart.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.session import scratch_path, write_shared

# State on disk; without preallocated files, as there are many small stores.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
ARRIVAL = "doc_id bigint, digest string, place string"
SEEN = "digest string, keep_id bigint, place string, group_size bigint, batch bigint"


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def arrivals(docs: DataFrame, digest=sha256) -> DataFrame:
    """``(doc_id, digest, place)`` of ``docs(doc_id, text)``; a NULL text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), digest(text).cast("string").alias("digest"),
                       F.input_file_name().alias("place"))


@contextmanager
def _state_on_disk(spark: SparkSession):
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def follow_arrivals(spark: SparkSession, feed: str, table: str, checkpoint: str, files_per_batch: int = 1000) -> None:
    """Take in every arrival file now in ``feed``; write the state rows that changed to ``table``, batch by batch.

    Call it again with the same ``checkpoint`` after more files have arrived, or
    after a stop: each file is counted once, and a repeated batch rewrites its
    own folder.
    """
    stream = spark.readStream.schema(ARRIVAL).option("maxFilesPerTrigger", files_per_batch).parquet(feed)
    seen = stream.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.max_by("place", "doc_id").alias("place"),
                                        F.count(F.lit(1)).alias("group_size"))

    def commit(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            os.path.join(table, f"part={batch_id}"))

    with _state_on_disk(spark):
        query = (seen.writeStream.outputMode("update").foreachBatch(commit)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()


def seen_digests(spark: SparkSession, table: str) -> DataFrame:
    """``(digest, keep_id, place, group_size)``: the newest state row of every digest."""
    newest = F.max_by(F.struct("keep_id", "place", "group_size"), "batch").alias("s")
    return spark.read.schema(SEEN).parquet(os.path.join(table, "part=*")).groupBy("digest").agg(newest).select(
        "digest", "s.*")


def exact_duplicates(spark: SparkSession, docs: DataFrame, digest=sha256) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, digest)`` for every row of ``docs(doc_id, text)``.

    Rows with the same bytes form a group; ``keep_id`` is its largest doc_id and
    ``kept`` marks that row. A NULL text equals an empty one. Rows repeated with
    the same doc_id are all marked as kept, as nothing tells them apart. A row
    without a doc_id counts in its group and has a NULL ``kept``. An empty table
    gives an empty result; other columns are ignored.
    """
    base = scratch_path(spark, "exact-text")
    feed, table = os.path.join(base, "arrivals"), os.path.join(base, "seen")
    arrivals(docs, digest).write.parquet(feed)
    follow_arrivals(spark, feed, table, os.path.join(base, "checkpoint"))
    rows = spark.read.schema(ARRIVAL).parquet(feed).select("doc_id", "digest")
    seen = seen_digests(spark, table).select("digest", "keep_id", "group_size")
    named = write_shared(rows.join(seen, "digest"), spark, "seen-rows")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("bytes"),
                        digest(text).cast("string").alias("digest"))
    # Hits are looked up by row, not by digest, and equal texts become one before they move: no group meets in one task.
    row = F.xxhash64("doc_id", "digest").alias("row")
    hits = named.where(F.col("group_size") > 1).select(row).distinct()
    compared = texts.select("*", row).join(hits, "row", "left_semi").groupBy("bytes").agg(
        F.max("digest").alias("digest"), F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    clashes = write_shared(compared.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
                           .select("digest"), spark, "digest-clashes")
    if clashes.isEmpty():
        found = named
    else:
        apart = texts.join(clashes, "digest", "left_semi").join(
            compared.join(clashes, "digest", "left_semi"), ["digest", "bytes"]).drop("bytes")
        found = named.join(clashes, "digest", "left_anti").unionByName(apart)
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "digest")
