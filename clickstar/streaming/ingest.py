"""Structured Streaming ingestion of delivery feeds.

Deliveries are read as a file stream (in arrival order, a bounded number of
files per micro-batch). Each micro-batch is reduced to its latest delivery per
fact key and committed to a merge-on-read table: one folder per batch id,
written once. On restart Spark replays the batch that was not yet marked done
in the checkpoint with the same batch id; a batch whose folder is already
complete is skipped, so no delivery is lost or applied twice. Reading the table
keeps the latest row per key across all batches, which is the upsert.
:func:`compact_table` folds the batches into a snapshot of the same table when they
pile up; the stream goes on after it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickstar.operators.dedup import latest_rows
from clickstar.schema import FACT_KEY, LOAD_TIME, SCHEMAS
from clickstar.sources.current_table import BATCH, committed, compact_table, read_table

def delivery_stream(spark: SparkSession, folder: str, fact: str, files_per_batch: int = 1) -> DataFrame:
    """A streaming DataFrame of a fact's delivery files in ``folder``, oldest files first."""
    return (spark.readStream.schema(SCHEMAS[fact]).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False).parquet(folder))


def write_batch_once(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``table/batch=<id>`` unless that batch is already complete.

    A folder left incomplete by a failed attempt of the same batch was made by
    this writer, so it is replaced.
    """
    folder = os.path.join(table, f"{BATCH}{batch_id}")
    if committed(df.sparkSession, folder):
        return
    df.write.mode("overwrite").parquet(folder)


def start_current_table(stream: DataFrame, fact: str, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the current table of ``fact`` at ``table`` up to date from a delivery stream."""
    key = FACT_KEY[fact]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(latest_rows(batch, key, LOAD_TIME), table, batch_id)

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_click_ingest(spark: SparkSession, deliveries: str, table: str, checkpoint: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Consume every click delivery file now in ``deliveries`` into the current click table.

    Resumes from ``checkpoint`` if a previous run stopped; returns the table's current rows.
    """
    fact = "factlinkclicks"
    query = start_current_table(delivery_stream(spark, deliveries, fact, files_per_batch), fact, table, checkpoint)
    query.awaitTermination()
    return read_table(spark, table, fact)
