"""Trending links: scores that grow with each click and halve as time passes, kept while deliveries stream in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.sources.current_table import read_batches
from clickstar.streaming.ingest import delivery_stream, write_batch_once

SCORES = "linkkey long, score_date date, score double"
SEEN = "clickfactkey long, linkkey long, loaded_at timestamp"
# A score this many halvings below the least one reported is taken for 0.
FADED = 50


def apply_trending_batch(batch: DataFrame, batch_id: int, table: str, half_life_hours: float, min_score: float) -> None:
    """Fold one micro-batch of click deliveries into the links' scores.

    The state after a batch is one score per link, as of the end of the newest load
    date, which is still open. The next batch adds its new clicks, lets all scores fade
    from day to day, writes out the dates that have ended and leaves the new state;
    links whose score has faded drop out of it. Everything depends on earlier batches
    only and is committed once per batch id, so a replay changes nothing.

    The batch's new clicks are stored first and scored from there, so that neither the
    deliveries nor the keys of all earlier clicks are read again for each table written.
    """
    spark = batch.sparkSession
    seen, scores = os.path.join(table, "seen"), os.path.join(table, "scores")
    day = F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int")
    newest = batch.agg(F.max(F.date_from_unix_date(day))).first()[0]
    before = read_batches(spark, scores, SCORES, batch_id - 2, batch_id)
    still_open = before.agg(F.max("score_date")).first()[0]
    if newest is None and still_open is None:
        return
    newest = max(d for d in (newest, still_open) if d)
    first = batch.groupBy("clickfactkey").agg(F.min_by(F.struct("linkkey", "loaded_at"), "loaded_at").alias("first"))
    new = first.join(read_batches(spark, seen, SEEN, -1, batch_id), "clickfactkey", "left_anti")
    write_batch_once(new.select("clickfactkey", "first.*"), seen, batch_id)
    hours_left = (day + 1) * 24 - F.unix_micros("loaded_at") / 3.6e9
    clicks = read_batches(spark, seen, SEEN, batch_id - 1, batch_id + 1).where("linkkey IS NOT NULL").select(
        "linkkey", F.date_from_unix_date(day).alias("score_date"), F.pow(F.lit(0.5), hours_left / half_life_hours).alias("score"))
    daily = clicks.unionByName(before).groupBy("linkkey", "score_date").agg(F.sum("score").alias("score"))
    lasts = F.greatest(F.lit(0), F.ceil((F.log2(F.col("score") / min_score) + FADED) * half_life_hours / 24).cast("int"))
    until = F.least(F.date_add("score_date", lasts), F.lit(newest))
    faded = daily.select("linkkey", "score", F.col("score_date").alias("since"),
                         F.explode(F.sequence("score_date", until)).alias("score_date"))
    decay = F.pow(F.lit(0.5), F.datediff("score_date", "since") * 24 / half_life_hours)
    found = faded.groupBy("linkkey", "score_date").agg(F.sum(F.col("score") * decay).alias("score"))
    if still_open:  # dates before it have been written
        found = found.where(F.col("score_date") >= F.lit(still_open))
    is_open = F.col("score_date") == F.lit(newest)
    found = found.where(is_open | (F.col("score") >= min_score)).persist()
    write_batch_once(found.where(~is_open), os.path.join(table, "trending"), batch_id)
    write_batch_once(found.where(is_open), scores, batch_id)
    found.unpersist()


def stream_trending_links(spark: SparkSession, deliveries: str, table: str, checkpoint: str, half_life_hours: float = 24.0,
                          min_score: float = 1.0, files_per_batch: int = 1000) -> DataFrame:
    """Consume the click delivery files now in ``deliveries``; return ``(score_date, linkkey, score)`` of all ended dates.

    A link's score at the end of a UTC date is the sum over its clicks of 0.5 to the
    power of their age in half-lives; scores below ``min_score`` are not reported. A
    click counts once, from its first delivery. Deliveries must come in load order from
    batch to batch: one that comes after its date was written counts from the open date on.
    """
    def commit(batch: DataFrame, batch_id: int) -> None:
        apply_trending_batch(batch, batch_id, table, half_life_hours, min_score)

    stream = delivery_stream(spark, deliveries, "factlinkclicks", files_per_batch).select("clickfactkey", "linkkey", "loaded_at")
    stream.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()
    return read_batches(spark, os.path.join(table, "trending"), SCORES).select("score_date", "linkkey", "score")
