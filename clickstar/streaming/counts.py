"""Streaming counts over delivery feeds: per-link daily clicks and hourly load volume."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.measures import date_of_key
from clickstar.operators.dedup import latest_per_key
from clickstar.sources.current_table import BATCH, committed, part_numbers, read_batches
from clickstar.streaming.ingest import delivery_stream, write_batch_once

DELTA_SCHEMA = "linkkey long, datekey int, clicks long, atc_clicks long"
VERSION_SCHEMA = "clickfactkey long, linkkey long, datekey int, is_atc_click boolean, loaded_at timestamp"
# What a version replaces, stored next to it.
REPLACED_SCHEMA = "_prev_at timestamp, _prev_link long, _prev_day int, _prev_atc long"
VERSION_COLUMNS = ["clickfactkey", "linkkey", "datekey", "is_atc_click", "loaded_at"]


BASE_PREFIX = "base-upto-"


def _bases(spark: SparkSession, versions: str) -> list[int]:
    """Batch ids up to which complete compacted bases of the versions log exist."""
    folder, name = os.path.split(versions.rstrip("/"))
    return part_numbers(spark, folder, f"{name}-{BASE_PREFIX}")


def _base_path(versions: str, upto: int) -> str:
    return versions.rstrip("/") + f"-{BASE_PREFIX}{upto}"


def _versions_before(spark: SparkSession, versions: str, batch_id: int) -> DataFrame:
    """Every applied version from batches before ``batch_id``: the newest usable base plus later complete batches."""
    upto = max([b for b in _bases(spark, versions) if b < batch_id], default=-1)
    later = read_batches(spark, versions, VERSION_SCHEMA, upto, batch_id)
    if upto < 0:
        return later
    return spark.read.schema(VERSION_SCHEMA).parquet(_base_path(versions, upto)).unionByName(later)


def _applied_before(spark: SparkSession, versions: str, batch_id: int, keys: DataFrame) -> DataFrame:
    """The latest applied version of each of ``keys`` from batches before ``batch_id``.

    The versions are scanned once, filtered by a semi-join on the batch's keys
    (a broadcast when the batch is small), and only the matches are reduced,
    so the log itself is never shuffled.
    """
    seen = _versions_before(spark, versions, batch_id)
    return latest_per_key(seen.join(keys, "clickfactkey", "left_semi"), "clickfactkey", joined=True)


def compact_versions(spark: SparkSession, table: str, upto: int) -> str:
    """Write the latest applied version per click over batches up to ``upto`` as a base snapshot.

    Later lookups read the newest base below their batch plus the batches after
    it, so the per-batch scan stays proportional to the clicks, not to the
    number of batches. Bases are written once into new folders; older batch
    folders are left in place.
    """
    versions = os.path.join(table, "versions")
    seen = _versions_before(spark, versions, upto + 1)
    path = _base_path(versions, upto)
    if not committed(spark, path):
        latest_per_key(seen, "clickfactkey").write.mode("overwrite").parquet(path)
    return path


def apply_click_batch(batch: DataFrame, batch_id: int, versions: str, deltas: str) -> None:
    """Fold one micro-batch of click deliveries into the per-(link, day) count changes.

    Each click's newest delivery in the batch is compared with the version
    already applied for it: a newer delivery retracts the old (link, day, ATC)
    contribution and adds its own; an older or equal one changes nothing. The
    applied versions, with what they replace, are committed once per batch id, and
    the changes are summed from them. Both depend only on earlier batches, so a
    replay writes the same rows.
    """
    spark = batch.sparkSession
    latest = latest_per_key(batch.select(*VERSION_COLUMNS), "clickfactkey")
    prev = _applied_before(spark, versions, batch_id, latest.select("clickfactkey"))
    atc = F.col("is_atc_click").eqNullSafe(True).cast("bigint")
    p = prev.select("clickfactkey", F.col("loaded_at").alias("_prev_at"), F.col("linkkey").alias("_prev_link"),
                    F.col("datekey").alias("_prev_day"), atc.alias("_prev_atc"))
    write_batch_once(latest.join(p, "clickfactkey", "left").where(
        F.col("_prev_at").isNull() | (F.col("loaded_at") > F.col("_prev_at"))), versions, batch_id)
    newer = spark.read.schema(f"{VERSION_SCHEMA}, {REPLACED_SCHEMA}").parquet(os.path.join(versions, f"{BATCH}{batch_id}"))
    retract = newer.where(F.col("_prev_at").isNotNull()).select(
        F.col("_prev_link").alias("linkkey"), F.col("_prev_day").alias("datekey"),
        F.lit(-1).cast("bigint").alias("clicks"), (-F.col("_prev_atc")).alias("atc_clicks"))
    add = newer.select("linkkey", "datekey", F.lit(1).cast("bigint").alias("clicks"), atc.alias("atc_clicks"))
    summed = add.unionByName(retract).groupBy("linkkey", "datekey").agg(F.sum("clicks").alias("clicks"),
                                                       F.sum("atc_clicks").alias("atc_clicks"))
    write_batch_once(summed, deltas, batch_id)


def start_daily_link_clicks(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keep per-(link, day) click and ATC counts current from a click delivery stream.

    Progress lives in the streaming checkpoint; the per-click applied versions
    (the operator's state) and the count changes live under ``table``.
    :func:`read_daily_link_clicks` folds the committed changes into counts.
    """
    versions, deltas = os.path.join(table, "versions"), os.path.join(table, "changes")

    def commit(batch: DataFrame, batch_id: int) -> None:
        apply_click_batch(batch, batch_id, versions, deltas)

    writer = stream.select(*VERSION_COLUMNS).writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_link_clicks(spark: SparkSession, table: str) -> DataFrame:
    """Current per-(link, day) counts: the committed changes summed, groups with clicks kept."""
    changes = os.path.join(table, "changes")
    return (read_batches(spark, changes, DELTA_SCHEMA)
            .groupBy("linkkey", "datekey").agg(F.sum("clicks").cast("bigint").alias("clicks"),
                                               F.sum("atc_clicks").cast("bigint").alias("atc_clicks"))
            .where(F.col("clicks") > 0))


def stream_daily_link_clicks(spark: SparkSession, deliveries: str, table: str, checkpoint: str,
                             files_per_batch: int = 1) -> DataFrame:
    """Consume the click delivery files now in ``deliveries``; return the current per-link daily counts."""
    q = start_daily_link_clicks(delivery_stream(spark, deliveries, "factlinkclicks", files_per_batch), table,
                                checkpoint)
    q.awaitTermination()
    return read_daily_link_clicks(spark, table)


HOURLY_SCHEMA = "fact_table string, window_start timestamp, deliveries long, late_deliveries long"


def _hourly(stream: DataFrame, fact: str) -> DataFrame:
    load_day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / F.lit(86400)).cast("int"))
    late = F.coalesce(F.datediff(load_day, date_of_key("datekey")) > 1, F.lit(False))
    return stream.select(F.lit(fact).alias("fact_table"), "loaded_at", late.alias("late"))


def start_load_volume_hourly(clicks: DataFrame, visits: DataFrame, table: str, checkpoint: str,
                             available_now: bool = True):
    """Count deliveries (and late ones) per fact feed and UTC hour of load time.

    Each micro-batch's own counts are committed once per batch id, and
    :func:`read_load_volume_hourly` sums them. No state is kept and no delivery
    is too late, however far one feed runs ahead of the other.
    """
    both = _hourly(clicks, "factlinkclicks").unionByName(_hourly(visits, "factpagevisits"))

    def commit(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("fact_table", F.window("loaded_at", "1 hour").start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("deliveries"), F.count_if("late").alias("late_deliveries"))
        write_batch_once(counts, table, batch_id)

    writer = both.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_load_volume_hourly(spark: SparkSession, table: str) -> DataFrame:
    """Deliveries per (fact feed, hour), summed over the committed batches."""
    return (read_batches(spark, table, HOURLY_SCHEMA).groupBy("fact_table", "window_start")
            .agg(F.sum("deliveries").alias("deliveries"), F.sum("late_deliveries").alias("late_deliveries"))
            .orderBy("fact_table", "window_start"))


def stream_load_volume_hourly(spark: SparkSession, click_deliveries: str, visit_deliveries: str, table: str,
                              checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Consume both feeds' delivery files now present; return deliveries per feed and load hour."""
    q = start_load_volume_hourly(delivery_stream(spark, click_deliveries, "factlinkclicks", files_per_batch),
                                 delivery_stream(spark, visit_deliveries, "factpagevisits", files_per_batch),
                                 table, checkpoint)
    q.awaitTermination()
    return read_load_volume_hourly(spark, table)
