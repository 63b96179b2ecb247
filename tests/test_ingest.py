"""Batch ingest, upsert and streaming jobs produce the one-shot current table, however fed."""

import os
from collections import Counter

from pyspark.sql import functions as F

from clickstar.operators.dedup import latest_per_key, upsert_latest
from clickstar.plans import ingest
from clickstar.star import Star
from clickstar.streaming import counts as stream_counts
from clickstar.streaming import ingest as stream_ingest
from tests.edge_star import edge_frames, edge_star


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_latest_delivery_wins(spark):
    current = Star.of(spark, edge_star(spark)).clicks
    by_key = {r.clickfactkey: r for r in current.collect()}
    assert len(by_key) == 7 and float(by_key[2].click_value) == 2.5


def test_ingest_round_trip_and_rerun(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    first = ingest.ingest_link_clicks(spark, folder, os.path.join(scratch, "a"))
    second = ingest.ingest_link_clicks(spark, folder, os.path.join(scratch, "b"))
    raw = Star.of(spark, folder).table("factlinkclicks")
    assert first.count() == raw.select("clickfactkey").distinct().count()
    assert _rows(first) == _rows(second) == _rows(latest_per_key(raw, "clickfactkey"))
    assert any(d.startswith("datekey=__HIVE_DEFAULT_PARTITION__") for d in os.listdir(os.path.join(scratch, "a", "snapshot=0")))
    # A star over the written table needs no further reduction and gives the same reports.
    shuffled = raw.orderBy(F.rand(7))
    assert _rows(ingest.current_rows(shuffled, "factlinkclicks")) == _rows(first)


def test_ingest_rejects_a_changed_schema(spark, data_dir):
    raw = Star.of(spark, os.path.join(data_dir, "sf0.001")).table("factlinkclicks")
    import pytest
    from clickstar.sources.conform import SchemaMismatch
    with pytest.raises(SchemaMismatch):
        ingest.current_rows(raw.withColumn("click_value", F.col("click_value").cast("string")), "factlinkclicks")
    with pytest.raises(SchemaMismatch):
        ingest.current_rows(raw.drop("utm_term"), "factlinkclicks")


def test_merge_equals_one_shot_and_is_idempotent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    raw = Star.of(spark, folder).table("factlinkclicks")
    merged = ingest.merge_click_deliveries(spark, folder)
    assert _rows(merged) == _rows(latest_per_key(raw, "clickfactkey"))
    batch = raw.where(F.col("loaded_at") >= F.lit(ingest.utc_instant(ingest.DEFAULT_CUTOFF)))
    assert _rows(upsert_latest(merged, batch, "clickfactkey")) == _rows(merged)


def _deliver(df, folder, parts):
    ordered = df.withColumn("_slice", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"])
                                                          .Window.orderBy("loaded_at", "clickfactkey")))
    for i in range(1, parts + 1):
        ordered.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(
            os.path.join(folder, f"slice-{i:02d}"))


def test_stream_ingest_survives_restart(spark, scratch):
    frames = edge_frames(spark)
    clicks = frames["factlinkclicks"]
    first, rest = os.path.join(scratch, "in1"), os.path.join(scratch, "in2")
    deliveries = os.path.join(scratch, "deliveries")
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    early = clicks.where(F.col("loaded_at") < F.lit("2024-01-20").cast("timestamp"))
    late = clicks.where(F.col("loaded_at") >= F.lit("2024-01-20").cast("timestamp"))
    early.coalesce(1).write.parquet(os.path.join(deliveries, "a"))
    got1 = stream_ingest.stream_click_ingest(spark, os.path.join(deliveries, "*"), table, ckpt)
    assert got1.count() == 1
    late.coalesce(1).write.parquet(os.path.join(deliveries, "b"))
    got = stream_ingest.stream_click_ingest(spark, os.path.join(deliveries, "*"), table, ckpt)
    assert _rows(got) == _rows(latest_per_key(clicks, "clickfactkey"))
    # A replayed batch id is skipped: the table does not change.
    stream_ingest.write_batch_once(clicks.limit(0), table, 0)
    assert _rows(stream_ingest.read_table(spark, table, "factlinkclicks")) == _rows(got)


def test_stream_daily_link_clicks_applies_corrections(spark, scratch):
    frames = edge_frames(spark)
    clicks = frames["factlinkclicks"]
    deliveries = os.path.join(scratch, "deliveries")
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    # Click 3 is later redelivered on another link and day, without the ATC flag.
    moved = clicks.where("clickfactkey = 3 AND loaded_at > '2024-01-20'").select(
        "clickfactkey", F.lit(20240109).alias("datekey"), F.lit(1).cast("bigint").alias("linkkey"),
        *[c for c in clicks.columns if c not in ("clickfactkey", "datekey", "linkkey", "is_atc_click", "loaded_at")],
        F.lit(False).alias("is_atc_click"), F.lit("2024-03-01 00:00:00").cast("timestamp").alias("loaded_at"))
    moved = moved.select(*clicks.columns)
    clicks.coalesce(1).write.parquet(os.path.join(deliveries, "a"))
    stream_counts.stream_daily_link_clicks(spark, os.path.join(deliveries, "*"), table, ckpt)
    moved.coalesce(1).write.parquet(os.path.join(deliveries, "b"))
    got = stream_counts.stream_daily_link_clicks(spark, os.path.join(deliveries, "*"), table, ckpt)
    final = latest_per_key(clicks.unionByName(moved), "clickfactkey")
    want = final.groupBy("linkkey", "datekey").agg(F.count(F.lit(1)).alias("clicks"),
                                                   F.count_if(F.col("is_atc_click").eqNullSafe(True)).alias("atc"))
    assert _rows(got) == _rows(want)


def test_stream_load_volume(spark, scratch):
    frames = edge_frames(spark)
    cdir, vdir = os.path.join(scratch, "c"), os.path.join(scratch, "v")
    frames["factlinkclicks"].coalesce(1).write.parquet(os.path.join(cdir, "a"))
    frames["factpagevisits"].coalesce(1).write.parquet(os.path.join(vdir, "a"))
    got = stream_counts.stream_load_volume_hourly(spark, os.path.join(cdir, "*"), os.path.join(vdir, "*"),
                                                  os.path.join(scratch, "t"), os.path.join(scratch, "k"))
    rows = {(r.fact_table, r.window_start.isoformat()): (r.deliveries, r.late_deliveries) for r in got.collect()}
    # Clicks on or after Jan 6 loaded Feb 1 are late; click 7 has no day and is not.
    assert rows[("factlinkclicks", "2024-02-01T00:00:00")] == (8, 7)
    assert rows[("factlinkclicks", "2024-01-15T00:00:00")] == (1, 1)
    assert rows[("factpagevisits", "2024-02-01T00:00:00")] == (4, 4)


def test_reports_over_ingested_tables_match_raw(spark, data_dir, scratch):
    from clickstar.plans import campaigns, links, pages
    from tests.oracle import rows

    folder = os.path.join(data_dir, "odd")
    raw = Star.of(spark, folder)
    clicks = ingest.ingest_link_clicks(spark, folder, os.path.join(scratch, "factlinkclicks.parquet"))
    visits = ingest.ingest_page_visits(spark, folder, os.path.join(scratch, "factpagevisits.parquet"))
    frames = {n: raw.table(n) for n in ("dimdate", "dimlink", "dimcampaign", "dimpage", "dimproduct", "dimretailer",
                                        "dimlocation", "dimdevice")}
    frames.update(factlinkclicks=clicks, factpagevisits=visits)
    current = Star.from_frames(spark, frames, current=True)
    w = dict(start_date="2024-02-01", end_date="2024-03-31")
    for fn, kw in ((links.links_performance, w), (campaigns.campaign_scorecard, w), (pages.pages_performance, {}),
                   (campaigns.campaign_utm_matrix, {})):
        # Means of doubles depend on summation order, so values are compared rounded.
        assert rows(fn(spark, current, **kw).collect()) == rows(fn(spark, raw, **kw).collect())
    plan = links.links_total_clicks(spark, current, link_type=None, **w)._jdf.queryExecution().optimizedPlan()
    assert "max_by" not in plan.toString()


def test_compacted_versions_give_the_same_counts(spark, scratch):
    frames = edge_frames(spark)
    clicks = frames["factlinkclicks"]
    deliveries = os.path.join(scratch, "deliveries")
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    early = clicks.where(F.col("loaded_at") < F.lit("2024-01-20").cast("timestamp"))
    late = clicks.where(F.col("loaded_at") >= F.lit("2024-01-20").cast("timestamp"))
    early.coalesce(1).write.parquet(os.path.join(deliveries, "a"))
    stream_counts.stream_daily_link_clicks(spark, os.path.join(deliveries, "*"), table, ckpt)
    base = stream_counts.compact_versions(spark, table, 0)
    assert os.path.isdir(base)
    late.coalesce(1).write.parquet(os.path.join(deliveries, "b"))
    got = stream_counts.stream_daily_link_clicks(spark, os.path.join(deliveries, "*"), table, ckpt)
    final = latest_per_key(clicks, "clickfactkey")
    want = final.groupBy("linkkey", "datekey").agg(F.count(F.lit(1)).alias("clicks"),
                                                   F.count_if(F.col("is_atc_click").eqNullSafe(True)).alias("atc"))
    assert _rows(got) == _rows(want)
