"""Stored current tables: reruns, repeated merges, interrupted streams and feeds that drift apart."""

import os

from pyspark.sql import functions as F

from clickstar.operators.dedup import latest_per_key
from clickstar.plans import approx, campaigns, ingest, overview, pages, products
from clickstar.sources import current_table
from clickstar.star import Star
from clickstar.streaming import counts
from clickstar.streaming import ingest as stream_ingest
from tests.edge_star import edge_frames, edge_star

CLICKS = "factlinkclicks"


def rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def test_loads_and_merges_can_be_repeated(spark, scratch):
    star, path = edge_star(spark), os.path.join(scratch, f"{CLICKS}.parquet")
    want = rows(latest_per_key(star.table(CLICKS), "clickfactkey"))
    for _ in range(2):
        assert rows(ingest.ingest_link_clicks(spark, star, path)) == want
    for _ in range(2):
        current_table.add_deliveries(star.table(CLICKS), path)
        assert rows(current_table.read_table(spark, path, CLICKS)) == want
    assert rows(Star.from_parquet(spark, scratch, current=True).clicks) == want
    assert rows(ingest.merge_click_deliveries(spark, star, "2024-01-20 00:00:00")) == want


def test_whole_rows_are_picked_without_aggregating_columns(spark):
    clicks = edge_star(spark).table(CLICKS)
    got = ingest.current_rows(clicks.unionByName(clicks), CLICKS)
    assert "Aggregate" not in got._jdf.queryExecution().executedPlan().toString()
    assert rows(got) == rows(latest_per_key(clicks, "clickfactkey"))


def test_stream_goes_on_after_compaction(spark, scratch):
    clicks = edge_frames(spark)[CLICKS]
    feed, table, checkpoint = (os.path.join(scratch, x) for x in ("feed", "table", "checkpoint"))
    clicks.where("clickfactkey < 4").coalesce(1).write.parquet(os.path.join(feed, "a"))
    stream_ingest.stream_click_ingest(spark, os.path.join(feed, "*"), table, checkpoint)
    current_table.compact_table(spark, table, CLICKS)
    clicks.where("clickfactkey >= 3").coalesce(1).write.parquet(os.path.join(feed, "b"))
    got = stream_ingest.stream_click_ingest(spark, os.path.join(feed, "*"), table, checkpoint)
    assert rows(got) == rows(latest_per_key(clicks, "clickfactkey"))


def test_daily_counts_restart_after_a_stop_in_any_write(spark, scratch, monkeypatch):
    clicks = edge_frames(spark)[CLICKS]
    final = latest_per_key(clicks, "clickfactkey")
    want = rows(final.groupBy("linkkey", "datekey").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if(F.col("is_atc_click").eqNullSafe(True)).alias("atc_clicks")))
    write = counts.write_batch_once
    for stop in range(4):
        base = os.path.join(scratch, str(stop))
        feed, table, checkpoint = (os.path.join(base, x) for x in ("feed", "table", "checkpoint"))
        clicks.where("loaded_at < '2024-01-20'").coalesce(1).write.parquet(os.path.join(feed, "a"))
        clicks.where("loaded_at >= '2024-01-20'").coalesce(1).write.parquet(os.path.join(feed, "b"))
        calls = []

        def stops(df, folder, batch_id):
            calls.append(folder)
            if len(calls) == stop + 1:  # leave a part without its success marker, as a lost driver would
                df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
                    os.path.join(folder, f"batch={batch_id}"))
                raise RuntimeError("stopped")
            write(df, folder, batch_id)

        monkeypatch.setattr(counts, "write_batch_once", stops)
        try:
            counts.stream_daily_link_clicks(spark, os.path.join(feed, "*"), table, checkpoint)
            raise AssertionError("the stream did not stop")
        except AssertionError:
            raise
        except Exception:
            monkeypatch.setattr(counts, "write_batch_once", write)
        assert rows(counts.stream_daily_link_clicks(spark, os.path.join(feed, "*"), table, checkpoint)) == want


def test_hourly_volume_counts_feeds_that_drift_apart(spark, scratch):
    frames = edge_frames(spark)
    clicks, visits = frames[CLICKS], frames["factpagevisits"]
    feeds = [os.path.join(scratch, x) for x in ("clicks", "visits")]
    run = lambda: counts.stream_load_volume_hourly(spark, *[os.path.join(f, "*") for f in feeds], os.path.join(scratch, "t"),
                                                   os.path.join(scratch, "k"))
    visits.coalesce(1).write.parquet(os.path.join(feeds[1], "a"))
    for days in (0, 30, 3):  # clicks jump a month ahead and back
        clicks.withColumn("loaded_at", F.col("loaded_at") + F.make_dt_interval(F.lit(days))).coalesce(1).write.parquet(
            os.path.join(feeds[0], f"d{days}"))
        got = run()
    total = {r["fact_table"]: r["n"] for r in got.groupBy("fact_table").agg(F.sum("deliveries").alias("n")).collect()}
    assert total == {CLICKS: 3 * clicks.count(), "factpagevisits": visits.count()}


def test_empty_terms_count_as_a_value(spark):
    frames = edge_frames(spark)
    star = Star.from_frames(spark, frames | {CLICKS: frames[CLICKS].withColumn(
        "utm_term", F.when(F.col("clickfactkey") % 2 == 0, "").otherwise("a"))})
    exact = star.clicks.join(star.dimcampaign, "campaignkey").groupBy("campaign_natural_key").agg(
        F.countDistinct("utm_term").alias("distinct_terms"))
    assert rows(approx.approx_distinct_utm_terms(spark, star)) == rows(exact)


def test_page_documents_hold_their_leaderboard_page(spark):
    star, window = edge_star(spark), dict(start_date="2024-01-06", end_date="2024-01-10")
    boards = [(pages.pages_performance_envelope, pages.pages_performance, "pagekey", "dimpage"),
              (products.products_performance_envelope, products.products_performance, "productkey", "dimproduct"),
              (products.retailers_performance_envelope, products.retailers_performance, "retailerkey", "dimretailer"),
              (products.retailer_product_performance_envelope, products.retailer_product_performance, "productkey", None),
              (campaigns.campaign_link_performance_envelope, campaigns.campaign_link_performance, "linkkey", None)]
    for document, board, key, dimension in boards:
        for dates in ({}, window):
            everything = board(spark, star, size=100, **dates).count()
            idle_too = dimension == "dimpage" or (dimension and not dates)
            total = star.table(dimension).count() if idle_too else everything
            for page in (1, 2, 50):
                found = document(spark, star, page=page, size=2, **dates).collect()
                want = [tuple(r) for r in board(spark, star, page=page, size=2, **dates).drop(key).collect()]
                assert len(found) == 1 and [tuple(x) for x in found[0]["items"]] == want
                assert tuple(found[0])[0::2] == (total, page, -(-total // 2)) and found[0]["size"] == 2


def test_series_document_flattens_to_the_nested_trend(spark):
    star, window = edge_star(spark), ("2024-01-06", "2024-01-10")
    series = overview.overview_click_trends_series_document(spark, star, *window).first()["series"]
    flat = [(i, s["name"], j, p["date"], p["value"]) for i, s in enumerate(series, 1) for j, p in enumerate(s["data"], 1)]
    assert flat == [tuple(r) for r in overview.overview_click_trends_nested(spark, star, *window).collect()]
    assert overview.overview_click_trends_series_document(spark, star, *window[::-1]).first()["series"] == []
