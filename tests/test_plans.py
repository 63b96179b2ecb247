"""Plan shape and cross-report laws."""

import os

from pyspark.sql import functions as F

from clickstar.plans import audience, campaigns, exports, links, overview, pages, products
from clickstar.star import Star


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm_and_prune_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    for df in (links.links_performance(spark, folder), campaigns.campaign_page_ctr(spark, folder),
               overview.overview_click_trends_by_type(spark, folder), audience.audience_day_of_week(spark, folder),
               pages.pages_performance(spark, folder)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = _plan(links.links_total_clicks(spark, folder))
    assert "utm_term" not in plan and "utm_content" not in plan


def test_leaderboards_are_top_k(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    for df in (links.links_performance(spark, folder), products.products_performance(spark, folder, page=3),
               pages.pages_performance(spark, folder), products.retailers_performance(spark, folder)):
        df.collect()
        assert "TakeOrderedAndProject" in _plan(df)


def test_window_filters_reach_the_calendar_scan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    df = overview.overview_total_atc_clicks(spark, folder)
    df.collect()
    plan = _plan(df)
    assert "GreaterThanOrEqual(fulldate" in plan and "LessThanOrEqual(fulldate" in plan


def test_laws(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    w = dict(start_date="2024-02-01", end_date="2024-03-31")
    trend = overview.overview_click_trends(spark, folder, **w).agg(F.sum("value")).first()[0]
    windowed = links.links_total_clicks(spark, folder, link_type=None, **w).first()[0]
    assert trend == windowed
    assert links.links_click_trends(spark, folder, **w).collect() == overview.overview_click_trends(
        spark, folder, **w).collect()
    atc = overview.overview_total_atc_clicks(spark, folder, **w).first()[0]
    assert atc <= windowed
    assert overview.overview_total_clicks(spark, folder, **w).first()[0] >= windowed
    export = links.link_leaderboard_export(spark, folder, link_type="shoppable").collect()
    pages_ = []
    for p in range(1, 4):
        pages_ += links.links_performance(spark, folder, page=p, size=7).collect()
    assert [tuple(r)[1:] for r in export[:21]] == [tuple(r) for r in pages_]
    assert [r["rank"] for r in export] == list(range(1, len(export) + 1))
    rate = links.links_conversion_rate(spark, folder, link_type=None).first()[0]
    assert 0.0 <= rate <= 100.0
    daily = exports.daily_kpi_summary(spark, folder, **w).agg(F.sum("clicks"), F.sum("visits")).first()
    assert daily[0] == windowed
    assert daily[1] == overview.overview_total_page_visits(spark, folder, **w).first()[0]


def test_repartitioned_input_changes_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    star = Star.of(spark, folder)
    frames = {n: star.table(n) for n in ("dimdate", "dimlink", "dimcampaign", "dimpage", "dimproduct", "dimretailer",
                                          "dimlocation", "dimdevice")}
    frames["factlinkclicks"] = star.table("factlinkclicks").repartition(13, "linkkey")
    frames["factpagevisits"] = star.table("factpagevisits").repartition(5)
    other = Star.from_frames(spark, frames)
    for fn in (campaigns.campaign_scorecard, audience.audience_country, pages.page_conversion_funnel):
        assert sorted(map(tuple, fn(spark, star).collect())) == sorted(map(tuple, fn(spark, other).collect()))


def test_serving_star_prunes_day_partitions(spark, data_dir, scratch):
    from clickstar.plans import ingest

    folder = os.path.join(data_dir, "sf0.01")
    serving = ingest.build_current_star(spark, folder, os.path.join(scratch, "serving"))
    df = overview.overview_total_atc_clicks(spark, serving)
    assert df.first()[0] == overview.overview_total_atc_clicks(spark, folder).first()[0]
    plan = _plan(df)
    assert "dynamicpruningexpression(datekey" in plan and "max_by" not in plan
    assert links.links_performance(spark, serving).collect() == links.links_performance(spark, folder).collect()


def test_current_rows_are_not_sorted_before_they_are_shuffled(spark, data_dir):
    clicks = Star.of(spark, os.path.join(data_dir, "sf0.001")).clicks
    before_shuffle = _plan(clicks).split("Exchange hashpartitioning")
    assert len(before_shuffle) == 2 and "Sort" not in before_shuffle[1] and "Aggregate" not in before_shuffle[1]
