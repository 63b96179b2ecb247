"""Hand-checked values of every report family on the edge star."""

import pytest

from clickstar.plans import audience, campaigns, links, overview, pages, products
from tests.edge_star import edge_star

W = dict(start_date="2024-01-06", end_date="2024-01-10")


@pytest.fixture(scope="module")
def star(spark):
    return edge_star(spark)


def value(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]["value"]


def pairs(df):
    return [tuple(r) for r in df.collect()]


def test_counts_and_windows(spark, star):
    assert value(links.links_total_clicks(spark, star, link_type=None)) == 7
    assert value(links.links_total_clicks(spark, star, link_type=None, start_date="2024-01-07")) == 7
    assert value(links.links_total_clicks(spark, star, link_type=None, **W)) == 5
    assert value(overview.overview_total_clicks(spark, star, **W)) == 6
    assert value(overview.overview_total_clicks(spark, star, start_date="2024-01-10", end_date="2024-01-06")) == 0
    assert value(links.links_total_clicks(spark, star, link_type="")) == 7


def test_overview_kpis(spark, star):
    assert value(overview.overview_total_atc_clicks(spark, star, **W)) == 2
    assert value(overview.overview_total_page_visits(spark, star, **W)) == 3
    assert value(overview.overview_page_ctr(spark, star, **W)) == pytest.approx(500.0 / 3)
    assert value(overview.overview_total_link_value(spark, star, **W)) == pytest.approx(17.75)


def test_required_window(spark, star):
    for fn in (overview.overview_total_clicks, overview.overview_click_trends, links.links_click_trends,
               overview.overview_page_ctr):
        with pytest.raises(ValueError):
            fn(spark, star, start_date=None)


def test_trends(spark, star):
    import datetime as dt
    d = dt.date
    assert pairs(overview.overview_click_trends(spark, star, **W)) == [
        ("Overall", d(2024, 1, 6), 2), ("Overall", d(2024, 1, 7), 2), ("Overall", d(2024, 1, 9), 1)]
    assert pairs(overview.overview_click_trends_by_type(spark, star, **W)) == [
        ("qr", d(2024, 1, 7), 2), ("shoppable", d(2024, 1, 6), 2), (None, d(2024, 1, 9), 1)]
    assert pairs(links.links_click_trends(spark, star, breakdown_by_link_type=True, **W)) == pairs(
        overview.overview_click_trends_by_type(spark, star, **W))
    nested = pairs(overview.overview_click_trends_nested(spark, star, **W))
    assert nested == [(1, "qr", 1, d(2024, 1, 7), 2), (2, "shoppable", 1, d(2024, 1, 6), 2),
                      (3, None, 1, d(2024, 1, 9), 1)]


def test_breakdowns(spark, star):
    assert pairs(overview.overview_link_type_performance(spark, star)) == [("qr", 3), ("shoppable", 3), (None, 1)]
    assert pairs(overview.overview_geo_hotspots(spark, star)) == [("India", 3), ("Pakistan", 1)]
    assert pairs(audience.audience_country(spark, star)) == [("India", 3), ("", 1), ("Pakistan", 1)]
    assert pairs(audience.audience_state(spark, star)) == [("Punjab", 4), ("", 1)]
    assert pairs(audience.audience_state(spark, star, country_name="India")) == [("Punjab", 3)]
    assert pairs(audience.audience_device(spark, star)) == [("mobile", 3), ("desktop", 2)]
    assert pairs(audience.audience_browser(spark, star)) == [("Safari", 3), ("Chrome", 2), ("", 1)]
    assert pairs(audience.audience_time_of_day(spark, star)) == [("00:00", 2), ("09:00", 2), ("23:00", 1)]
    assert pairs(audience.audience_day_of_week(spark, star)) == [("Sunday", 2), ("Tuesday", 1), ("Saturday", 2)]
    assert pairs(audience.audience_day_of_week_nested(spark, star)) == [
        (1, "Sunday", 2), (2, "Tuesday", 1), (3, "Saturday", 2)]
    with pytest.raises(ValueError):
        overview.overview_geo_hotspots(spark, star, geo_level="city")


def test_campaign(spark, star):
    assert value(campaigns.campaign_total_clicks(spark, star, "C1")) == 5
    assert value(campaigns.campaign_total_atc_clicks(spark, star, "C1")) == 3
    assert value(campaigns.campaign_total_page_visits(spark, star, "C1")) == 3
    assert value(campaigns.campaign_total_link_value(spark, star, "C1")) == pytest.approx(18.75)
    assert value(campaigns.campaign_page_ctr(spark, star, "C1")) == pytest.approx(200.0)
    assert value(campaigns.campaign_page_ctr(spark, star, "C1", **W)) == pytest.approx(200.0)
    import datetime as dt
    assert pairs(campaigns.campaign_click_trends(spark, star, "C1", start_date="2024-01-07")) == [
        (dt.date(2024, 1, 7), 1), (dt.date(2024, 1, 9), 1)]
    rows = pairs(campaigns.campaign_link_performance(spark, star, "C1"))
    assert [(r[1], r[4], r[5], r[6]) for r in rows] == [("Alpha", 3, 2, 13.5), ("Beta", 1, 1, 5.25),
                                                        ("Gamma", 1, 0, 0.0)]
    assert pairs(campaigns.campaign_utm_performance(spark, star, "C1", "source")) == [("email", 2), ("search", 2)]
    assert value(campaigns.campaign_total_clicks(spark, star, "nope")) == 0
    assert value(campaigns.campaign_page_ctr(spark, star, "nope")) == 0.0
    assert campaigns.campaign_click_trends(spark, star, "nope").count() == 0
    with pytest.raises(ValueError):
        campaigns.campaign_utm_performance(spark, star, "C1", "keyword")


def test_campaign_tables_agree_with_single_reports(spark, star):
    card = {r["campaign_natural_key"]: r for r in campaigns.campaign_scorecard(spark, star).collect()}
    assert set(card) == {"C1", "C2"}
    c1 = card["C1"]
    assert (c1.total_clicks, c1.atc_clicks, c1.page_visits) == (5, 3, 3)
    assert c1.page_ctr == pytest.approx(200.0) and c1.total_link_value == pytest.approx(18.75)
    assert (card["C2"].total_clicks, card["C2"].page_visits) == (1, 1)
    daily = [(r[1], r[2]) for r in campaigns.campaign_daily_clicks(spark, star).collect() if r[0] == "C1"]
    assert daily == pairs(campaigns.campaign_click_trends(spark, star, "C1"))
    matrix = campaigns.campaign_utm_matrix(spark, star).where("campaign_natural_key = 'C1' AND tag = 'source'")
    assert sorted((r.tag_value, r.value) for r in matrix.collect()) == [("email", 2), ("search", 2)]


def test_links(spark, star):
    assert value(links.links_conversion_rate(spark, star, link_type="qr", **W)) == pytest.approx(50.0)
    rows = pairs(links.links_performance(spark, star, link_type=None))
    assert [(r[1], r[4], r[5], r[6]) for r in rows] == [("Alpha", 3, 2, 13.5), ("Beta", 3, 1, 9.25),
                                                        ("Gamma", 1, 0, 0.0)]
    env = links.links_performance_envelope(spark, star, page=2, size=3).collect()
    assert len(env) == 1 and (env[0].total_items, env[0].total_pages, env[0].position) == (4, 2, None)
    env = links.links_performance_envelope(spark, star, **W).collect()
    assert [r.position for r in env] == [1, 2, 3] and env[0].total_items == 3
    export = links.link_leaderboard_export(spark, star).collect()
    assert [(r["rank"], r.linkkey) for r in export] == [(1, 1), (2, 2), (3, 3)]
    assert value(links.link_clicks(spark, star, "L2")) == 3
    with pytest.raises(ValueError):
        links.links_performance(spark, star, page=0)
    with pytest.raises(ValueError):
        links.links_performance(spark, star, size=101)


def test_pages(spark, star):
    rows = pairs(pages.pages_performance(spark, star, size=100))
    assert [(r[2 - 1], r[3], r[4], r[5], r[6]) for r in rows] == [
        ("/a", 4, 5, 125.0, 30.0), ("/b", 0, 1, 0.0, None), ("/c", 0, 0, 0.0, None)]
    rows = pairs(pages.pages_performance(spark, star, size=100, **W))
    assert rows[0][3:6] == (3, 4, pytest.approx(400.0 / 3)) and rows[0][6] == pytest.approx(15.0)
    assert value(pages.page_ctr(spark, star, "P1", **W)) == pytest.approx(400.0 / 3)
    funnel = {r.pagekey: r for r in pages.page_conversion_funnel(spark, star).collect()}
    assert (funnel[1].visits, funnel[1].clicks, funnel[1].atc_clicks) == (4, 5, 2)
    assert funnel[3].ctr == 0.0


def test_products_and_retailers(spark, star):
    rows = pairs(products.products_performance(spark, star))
    assert [(r[2], r[3], r[4], r[6]) for r in rows] == [("SKU1", 3, 1, 12.5), ("SKU2", 2, 1, 5.25)]
    rows = pairs(products.retailers_performance(spark, star))
    assert [(r[0], r[1], r[2], r[3], r[5]) for r in rows] == [
        (1, "Acme", 3, 2, 13.5), (3, "Bolt", 2, 0, 0.0), (2, "Acme", 1, 1, 5.25)]
    assert value(products.retailer_clicks(spark, star, "Acme")) == 4
    assert value(products.retailer_atc_clicks(spark, star, "Acme")) == 3
    rows = pairs(products.retailer_product_performance(spark, star, "Acme"))
    assert [(r[2], r[3], r[4], r[6]) for r in rows] == [("SKU1", 2, 1, 12.5), ("SKU2", 1, 1, 5.25)]


def test_reports_over_catalog_tables(spark):
    from clickstar.star import Star
    from tests.edge_star import edge_frames

    for name, df in edge_frames(spark).items():
        df.createOrReplaceTempView(name)
    star = Star.from_catalog(spark)
    assert value(campaigns.campaign_total_clicks(spark, star, "C1")) == 5
    assert pairs(overview.overview_link_type_performance(spark, star)) == [("qr", 3), ("shoppable", 3), (None, 1)]


def test_redelivery_that_leaves_the_scope(spark):
    import datetime as dt
    from decimal import Decimal

    from tests.edge_star import T0, click_rows

    # Click 1 was first delivered for campaign C2 on Jan 9, then corrected to campaign C1 on Jan 6;
    # click 3 was first delivered for C1 on Jan 7, then corrected to C2 on Jan 9.
    early = T0 - dt.timedelta(days=1)
    extra = [(1, 20240109, 1, 2, 1, 1, 1, 1, 1, True, Decimal("7.00"), None, None, None, None, None, early),
             (3, 20240107, 2, 1, 1, 2, 2, 1, 2, True, Decimal("5.25"), "", None, None, None, None, early)]
    rows = [r if r[0] != 3 else r[:2] + (2, 2) + r[4:] for r in click_rows()]
    rows = [r if r[0] != 3 else (r[0], 20240109) + r[2:] for r in rows]
    star = edge_star(spark, clicks=rows + extra)
    # Current: click 1 -> C1 on Jan 6; click 3 -> campaign key 2 (C2) on Jan 9.
    assert value(campaigns.campaign_total_clicks(spark, star, "C1")) == 4
    assert value(campaigns.campaign_total_clicks(spark, star, "C2")) == 2
    assert value(campaigns.campaign_total_clicks(spark, star, "C1", start_date="2024-01-09",
                                                 end_date="2024-01-09")) == 1
    assert pairs(campaigns.campaign_click_trends(spark, star, "C2")) == [
        (dt.date(2024, 1, 7), 1), (dt.date(2024, 1, 9), 1)]
    assert value(links.link_clicks(spark, star, "L2", start_date="2024-01-07", end_date="2024-01-07")) == 1
    assert value(overview.overview_total_clicks(spark, star, start_date="2024-01-09",
                                                end_date="2024-01-09")) == 2
