"""All dashboard reports from shared totals equal the single reports, and the totals hold no more than these show."""

import pytest

from clickstar.plans import campaigns, overview, pages, products, serving
from clickstar.star import Star
from tests.edge_star import edge_frames


@pytest.fixture(scope="module")
def star(spark):
    """Two keys share the chosen campaign's natural key, and two the chosen retailer's name; some clicks lack keys or days."""
    frames = edge_frames(spark)
    for kind, name in (("campaign", "C1"), ("page", "P1"), ("product", "SKU1"), ("retailer", "Acme"), ("link", "L1")):
        frames[f"dim{kind}"] = frames[f"dim{kind}"].replace({name: serving.CHOSEN[kind]})
    current = Star.from_frames(spark, frames)
    return Star.from_frames(spark, frames | {"factlinkclicks": current.clicks, "factpagevisits": current.visits}, current=True)


def test_reports_equal_the_single_ones(spark, star):
    window = ("2024-01-01", "2024-01-31")
    found = {}
    for row in serving.all_reports(spark, star, *window).collect():
        found.setdefault(row["report"], {})[(row["label"], row["date"])] = row["value"]
    for module, names in ((campaigns, "campaign_total_clicks campaign_total_atc_clicks campaign_total_page_visits campaign_total_link_value campaign_page_ctr"),
                          (pages, "page_visits page_clicks page_ctr"), (products, "product_clicks product_atc_clicks retailer_clicks retailer_atc_clicks")):
        for name in names.split():
            assert found[name] == {(None, None): pytest.approx(float(getattr(module, name)(spark, star).first()["value"]))}, name
    for name in ("overview_total_clicks", "overview_total_page_visits", "overview_page_ctr", "overview_total_link_value"):
        assert found[name] == {(None, None): pytest.approx(float(getattr(overview, name)(spark, star, *window).first()["value"]))}, name
    for name, report, key, n in (("campaign_link_performance", campaigns.campaign_link_performance, "linkkey", "total_clicks"),
                                 ("retailer_product_performance", products.retailer_product_performance, "productkey", "clicks"),
                                 ("pages_performance", pages.pages_performance, "pagekey", "visits")):
        assert found[name] == {(str(row[key]), None): row[n] for row in report(spark, star).collect()}, name
    assert found["campaign_utm_performance"] == {
        (row["category"], None): row["value"] for row in campaigns.campaign_utm_performance(spark, star).collect()}


def test_totals_hold_what_reports_show_and_are_labelled_once(spark, star):
    totals = serving.fact_totals(star, {"campaign": [2, 3], "link": [1], "page": [1], "product": [1], "retailer": [1, 2]}).collect()
    keys = lambda grouping: {row["key"] for row in totals if row["grouping"] == grouping}
    assert keys("campaign") == {2, 3, None} and keys("page") == {1, None}
    assert {(row["key"], row["other"]) for row in totals if row["grouping"] == "retailer products" and row["key"] == 3} == {(3, None)}
    assert {(row["key"], row["tag"]) for row in totals if row["tag"] is not None} == {(3, "")}
    assert keys("link") == {1, 2, 3} and keys("page visits") == {1}
    plan = serving.all_reports(spark, star)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftOuter" not in plan
