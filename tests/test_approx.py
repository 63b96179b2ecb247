"""Sketch-based reports stay within their stated error of the exact answers."""

import os

from pyspark.sql import functions as F

from clickstar.plans import approx
from clickstar.star import Star


def _rank_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    slack = max(1, 0.01 * n)
    lo = sum(v < estimate for v in values)
    hi = sum(v <= estimate for v in values)
    target = q * n
    return lo - slack <= target <= hi + slack


def test_quantiles_within_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    star = Star.of(spark, folder)
    values = {}
    for r in star.visits.where("pagekey IS NOT NULL AND time_on_page IS NOT NULL").collect():
        values.setdefault(r.pagekey, []).append(r.time_on_page)
    got = approx.approx_time_on_page_quantiles(spark, folder).collect()
    assert {r.pagekey for r in got} == set(values)
    for r in got:
        assert r.visits_measured == len(values[r.pagekey])
        assert _rank_ok(values[r.pagekey], r.p50, 0.5) and _rank_ok(values[r.pagekey], r.p90, 0.9)


def test_click_value_quantiles(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    star = Star.of(spark, folder)
    values = {}
    atc = star.clicks.where("is_atc_click AND click_value IS NOT NULL AND retailerkey IS NOT NULL")
    for r in atc.collect():
        values.setdefault(r.retailerkey, []).append(float(r.click_value))
    for r in approx.approx_click_value_quantiles(spark, folder).collect():
        assert r.atc_clicks == len(values[r.retailerkey])
        assert _rank_ok(values[r.retailerkey], r.p50, 0.5) and _rank_ok(values[r.retailerkey], r.p95, 0.95)


def test_distinct_terms_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    star = Star.of(spark, folder)
    exact = {r[0]: r[1] for r in star.clicks.join(star.dimcampaign, "campaignkey")
             .groupBy("campaign_natural_key").agg(F.count_distinct("utm_term")).collect()}
    got = {r[0]: r[1] for r in approx.approx_distinct_utm_terms(spark, folder).collect()}
    assert set(got) == set(exact)
    close = [abs(got[k] - exact[k]) <= 0.05 * max(exact[k], 1) for k in exact]
    assert sum(close) >= 0.95 * len(close)


def test_top_links(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    star = Star.of(spark, folder)
    counts = {r[0]: r[1] for r in star.clicks.groupBy("linkkey").count().collect()}
    n = sum(counts.values())
    got = {r.linkkey: r.clicks for r in approx.approx_top_links(spark, folder).collect()}
    heavy = {k for k, c in counts.items() if k is not None and c >= 0.01 * n}
    assert heavy <= set(got) and 1 in got
    assert all(counts[k] >= 0.009 * n and abs(got[k] - counts[k]) <= 0.001 * n for k in got)
