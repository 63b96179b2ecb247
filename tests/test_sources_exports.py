"""JDBC copy through embedded Derby, JSON export round trip, daily table replacement, preview."""

import os
import uuid

import duckdb
import pytest
from pyspark.sql import functions as F

from clickstar.plans import exports
from clickstar.sources import preview
from tests.edge_star import edge_star

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_kpi_json_keeps_nulls(spark, scratch):
    out = os.path.join(scratch, "kpis")
    got = {r.kpi: (r.value, r.label) for r in exports.kpi_json_export(
        spark, edge_star(spark), start_date="2024-01-06", end_date="2024-01-10", output=out).collect()}
    assert got["total_clicks"] == (6.0, None) and got["total_page_visits"] == (3.0, None)
    assert got["page_ctr"][0] == pytest.approx(500.0 / 3)
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.endswith(".json"))
    assert text.count('"label":null') == 5


def test_daily_table_replaces_only_recomputed_days(spark, scratch):
    star = edge_star(spark)
    table = os.path.join(scratch, "daily")
    full = exports.daily_kpi_summary(spark, star, output=table)
    assert {r.date.isoformat(): r.clicks for r in full.collect()} == {"2024-01-06": 2, "2024-01-07": 2, "2024-01-09": 1}
    one_day = exports.daily_kpis(spark, star, "2024-01-07", "2024-01-07").withColumn("clicks", F.lit(99).cast("bigint"))
    exports.write_daily_kpis(one_day, star.dimdate.where("fulldate = '2024-01-07'"), table)
    # A recomputed day that has lost its facts goes.
    exports.write_daily_kpis(one_day.limit(0), star.dimdate.where("fulldate = '2024-01-09'"), table)
    got = {r.date.isoformat(): r.clicks for r in exports.read_daily_kpis(spark, table).collect()}
    assert got == {"2024-01-06": 2, "2024-01-07": 99}


def test_preview(spark):
    rows = preview.source_preview(spark, edge_star(spark), "dimlink", 2).collect()
    assert [r.linkkey for r in rows] == [1, 2]
    with pytest.raises(ValueError):
        preview.source_preview(spark, edge_star(spark), "dimlink", 101)


def test_dashboard_refresh_writes_every_report(spark, scratch):
    out = exports.dashboard_refresh(spark, edge_star(spark), output=scratch, start_date="2024-01-06",
                                    end_date="2024-01-10", campaign_keys=["C1"], link_keys=["L1"], page_ids=["P1"],
                                    product_ids=["SKU1"], retailer_names=["Acme"]).collect()
    by_name = {r.report: r.rows for r in out}
    assert by_name["overview/kpis"] == 5 and by_name["campaigns/0/campaign_total_clicks"] == 1
    assert all(os.path.isdir(r.path) for r in out)
