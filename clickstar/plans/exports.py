"""Exports: the overview KPIs as JSON, the daily KPI table and a full dashboard refresh.

Writers never delete: every run writes new folders. The daily table keeps one
folder per run and readers take each day's newest row, so a run replaces
exactly the days it recomputed.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.functions.measures import as_money, atc_clicks, date_key, n_rows, percent
from clickstar.operators.dedup import latest_per_key
from clickstar.operators.scope import calendar, require_window
from clickstar.plans import audience, campaigns, links, overview, pages, products
from clickstar.plans.oracle_sql import WITH_CURRENT
from clickstar.session import scratch_path
from clickstar.sources.json_sink import read_json, write_json
from clickstar.star import Star

KPI_SCHEMA = T.StructType([T.StructField("kpi", T.StringType()), T.StructField("value", T.DoubleType()),
                           T.StructField("label", T.StringType())])
KPI_NAMES = ["total_clicks", "total_atc_clicks", "total_page_visits", "page_ctr", "total_link_value"]


def overview_kpis(spark, source, start_date=overview.DEFAULT_START, end_date=overview.DEFAULT_END) -> DataFrame:
    """The five overview KPIs as rows ``(kpi, value DOUBLE, label NULL)``, from one pass over each fact.

    Clicks are flagged against the windowed calendar (a small broadcast) and
    all click KPIs are conditional aggregates of that single scan; the day-key
    range KPI compares keys directly, as its single report does.
    """
    start, end = require_window(start_date, end_date)
    star = Star.of(spark, source)
    days = calendar(star.dimdate, start, end).select("datekey", F.lit(True).alias("in_window"))
    clicks = star.clicks.join(days, "datekey", "left")
    in_w = F.col("in_window").eqNullSafe(True)
    c = clicks.agg(
        F.count_if(F.col("datekey").between(date_key(start), date_key(end))).alias("total_clicks"),
        F.count_if(in_w & F.col("is_atc_click").eqNullSafe(True)).alias("total_atc_clicks"),
        F.count_if(in_w).alias("window_clicks"),
        as_money(F.sum(F.when(in_w, F.col("click_value")))).alias("total_link_value"))
    v = star.visits.join(days, "datekey", "left_semi").agg(n_rows().alias("total_page_visits"))
    both = c.unionByName(v, allowMissingColumns=True).agg(
        *[F.max(x).alias(x) for x in ("total_clicks", "total_atc_clicks", "window_clicks", "total_link_value",
                                        "total_page_visits")])
    values = both.select(
        F.col("total_clicks").cast("double").alias("total_clicks"),
        F.col("total_atc_clicks").cast("double").alias("total_atc_clicks"),
        F.col("total_page_visits").cast("double").alias("total_page_visits"),
        percent("window_clicks", "total_page_visits").alias("page_ctr"),
        F.col("total_link_value").alias("total_link_value"))
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("kpi"), F.col(k).alias("value")) for k in KPI_NAMES]))
    return values.select(pairs.alias("p")).select("p.kpi", "p.value", F.lit(None).cast("string").alias("label"))


def kpi_json_export(spark, source, start_date=overview.DEFAULT_START, end_date=overview.DEFAULT_END,
                    output: str | None = None) -> DataFrame:
    """Write the five overview KPIs as JSON objects ``{kpi, value, label: null}`` and read them back."""
    path = output or scratch_path(spark, "kpis")
    write_json(overview_kpis(spark, source, start_date, end_date), path)
    return read_json(spark, path, KPI_SCHEMA)


def daily_kpis(spark, source, start_date=None, end_date=None) -> DataFrame:
    """Per calendar day with a click or visit: clicks, ATC clicks, visits, value, CTR and conversion rate.

    Each fact is aggregated per day key, the two aggregates are stacked and
    summed, and only then matched to the calendar.
    """
    star = Star.of(spark, source)
    zero = F.lit(0).cast("bigint")
    c = star.clicks.groupBy("datekey").agg(n_rows().alias("clicks"), atc_clicks().alias("atc_clicks"),
                                           F.sum("click_value").alias("val")).withColumn("visits", zero)
    v = star.visits.groupBy("datekey").agg(n_rows().alias("visits")).select(
        "datekey", zero.alias("clicks"), zero.alias("atc_clicks"), F.lit(None).cast("decimal(18,2)").alias("val"),
        "visits")
    per_key = c.unionByName(v).groupBy("datekey").agg(*[F.sum(x).alias(x) for x in ("clicks", "atc_clicks", "val",
                                                                                     "visits")])
    days = calendar(star.dimdate, start_date, end_date).select("datekey", "fulldate")
    per_day = per_key.join(days, "datekey").groupBy("fulldate").agg(
        *[F.sum(x).alias(x) for x in ("clicks", "atc_clicks", "visits", "val")])
    return per_day.select(
        F.col("fulldate").alias("date"), "clicks", "atc_clicks", "visits", as_money("val").alias("total_link_value"),
        percent("clicks", "visits").alias("ctr"), percent("atc_clicks", "clicks").alias("conversion_rate"),
    ).orderBy("date")


def daily_kpi_summary(spark, source, start_date=None, end_date=None, output: str | None = None) -> DataFrame:
    """Recompute the daily KPIs of a window, store them in the table at ``output`` and return that table.

    Only the window's days are replaced; one that no longer has facts goes.
    """
    path = output or scratch_path(spark, "daily_kpis")
    star = Star.of(spark, source)
    write_daily_kpis(daily_kpis(spark, star, start_date, end_date), calendar(star.dimdate, start_date, end_date), path)
    return read_daily_kpis(spark, path)


def write_daily_kpis(daily: DataFrame, days: DataFrame, path: str) -> str:
    """Add one run of daily KPI rows to the table at ``path``; returns the run's folder.

    Each run lands in its own ``run=<id>`` folder with a ``computed_at`` time and
    a row for each of the calendar's ``days`` it covered, with or without facts.
    """
    run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    folder = os.path.join(path, f"run={run}")
    covered = days.select(F.col("fulldate").alias("date")).distinct()
    rows = covered.join(daily.withColumn("has_facts", F.lit(True)), "date", "left")
    rows.withColumn("computed_at", F.current_timestamp()).write.mode("errorifexists").parquet(folder)
    return folder


def read_daily_kpis(spark, path: str) -> DataFrame:
    """The daily KPI table at ``path``: each date's row from the newest run that covered it, if it had facts."""
    rows = spark.read.parquet(path).drop("run")
    return latest_per_key(rows, "date", "computed_at").where("has_facts").drop("has_facts", "computed_at").orderBy("date")


def dashboard_reports(spark, source, start_date=overview.DEFAULT_START, end_date=overview.DEFAULT_END,
                      campaign_keys=(campaigns.DEFAULT_CAMPAIGN,), link_keys=(links.DEFAULT_LINK,),
                      page_ids=(pages.DEFAULT_PAGE,), product_ids=(products.DEFAULT_PRODUCT,),
                      retailer_names=(products.DEFAULT_RETAILER,)) -> dict[str, DataFrame]:
    """Every dashboard report for one window and entity set, keyed by a document name."""
    star = Star.of(spark, source).materialized()
    w = dict(start_date=start_date, end_date=end_date)
    out: dict[str, DataFrame] = {"overview/kpis": overview_kpis(spark, star, start_date, end_date)}
    for name in ("overview_click_trends", "overview_click_trends_by_type", "overview_link_type_performance",
                 "overview_geo_hotspots", "overview_geo_hotspots_state"):
        out[f"overview/{name}"] = getattr(overview, name)(spark, star, **w)
    for name in ("audience_country", "audience_state", "audience_device", "audience_browser",
                 "audience_time_of_day", "audience_day_of_week", "audience_country_device"):
        out[f"audience/{name}"] = getattr(audience, name)(spark, star, **w)
    out["links/links_performance"] = links.links_performance(spark, star, link_type=None, **w)
    out["links/links_conversion_rate"] = links.links_conversion_rate(spark, star, link_type=None, **w)
    out["pages/pages_performance"] = pages.pages_performance(spark, star, **w)
    out["products/products_performance"] = products.products_performance(spark, star, **w)
    out["retailers/retailers_performance"] = products.retailers_performance(spark, star, **w)
    out["campaigns/campaign_scorecard"] = campaigns.campaign_scorecard(spark, star, **w)
    for i, key in enumerate(campaign_keys):
        for name in ("campaign_total_clicks", "campaign_total_atc_clicks", "campaign_total_page_visits",
                     "campaign_page_ctr", "campaign_total_link_value", "campaign_click_trends",
                     "campaign_link_performance", "campaign_utm_performance"):
            out[f"campaigns/{i}/{name}"] = getattr(campaigns, name)(spark, star, key, **w)
    for i, key in enumerate(link_keys):
        out[f"links/{i}/link_clicks"] = links.link_clicks(spark, star, key, **w)
        out[f"links/{i}/link_click_trends"] = links.link_click_trends(spark, star, key, **w)
    for i, key in enumerate(page_ids):
        for name in ("page_visits", "page_clicks", "page_ctr", "page_visit_trends", "page_click_trends"):
            out[f"pages/{i}/{name}"] = getattr(pages, name)(spark, star, key, **w)
    for i, key in enumerate(product_ids):
        for name in ("product_clicks", "product_atc_clicks", "product_click_trends"):
            out[f"products/{i}/{name}"] = getattr(products, name)(spark, star, key, **w)
    for i, key in enumerate(retailer_names):
        for name in ("retailer_clicks", "retailer_atc_clicks", "retailer_click_trends",
                     "retailer_product_performance"):
            out[f"retailers/{i}/{name}"] = getattr(products, name)(spark, star, key, **w)
    return out


def dashboard_refresh(spark, source, output: str | None = None, start_date=overview.DEFAULT_START,
                      end_date=overview.DEFAULT_END, parallel_jobs: int = 4, **entities) -> DataFrame:
    """Recompute every dashboard report and write each as JSON under ``output``.

    The reports share one materialized copy of the current facts and are
    written as independent Spark jobs submitted ``parallel_jobs`` at a time, so
    small reports do not wait on each other. Returns one row per written
    document: ``(report, path, rows)``, the row count read back from the files.
    """
    base = output or scratch_path(spark, "dashboard")
    reports = dashboard_reports(spark, source, start_date, end_date, **entities)

    def write(item):
        name, report = item
        path = os.path.join(base, name)
        write_json(report, path)
        return name, path, report.schema

    with ThreadPoolExecutor(max_workers=max(1, int(parallel_jobs))) as pool:
        written = list(pool.map(write, reports.items()))
    counts = None
    for name, path, schema in written:
        one = spark.read.schema(schema).json(path).agg(n_rows().alias("rows")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts.orderBy("report")


_W = "BETWEEN DATE '2024-02-01' AND DATE '2024-03-31'"
KPI_JSON_EXPORT_SQL = WITH_CURRENT + f"""
SELECT 'total_clicks' AS kpi, (SELECT count(*) FROM c WHERE datekey BETWEEN 20240201 AND 20240331)::DOUBLE AS value,
  NULL::VARCHAR AS label
UNION ALL SELECT 'total_atc_clicks', (SELECT count(CASE WHEN is_atc_click THEN 1 END) FROM c JOIN dimdate d USING (datekey)
  WHERE d.fulldate {_W})::DOUBLE, NULL
UNION ALL SELECT 'total_page_visits', (SELECT count(*) FROM v JOIN dimdate d USING (datekey) WHERE d.fulldate {_W})::DOUBLE, NULL
UNION ALL SELECT 'page_ctr', coalesce(100.0 * (SELECT count(*) FROM c JOIN dimdate d USING (datekey) WHERE d.fulldate {_W})::DOUBLE
  / nullif((SELECT count(*) FROM v JOIN dimdate d USING (datekey) WHERE d.fulldate {_W}), 0), 0.0), NULL
UNION ALL SELECT 'total_link_value', coalesce((SELECT sum(click_value) FROM c JOIN dimdate d USING (datekey)
  WHERE d.fulldate {_W})::DOUBLE, 0.0), NULL"""

DAILY_KPI_SUMMARY_SQL = WITH_CURRENT + """, cc AS (SELECT d.fulldate, count(*) AS clicks,
  count(CASE WHEN is_atc_click THEN 1 END) AS atc_clicks, sum(click_value) AS val FROM c JOIN dimdate d USING (datekey) GROUP BY 1),
vv AS (SELECT d.fulldate, count(*) AS visits FROM v JOIN dimdate d USING (datekey) GROUP BY 1)
SELECT fulldate AS date, coalesce(clicks, 0) AS clicks, coalesce(atc_clicks, 0) AS atc_clicks, coalesce(visits, 0) AS visits,
  coalesce(val::DOUBLE, 0.0) AS total_link_value,
  coalesce(100.0 * coalesce(clicks, 0)::DOUBLE / nullif(coalesce(visits, 0), 0), 0.0) AS ctr,
  coalesce(100.0 * coalesce(atc_clicks, 0)::DOUBLE / nullif(coalesce(clicks, 0), 0), 0.0) AS conversion_rate
FROM cc FULL JOIN vv USING (fulldate) ORDER BY 1"""
