"""How clicks change over time: link lifetimes, restated daily KPIs and what drives a rise or fall.

Facts are counted per day and member before calendar days and labels are joined
to them, so the joins see small aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.measures import as_money, n_rows, percent
from clickstar.operators.scope import calendar, require_window
from clickstar.plans.oracle_sql import WITH_CURRENT
from clickstar.schema import CLICKS, FACT_KEY, LOAD_TIME, VISITS
from clickstar.star import Star

DEFAULT_START, DEFAULT_END = "2024-05-01", "2024-05-31"
DEFAULT_DELAY_DAYS = 2
DAY_MICROS = 86_400_000_000

# Dimensions that a change is broken down by: label column, foreign key of the click, table.
DRIVERS = [("link_type_name", "linkkey", "dimlink"), ("campaign_natural_key", "campaignkey", "dimcampaign"),
           ("country_name", "locationkey", "dimlocation"), ("device_type", "devicekey", "dimdevice"),
           ("retailer_name", "retailerkey", "dimretailer")]


def link_lifecycle(spark, source) -> DataFrame:
    """Per link: clicks, first, last and best day, days with clicks, and days until half its clicks had come.

    All versions of a natural key count as one link. The running total goes over
    a link's days, not its clicks, so a link's window is no longer than the calendar.
    """
    star = Star.of(spark, source)
    links = star.dimlink.where(F.col("link_natural_key").isNotNull()).select("linkkey", "link_natural_key")
    per_day = (star.clicks.groupBy("linkkey", "datekey").agg(n_rows().alias("n")).join(links, "linkkey")
               .join(star.dimdate.select("datekey", "fulldate"), "datekey")
               .groupBy("link_natural_key", "fulldate").agg(F.sum("n").alias("n")))
    link = Window.partitionBy("link_natural_key")
    upto = F.sum("n").over(link.orderBy("fulldate").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    half_reached = F.when(upto * 2 >= F.sum("n").over(link), F.col("fulldate"))
    return (per_day.withColumn("half_reached", half_reached).groupBy("link_natural_key")
            .agg(F.sum("n").alias("clicks"), F.min("fulldate").alias("first_date"), F.max("fulldate").alias("last_date"),
                 n_rows().alias("active_days"), F.min(F.struct(-F.col("n"), "fulldate"))["fulldate"].alias("peak_date"),
                 F.min("half_reached").alias("half_date"))
            .select("link_natural_key", "clicks", "first_date", "last_date", "active_days", "peak_date",
                    F.datediff("half_date", "first_date").alias("half_life_days")))


def _published_and_final(star: Star, fact: str, delay_days: int, value) -> DataFrame:
    """``(date, published, final, published_value, final_value)`` of one fact.

    A delivery counts from its own load time until the next one of the same fact
    replaces it, so one pass over each fact's few deliveries gives both figures.
    """
    replaced = F.lead(LOAD_TIME).over(Window.partitionBy(FACT_KEY[fact]).orderBy(LOAD_TIME))
    rows = star.table(fact).select("datekey", LOAD_TIME, value.alias("value"), replaced.alias("replaced_at"))
    moment = (F.unix_date("fulldate") + F.lit(delay_days)) * F.lit(DAY_MICROS)
    published = (F.unix_micros(LOAD_TIME) < moment) & (F.col("replaced_at").isNull()
                                                       | (F.unix_micros("replaced_at") >= moment))
    final = F.col("replaced_at").isNull()
    return (rows.join(star.dimdate.select("datekey", "fulldate"), "datekey").where(published | final)
            .groupBy(F.col("fulldate").alias("date"))
            .agg(F.count_if(published).alias("published"), F.count_if(final).alias("final"),
                 F.sum(F.when(published, F.col("value"))).alias("published_value"),
                 F.sum(F.when(final, F.col("value"))).alias("final_value")))


def published_kpi_restatements(spark, source, delay_days: int = DEFAULT_DELAY_DAYS) -> DataFrame:
    """Each day's clicks, visits and value as published ``delay_days`` after the day began, and as they are now.

    Published figures know only the deliveries loaded before 00:00 UTC of the
    publishing day. Needs the raw deliveries, not current tables.
    """
    star = Star.of(spark, source)
    none = F.lit(0).cast("bigint")
    clicks = _published_and_final(star, CLICKS, delay_days, F.col("click_value")).select(
        "date", F.col("published").alias("published_clicks"), F.col("final").alias("final_clicks"),
        none.alias("published_visits"), none.alias("final_visits"), "published_value", "final_value")
    visits = _published_and_final(star, VISITS, delay_days, F.lit(None).cast("decimal(18,2)")).select(
        "date", none.alias("published_clicks"), none.alias("final_clicks"), F.col("published").alias("published_visits"),
        F.col("final").alias("final_visits"), "published_value", "final_value")
    counts = ["published_clicks", "final_clicks", "published_visits", "final_visits"]
    return clicks.unionByName(visits).groupBy("date").agg(
        *[F.sum(c).alias(c) for c in counts],
        *[as_money(F.sum(c)).alias(c) for c in ("published_value", "final_value")])


def click_change_drivers(spark, source, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Clicks per label in a period and in the equally long one before it, for six dimensions.

    ``growth_points`` is a label's change in percent of all earlier clicks, so a
    dimension's rows add up to the total growth. Clicks without a label are one row.
    """
    start, end = require_window(start_date, end_date)
    star = Star.of(spark, source)
    before = start - ((end - start) + dt.timedelta(days=1))
    days = calendar(star.dimdate, min(before, start), end).select("datekey", (F.col("fulldate") >= F.lit(start)).alias("after"))
    if end < start:
        days = days.limit(0)
    members = F.explode(F.array(
        *[F.struct(F.lit(label).alias("dimension"), F.col(key).cast("string").alias("member")) for label, key, _ in DRIVERS],
        F.struct(F.lit("utm_source").alias("dimension"), F.col("utm_source").alias("member")))).alias("m")
    per_member = star.clicks.join(days, "datekey").select("after", members).groupBy("m.dimension", "m.member").agg(
        F.count_if(~F.col("after")).alias("clicks_before"), F.count_if("after").alias("clicks_after"))
    labels = None
    for label, key, table in DRIVERS:
        one = star.table(table).select(F.lit(label).alias("dimension"), F.col(key).cast("string").alias("member"),
                                       F.col(label).alias("label"))
        labels = one if labels is None else labels.unionByName(one)
    label = F.when(F.col("dimension") == "utm_source", F.col("member")).otherwise(F.col("label"))
    named = (per_member.join(labels, ["dimension", "member"], "left").groupBy("dimension", label.alias("label"))
             .agg(F.sum("clicks_before").alias("clicks_before"), F.sum("clicks_after").alias("clicks_after")))
    totals = per_member.groupBy("dimension").agg(F.sum("clicks_before").alias("all_before"))  # six rows
    change = F.col("clicks_after") - F.col("clicks_before")
    return named.join(F.broadcast(totals), "dimension").select(
        "dimension", "label", "clicks_before", "clicks_after", change.alias("change"),
        percent(change, "all_before").alias("growth_points"))


LINK_LIFECYCLE_SQL = WITH_CURRENT + """, p AS (
  SELECT link_natural_key, fulldate, count(*) AS n FROM c JOIN dimlink USING (linkkey) JOIN dimdate USING (datekey)
  WHERE link_natural_key IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY link_natural_key ORDER BY fulldate) AS upto,
  sum(n) OVER (PARTITION BY link_natural_key) AS total,
  row_number() OVER (PARTITION BY link_natural_key ORDER BY n DESC, fulldate) AS place FROM p)
SELECT link_natural_key, sum(n)::BIGINT AS clicks, min(fulldate) AS first_date, max(fulldate) AS last_date,
  count(*) AS active_days, min(CASE WHEN place = 1 THEN fulldate END) AS peak_date,
  (min(CASE WHEN 2 * upto >= total THEN fulldate END) - min(fulldate))::INT AS half_life_days
FROM r GROUP BY 1"""

PUBLISHED_KPI_RESTATEMENTS_SQL = WITH_CURRENT + """, pc AS (
  SELECT d.fulldate, d.datekey AS day, f.datekey, f.click_value FROM dimdate d
  JOIN factlinkclicks f ON f.loaded_at < (d.fulldate + 2)::TIMESTAMPTZ
  QUALIFY row_number() OVER (PARTITION BY d.datekey, f.clickfactkey ORDER BY f.loaded_at DESC) = 1),
pv AS (
  SELECT d.fulldate, d.datekey AS day, f.datekey FROM dimdate d
  JOIN factpagevisits f ON f.loaded_at < (d.fulldate + 2)::TIMESTAMPTZ
  QUALIFY row_number() OVER (PARTITION BY d.datekey, f.pagevisitfactkey ORDER BY f.loaded_at DESC) = 1),
u AS (
  SELECT fulldate, 1 AS pc, 0 AS fc, 0 AS pv, 0 AS fv, click_value AS pval, NULL AS fval FROM pc WHERE day = datekey
  UNION ALL SELECT fulldate, 0, 1, 0, 0, NULL, click_value FROM c JOIN dimdate USING (datekey)
  UNION ALL SELECT fulldate, 0, 0, 1, 0, NULL, NULL FROM pv WHERE day = datekey
  UNION ALL SELECT fulldate, 0, 0, 0, 1, NULL, NULL FROM v JOIN dimdate USING (datekey))
SELECT fulldate AS date, sum(pc)::BIGINT AS published_clicks, sum(fc)::BIGINT AS final_clicks,
  sum(pv)::BIGINT AS published_visits, sum(fv)::BIGINT AS final_visits,
  coalesce(sum(pval)::DOUBLE, 0.0) AS published_value, coalesce(sum(fval)::DOUBLE, 0.0) AS final_value
FROM u GROUP BY 1"""

CLICK_CHANGE_DRIVERS_SQL = WITH_CURRENT + """, w AS (
  SELECT c.*, fulldate >= DATE '2024-05-01' AS later FROM c JOIN dimdate USING (datekey)
  WHERE fulldate BETWEEN DATE '2024-03-31' AND DATE '2024-05-31'),
u AS (
  SELECT 'link_type_name' AS dimension, link_type_name AS label, later FROM w LEFT JOIN dimlink USING (linkkey)
  UNION ALL SELECT 'campaign_natural_key', campaign_natural_key, later FROM w LEFT JOIN dimcampaign USING (campaignkey)
  UNION ALL SELECT 'country_name', country_name, later FROM w LEFT JOIN dimlocation USING (locationkey)
  UNION ALL SELECT 'device_type', device_type, later FROM w LEFT JOIN dimdevice USING (devicekey)
  UNION ALL SELECT 'retailer_name', retailer_name, later FROM w LEFT JOIN dimretailer USING (retailerkey)
  UNION ALL SELECT 'utm_source', utm_source, later FROM w)
SELECT dimension, label, count(*) FILTER (NOT later) AS clicks_before, count(*) FILTER (later) AS clicks_after,
  count(*) FILTER (later) - count(*) FILTER (NOT later) AS change,
  coalesce(100.0 * (count(*) FILTER (later) - count(*) FILTER (NOT later))::DOUBLE
    / nullif((SELECT count(*) FROM w WHERE NOT later), 0), 0.0) AS growth_points
FROM u GROUP BY 1, 2"""
