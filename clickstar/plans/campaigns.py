"""Campaign reports: one campaign's KPIs, trend, links and UTM tags, and all-campaign tables.

A campaign is named by its natural key; every dimension row (version) with
that key belongs to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.measures import as_money, atc_clicks, n_rows, percent
from clickstar.operators.aggregate import atc_kpi, count_kpi, daily, member_totals, rate_kpi, value_kpi
from clickstar.operators.nesting import as_page
from clickstar.operators.paging import paginate, ranked
from clickstar.operators.scope import calendar, calendared, date_window, for_entity
from clickstar.plans.oracle_sql import WITH_CURRENT
from clickstar.schema import CLICKS, UTM_TAGS, VISITS
from clickstar.star import Star

DEFAULT_CAMPAIGN = "cmp-00-0001"


def _scoped(star: Star, fact: str, campaign, start_date, end_date) -> DataFrame:
    return star.scoped(fact, lambda f: date_window(for_entity(f, star.dimcampaign, "campaign", campaign),
                                                   star.dimdate, start_date, end_date))


def campaign_total_clicks(spark, source, campaign=DEFAULT_CAMPAIGN, start_date=None, end_date=None) -> DataFrame:
    """The campaign's clicks, optionally in a date window."""
    star = Star.of(spark, source)
    return count_kpi(_scoped(star, CLICKS, campaign, start_date, end_date))


def campaign_total_atc_clicks(spark, source, campaign=DEFAULT_CAMPAIGN, start_date=None, end_date=None) -> DataFrame:
    """The campaign's add-to-cart clicks."""
    star = Star.of(spark, source)
    return atc_kpi(_scoped(star, CLICKS, campaign, start_date, end_date))


def campaign_total_page_visits(spark, source, campaign=DEFAULT_CAMPAIGN, start_date=None, end_date=None) -> DataFrame:
    """The page visits the campaign brought."""
    star = Star.of(spark, source)
    return count_kpi(_scoped(star, VISITS, campaign, start_date, end_date))


def campaign_total_link_value(spark, source, campaign=DEFAULT_CAMPAIGN, start_date=None, end_date=None) -> DataFrame:
    """Exact total click value of the campaign, as DOUBLE."""
    star = Star.of(spark, source)
    return value_kpi(_scoped(star, CLICKS, campaign, start_date, end_date))


def campaign_page_ctr(spark, source, campaign=DEFAULT_CAMPAIGN, start_date=None, end_date=None) -> DataFrame:
    """The campaign's CTR over calendar days only; campaign and window apply to each fact."""
    star = Star.of(spark, source)

    def scope(fact):
        return calendared(for_entity(fact, star.dimcampaign, "campaign", campaign), star.dimdate, start_date, end_date)

    return rate_kpi(star.scoped(CLICKS, scope), star.scoped(VISITS, scope))


def campaign_click_trends(spark, source, campaign=DEFAULT_CAMPAIGN, start_date=None, end_date=None) -> DataFrame:
    """The campaign's daily clicks; either date bound may be given alone."""
    star = Star.of(spark, source)
    clicks = star.scoped(CLICKS, lambda f: for_entity(f, star.dimcampaign, "campaign", campaign))
    return daily(clicks, calendar(star.dimdate, start_date, end_date))


def campaign_link_performance(spark, source, campaign=DEFAULT_CAMPAIGN, start_date=None, end_date=None,
                              page=1, size=20) -> DataFrame:
    """One page of the campaign's links ranked by clicks, with ATC clicks and value."""
    rows = _link_rows(Star.of(spark, source), campaign, start_date, end_date)
    return paginate(rows, ranked("total_clicks", "linkkey"), page, size)


def _link_rows(star: Star, campaign, start_date, end_date) -> DataFrame:
    totals = member_totals(_scoped(star, CLICKS, campaign, start_date, end_date), "linkkey")
    return totals.join(star.dimlink, "linkkey").select(
        "linkkey", "link_name", "short_link_url", F.col("link_type_name").alias("link_type"),
        F.col("clicks").alias("total_clicks"), "atc_clicks", as_money("value_sum").alias("total_link_value"))


def campaign_link_performance_envelope(spark, source, campaign=DEFAULT_CAMPAIGN, start_date=None, end_date=None,
                                       page=1, size=20) -> DataFrame:
    """The campaign's link leaderboard page as one document; ``total_items`` counts its links with clicks."""
    rows = _link_rows(Star.of(spark, source), campaign, start_date, end_date)
    return as_page(rows, ranked("total_clicks", "linkkey"), "linkkey", rows, page, size)


def utm_column(utm_parameter: str) -> str:
    """The click column of a UTM tag name; an unknown name is an error."""
    if utm_parameter not in UTM_TAGS:
        raise ValueError(f"utm_parameter must be one of {sorted(UTM_TAGS)}")
    return UTM_TAGS[utm_parameter]


def campaign_utm_performance(spark, source, campaign=DEFAULT_CAMPAIGN, utm_parameter="source",
                             start_date=None, end_date=None) -> DataFrame:
    """The campaign's clicks per value of one UTM tag, NULL and ``''`` dropped, largest first."""
    col = utm_column(utm_parameter)
    star = Star.of(spark, source)
    clicks = _scoped(star, CLICKS, campaign, start_date, end_date)
    return (clicks.where(F.col(col) != F.lit(""))
            .groupBy(col).agg(n_rows().alias("value"))
            .select(F.col(col).alias("category"), "value")
            .orderBy(F.col("value").desc(), F.col("category").asc()))


def _campaign_names(star: Star) -> DataFrame:
    return star.dimcampaign.where(F.col("campaign_natural_key").isNotNull()).select("campaignkey", "campaign_natural_key")


def _per_campaign_day(fact: DataFrame, days: DataFrame, measures) -> DataFrame:
    """Facts counted per (campaign key, day key), with a flag for calendar days in ``days``."""
    per = fact.groupBy("campaignkey", "datekey").agg(*measures)
    flagged = days.select("datekey", F.lit(True).alias("on_calendar"))
    return per.join(flagged, "datekey", "left")


def campaign_scorecard(spark, source, start_date=None, end_date=None) -> DataFrame:
    """All five campaign KPIs for every campaign natural key, idle campaigns included.

    Each fact is counted once per (campaign key, day key), flagged for calendar
    days, then rolled up to natural keys: the undated KPIs keep uncalendared
    facts while the CTR counts only calendar-matched ones, as the single-campaign
    reports do.
    """
    star = Star.of(spark, source)
    windowed = start_date is not None and end_date is not None
    days = calendar(star.dimdate, start_date, end_date) if windowed else star.dimdate
    clicks = star.windowed(CLICKS, lambda f: date_window(f, star.dimdate, start_date, end_date))
    visits = star.windowed(VISITS, lambda f: date_window(f, star.dimdate, start_date, end_date))
    c = _per_campaign_day(clicks, days, [n_rows().alias("n"), atc_clicks().alias("atc"), F.sum("click_value").alias("val")])
    v = _per_campaign_day(visits, days, [n_rows().alias("n")])
    c_tot = c.groupBy("campaignkey").agg(
        F.sum("n").alias("total_clicks"), F.sum("atc").alias("atc_clicks"), F.sum("val").alias("val"),
        F.sum(F.when(F.col("on_calendar"), F.col("n")).otherwise(0)).alias("cal_clicks"))
    v_tot = v.groupBy("campaignkey").agg(
        F.sum("n").alias("page_visits"),
        F.sum(F.when(F.col("on_calendar"), F.col("n")).otherwise(0)).alias("cal_visits"))
    names = _campaign_names(star)
    measures = (names.join(c_tot, "campaignkey", "left").join(v_tot, "campaignkey", "left")
                .groupBy("campaign_natural_key")
                .agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m)
                       for m in ("total_clicks", "atc_clicks", "page_visits", "cal_clicks", "cal_visits")],
                     F.sum("val").alias("val")))
    return (measures.select(
        "campaign_natural_key", "total_clicks", "atc_clicks", "page_visits",
        percent("cal_clicks", "cal_visits").alias("page_ctr"), as_money("val").alias("total_link_value"))
        .orderBy("campaign_natural_key"))


def campaign_daily_clicks(spark, source, start_date=None, end_date=None) -> DataFrame:
    """Daily clicks of every campaign natural key on calendar days; versions are summed."""
    star = Star.of(spark, source)
    clicks = star.windowed(CLICKS, lambda f: calendared(f, star.dimdate, start_date, end_date, both=False))
    per = clicks.groupBy("campaignkey", "datekey").agg(n_rows().alias("n"))
    days = calendar(star.dimdate, start_date, end_date).select("datekey", "fulldate")
    return (per.join(days, "datekey").join(star.dimcampaign.select("campaignkey", "campaign_natural_key"), "campaignkey")
            .groupBy("campaign_natural_key", "fulldate").agg(F.sum("n").alias("value"))
            .select("campaign_natural_key", F.col("fulldate").alias("date"), "value")
            .orderBy(F.col("campaign_natural_key").asc_nulls_last(), "date"))


def campaign_utm_matrix(spark, source, start_date=None, end_date=None) -> DataFrame:
    """Clicks per (campaign natural key, UTM tag, tag value) for all campaigns and all five tags.

    Each click is unpivoted into its five (tag, value) pairs, empty values are
    dropped, and the pairs are counted per campaign key before the (small)
    join to campaign names.
    """
    star = Star.of(spark, source)
    clicks = star.windowed(CLICKS, lambda f: date_window(f, star.dimdate, start_date, end_date))
    pairs = F.explode(F.array(*[F.struct(F.lit(tag).alias("tag"), F.col(col).alias("tag_value"))
                                for tag, col in UTM_TAGS.items()])).alias("p")
    stacked = clicks.select("campaignkey", pairs).select("campaignkey", "p.tag", "p.tag_value")
    per_key = (stacked.where(F.col("tag_value") != F.lit(""))
               .groupBy("campaignkey", "tag", "tag_value").agg(n_rows().alias("n")))
    return (per_key.join(star.dimcampaign.select("campaignkey", "campaign_natural_key"), "campaignkey")
            .groupBy("campaign_natural_key", "tag", "tag_value").agg(F.sum("n").alias("value"))
            .orderBy(F.col("campaign_natural_key").asc_nulls_last(), "tag", F.col("value").desc(), "tag_value"))


_CMP = "campaignkey IN (SELECT campaignkey FROM dimcampaign WHERE campaign_natural_key = 'cmp-00-0001')"

CAMPAIGN_TOTAL_CLICKS_SQL = WITH_CURRENT + f"SELECT count(*) AS value FROM c WHERE {_CMP}"
CAMPAIGN_TOTAL_ATC_CLICKS_SQL = WITH_CURRENT + f"SELECT count(CASE WHEN is_atc_click THEN 1 END) AS value FROM c WHERE {_CMP}"
CAMPAIGN_TOTAL_PAGE_VISITS_SQL = WITH_CURRENT + f"SELECT count(*) AS value FROM v WHERE {_CMP}"
CAMPAIGN_TOTAL_LINK_VALUE_SQL = WITH_CURRENT + f"SELECT coalesce(sum(click_value)::DOUBLE, 0.0) AS value FROM c WHERE {_CMP}"
CAMPAIGN_PAGE_CTR_SQL = WITH_CURRENT + (
    f"SELECT coalesce(100.0 * (SELECT count(*) FROM c JOIN dimdate USING (datekey) WHERE {_CMP})::DOUBLE"
    f" / nullif((SELECT count(*) FROM v JOIN dimdate USING (datekey) WHERE {_CMP}), 0), 0.0) AS value"
)
CAMPAIGN_CLICK_TRENDS_SQL = WITH_CURRENT + (
    f"SELECT d.fulldate AS date, count(*) AS value FROM c JOIN dimdate d USING (datekey) WHERE {_CMP} "
    "GROUP BY 1 ORDER BY 1"
)
CAMPAIGN_LINK_PERFORMANCE_SQL = WITH_CURRENT + (
    "SELECT l.linkkey, l.link_name, l.short_link_url, l.link_type_name AS link_type, count(*) AS total_clicks, "
    "count(CASE WHEN c.is_atc_click THEN 1 END) AS atc_clicks, coalesce(sum(c.click_value)::DOUBLE, 0.0) AS total_link_value "
    f"FROM c JOIN dimlink l USING (linkkey) WHERE c.{_CMP} "
    "GROUP BY 1, 2, 3, 4 ORDER BY total_clicks DESC, l.linkkey LIMIT 20"
)
CAMPAIGN_UTM_PERFORMANCE_SQL = WITH_CURRENT + (
    f"SELECT utm_source AS category, count(*) AS value FROM c WHERE {_CMP} AND utm_source <> '' "
    "GROUP BY 1 ORDER BY value DESC, category"
)
CAMPAIGN_SCORECARD_SQL = WITH_CURRENT + """, k AS (SELECT DISTINCT campaign_natural_key FROM dimcampaign
  WHERE campaign_natural_key IS NOT NULL),
cc AS (SELECT m.campaign_natural_key, count(*) AS n, count(CASE WHEN is_atc_click THEN 1 END) AS atc,
  sum(click_value) AS val, count(CASE WHEN c.datekey IN (SELECT datekey FROM dimdate) THEN 1 END) AS cal
  FROM c JOIN dimcampaign m USING (campaignkey) GROUP BY 1),
vv AS (SELECT m.campaign_natural_key, count(*) AS n,
  count(CASE WHEN v.datekey IN (SELECT datekey FROM dimdate) THEN 1 END) AS cal
  FROM v JOIN dimcampaign m USING (campaignkey) GROUP BY 1)
SELECT k.campaign_natural_key, coalesce(cc.n, 0) AS total_clicks, coalesce(cc.atc, 0) AS atc_clicks,
  coalesce(vv.n, 0) AS page_visits, coalesce(100.0 * cc.cal::DOUBLE / nullif(vv.cal, 0), 0.0) AS page_ctr,
  coalesce(cc.val::DOUBLE, 0.0) AS total_link_value
FROM k LEFT JOIN cc USING (campaign_natural_key) LEFT JOIN vv USING (campaign_natural_key) ORDER BY 1"""
CAMPAIGN_DAILY_CLICKS_SQL = WITH_CURRENT + (
    "SELECT m.campaign_natural_key, d.fulldate AS date, count(*) AS value "
    "FROM c JOIN dimdate d USING (datekey) JOIN dimcampaign m USING (campaignkey) GROUP BY 1, 2 ORDER BY 1, 2"
)
CAMPAIGN_UTM_MATRIX_SQL = WITH_CURRENT + """, p AS (
  SELECT campaignkey, 'source' AS tag, utm_source AS tag_value FROM c UNION ALL
  SELECT campaignkey, 'medium', utm_medium FROM c UNION ALL
  SELECT campaignkey, 'campaign_name', utm_campaign FROM c UNION ALL
  SELECT campaignkey, 'content', utm_content FROM c UNION ALL
  SELECT campaignkey, 'term', utm_term FROM c)
SELECT m.campaign_natural_key, p.tag, p.tag_value, count(*) AS value
FROM p JOIN dimcampaign m USING (campaignkey) WHERE p.tag_value <> '' GROUP BY 1, 2, 3"""


def campaign_utm_source(spark, source, campaign=DEFAULT_CAMPAIGN, start_date=None, end_date=None) -> DataFrame:
    """The campaign's clicks per UTM source."""
    return campaign_utm_performance(spark, source, campaign, "source", start_date, end_date)


def campaign_utm_medium(spark, source, campaign=DEFAULT_CAMPAIGN, start_date=None, end_date=None) -> DataFrame:
    """The campaign's clicks per UTM medium."""
    return campaign_utm_performance(spark, source, campaign, "medium", start_date, end_date)


def campaign_utm_content(spark, source, campaign=DEFAULT_CAMPAIGN, start_date=None, end_date=None) -> DataFrame:
    """The campaign's clicks per UTM content (long values included as stored)."""
    return campaign_utm_performance(spark, source, campaign, "content", start_date, end_date)


def campaign_utm_term(spark, source, campaign=DEFAULT_CAMPAIGN, start_date=None, end_date=None) -> DataFrame:
    """The campaign's clicks per UTM term (a long tail)."""
    return campaign_utm_performance(spark, source, campaign, "term", start_date, end_date)


def campaign_utm_campaign(spark, source, campaign=DEFAULT_CAMPAIGN, start_date=None, end_date=None) -> DataFrame:
    """The campaign's clicks per UTM campaign tag (the ``campaign_name`` tag)."""
    return campaign_utm_performance(spark, source, campaign, "campaign_name", start_date, end_date)


def campaign_click_trends_since(spark, source, campaign=DEFAULT_CAMPAIGN, start_date="2024-03-01") -> DataFrame:
    """The campaign's daily clicks from ``start_date`` on (a lone lower bound)."""
    return campaign_click_trends(spark, source, campaign, start_date=start_date, end_date=None)


def campaign_click_trends_until(spark, source, campaign=DEFAULT_CAMPAIGN, end_date="2024-02-29") -> DataFrame:
    """The campaign's daily clicks up to ``end_date`` (a lone upper bound)."""
    return campaign_click_trends(spark, source, campaign, start_date=None, end_date=end_date)


def _utm_sql(col: str) -> str:
    return WITH_CURRENT + (f"SELECT {col} AS category, count(*) AS value FROM c WHERE {_CMP} AND {col} <> '' "
                           "GROUP BY 1 ORDER BY value DESC, category")


CAMPAIGN_UTM_SOURCE_SQL = _utm_sql("utm_source")
CAMPAIGN_UTM_MEDIUM_SQL = _utm_sql("utm_medium")
CAMPAIGN_UTM_CONTENT_SQL = _utm_sql("utm_content")
CAMPAIGN_UTM_TERM_SQL = _utm_sql("utm_term")
CAMPAIGN_UTM_CAMPAIGN_SQL = _utm_sql("utm_campaign")
CAMPAIGN_CLICK_TRENDS_SINCE_SQL = WITH_CURRENT + (
    f"SELECT d.fulldate AS date, count(*) AS value FROM c JOIN dimdate d USING (datekey) WHERE {_CMP} "
    "AND d.fulldate >= DATE '2024-03-01' GROUP BY 1 ORDER BY 1")
CAMPAIGN_CLICK_TRENDS_UNTIL_SQL = WITH_CURRENT + (
    f"SELECT d.fulldate AS date, count(*) AS value FROM c JOIN dimdate d USING (datekey) WHERE {_CMP} "
    "AND d.fulldate <= DATE '2024-02-29' GROUP BY 1 ORDER BY 1")
