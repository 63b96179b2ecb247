"""Page reports: one page's visits, clicks, CTR and trends, the page table and the page funnel.

The two facts are never joined row to row: each is aggregated per page first
and the aggregates are aligned on the page dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.measures import as_money, atc_clicks, n_rows, percent
from clickstar.operators.aggregate import count_kpi, daily, rate_kpi
from clickstar.operators.nesting import as_page
from clickstar.operators.paging import paginate, ranked
from clickstar.operators.scope import calendar, calendared, date_window, for_entity
from clickstar.plans.oracle_sql import WITH_CURRENT
from clickstar.star import Star

DEFAULT_PAGE = "pg-00-000001"


def _page(star: Star, fact: DataFrame, page_id) -> DataFrame:
    return for_entity(fact, star.dimpage, "page", page_id)


def _scoped(star: Star, fact: str, scope) -> DataFrame:
    return star.scoped(fact, scope)


def page_visits(spark, source, page_id=DEFAULT_PAGE, start_date=None, end_date=None) -> DataFrame:
    """Visits of every page version with the natural key ``page_id``."""
    star = Star.of(spark, source)
    return count_kpi(_scoped(star, "factpagevisits",
                             lambda f: date_window(_page(star, f, page_id), star.dimdate, start_date, end_date)))


def page_clicks(spark, source, page_id=DEFAULT_PAGE, start_date=None, end_date=None) -> DataFrame:
    """Clicks on the page's links."""
    star = Star.of(spark, source)
    return count_kpi(_scoped(star, "factlinkclicks",
                             lambda f: date_window(_page(star, f, page_id), star.dimdate, start_date, end_date)))


def page_ctr(spark, source, page_id=DEFAULT_PAGE, start_date=None, end_date=None) -> DataFrame:
    """The page's CTR over calendar days only; page and window apply to each fact."""
    star = Star.of(spark, source)

    def scope(fact):
        return calendared(_page(star, fact, page_id), star.dimdate, start_date, end_date)

    return rate_kpi(_scoped(star, "factlinkclicks", scope), _scoped(star, "factpagevisits", scope))


def _both(start_date, end_date):
    return (start_date, end_date) if start_date is not None and end_date is not None else (None, None)


def page_visit_trends(spark, source, page_id=DEFAULT_PAGE, start_date=None, end_date=None) -> DataFrame:
    """The page's daily visits on calendar days."""
    star = Star.of(spark, source)
    visits = _scoped(star, "factpagevisits", lambda f: _page(star, f, page_id))
    return daily(visits, calendar(star.dimdate, *_both(start_date, end_date)))


def page_click_trends(spark, source, page_id=DEFAULT_PAGE, start_date=None, end_date=None) -> DataFrame:
    """The page's daily clicks on calendar days."""
    star = Star.of(spark, source)
    clicks = _scoped(star, "factlinkclicks", lambda f: _page(star, f, page_id))
    return daily(clicks, calendar(star.dimdate, *_both(start_date, end_date)))


def _page_facts(star: Star, start_date, end_date) -> DataFrame:
    """Every dimension page with its visit and click aggregates (zeros for idle pages)."""
    visits = star.windowed("factpagevisits", lambda f: date_window(f, star.dimdate, start_date, end_date))
    clicks = star.windowed("factlinkclicks", lambda f: date_window(f, star.dimdate, start_date, end_date))
    v = visits.groupBy("pagekey").agg(n_rows().alias("visits"), F.avg("time_on_page").alias("avg_time_on_page"))
    c = clicks.groupBy("pagekey").agg(n_rows().alias("clicks"), atc_clicks().alias("atc_clicks"),
                                      F.sum("click_value").alias("value_sum"))
    return (star.dimpage.join(v, "pagekey", "left").join(c, "pagekey", "left")
            .withColumn("visits", F.coalesce("visits", F.lit(0)).cast("bigint"))
            .withColumn("clicks", F.coalesce("clicks", F.lit(0)).cast("bigint"))
            .withColumn("atc_clicks", F.coalesce("atc_clicks", F.lit(0)).cast("bigint")))


def pages_performance(spark, source, start_date=None, end_date=None, page=1, size=20) -> DataFrame:
    """One page of every dimension page, idle ones included, ranked by visits (ties by key)."""
    return paginate(_page_rows(Star.of(spark, source), start_date, end_date), ranked("visits", "pagekey"), page, size)


def _page_rows(star: Star, start_date, end_date) -> DataFrame:
    return _page_facts(star, start_date, end_date).select(
        "pagekey", "page_url", "page_title", "visits", "clicks",
        percent("clicks", "visits").alias("ctr"), "avg_time_on_page")


def pages_performance_envelope(spark, source, start_date=None, end_date=None, page=1, size=20) -> DataFrame:
    """The page leaderboard page as one document; ``total_items`` counts all pages, idle ones included."""
    star = Star.of(spark, source)
    return as_page(_page_rows(star, start_date, end_date), ranked("visits", "pagekey"), "pagekey", star.dimpage, page, size)


def page_conversion_funnel(spark, source, start_date=None, end_date=None) -> DataFrame:
    """Per dimension page: visits, clicks, ATC clicks and value, with CTR and conversion rate."""
    rows = _page_facts(Star.of(spark, source), start_date, end_date)
    return rows.select(
        "pagekey", "visits", "clicks", "atc_clicks", as_money("value_sum").alias("total_link_value"),
        percent("clicks", "visits").alias("ctr"), percent("atc_clicks", "clicks").alias("conversion_rate"),
    ).orderBy("pagekey")


_PG = "pagekey IN (SELECT pagekey FROM dimpage WHERE page_natural_key = 'pg-00-000001')"
PAGE_VISITS_SQL = WITH_CURRENT + f"SELECT count(*) AS value FROM v WHERE {_PG}"
PAGE_CLICKS_SQL = WITH_CURRENT + f"SELECT count(*) AS value FROM c WHERE {_PG}"
PAGE_CTR_SQL = WITH_CURRENT + (
    f"SELECT coalesce(100.0 * (SELECT count(*) FROM c JOIN dimdate USING (datekey) WHERE {_PG})::DOUBLE"
    f" / nullif((SELECT count(*) FROM v JOIN dimdate USING (datekey) WHERE {_PG}), 0), 0.0) AS value"
)
PAGE_VISIT_TRENDS_SQL = WITH_CURRENT + (
    f"SELECT d.fulldate AS date, count(*) AS value FROM v JOIN dimdate d USING (datekey) WHERE {_PG} GROUP BY 1 ORDER BY 1")
PAGE_CLICK_TRENDS_SQL = WITH_CURRENT + (
    f"SELECT d.fulldate AS date, count(*) AS value FROM c JOIN dimdate d USING (datekey) WHERE {_PG} GROUP BY 1 ORDER BY 1")
_PAGE_ROWS = """, vv AS (SELECT pagekey, count(*) AS visits, avg(time_on_page) AS avg_time_on_page FROM v GROUP BY 1),
cc AS (SELECT pagekey, count(*) AS clicks, count(CASE WHEN is_atc_click THEN 1 END) AS atc_clicks,
       sum(click_value) AS val FROM c GROUP BY 1),
r AS (SELECT p.pagekey, p.page_url, p.page_title, coalesce(vv.visits, 0) AS visits, coalesce(cc.clicks, 0) AS clicks,
       coalesce(cc.atc_clicks, 0) AS atc_clicks, coalesce(cc.val::DOUBLE, 0.0) AS total_link_value,
       vv.avg_time_on_page FROM dimpage p LEFT JOIN vv USING (pagekey) LEFT JOIN cc USING (pagekey)) """
PAGES_PERFORMANCE_SQL = WITH_CURRENT + _PAGE_ROWS + (
    "SELECT pagekey, page_url, page_title, visits, clicks, "
    "coalesce(100.0 * clicks::DOUBLE / nullif(visits, 0), 0.0) AS ctr, avg_time_on_page "
    "FROM r ORDER BY visits DESC, pagekey LIMIT 20")
PAGE_CONVERSION_FUNNEL_SQL = WITH_CURRENT + _PAGE_ROWS + (
    "SELECT pagekey, visits, clicks, atc_clicks, total_link_value, "
    "coalesce(100.0 * clicks::DOUBLE / nullif(visits, 0), 0.0) AS ctr, "
    "coalesce(100.0 * atc_clicks::DOUBLE / nullif(clicks, 0), 0.0) AS conversion_rate FROM r ORDER BY pagekey")


def pages_performance_dated(spark, source, start_date="2024-02-01", end_date="2024-03-31", page=1,
                            size=100) -> DataFrame:
    """Every page ranked by visits over one date window, each fact windowed on its own."""
    return pages_performance(spark, source, start_date, end_date, page, size)


_IN_W = "datekey IN (SELECT datekey FROM dimdate WHERE fulldate BETWEEN DATE '2024-02-01' AND DATE '2024-03-31')"
PAGES_PERFORMANCE_DATED_SQL = WITH_CURRENT + f""", vv AS (SELECT pagekey, count(*) AS visits,
  avg(time_on_page) AS avg_time_on_page FROM v WHERE {_IN_W} GROUP BY 1),
cc AS (SELECT pagekey, count(*) AS clicks FROM c WHERE {_IN_W} GROUP BY 1)
SELECT p.pagekey, p.page_url, p.page_title, coalesce(vv.visits, 0) AS visits, coalesce(cc.clicks, 0) AS clicks,
  coalesce(100.0 * coalesce(cc.clicks, 0)::DOUBLE / nullif(coalesce(vv.visits, 0), 0), 0.0) AS ctr, vv.avg_time_on_page
FROM dimpage p LEFT JOIN vv USING (pagekey) LEFT JOIN cc USING (pagekey)
ORDER BY visits DESC, pagekey LIMIT 100"""
