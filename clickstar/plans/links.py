"""Link reports: KPIs optionally scoped to a link type, the link leaderboard and one link's KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.measures import as_money, atc_clicks, n_rows, percent
from clickstar.operators.aggregate import count_kpi, daily, member_totals
from clickstar.operators.nesting import positioned
from clickstar.operators.paging import check_page, paginate, ranked
from clickstar.operators.ranking import dense_positions
from clickstar.operators.scope import calendar, date_window, for_entity, given
from clickstar.plans import overview
from clickstar.plans.oracle_sql import WITH_CURRENT
from clickstar.star import Star

DEFAULT_LINK = "lnk-00-000001"
DEFAULT_LINK_TYPE = "shoppable"


def _links_of_type(star: Star, link_type) -> DataFrame:
    links = star.dimlink
    return links.where(F.col("link_type_name") == F.lit(link_type)) if given(link_type) else links


def _windowed(star: Star, start_date, end_date) -> DataFrame:
    return star.windowed("factlinkclicks", lambda f: date_window(f, star.dimdate, start_date, end_date))


def _scoped_totals(star: Star, link_type, start_date, end_date) -> DataFrame:
    """Per-link click totals in scope; the link-type filter joins the per-link rows, not every click."""
    totals = member_totals(_windowed(star, start_date, end_date), "linkkey")
    if given(link_type):
        totals = totals.join(_links_of_type(star, link_type).select("linkkey"), "linkkey", "left_semi")
    return totals


def _scoped_sum(star: Star, link_type, start_date, end_date, measure: str) -> DataFrame:
    if not given(link_type):
        clicks = _windowed(star, start_date, end_date)
        return clicks.agg((n_rows() if measure == "clicks" else atc_clicks()).alias("value"))
    totals = _scoped_totals(star, link_type, start_date, end_date)
    return totals.agg(F.coalesce(F.sum(measure), F.lit(0)).cast("bigint").alias("value"))


def links_total_clicks(spark, source, link_type=DEFAULT_LINK_TYPE, start_date=None, end_date=None) -> DataFrame:
    """Clicks, optionally of one link type (exact label) and in a date window."""
    return _scoped_sum(Star.of(spark, source), link_type, start_date, end_date, "clicks")


def links_total_atc_clicks(spark, source, link_type=DEFAULT_LINK_TYPE, start_date=None, end_date=None) -> DataFrame:
    """Add-to-cart clicks in the same scope as :func:`links_total_clicks`."""
    return _scoped_sum(Star.of(spark, source), link_type, start_date, end_date, "atc_clicks")


def links_conversion_rate(spark, source, link_type=DEFAULT_LINK_TYPE, start_date=None, end_date=None) -> DataFrame:
    """100 x ATC clicks / clicks, both counted in one scope in one pass; 0.0 with no clicks."""
    star = Star.of(spark, source)
    if given(link_type):
        base = _scoped_totals(star, link_type, start_date, end_date)
        n, atc = F.sum("clicks"), F.sum("atc_clicks")
    else:
        base = _windowed(star, start_date, end_date)
        n, atc = n_rows(), atc_clicks()
    return base.agg(percent(atc, n).alias("value"))


def links_click_trends(spark, source, start_date=overview.DEFAULT_START, end_date=overview.DEFAULT_END,
                       breakdown_by_link_type=False) -> DataFrame:
    """Daily clicks over a required window, overall or per link type (same as the overview trend)."""
    if breakdown_by_link_type:
        return overview.overview_click_trends_by_type(spark, source, start_date, end_date)
    return overview.overview_click_trends(spark, source, start_date, end_date)


def _link_rows(star: Star, link_type, start_date, end_date) -> DataFrame:
    """Every link with clicks in scope and a dimension row, with its measures."""
    totals = member_totals(_windowed(star, start_date, end_date), "linkkey")
    return totals.join(_links_of_type(star, link_type), "linkkey").select(
        "linkkey", "link_name", "short_link_url", F.col("link_type_name").alias("link_type"),
        F.col("clicks").alias("total_clicks"), "atc_clicks", as_money("value_sum").alias("total_link_value"),
        percent("atc_clicks", "clicks").alias("conversion_rate"))


def links_performance(spark, source, link_type=DEFAULT_LINK_TYPE, start_date=None, end_date=None,
                      page=1, size=20) -> DataFrame:
    """One page of links ranked by clicks (ties by key), with ATC clicks, value and conversion rate."""
    check_page(page, size)
    rows = _link_rows(Star.of(spark, source), link_type, start_date, end_date)
    return paginate(rows, ranked("total_clicks", "linkkey"), page, size)


def links_performance_envelope(spark, source, link_type=None, start_date=None, end_date=None,
                               page=1, size=20) -> DataFrame:
    """The leaderboard page as an envelope (totals, page numbers, positioned items), flattened.

    ``total_items`` counts links with clicks in scope when both dates are given,
    and otherwise every link (of the type), idle ones included. Past the last
    page a single row carries the envelope with NULL item columns.
    """
    check_page(page, size)
    star = Star.of(spark, source)
    items = links_performance(spark, star, link_type, start_date, end_date, page, size)
    items = positioned(items, [F.col("total_clicks").desc(), F.col("linkkey").asc_nulls_last()])
    if start_date is not None and end_date is not None:
        # One row per link, so that a hot link's clicks never meet in one task of the join.
        active = _windowed(star, start_date, end_date).select("linkkey").distinct()
        members = _links_of_type(star, link_type).join(active, "linkkey", "left_semi")
    else:
        members = _links_of_type(star, link_type)
    envelope = members.agg(F.count(F.lit(1)).alias("total_items")).select(
        "total_items", F.lit(int(page)).alias("page"), F.lit(int(size)).alias("size"),
        F.ceil(F.col("total_items") / F.lit(int(size))).cast("bigint").alias("total_pages"),
        F.lit(1).alias("_one"))
    item_cols = [c for c in items.columns if c != "position"]
    # The page holds at most 100 rows, so broadcasting it is bounded.
    joined = envelope.join(F.broadcast(items.withColumn("_one", F.lit(1))), "_one", "left")
    return joined.select("total_items", "page", "size", "total_pages", "position", *item_cols).orderBy(
        F.col("position").asc_nulls_last())


def link_leaderboard_export(spark, source, link_type=None, start_date=None, end_date=None) -> DataFrame:
    """The whole link ranking, unpaged, with ``rank`` 1..n (clicks descending, then key)."""
    rows = _link_rows(Star.of(spark, source), link_type, start_date, end_date)
    return dense_positions(spark, rows, ranked("total_clicks", "linkkey"), "rank")


def link_clicks(spark, source, link=DEFAULT_LINK, start_date=None, end_date=None) -> DataFrame:
    """Clicks of every link version with the natural key ``link``."""
    star = Star.of(spark, source)
    return count_kpi(star.scoped("factlinkclicks", lambda f: date_window(for_entity(f, star.dimlink, "link", link),
                                                                         star.dimdate, start_date, end_date)))


def link_click_trends(spark, source, link=DEFAULT_LINK, start_date=None, end_date=None) -> DataFrame:
    """Daily clicks of one link natural key on calendar days."""
    star = Star.of(spark, source)
    clicks = star.scoped("factlinkclicks", lambda f: for_entity(f, star.dimlink, "link", link))
    both = start_date is not None and end_date is not None
    return daily(clicks, calendar(star.dimdate, start_date if both else None, end_date if both else None))


_LINK_ROWS = (
    "SELECT l.linkkey, l.link_name, l.short_link_url, l.link_type_name AS link_type, count(*) AS total_clicks, "
    "count(CASE WHEN c.is_atc_click THEN 1 END) AS atc_clicks, coalesce(sum(c.click_value)::DOUBLE, 0.0) AS total_link_value, "
    "coalesce(100.0 * count(CASE WHEN c.is_atc_click THEN 1 END)::DOUBLE / count(*), 0.0) AS conversion_rate "
    "FROM c JOIN dimlink l USING (linkkey) {where} GROUP BY 1, 2, 3, 4"
)
_SHOPPABLE = "l.link_type_name = 'shoppable'"
_SHOP_KEYS = "linkkey IN (SELECT linkkey FROM dimlink WHERE link_type_name = 'shoppable')"

LINKS_TOTAL_CLICKS_SQL = WITH_CURRENT + f"SELECT count(*) AS value FROM c WHERE {_SHOP_KEYS}"
LINKS_TOTAL_ATC_CLICKS_SQL = WITH_CURRENT + f"SELECT count(CASE WHEN is_atc_click THEN 1 END) AS value FROM c WHERE {_SHOP_KEYS}"
LINKS_CONVERSION_RATE_SQL = WITH_CURRENT + (
    "SELECT coalesce(100.0 * count(CASE WHEN is_atc_click THEN 1 END)::DOUBLE / nullif(count(*), 0), 0.0) AS value "
    f"FROM c WHERE {_SHOP_KEYS}"
)
LINKS_CLICK_TRENDS_SQL = overview.OVERVIEW_CLICK_TRENDS_SQL
LINKS_PERFORMANCE_SQL = WITH_CURRENT + _LINK_ROWS.format(where=f"WHERE {_SHOPPABLE}") + (
    " ORDER BY total_clicks DESC, linkkey LIMIT 20")
LINKS_PERFORMANCE_ENVELOPE_SQL = WITH_CURRENT + f""", r AS ({_LINK_ROWS.format(where="")}),
p AS (SELECT row_number() OVER (ORDER BY total_clicks DESC, linkkey)::INT AS position, * FROM r
      ORDER BY total_clicks DESC, linkkey LIMIT 20)
SELECT t.total_items, 1 AS page, 20 AS size, ceil(t.total_items / 20.0)::BIGINT AS total_pages, p.*
FROM (SELECT count(*) AS total_items FROM dimlink) t CROSS JOIN p ORDER BY position"""
LINK_LEADERBOARD_EXPORT_SQL = WITH_CURRENT + f""", r AS ({_LINK_ROWS.format(where="")})
SELECT row_number() OVER (ORDER BY total_clicks DESC, linkkey) AS rank, * FROM r ORDER BY rank"""
_LNK = "linkkey IN (SELECT linkkey FROM dimlink WHERE link_natural_key = 'lnk-00-000001')"
LINK_CLICKS_SQL = WITH_CURRENT + f"SELECT count(*) AS value FROM c WHERE {_LNK}"
LINK_CLICK_TRENDS_SQL = WITH_CURRENT + (
    f"SELECT d.fulldate AS date, count(*) AS value FROM c JOIN dimdate d USING (datekey) WHERE {_LNK} GROUP BY 1 ORDER BY 1"
)


def links_click_trends_by_type(spark, source, start_date=overview.DEFAULT_START,
                               end_date=overview.DEFAULT_END) -> DataFrame:
    """Daily clicks over a required window, one series per link type."""
    return links_click_trends(spark, source, start_date, end_date, breakdown_by_link_type=True)


def links_performance_dated(spark, source, link_type=None, start_date=overview.DEFAULT_START,
                            end_date=overview.DEFAULT_END, page=1, size=20) -> DataFrame:
    """The link leaderboard over one date window, all link types."""
    return links_performance(spark, source, link_type, start_date, end_date, page, size)


LINKS_CLICK_TRENDS_BY_TYPE_SQL = overview.OVERVIEW_CLICK_TRENDS_BY_TYPE_SQL
LINKS_PERFORMANCE_DATED_SQL = WITH_CURRENT + _LINK_ROWS.format(
    where="WHERE c.datekey IN (SELECT datekey FROM dimdate WHERE fulldate BETWEEN DATE '2024-02-01' AND DATE '2024-03-31')"
) + " ORDER BY total_clicks DESC, linkkey LIMIT 20"
