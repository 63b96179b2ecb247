"""Overview reports: whole-warehouse KPIs, daily trends and breakdowns.

Every report takes ``(spark, source, ...)`` where ``source`` is a folder of star
tables or a :class:`~clickstar.star.Star`, and returns a lazy DataFrame. The
KPIs and trends here require a date window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.measures import n_rows
from clickstar.operators.aggregate import atc_kpi, breakdown, count_kpi, daily, rate_kpi, value_kpi
from clickstar.operators.nesting import as_series, flatten_series
from clickstar.operators.scope import calendar, date_window, datekey_range, require_window
from clickstar.plans.oracle_sql import WITH_CURRENT
from clickstar.schema import CLICKS, GEO_LEVELS, VISITS
from clickstar.star import Star

DEFAULT_START = "2024-02-01"
DEFAULT_END = "2024-03-31"


def overview_total_clicks(spark, source, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Clicks whose integer day key lies in the range, compared directly (no calendar lookup)."""
    start, end = require_window(start_date, end_date)
    return count_kpi(Star.of(spark, source).windowed(CLICKS, lambda f: datekey_range(f, start, end)))


def _window(star: Star, fact: str, start_date, end_date) -> DataFrame:
    start, end = require_window(start_date, end_date)
    return star.windowed(fact, lambda f: date_window(f, star.dimdate, start, end))


def overview_total_atc_clicks(spark, source, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Add-to-cart clicks on calendar days of the window."""
    star = Star.of(spark, source)
    return atc_kpi(_window(star, CLICKS, start_date, end_date))


def overview_total_page_visits(spark, source, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Page visits on calendar days of the window, whatever their page or campaign."""
    star = Star.of(spark, source)
    return count_kpi(_window(star, VISITS, start_date, end_date))


def overview_page_ctr(spark, source, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Click-through rate: 100 x clicks / visits in the window, each fact windowed on its own."""
    star = Star.of(spark, source)
    return rate_kpi(_window(star, CLICKS, start_date, end_date),
                    _window(star, VISITS, start_date, end_date))


def overview_total_link_value(spark, source, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Exact total click value in the window, as DOUBLE."""
    star = Star.of(spark, source)
    return value_kpi(_window(star, CLICKS, start_date, end_date))


def overview_click_trends(spark, source, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Daily clicks in the window as one series named ``Overall``."""
    start, end = require_window(start_date, end_date)
    star = Star.of(spark, source)
    clicks = star.windowed(CLICKS, lambda f: date_window(f, star.dimdate, start, end))
    days = daily(clicks, calendar(star.dimdate, start, end))
    return days.select(F.lit("Overall").alias("name"), "date", "value").orderBy("date")


def overview_click_trends_by_type(spark, source, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Daily clicks in the window, one series per link type as stored (NULL is its own series)."""
    start, end = require_window(start_date, end_date)
    star = Star.of(spark, source)
    clicks = star.windowed(CLICKS, lambda f: date_window(f, star.dimdate, start, end))
    per_link_day = clicks.groupBy("linkkey", "datekey").agg(n_rows().alias("n"))
    days = calendar(star.dimdate, start, end).select("datekey", "fulldate")
    return (
        per_link_day.join(days, "datekey")
        .join(star.dimlink.select("linkkey", "link_type_name"), "linkkey")
        .groupBy("link_type_name", "fulldate")
        .agg(F.sum("n").alias("value"))
        .select(F.col("link_type_name").alias("name"), F.col("fulldate").alias("date"), "value")
        .orderBy(F.col("name").asc_nulls_last(), "date")
    )


def overview_click_trends_nested(spark, source, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """The per-type trend as ordered series of ordered points, flattened with positions."""
    return flatten_series(overview_click_trends_by_type(spark, source, start_date, end_date))


def overview_click_trends_series_document(spark, source, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """The daily trend per link type as one nested document, ready for a chart."""
    return as_series(overview_click_trends_by_type(spark, source, start_date, end_date))


def overview_link_type_performance(spark, source, start_date=None, end_date=None) -> DataFrame:
    """Clicks per link type as stored, NULL and ``''`` included, largest first."""
    star = Star.of(spark, source)
    clicks = star.windowed(CLICKS, lambda f: date_window(f, star.dimdate, start_date, end_date))
    return breakdown(clicks, star.dimlink, "linkkey", "link_type_name", drop_null=False)


def overview_geo_hotspots(spark, source, start_date=None, end_date=None, geo_level="country") -> DataFrame:
    """Clicks per country (or state name), dropping NULL and ``''`` labels, largest first."""
    if geo_level not in GEO_LEVELS:
        raise ValueError(f"geo_level must be one of {sorted(GEO_LEVELS)}")
    star = Star.of(spark, source)
    clicks = star.windowed(CLICKS, lambda f: date_window(f, star.dimdate, start_date, end_date))
    return breakdown(clicks, star.dimlocation, "locationkey", GEO_LEVELS[geo_level], drop_empty=True)


def overview_geo_hotspots_state(spark, source, start_date=None, end_date=None) -> DataFrame:
    """Clicks per state name, merging equal names across countries, dropping NULL and ``''``."""
    return overview_geo_hotspots(spark, source, start_date, end_date, geo_level="state")


_W = "BETWEEN DATE '2024-02-01' AND DATE '2024-03-31'"
_IN_WINDOW = f"datekey IN (SELECT datekey FROM dimdate WHERE fulldate {_W})"

OVERVIEW_TOTAL_CLICKS_SQL = WITH_CURRENT + "SELECT count(*) AS value FROM c WHERE datekey BETWEEN 20240201 AND 20240331"
OVERVIEW_TOTAL_ATC_CLICKS_SQL = WITH_CURRENT + f"SELECT count(CASE WHEN is_atc_click THEN 1 END) AS value FROM c WHERE {_IN_WINDOW}"
OVERVIEW_TOTAL_PAGE_VISITS_SQL = WITH_CURRENT + f"SELECT count(*) AS value FROM v WHERE {_IN_WINDOW}"
OVERVIEW_PAGE_CTR_SQL = WITH_CURRENT + (
    f"SELECT coalesce(100.0 * (SELECT count(*) FROM c WHERE {_IN_WINDOW})::DOUBLE"
    f" / nullif((SELECT count(*) FROM v WHERE {_IN_WINDOW}), 0), 0.0) AS value"
)
OVERVIEW_TOTAL_LINK_VALUE_SQL = WITH_CURRENT + f"SELECT coalesce(sum(click_value)::DOUBLE, 0.0) AS value FROM c WHERE {_IN_WINDOW}"
OVERVIEW_CLICK_TRENDS_SQL = WITH_CURRENT + (
    "SELECT 'Overall' AS name, d.fulldate AS date, count(*) AS value FROM c JOIN dimdate d USING (datekey) "
    f"WHERE d.fulldate {_W} GROUP BY d.fulldate ORDER BY date"
)
OVERVIEW_CLICK_TRENDS_BY_TYPE_SQL = WITH_CURRENT + (
    "SELECT l.link_type_name AS name, d.fulldate AS date, count(*) AS value "
    "FROM c JOIN dimdate d USING (datekey) JOIN dimlink l USING (linkkey) "
    f"WHERE d.fulldate {_W} GROUP BY 1, 2 ORDER BY name NULLS LAST, date"
)
OVERVIEW_CLICK_TRENDS_NESTED_SQL = f"""{WITH_CURRENT}, t AS (
  SELECT l.link_type_name AS name, d.fulldate AS date, count(*) AS value
  FROM c JOIN dimdate d USING (datekey) JOIN dimlink l USING (linkkey)
  WHERE d.fulldate {_W} GROUP BY 1, 2)
SELECT dense_rank() OVER (ORDER BY name NULLS LAST)::INT AS series_position, name,
       row_number() OVER (PARTITION BY name ORDER BY date)::INT AS point_position, date, value
FROM t ORDER BY 1, 3"""
OVERVIEW_LINK_TYPE_PERFORMANCE_SQL = WITH_CURRENT + (
    "SELECT l.link_type_name AS category, count(*) AS value FROM c JOIN dimlink l USING (linkkey) "
    "GROUP BY 1 ORDER BY value DESC, category NULLS LAST"
)
OVERVIEW_GEO_HOTSPOTS_SQL = WITH_CURRENT + (
    "SELECT g.country_name AS category, count(*) AS value FROM c JOIN dimlocation g USING (locationkey) "
    "WHERE g.country_name <> '' GROUP BY 1 ORDER BY value DESC, category"
)
OVERVIEW_GEO_HOTSPOTS_STATE_SQL = WITH_CURRENT + (
    "SELECT g.state_name AS category, count(*) AS value FROM c JOIN dimlocation g USING (locationkey) "
    "WHERE g.state_name <> '' GROUP BY 1 ORDER BY value DESC, category"
)
