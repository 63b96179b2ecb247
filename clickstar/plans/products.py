"""Product and retailer reports: leaderboards and one member's KPIs and trend.

Products are named by ``product_id`` (a SKU that two keys may share) and
retailers by ``retailer_name`` (which several keys may share); a named scope
covers every key carrying the name, while leaderboards keep one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.measures import as_money, percent
from clickstar.operators.aggregate import atc_kpi, count_kpi, daily, member_totals
from clickstar.operators.nesting import as_page
from clickstar.operators.paging import paginate, ranked
from clickstar.operators.ranking import dense_positions
from clickstar.operators.scope import calendar, date_window, for_entity
from clickstar.plans.oracle_sql import WITH_CURRENT
from clickstar.star import Star

DEFAULT_PRODUCT = "SKU-0000000001"
DEFAULT_RETAILER = "Velmora Outfitters"


def _measures():
    return [F.col("clicks"), F.col("atc_clicks"), percent("atc_clicks", "clicks").alias("conversion_rate"),
            as_money("value_sum").alias("estimated_value")]


def _product_rows(star: Star, clicks: DataFrame) -> DataFrame:
    return member_totals(clicks, "productkey").join(star.dimproduct, "productkey").select(
        "productkey", "product_name", "product_id", *_measures())


def _retailer_rows(star: Star, clicks: DataFrame) -> DataFrame:
    return member_totals(clicks, "retailerkey").join(star.dimretailer, "retailerkey").select(
        "retailerkey", "retailer_name", *_measures())


def _product_board(star: Star, clicks: DataFrame, page, size) -> DataFrame:
    return paginate(_product_rows(star, clicks), ranked("clicks", "productkey"), page, size)


def products_performance(spark, source, start_date=None, end_date=None, page=1, size=20) -> DataFrame:
    """One page of products ranked by clicks (ties by key), with ATC clicks, rate and value."""
    star = Star.of(spark, source)
    return _product_board(star, _windowed(star, start_date, end_date), page, size)


def _windowed(star: Star, start_date, end_date) -> DataFrame:
    return star.windowed("factlinkclicks", lambda f: date_window(f, star.dimdate, start_date, end_date))


def _product(star: Star, product, start_date, end_date) -> DataFrame:
    return star.scoped("factlinkclicks", lambda f: date_window(for_entity(f, star.dimproduct, "product", product),
                                                               star.dimdate, start_date, end_date))


def product_clicks(spark, source, product=DEFAULT_PRODUCT, start_date=None, end_date=None) -> DataFrame:
    """Clicks of every product key with this SKU."""
    star = Star.of(spark, source)
    return count_kpi(_product(star, product, start_date, end_date))


def product_atc_clicks(spark, source, product=DEFAULT_PRODUCT, start_date=None, end_date=None) -> DataFrame:
    """Add-to-cart clicks of every product key with this SKU."""
    star = Star.of(spark, source)
    return atc_kpi(_product(star, product, start_date, end_date))


def _both(start_date, end_date):
    return (start_date, end_date) if start_date is not None and end_date is not None else (None, None)


def product_click_trends(spark, source, product=DEFAULT_PRODUCT, start_date=None, end_date=None) -> DataFrame:
    """Daily clicks of the SKU on calendar days."""
    star = Star.of(spark, source)
    clicks = star.scoped("factlinkclicks", lambda f: for_entity(f, star.dimproduct, "product", product))
    return daily(clicks, calendar(star.dimdate, *_both(start_date, end_date)))


def retailers_performance(spark, source, start_date=None, end_date=None, page=1, size=20) -> DataFrame:
    """One page of retailers ranked by clicks, one row per retailer key (equal names stay apart)."""
    star = Star.of(spark, source)
    rows = _retailer_rows(star, _windowed(star, start_date, end_date))
    return paginate(rows, ranked("clicks", "retailerkey"), page, size)


def _retailer(star: Star, retailer, start_date, end_date) -> DataFrame:
    return star.scoped("factlinkclicks", lambda f: date_window(for_entity(f, star.dimretailer, "retailer", retailer),
                                                               star.dimdate, start_date, end_date))


def retailer_clicks(spark, source, retailer=DEFAULT_RETAILER, start_date=None, end_date=None) -> DataFrame:
    """Clicks of all retailers bearing the name exactly."""
    star = Star.of(spark, source)
    return count_kpi(_retailer(star, retailer, start_date, end_date))


def retailer_atc_clicks(spark, source, retailer=DEFAULT_RETAILER, start_date=None, end_date=None) -> DataFrame:
    """Add-to-cart clicks of all retailers bearing the name."""
    star = Star.of(spark, source)
    return atc_kpi(_retailer(star, retailer, start_date, end_date))


def retailer_click_trends(spark, source, retailer=DEFAULT_RETAILER, start_date=None, end_date=None) -> DataFrame:
    """Daily clicks of all retailers bearing the name, on calendar days."""
    star = Star.of(spark, source)
    clicks = star.scoped("factlinkclicks", lambda f: for_entity(f, star.dimretailer, "retailer", retailer))
    return daily(clicks, calendar(star.dimdate, *_both(start_date, end_date)))


def retailer_product_performance(spark, source, retailer=DEFAULT_RETAILER, start_date=None, end_date=None,
                                 page=1, size=20) -> DataFrame:
    """The product leaderboard restricted to clicks of retailers bearing the name."""
    star = Star.of(spark, source)
    return _product_board(star, _retailer(star, retailer, start_date, end_date), page, size)


def products_performance_envelope(spark, source, start_date=None, end_date=None, page=1, size=20) -> DataFrame:
    """The product leaderboard page as one document.

    ``total_items`` counts products with clicks if both dates are given, and otherwise all products.
    """
    star = Star.of(spark, source)
    rows = _product_rows(star, _windowed(star, start_date, end_date))
    members = rows if start_date is not None and end_date is not None else star.dimproduct
    return as_page(rows, ranked("clicks", "productkey"), "productkey", members, page, size)


def retailers_performance_envelope(spark, source, start_date=None, end_date=None, page=1, size=20) -> DataFrame:
    """The retailer leaderboard page as one document; totals as for products."""
    star = Star.of(spark, source)
    rows = _retailer_rows(star, _windowed(star, start_date, end_date))
    members = rows if start_date is not None and end_date is not None else star.dimretailer
    return as_page(rows, ranked("clicks", "retailerkey"), "retailerkey", members, page, size)


def retailer_product_performance_envelope(spark, source, retailer=DEFAULT_RETAILER, start_date=None, end_date=None,
                                          page=1, size=20) -> DataFrame:
    """A retailer's product leaderboard page as one document; ``total_items`` counts its products with clicks."""
    star = Star.of(spark, source)
    rows = _product_rows(star, _retailer(star, retailer, start_date, end_date))
    return as_page(rows, ranked("clicks", "productkey"), "productkey", rows, page, size)


def retailer_performance_by_name(spark, source, start_date=None, end_date=None) -> DataFrame:
    """Every retailer name with clicks, ranked; keys that share a name are merged, names compared exactly."""
    star = Star.of(spark, source)
    totals = member_totals(_windowed(star, start_date, end_date), "retailerkey").join(star.dimretailer, "retailerkey")
    rows = totals.groupBy("retailer_name").agg(*[F.sum(c).alias(c) for c in ("clicks", "atc_clicks", "value_sum")])
    return dense_positions(spark, rows.select("retailer_name", *_measures()), ranked("clicks", "retailer_name"), "rank")


_BOARD = (
    "SELECT {key}, {labels}, count(*) AS clicks, count(CASE WHEN c.is_atc_click THEN 1 END) AS atc_clicks, "
    "coalesce(100.0 * count(CASE WHEN c.is_atc_click THEN 1 END)::DOUBLE / count(*), 0.0) AS conversion_rate, "
    "coalesce(sum(c.click_value)::DOUBLE, 0.0) AS estimated_value FROM c JOIN {dim} USING ({key}) {where} "
    "GROUP BY ALL ORDER BY clicks DESC, {key} LIMIT 20"
)
_SKU = "productkey IN (SELECT productkey FROM dimproduct WHERE product_id = 'SKU-0000000001')"
_RET = "retailerkey IN (SELECT retailerkey FROM dimretailer WHERE retailer_name = 'Velmora Outfitters')"

PRODUCTS_PERFORMANCE_SQL = WITH_CURRENT + _BOARD.format(
    key="productkey", labels="product_name, product_id", dim="dimproduct", where="")
PRODUCT_CLICKS_SQL = WITH_CURRENT + f"SELECT count(*) AS value FROM c WHERE {_SKU}"
PRODUCT_ATC_CLICKS_SQL = WITH_CURRENT + f"SELECT count(CASE WHEN is_atc_click THEN 1 END) AS value FROM c WHERE {_SKU}"
PRODUCT_CLICK_TRENDS_SQL = WITH_CURRENT + (
    f"SELECT d.fulldate AS date, count(*) AS value FROM c JOIN dimdate d USING (datekey) WHERE {_SKU} GROUP BY 1 ORDER BY 1")
RETAILERS_PERFORMANCE_SQL = WITH_CURRENT + _BOARD.format(
    key="retailerkey", labels="retailer_name", dim="dimretailer", where="")
RETAILER_CLICKS_SQL = WITH_CURRENT + f"SELECT count(*) AS value FROM c WHERE {_RET}"
RETAILER_ATC_CLICKS_SQL = WITH_CURRENT + f"SELECT count(CASE WHEN is_atc_click THEN 1 END) AS value FROM c WHERE {_RET}"
RETAILER_CLICK_TRENDS_SQL = WITH_CURRENT + (
    f"SELECT d.fulldate AS date, count(*) AS value FROM c JOIN dimdate d USING (datekey) WHERE {_RET} GROUP BY 1 ORDER BY 1")
RETAILER_PRODUCT_PERFORMANCE_SQL = WITH_CURRENT + _BOARD.format(
    key="productkey", labels="product_name, product_id", dim="dimproduct", where=f"WHERE c.{_RET}")


def products_performance_page2(spark, source, start_date=None, end_date=None, size=20) -> DataFrame:
    """The second page of the product leaderboard."""
    return products_performance(spark, source, start_date, end_date, page=2, size=size)


PRODUCTS_PERFORMANCE_PAGE2_SQL = PRODUCTS_PERFORMANCE_SQL.replace("LIMIT 20", "LIMIT 20 OFFSET 20")

RETAILER_PERFORMANCE_BY_NAME_SQL = WITH_CURRENT + """
SELECT row_number() OVER (ORDER BY clicks DESC, retailer_name NULLS LAST) AS rank, * FROM (
  SELECT retailer_name, count(*) AS clicks, count(CASE WHEN is_atc_click THEN 1 END) AS atc_clicks,
    100.0 * count(CASE WHEN is_atc_click THEN 1 END)::DOUBLE / count(*) AS conversion_rate,
    coalesce(sum(click_value)::DOUBLE, 0.0) AS estimated_value
  FROM c JOIN dimretailer USING (retailerkey) GROUP BY retailer_name)"""
